"""Per-load pre-aggregation, so that a dashboard refresh avoids a full fact table scan.

The dashboard distinguishes procedures only by specialty. A load's *rollup* therefore aggregates its
facts by file, month, facility, care type and one representative procedure per specialty.
Facts and dimension members are never updated, so a rollup never goes stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.model import (
    DIMENSIONS,
    EXTRACT,
    FACILITY,
    FACT,
    FILE_ID,
    PROCEDURE,
    Table,
)
from caretally.operators import dashboard
from caretally.operators.joins import lookup
from caretally.operators.star import Star
from caretally.plans.loading.tolerant import load
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import MONTH, number_of
from caretally.sources.tables import read_table, open_working_copy
from caretally.sources.warehouse import Warehouse

_GRAIN = {
    FILE_ID: "bigint",
    MONTH: "date",
    **{dimension.id: "bigint" for dimension in DIMENSIONS},
}
ROLLUP = Table("fato_resumido", {**_GRAIN, "quantidade": "bigint"})


def build_rollup(star: Star) -> DataFrame:
    """Roll up the facts. Orphaned foreign keys are kept, as they may match late-arriving members.

    Window size is bounded by the procedure catalogue.
    """
    representative_id = F.min(PROCEDURE.id).over(Window.partitionBy("grupo"))
    id_mapping = star[PROCEDURE].select(
        PROCEDURE.id, representative_id.alias("stand_in")
    )
    return (
        lookup(star[FACT], id_mapping, PROCEDURE.id, "left", spread_by=FACT.id)
        .withColumn(PROCEDURE.id, F.coalesce("stand_in", PROCEDURE.id))
        .groupBy(*_GRAIN)
        .agg(F.sum("quantidade").alias("quantidade"))
    )


def _split_commits_by_rollup(
    warehouse: Warehouse, commits: list[str]
) -> tuple[list[str], list[str]]:
    """Return one rollup commit per rolled-up load, and the load commits without a rollup."""
    loads = {number_of(commit): commit for commit in commits}
    rollups = {
        number_of(commit): commit for commit in warehouse.table(ROLLUP).commits()
    }
    return (
        [rollups[number] for number in loads if number in rollups],
        [loads[number] for number in loads if number not in rollups],
    )


def write_missing_rollups(warehouse: Warehouse) -> int:
    """Write a rollup for every load that lacks one and return the number of loads processed."""
    with warehouse.writing():
        _, pending_loads = _split_commits_by_rollup(warehouse, warehouse.loads())
        for commit in pending_loads:
            with scratch.scope(warehouse.spark):
                rollup = build_rollup(warehouse.star([commit])).sortWithinPartitions(
                    FACILITY.id
                )
                warehouse.table(ROLLUP).append_once(rollup, number_of(commit))
    return len(pending_loads)


def read_dashboard_star(warehouse: Warehouse) -> Star:
    """Read a pre-aggregated star that yields the same filter options, series, ranking and KPIs.

    Loads without a rollup are read in full, so results are always current. Do not use this star
    to count facts or to distinguish procedures within a specialty.
    """
    loads = warehouse.loads()
    rollups, pending_loads = _split_commits_by_rollup(warehouse, loads)
    star = warehouse.star(pending_loads)
    facts = (
        warehouse.table(ROLLUP)
        .read(rollups)
        .unionByName(star[FACT].select(*ROLLUP.columns))
    )
    return star.replace(FACT, warehouse.without_withdrawn(facts, loads))


@report
def dashboard_after_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the extracts into a copy of the stored star and build the dashboard from its rollups.

    Runs the monthly pipeline as one job and returns the same panels as ``dashboard_snapshot``.
    If ``target`` is set, later runs are incremental: only new files are loaded and aggregated.
    """
    warehouse = open_working_copy(spark, data_dir, target)
    load(warehouse, read_table(spark, data_dir, EXTRACT))
    write_missing_rollups(warehouse)
    return dashboard.panels(
        dashboard.compute_panel_totals(read_dashboard_star(warehouse))
    )
