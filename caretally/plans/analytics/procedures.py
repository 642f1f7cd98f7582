"""Procedure analytics: hierarchy rollups, top procedures per facility and provider concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import share
from caretally.model import FACILITY, FACT, PROCEDURE
from caretally.operators.dashboard import TOP_COUNT
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.tables import read_star

LEVELS = ("cod_grupo", "cod_subgrupo", "cod_procedimento")


def aggregate_hierarchy(star: Star) -> DataFrame:
    """Compute yearly totals at every hierarchy level, with each node's share of its parent."""
    star_with_year = star.replace(
        FACT, star[FACT].withColumn("ano", F.year("competencia"))
    )
    grouping_sets = [["ano", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)]
    nodes = (
        star_with_year.totals("ano", *LEVELS, over=[PROCEDURE])
        .groupingSets(grouping_sets, "ano", *LEVELS)
        .agg(
            (len(LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("facts").alias("facts"),
            F.sum("total").alias("total"),
        )
    )
    depth = F.col("depth")
    parent_keys = [
        F.when(depth > level, F.col(code)) for level, code in enumerate(LEVELS[:-1], 1)
    ]
    parent_total = F.sum("total").over(Window.partitionBy("ano", depth, *parent_keys))
    parent_share = F.when(depth > 0, share("total", parent_total))
    return nodes.select(
        "ano", depth, *LEVELS, "facts", "total", parent_share.alias("parent_share")
    )


def _sum_by_facility_and_procedure(star: Star) -> DataFrame:
    return star.totals(FACILITY.code, PROCEDURE.code, over=[FACILITY, PROCEDURE])


def get_top_procedures(star: Star, top_n: int = TOP_COUNT) -> DataFrame:
    """Return each facility's top procedures. Window size is bounded by the procedure catalogue."""
    facility_window = Window.partitionBy(FACILITY.code)
    return (
        _sum_by_facility_and_procedure(star)
        .select(
            FACILITY.code,
            F.row_number()
            .over(facility_window.orderBy(F.desc("total"), PROCEDURE.code))
            .alias("rank_no"),
            PROCEDURE.code,
            "total",
            share("total", F.sum("total").over(facility_window)).alias(
                "facility_share"
            ),
        )
        .where(F.col("rank_no") <= top_n)
    )


def concentration(star: Star) -> DataFrame:
    """Measure how concentrated each procedure's volume is across the facilities that perform it.

    Facilities with the same amount are first grouped into tiers. A procedure with total T has at
    most sqrt(2T) distinct amounts, so its window stays small even if every facility performs it.
    """
    amount = F.col("amount")
    providers = F.col("providers")
    total = F.col("total")
    tiers = (
        _sum_by_facility_and_procedure(star.attended())
        .groupBy(PROCEDURE.code, total.alias("amount"))
        .agg(F.count("*").alias("providers"), F.min(FACILITY.code).alias("first_code"))
    )
    procedure_window = Window.partitionBy(PROCEDURE.code)
    tier_total = amount * providers
    higher_tiers_total = (
        F.sum(tier_total).over(procedure_window.orderBy(amount.desc())) - tier_total
    )
    # Facilities needed from this tier to reach half the total, using integer ceiling division.
    providers_needed = F.expr("(total - 2 * larger + 2 * amount - 1) DIV (2 * amount)")
    return (
        tiers.withColumns(
            {
                "total": F.sum(tier_total).over(procedure_window),
                "larger": higher_tiers_total,
            }
        )
        .groupBy(PROCEDURE.code, "total")
        .agg(
            F.sum(providers).alias("providers"),
            F.max_by("first_code", amount).alias("top_cnes_codigo"),
            (F.max(amount) / total).alias("top_share"),
            F.sum(providers * F.pow(amount / total, 2)).alias("concentration"),
            F.sum(F.least(F.greatest(providers_needed, F.lit(0)), providers)).alias(
                "providers_for_half"
            ),
        )
    )


@report
def procedure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly attendances by procedure group, subgroup and procedure.

    ``depth`` ranges from 0 (yearly total) to 3 (procedure) and distinguishes subtotals from codes
    stored as null. ``parent_share`` is the row's share of its parent's total.
    """
    return aggregate_hierarchy(read_star(spark, data_dir))


@report
def top_procedures_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's top ten procedures by volume.

    Ties are broken by ascending code. ``facility_share`` is relative to the facility's total
    across all procedures, not just the top ten.
    """
    return get_top_procedures(read_star(spark, data_dir))


@report
def procedure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure provider concentration for each procedure.

    Returns one row per procedure code, using positive quantities only. ``concentration`` is the
    Herfindahl index of facility shares, and ``providers_for_half`` is the minimum number of
    facilities that account for half of the volume.
    """
    return concentration(read_star(spark, data_dir))
