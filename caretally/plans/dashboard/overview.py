"""The dashboard view, its filter options and a snapshot for a single filter selection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretally.model import VIEW_NAME
from caretally.operators import dashboard
from caretally.reports import report
from caretally.sources.tables import read_star


@report
def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised view, also registered for SQL as ``vw_atendimentos_dashboard``.

    One row for each fact whose three ids all have a member. Values are shown as stored.
    """
    read_star(spark, data_dir).view().createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


@report
def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted facility names and specialties available as dashboard filters.

    Only values present in the view are included. ``ordinal`` is the position within the list
    identified by ``filter_name``.
    """
    return dashboard.get_filter_options(read_star(spark, data_dir))


@report
def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    facilities: Sequence[str] | None = None,
    specialties: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the dashboard's series, top ten facilities and KPIs from the stored tables.

    The query timestamp is in ``result.schema["panel"].metadata["consultado_text"]``.
    """
    star = read_star(spark, data_dir).restrict(facilities, specialties)
    metadata = {"consultado_text": datetime.now().strftime("%d/%m/%Y %H:%M:%S")}
    return dashboard.panels(dashboard.compute_panel_totals(star)).withMetadata(
        "panel", metadata
    )
