"""Steps that turn the dashboard view into formatted metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import category_rates, category_totals
from caretally.model import EMERGENCY, REQUESTS
from caretally.operators import dashboard
from caretally.operators.dashboard import CATEGORY, FACILITY_NAME, SPECIALTY
from caretally.reports import report
from caretally.sources.tables import read_star, read_table


def _format_headlines_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    by_facility = (
        read_star(spark, data_dir)
        .summable(FACILITY_NAME, CATEGORY)
        .groupBy(FACILITY_NAME)
    )
    kpis_df = by_facility.agg(*category_totals()).withColumns(category_rates())
    return kpis_df.withColumns(dashboard.format_kpis())


@report
def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived year and month number for each row of the view."""
    return (
        read_star(spark, data_dir)
        .view()
        .select("atendimento_id", "competencia", "ano", "mes")
    )


@report
def distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct facility names in the view."""
    return read_star(spark, data_dir).totals(FACILITY_NAME).select(FACILITY_NAME)


@report
def distinct_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct specialties in the view."""
    return read_star(spark, data_dir).totals(SPECIALTY).select(SPECIALTY)


@report
def sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered monthly series, sorted for the line chart."""
    return dashboard.series(read_star(spark, data_dir))


@report
def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series for the emergency category, with no other filters applied."""
    return sorted_series(spark, data_dir).where(F.col(CATEGORY) == EMERGENCY)


@report
def top_facilities_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten facilities by attendances with their bar position, ``chart_ordinal``."""
    bars = F.posexplode(F.sort_array(F.collect_list(F.struct("total", FACILITY_NAME))))
    chart_df = dashboard.get_top_facilities(read_star(spark, data_dir)).agg(
        bars.alias("place", "bar")
    )
    return chart_df.select(
        f"bar.{FACILITY_NAME}", "bar.total", (F.col("place") + 1).alias("chart_ordinal")
    )


@report
def kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered outpatient and emergency rates with their underlying totals."""
    return dashboard.compute_kpis(read_star(spark, data_dir).summable(CATEGORY))


@report
def kpi_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered outpatient and emergency totals."""
    return kpi_rates(spark, data_dir).select("ambulatorial", "emergencia")


@report
def kpi_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered number of attendances."""
    return kpi_rates(spark, data_dir).select("total")


@report
def format_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's total as the dashboard shows it with only that facility selected."""
    return _format_headlines_by_facility(spark, data_dir).select(
        FACILITY_NAME, "total", "total_text"
    )


@report
def format_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's rates as the dashboard shows them with only that facility selected."""
    formatted_df = _format_headlines_by_facility(spark, data_dir)
    return formatted_df.select(FACILITY_NAME, "ambulatorial_text", "emergencia_text")


@report
def format_refresh_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted timestamp that the dashboard shows for each request."""
    timestamped_df = dashboard.with_query_timestamp(
        read_table(spark, data_dir, REQUESTS), F.col("consultado_em")
    )
    return timestamped_df.select("consulta_id", "consultado_text")
