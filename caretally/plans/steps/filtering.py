"""Attendance totals per dashboard request after applying the facility and specialty filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import REQUESTS
from caretally.operators.dashboard import FACILITY_NAME, SPECIALTY
from caretally.plans.dashboard.answers import total_per_request
from caretally.reports import report
from caretally.sources.tables import read_star, read_table


def _get_totals_without_filters(
    spark: SparkSession, data_dir: str, *ignored_filters: str
) -> DataFrame:
    null_columns = {
        name: F.lit(None).cast(REQUESTS.types[name]) for name in ignored_filters
    }
    requests_df = read_table(spark, data_dir, REQUESTS).withColumns(null_columns)
    return total_per_request(
        requests_df, read_star(spark, data_dir).summable(FACILITY_NAME, SPECIALTY)
    )


@report
def filter_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's total with only its facility filter applied."""
    return _get_totals_without_filters(spark, data_dir, "especialidades")


@report
def filter_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's total with only its specialty filter applied."""
    return _get_totals_without_filters(spark, data_dir, "unidades")


@report
def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's total with both of its filters applied."""
    return _get_totals_without_filters(spark, data_dir)
