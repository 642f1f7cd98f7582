"""Analysis of the split between outpatient and emergency care."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import category_totals, percent, share, sum_where
from caretally.model import CARE_TYPE, EMERGENCY, FACILITY, PROCEDURE, UNSPECIFIED_CARE
from caretally.operators.dashboard import CATEGORY, SPECIALTY
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star


def compute_rate_sensitivity(star: Star) -> DataFrame:
    """Compute the emergency rate by month and specialty, with and without unspecified care."""
    is_emergency = F.col(CATEGORY) == EMERGENCY
    is_unspecified = F.col(CARE_TYPE.code) == UNSPECIFIED_CARE
    specified_rate = percent(
        sum_where(is_emergency & ~is_unspecified), sum_where(~is_unspecified)
    )
    return (
        star.summable("competencia", SPECIALTY, CATEGORY, CARE_TYPE.code)
        .groupBy("competencia", SPECIALTY)
        .agg(
            F.sum("total").alias("total"),
            sum_where(is_emergency).alias("emergencia"),
            sum_where(is_unspecified).alias("uninformed"),
            percent(sum_where(is_emergency), F.sum("total")).alias("dashboard_rate"),
            specified_rate.alias("informed_rate"),
        )
    )


def compare_observed_to_expected(star: Star) -> DataFrame:
    """Compare each facility's observed emergencies with those expected from its procedure mix.

    The fact table is scanned twice, first to compute each procedure's emergency share. This is
    cheaper than shuffling every combination of facility and procedure.
    """
    attended = star.attended()
    emergency_total = sum_where(F.col(CATEGORY) == EMERGENCY)
    emergency_shares = (
        attended.summable(PROCEDURE.code, CATEGORY)
        .groupBy(PROCEDURE.code)
        .agg((emergency_total / F.sum("total")).alias("emergency_share"))
    )
    return (
        attended.replace(
            PROCEDURE,
            materialize(star[PROCEDURE].join(emergency_shares, PROCEDURE.code)),
        )
        .summable(FACILITY.code, CATEGORY, "emergency_share")
        .groupBy(FACILITY.code)
        .agg(
            F.sum("total").alias("total"),
            emergency_total.alias("observed"),
            F.sum(F.col("total") * F.col("emergency_share")).alias("expected"),
        )
        .withColumn("ratio", share("observed", "expected"))
    )


def aggregate_by_complexity(star: Star) -> DataFrame:
    """Compute category totals by month and complexity level, with each level's monthly share."""
    month_total = F.sum("total").over(Window.partitionBy("competencia"))
    return (
        star.summable("competencia", "complexidade", CATEGORY, over=[CARE_TYPE])
        .groupBy("competencia", "complexidade")
        .agg(*category_totals())
        .withColumn("month_share", share("total", month_total))
    )


@report
def emergency_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how classifying unspecified care as an emergency affects the emergency rate.

    Returns one row per month and specialty. ``dashboard_rate`` is the percentage shown to users,
    and ``informed_rate`` is the same rate excluding care code 99 ("no information").
    """
    return compute_rate_sensitivity(read_star(spark, data_dir))


@report
def case_mix_emergency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's observed-to-expected emergency ratio, adjusted for case mix.

    Returns one row per facility code, using positive quantities only. A ``ratio`` above 1 means
    more emergencies than average for the same procedures, which makes different types of
    facilities comparable.
    """
    return compare_observed_to_expected(read_star(spark, data_dir))


@report
def complexity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly attendances by complexity level.

    Returns one row per month and stored level, with its category totals and ``month_share``.
    """
    return aggregate_by_complexity(read_star(spark, data_dir))
