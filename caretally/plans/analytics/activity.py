"""Time series analysis of facility activity.

Facts are pre-aggregated by facility and month, so a window partition holds one row per month,
however many facts the facility has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import month_number, month_start, share
from caretally.model import FACILITY, FACT
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.tables import read_star

CODE = FACILITY.code


def _with_next_month(star: Star) -> DataFrame:
    """Return monthly facility totals with the ``month`` number and the ``next`` reported month."""
    return (
        star.monthly_totals(CODE, over=[FACILITY])
        .withColumn("month", month_number("competencia"))
        .withColumn(
            "next", F.lead("month").over(Window.partitionBy(CODE).orderBy("month"))
        )
    )


def find_reporting_gaps(star: Star) -> DataFrame:
    """Find runs of months with no facts, from a facility's first report to the latest month."""
    latest_month = star[FACT].agg(month_number(F.max("competencia"))).scalar()
    return (
        _with_next_month(star)
        .withColumn("last", F.coalesce(F.col("next") - 1, latest_month))
        .where(F.col("last") > F.col("month"))
        .select(
            CODE,
            month_start(F.col("month") + 1).alias("gap_start"),
            month_start(F.col("last")).alias("gap_end"),
            (F.col("last") - F.col("month")).alias("gap_months"),
            F.col("next").isNull().alias("ongoing"),
        )
    )


def compute_monthly_changes(star: Star) -> DataFrame:
    """Build a zero-filled series per facility, with MoM and YoY changes and a trailing 12-month total."""
    month_range = F.sequence("month", F.coalesce(F.col("next") - 1, "month"))
    filled_df = (
        _with_next_month(star)
        .select(CODE, "total", F.posexplode(month_range).alias("silent", "month"))
        .withColumn("total", F.when(F.col("silent") == 0, F.col("total")).otherwise(0))
    )
    month_window = Window.partitionBy(CODE).orderBy("month")
    total = F.col("total")
    prior_year_total = F.lag("total", 12).over(month_window)
    return filled_df.select(
        CODE,
        month_start(F.col("month")).alias("competencia"),
        total,
        (total - F.lag("total").over(month_window)).alias("month_change"),
        (share(total - prior_year_total, prior_year_total) * 100).alias(
            "year_change_pct"
        ),
        F.sum("total").over(month_window.rowsBetween(-11, 0)).alias("trailing_12"),
    )


def find_outliers(
    star: Star, mad_threshold: float = 5, min_months: int = 12
) -> DataFrame:
    """Find months more than ``mad_threshold`` median absolute deviations from the facility median."""
    facility_window = Window.partitionBy(CODE)
    abs_deviation = F.abs(F.col("total") - F.col("median_total"))
    direction = F.when(F.col("total") > F.col("median_total"), "high").otherwise("low")
    return (
        star.monthly_totals(CODE, over=[FACILITY])
        .withColumns(
            {
                "months": F.count("*").over(facility_window),
                "median_total": F.median("total").over(facility_window),
            }
        )
        .where(F.col("months") >= min_months)
        .withColumn("median_deviation", F.median(abs_deviation).over(facility_window))
        .where(abs_deviation > mad_threshold * F.col("median_deviation"))
        .select(CODE, "competencia", "total", "median_total", "median_deviation")
        .withColumn("direction", direction)
    )


@report
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of months in which a facility reported nothing, which the sparse series omits.

    Returns one row per facility code and gap. A gap is ``ongoing`` if it extends to the latest
    month in the fact table, which usually means that the facility has closed.
    """
    return find_reporting_gaps(read_star(spark, data_dir))


@report
def facility_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's monthly total with the previous month, the previous year and its trend.

    Returns one row per facility code and month between its first and last report, with missing
    months filled with 0. ``year_change_pct`` is null when there is no baseline to compare with.
    """
    return compute_monthly_changes(read_star(spark, data_dir))


@report
def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which a facility's volume is far from its usual level.

    These are often data entry errors. A month is flagged as ``high`` or ``low`` if it is more than
    five median absolute deviations from the facility's median. Only facilities with at least twelve
    reported months are included.
    """
    return find_outliers(read_star(spark, data_dir))
