"""Per-specialty forecasts using a linear trend with additive monthly seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import month_number, month_start
from caretally.operators.dashboard import SPECIALTY
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star

MIN_HISTORY_MONTHS = 24
MIN_FORECAST = 0.0001


def forecast_next_year(star: Star) -> DataFrame:
    """Forecast the twelve months after the last observed month using least squares.

    With one intercept per calendar month, the slope comes from regressing totals on time after
    centring both within that month, so the fit needs only sums. Returns no rows if the history
    is shorter than ``MIN_HISTORY_MONTHS``.
    """
    totals = materialize(
        star.monthly_totals(SPECIALTY).withColumn("month", month_number("competencia"))
    )
    first_month, last_month = totals.agg(
        F.zeroifnull(F.min("month")), F.zeroifnull(F.max("month"))
    ).first()
    month_spine = (
        totals.select(SPECIALTY)
        .distinct()
        .select(
            SPECIALTY,
            F.explode(F.sequence(F.lit(first_month), F.lit(last_month))).alias("month"),
        )
    )
    history = (
        totals.unionByName(month_spine, allowMissingColumns=True)
        .where(F.lit(last_month - first_month + 1 >= MIN_HISTORY_MONTHS))
        .repartition(SPECIALTY)
        .groupBy(SPECIALTY, "month")
        .agg(F.zeroifnull(F.sum("total")).alias("total"))
    )
    season_window = Window.partitionBy(SPECIALTY, F.month(month_start(F.col("month"))))
    specialty_window = Window.partitionBy(SPECIALTY)
    centred = history.withColumns(
        {
            "time": F.col("month") - F.avg("month").over(season_window),
            "level": F.avg("total").over(season_window),
        }
    )
    time = F.col("time")
    seasonal_mean = F.col("level")
    slope = F.sum(time * F.col("total")).over(specialty_window) / F.sum(
        time * time
    ).over(specialty_window)
    fitted = F.col("fitted")
    return (
        centred.withColumn("fitted", seasonal_mean + slope * (time + 12))
        .where(F.col("month") > last_month - 12)
        .select(
            SPECIALTY,
            month_start(F.col("month") + 12).alias("competencia"),
            (F.col("month") + 12 - last_month).alias("months_ahead"),
            F.when(fitted < MIN_FORECAST, 0.0).otherwise(fitted).alias("forecast"),
        )
    )


@report
def forecast_specialty_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of attendances per specialty from trend and seasonality.

    Months without facts count as 0, and forecasts are never negative. Returns no rows if there
    is less than two years of history.
    """
    return forecast_next_year(read_star(spark, data_dir))
