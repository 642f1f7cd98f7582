"""Monthly top facility rankings and month-over-month rank changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators.dashboard import FACILITY_NAME, SPECIALTY, TOP_COUNT
from caretally.operators.joins import lookup
from caretally.operators.ranking import top_per_group
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star


def rank_facilities_by_month(star: Star, top_n: int = TOP_COUNT) -> DataFrame:
    """Return the top facility names per month and specialty, with their previous month's rank.

    The previous rank may be far outside the top N. To avoid a full sort, it is computed by
    counting the names ranked at or above each top facility, which allows partial aggregation.
    """
    # Use a struct as the join key so that null specialties match.
    ranking_key = F.struct("competencia", SPECIALTY)
    previous_ranking_key = F.struct(
        F.add_months("competencia", -1).alias("competencia"), SPECIALTY
    )
    totals = materialize(star.monthly_totals(SPECIALTY, FACILITY_NAME).drop("facts"))
    top_facilities = materialize(
        top_per_group(
            totals, ["competencia", SPECIALTY], [F.desc("total"), FACILITY_NAME], top_n
        )
    ).withColumn("chart", previous_ranking_key)
    keyed_totals = totals.select(ranking_key.alias("chart"), FACILITY_NAME, "total")

    previous_totals = lookup(
        keyed_totals,
        top_facilities.select("chart", FACILITY_NAME),
        ["chart", FACILITY_NAME],
        spread_by=FACILITY_NAME,
    )
    thresholds = materialize(
        previous_totals.withColumnsRenamed({FACILITY_NAME: "leader", "total": "mark"})
    )
    total, threshold = F.col("total"), F.col("mark")
    previous_ranks = (
        lookup(keyed_totals, thresholds, "chart", spread_by=FACILITY_NAME)
        .where(
            (total > threshold)
            | ((total == threshold) & (F.col(FACILITY_NAME) <= F.col("leader")))
        )
        .groupBy("chart", F.col("leader").alias(FACILITY_NAME))
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_facilities.join(previous_ranks, ["chart", FACILITY_NAME], "left").select(
        "competencia", SPECIALTY, "rank_no", FACILITY_NAME, "total", "previous_rank"
    )


@report
def top_facilities_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten facilities per month and specialty, with their previous rank.

    ``previous_rank`` is the rank in the previous month, even if outside the top ten, or null if
    the name had no facts for that month and specialty.
    """
    return rank_facilities_by_month(read_star(spark, data_dir))
