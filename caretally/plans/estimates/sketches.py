"""Distinct counts, quantiles and frequent pairs computed from sketches and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import sum_or_zero
from caretally.model import EXTRACT, FACILITY, PROCEDURE
from caretally.operators.cleaning import kept_rows
from caretally.operators.dashboard import SPECIALTY
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star, read_table

PAIR = [FACILITY.code, PROCEDURE.code]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_ONE_IN = 5000

# Hash buckets per possible frequent pair, enough that few reach the threshold through collisions.
_SLOTS_PER_SHARE = 16
_BAND_BITS = 16


def estimate_active_counts(star: Star, relative_error: float = 0.018) -> DataFrame:
    """Estimate each specialty's distinct facilities and facility-procedure pairs with HyperLogLog.

    Counts are computed by month, by year and overall.
    """
    facts_df = star.rows(SPECIALTY, "competencia", *PAIR).select(
        SPECIALTY,
        F.trunc("competencia", "year").alias("year"),
        F.trunc("competencia", "month").alias("month"),
        F.xxhash64(FACILITY.code).alias("facility"),
        F.xxhash64(*PAIR).alias("offering"),
    )
    grouping_sets = [[SPECIALTY, "month"], [SPECIALTY, "year"], [SPECIALTY]]
    counts = facts_df.groupingSets(grouping_sets, SPECIALTY, "year", "month").agg(
        F.count("*").alias("facts"),
        F.approx_count_distinct("facility", relative_error).alias("facilities"),
        F.approx_count_distinct("offering", relative_error).alias("offerings"),
    )
    period = F.coalesce(
        F.date_format("month", "yyyy-MM"), F.date_format("year", "yyyy"), F.lit("all")
    )
    return counts.select(
        SPECIALTY, period.alias("period"), "facts", "facilities", "offerings"
    )


def compute_quantity_quantiles(star: Star) -> DataFrame:
    """Compute each procedure's minimum, maximum and quantiles from a histogram of its quantities.

    Quantities have low cardinality, so the histogram is smaller than a sketch and avoids sorting
    the facts. The cumulative sum runs in two levels, so no window partition exceeds 65,536 rows.
    """
    code, fact_count = PROCEDURE.code, F.col("facts")
    histogram = materialize(
        star.totals(code, "quantidade", over=[PROCEDURE]).drop("total")
    )
    banded = histogram.withColumn("band", F.shiftright("quantidade", _BAND_BITS))
    procedure_window = Window.partitionBy(code)
    band_offsets = (
        banded.groupBy(code, "band")
        .agg(F.sum(fact_count).alias("facts"))
        .select(
            code,
            "band",
            (
                F.sum(fact_count).over(procedure_window.orderBy("band")) - fact_count
            ).alias("below"),
            F.sum(fact_count).over(procedure_window).alias("all_facts"),
        )
    )
    band_cumsum = F.sum(fact_count).over(
        Window.partitionBy(code, "band").orderBy("quantidade")
    )

    def quantile(q: float) -> Column:
        return F.min(
            F.when(F.col("place") >= q * F.col("all_facts"), F.col("quantidade"))
        )

    return (
        banded.join(band_offsets, [code, "band"])
        .withColumn("place", F.col("below") + band_cumsum)
        .groupBy(code)
        .agg(
            F.sum(fact_count).alias("facts"),
            F.min("quantidade").alias("min_quantity"),
            F.max("quantidade").alias("max_quantity"),
            *[quantile(q).alias(name) for name, q in QUANTILES.items()],
        )
    )


def find_frequent_pairs(extract: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Find the facility-procedure pairs that account for at least ``1 / one_in`` of the rows.

    The first pass counts rows by the hash bucket of their pair, using a fixed number of counters.
    A frequent pair's bucket always reaches the threshold, and at most ``one_in`` buckets can. The
    second pass counts only the pairs in those buckets, so none is missed and the counts are exact.
    """
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(_SLOTS_PER_SHARE * one_in))
    pairs = (
        kept_rows(extract)
        .where(F.col(PROCEDURE.code).isNotNull())
        .withColumn("slot", bucket)
    )
    bucket_counts = materialize(pairs.groupBy("slot").count())
    total_rows = bucket_counts.agg(sum_or_zero("count")).first()[0]
    return (
        pairs.join(
            F.broadcast(bucket_counts.where(F.col("count") * one_in >= total_rows)),
            "slot",
            "left_semi",
        )
        .groupBy(*PAIR)
        .agg(F.count("*").alias("estimated_rows"))
        .where(F.col("estimated_rows") * one_in >= total_rows)
        .withColumn("input_rows", F.lit(total_rows).cast("bigint"))
    )


@report
def approx_active_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active facilities and facility-procedure pairs per specialty.

    ``period`` is a month, a year or ``all``. ``facts`` is exact, and the two distinct counts have a
    standard error below 2%.
    """
    return estimate_active_counts(read_star(spark, data_dir))


@report
def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each procedure's quantity range and quantiles as plausibility limits for new extracts.

    Returns one row per procedure code. Each quantile is the smallest observed quantity with at
    least that fraction of the procedure's facts at or below it.
    """
    return compute_quantity_quantiles(read_star(spark, data_dir))


@report
def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent facility-procedure pairs in the extract.

    Lists each pair that accounts for at least 1 in 5,000 of the ``input_rows``, which identifies
    the hot keys of a load.
    """
    return find_frequent_pairs(read_table(spark, data_dir, EXTRACT))
