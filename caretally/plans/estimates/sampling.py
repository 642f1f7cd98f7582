"""Deterministic hash-based sampling that is stable across task retries and repartitioning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import category_totals
from caretally.model import EXTRACT, FACT, FILE_ID, LINE_NUMBER, RAW_FIELDS, Table
from caretally.operators.joins import lookup
from caretally.operators.ranking import top_per_group
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import OverwriteTable
from caretally.sources.tables import read_star, read_table

PREVIEW_ONE_IN = 10
AUDIT_ROWS = 100

_SAMPLE_KEY_BITS = 53


def uniform_hash(*key_columns: str, seed: int = 0) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *key_columns), 64 - _SAMPLE_KEY_BITS
        )
        / 2**_SAMPLE_KEY_BITS
    )


def _compute_band_cutoffs(extract: DataFrame, band: Column, rows: int) -> DataFrame:
    """Return each file's ``file_rows`` count and the ``_last_band`` needed to fill its sample."""
    band_counts = extract.groupBy(FILE_ID, band.alias("_band")).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy(FILE_ID).orderBy("_band")
    ) - F.col("count")
    flagged_bands = band_counts.withColumn(
        "_needed", F.when(preceding_rows < rows, F.col("_band"))
    )
    aggregates = F.sum("count").alias("file_rows"), F.max("_needed").alias("_last_band")
    return scratch.materialize(flagged_bands.groupBy(FILE_ID).agg(*aggregates))


def sample_per_file(
    extract: DataFrame, rows: int = AUDIT_ROWS, seed: int = 0
) -> DataFrame:
    """Sample the ``rows`` records with the lowest hash values from each file.

    Hash values are first counted in bands that double in width. Only bands containing a sampled
    row are sorted, which limits the sort to about twice the sample size regardless of file size.
    """
    sample_key = uniform_hash(FILE_ID, LINE_NUMBER, seed=seed)
    band = F.ceil(F.log2(F.greatest(sample_key, F.lit(2.0**-_SAMPLE_KEY_BITS))))
    with_cutoffs = lookup(
        extract,
        _compute_band_cutoffs(extract, band, rows),
        FILE_ID,
        spread_by=LINE_NUMBER,
    )
    sample = top_per_group(
        with_cutoffs.where(band <= F.col("_last_band")),
        [FILE_ID],
        [sample_key, LINE_NUMBER],
        rows,
    )
    row_number = F.row_number().over(Window.partitionBy(FILE_ID).orderBy(LINE_NUMBER))
    return sample.select(
        FILE_ID, row_number.alias("draw_no"), "file_rows", LINE_NUMBER, *RAW_FIELDS
    )


def write_view_sample(
    star: Star, folder: str, one_in: int = PREVIEW_ONE_IN
) -> DataFrame:
    """Write and return a sample of the view. Rows sharing a fact id are kept or dropped together."""
    view = star.where(FACT, uniform_hash(FACT.id) * one_in < 1).view()
    table = OverwriteTable(
        view.sparkSession, folder, Table("amostra_painel", dict(view.dtypes))
    )
    table.write(view)
    return table.read()


def estimate_totals_from_sample(
    sample: DataFrame, facts: DataFrame, one_in: int = PREVIEW_ONE_IN
) -> DataFrame:
    """Scale up the sample to estimate category totals for every month in the fact table."""
    scaled = sample.withColumn("total", F.col("quantidade").cast("bigint") * one_in)
    estimates = scaled.groupBy("competencia").agg(
        F.count("*").alias("sampled_rows"), *category_totals()
    )
    return (
        facts.select("competencia")
        .distinct()
        .join(estimates, "competencia", "left")
        .fillna(0)
    )


@report
def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 100 raw records from each file for manual review before a load.

    Valid and invalid rows are equally likely to be selected, and the sample is deterministic.
    """
    return sample_per_file(read_table(spark, data_dir, EXTRACT))


@report
def approx_series_preview(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the monthly series from a stored 10% sample of the view.

    Totals are scaled up by a factor of 10. ``sampled_rows`` is the sample size for each month's
    estimates.
    """
    star = read_star(spark, data_dir)
    sample = write_view_sample(star, target or scratch.new_folder(spark, "sample"))
    return estimate_totals_from_sample(sample, star[FACT])
