"""File-level audits: arrival status, late-arriving rows and duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions.measures import month_number
from caretally.functions.text import hash_columns
from caretally.model import CSV_LINES, EXTRACT, FILE_ID, FILE_LISTS, RAW_FIELDS
from caretally.operators.cleaning import sound_rows
from caretally.operators.joins import union_all
from caretally.reports import report
from caretally.sources.tables import read_table


def get_arrival_status(
    file_lists: DataFrame, deliveries: Sequence[DataFrame]
) -> DataFrame:
    """Classify each file as ``ready``, ``missing``, ``blocked`` by a missing file, or ``unlisted``.

    Ready files are numbered in load order. Both windows process only one row per file.
    """
    row_counts = (
        union_all([df.select(FILE_ID) for df in deliveries]).groupBy(FILE_ID).count()
    )
    min_rows_in_list = F.min("delivered_rows").over(Window.partitionBy("lote_id"))
    status = (
        F.when(F.col("lote_id").isNull(), "unlisted")
        .when(F.col("delivered_rows") == 0, "missing")
        .when(min_rows_in_list == 0, "blocked")
        .otherwise("ready")
    )
    load_ordinal = F.row_number().over(
        Window.partitionBy("status").orderBy("lote_id", FILE_ID)
    )
    return (
        file_lists.join(row_counts, FILE_ID, "full")
        .select(
            FILE_ID,
            "lote_id",
            "nome_arquivo",
            F.zeroifnull("count").alias("delivered_rows"),
        )
        .withColumn("status", status)
        .withColumn("load_ordinal", F.when(F.col("status") == "ready", load_ordinal))
    )


def compute_reporting_lag(extract: DataFrame, file_lists: DataFrame) -> DataFrame:
    """Aggregate each listed file's valid rows by their lag in months behind the file's month."""
    monthly_totals = (
        sound_rows(extract)
        .groupBy(FILE_ID, "competencia")
        .agg(F.count("*").alias("row_count"), F.sum("quantidade").alias("total"))
    )
    return monthly_totals.join(file_lists, FILE_ID).select(
        FILE_ID,
        "nome_arquivo",
        (month_number("mes_arquivo") - month_number("competencia")).alias("lag_months"),
        "row_count",
        "total",
        (
            F.col("row_count") / F.sum("row_count").over(Window.partitionBy(FILE_ID))
        ).alias("row_share"),
    )


def find_file_overlaps(extract: DataFrame) -> DataFrame:
    """Compute the later file's duplicate share for each pair of files with raw records in common.

    Records are shuffled as 128-bit fingerprints and never self-joined. Each is reduced to its
    occurrence count per file (``spread``), and records with the same distribution are counted
    together. Only those few distinct distributions are then exploded into file pairs.
    """
    fingerprint_cols = {
        f"hash_{seed}": hash_columns(RAW_FIELDS, seed) for seed in (1, 2)
    }
    distributions = (
        extract.withColumns(fingerprint_cols)
        .groupBy(*fingerprint_cols, FILE_ID)
        .agg(F.count("*").alias("copies"))
        .repartition(*fingerprint_cols)
        .groupBy(*fingerprint_cols)
        .agg(F.collect_list(F.struct(FILE_ID, "copies")).alias("spread"))
        .where(F.size("spread") > 1)
        .groupBy(F.sort_array("spread").alias("spread"))
        .agg(F.count("*").alias("records"))
    )
    shared_rows = F.col("records") * F.least("earlier.copies", "later.copies")
    file_pairs = (
        distributions.select("*", F.posexplode("spread").alias("place", "later"))
        .withColumn("earlier", F.explode(F.slice("spread", 1, F.col("place"))))
        .groupBy(
            F.col("earlier")[FILE_ID].alias("earlier_id"),
            F.col("later")[FILE_ID].alias("later_id"),
        )
        .agg(
            F.sum("records").alias("shared_records"),
            F.sum(shared_rows).alias("shared_rows"),
        )
    )
    row_counts = extract.groupBy(F.col(FILE_ID).alias("later_id")).count()
    return file_pairs.join(row_counts, "later_id").select(
        *file_pairs.columns,
        (F.col("shared_rows") / F.col("count")).alias("later_share"),
    )


@report
def check_file_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected files with delivered files and block incomplete lists.

    Returns one row per listed or delivered file, with its ``status``. ``load_ordinal`` is the load
    order of the ready files.
    """
    deliveries = [read_table(spark, data_dir, table) for table in (EXTRACT, CSV_LINES)]
    return get_arrival_status(read_table(spark, data_dir, FILE_LISTS), deliveries)


@report
def late_rows_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's late-arriving rows, showing how far back totals can still change.

    Returns one row per listed file and ``lag_months``, counting valid rows only. A lag of 0 is on
    time, and a negative lag means the rows are dated after the file's month.
    """
    return compute_reporting_lag(
        read_table(spark, data_dir, EXTRACT), read_table(spark, data_dir, FILE_LISTS)
    )


@report
def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that duplicate an earlier file's records, which a load would double-count.

    Returns one row per pair of files with a raw record in common. A ``later_share`` of 1 means that
    the later file contains only duplicates.
    """
    return find_file_overlaps(read_table(spark, data_dir, EXTRACT))
