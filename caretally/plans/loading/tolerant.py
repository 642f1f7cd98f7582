"""The standard load: write valid rows and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FILE_ID, FILE_LISTS
from caretally.operators import cleaning
from caretally.plans.loading.batch import Batch, store
from caretally.reports import report
from caretally.sources.tables import read_table, open_working_copy
from caretally.sources.warehouse import Warehouse


def load(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Append the extract's unread rows to the warehouse and return a receipt for each file.

    Valid rows become facts, with ids assigned in source order after the existing ones. Invalid
    rows are quarantined with their validation errors and create no dimension members.
    """
    with warehouse.writing():
        return store(warehouse, Batch.unread(warehouse, extract))


def reconcile(
    warehouse: Warehouse, extract: DataFrame, file_lists: DataFrame
) -> DataFrame:
    """Reconcile each file's raw row count with its dropped, rejected and stored counts.

    The extract and the fact table are counted independently of the load's own receipts.
    """
    outcome = F.when(cleaning.is_sound(), "sound").when(cleaning.is_kept(), "rejected")
    source_counts = (
        extract.select(FILE_ID, outcome.otherwise("dropped").alias("outcome"))
        .groupBy(FILE_ID)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("outcome") == "dropped").alias("dropped_rows"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected_rows"),
        )
    )
    stored_metrics = (
        warehouse.facts()
        .groupBy(FILE_ID)
        .agg(
            F.count("*").alias("stored_rows"), F.sum("quantidade").alias("stored_total")
        )
    )
    return (
        file_lists.select(FILE_ID, "nome_arquivo")
        .join(source_counts, FILE_ID, "right")
        .join(stored_metrics, FILE_ID, "left")
        .fillna(0, ["stored_rows", "stored_total"])
        .withColumn("complete", F.col("stored_rows") == F.col("raw_rows"))
    )


@report
def load_star_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill an empty star schema from all extracts and return its facts.

    Each fact records its source file and line. Invalid rows go to the warehouse's quarantine
    instead of failing the load.
    """
    warehouse = Warehouse.at(spark, target)
    load(warehouse, read_table(spark, data_dir, EXTRACT))
    return warehouse.facts()


@report
def load_star_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the extracts to a copy of the stored star schema and return the new facts.

    Existing dimension members are reused and ids continue after the stored ones. The copy is made
    only if the target has no loads yet.
    """
    warehouse = open_working_copy(spark, data_dir, target)
    previous_load_count = len(warehouse.loads())
    load(warehouse, read_table(spark, data_dir, EXTRACT))
    return warehouse.facts(warehouse.loads()[previous_load_count:])


@report
def reconcile_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the extracts, then compare each file's row count with the facts stored from it.

    Every raw row is dropped because of its facility field, rejected for another validation error,
    or stored. A file is ``complete`` if all of its rows were stored.
    """
    warehouse = Warehouse.at(spark, target)
    extract = read_table(spark, data_dir, EXTRACT)
    load(warehouse, extract)
    return reconcile(warehouse, extract, read_table(spark, data_dir, FILE_LISTS))
