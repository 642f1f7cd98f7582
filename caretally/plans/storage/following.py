"""A SQL view that is defined once and reflects every subsequent load."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FILE_ID, FILE_LISTS, VIEW_NAME
from caretally.operators.dashboard import CATEGORY, FACILITY_NAME, SPECIALTY
from caretally.operators.joins import union_all
from caretally.plans.loading.tolerant import load
from caretally.reports import report
from caretally.sources import catalog
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_table
from caretally.sources.warehouse import Warehouse


def query_view_metrics(
    reader_session: SparkSession, database: str, batch_id: int | None
) -> DataFrame:
    """Query the view by name and return its current metrics, labelled with the batch id."""
    view_df = reader_session.table(catalog.quote_identifier(database, VIEW_NAME))
    batch_id_col = F.lit(batch_id).cast("bigint").alias("lote_id")
    return view_df.groupBy(batch_id_col, "ano", "mes", SPECIALTY, CATEGORY).agg(
        F.count("*").alias("view_rows"),
        F.countDistinct(FACILITY_NAME).alias("facility_names"),
        F.sum("quantidade").alias("total"),
    )


@report
def view_follows_loads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the dashboard's SQL view, load each batch of files, and query the view after each.

    Returns one row per batch for each month, specialty and category in the view after that load.
    The view is queried from a separate session without a refresh. It persists as long as the
    catalog does, and a warning is logged if the catalog will not outlive this application.
    """
    warehouse = Warehouse.at(spark, target)
    reader_session = spark.newSession()
    database = database or f"caretally_{uuid.uuid4().hex}"
    catalog.register(warehouse, database)
    extract_df = read_table(spark, data_dir, EXTRACT)
    received_files_df = read_table(spark, data_dir, FILE_LISTS).join(
        extract_df.groupBy(FILE_ID).count(), FILE_ID
    )
    snapshots = [query_view_metrics(spark, database, None).limit(0)]
    for batch_id, file_ids in sorted(
        received_files_df.groupBy("lote_id").agg(F.collect_list(FILE_ID)).collect()
    ):
        load(warehouse, extract_df.where(F.col(FILE_ID).isin(file_ids)))
        snapshots.append(
            materialize(query_view_metrics(reader_session, database, batch_id), spark)
        )
    return union_all(snapshots)
