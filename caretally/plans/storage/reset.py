"""Create a warehouse, or reset an existing one to its empty state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import STAR_TABLES, VIEW_NAME
from caretally.operators.joins import union_all
from caretally.sources import catalog
from caretally.sources.warehouse import Warehouse


def reset(warehouse: Warehouse, database: str) -> None:
    """Reset the warehouse to four empty tables and the dashboard view, from any prior state."""
    with warehouse.writing():
        catalog.unregister(warehouse.spark, database)
        warehouse.start_over()
        catalog.register(warehouse, database)


def count_rows(spark: SparkSession, database: str) -> DataFrame:
    """Count the ``rows`` in each ``relation`` of the database: the four tables and the view."""

    def count_relation_rows(relation: str) -> DataFrame:
        df = spark.table(catalog.quote_identifier(database, relation))
        return df.agg(F.lit(relation).alias("relation"), F.count("*").alias("rows"))

    return union_all(
        [
            *[count_relation_rows(table.name) for table in STAR_TABLES],
            count_relation_rows(VIEW_NAME),
        ]
    )
