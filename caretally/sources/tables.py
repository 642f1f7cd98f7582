"""Read a data folder, which holds one ``<table>.parquet`` file or folder per table in the model.

A warehouse root can also be used as a data folder for the four star schema tables.
"""

from pyspark.sql import DataFrame, SparkSession

from caretally.model import STAR_TABLES, Table
from caretally.operators.star import Star
from caretally.sources import folders
from caretally.sources.warehouse import Warehouse

BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    warehouse = Warehouse(spark, str(data_dir))
    if table in STAR_TABLES and warehouse.exists():
        return warehouse.table(table).read()
    return spark.read.schema(table.ddl).parquet(
        folders.literal(f"{data_dir}/{table.name}.parquet")
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema, facts first so that a concurrent load cannot cause orphaned facts."""
    return Star({table: read_table(spark, data_dir, table) for table in STAR_TABLES})


def open_working_copy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> Warehouse:
    """Open a warehouse, seeding it with the folder's star schema unless it already has loads."""
    warehouse = Warehouse.at(spark, target)
    with warehouse.writing():
        if not warehouse.loads():
            warehouse.import_star(read_star(spark, data_dir))
    return warehouse


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the table's files, including any added later."""
    if not folders.find(spark, str(data_dir), f"{table.name}.parquet"):
        raise FileNotFoundError(
            f"There is no {table.name}.parquet in {data_dir} to stream"
        )
    # A file stream needs a folder or a glob. The braces form a glob that also matches a single file.
    pattern = f"{folders.literal(str(data_dir))}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)
