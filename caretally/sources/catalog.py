"""Expose the warehouse as a catalog database for SQL users and BI tools.

The four star schema tables are published with only their declared columns. Each is a view over an
external table, ``<name>_commits``, whose partitions are the completed commits, so dropping them
deletes no data files. Every load registers its own partitions, so readers never need to refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from caretally.model import (
    DIMENSIONS,
    FACT,
    FILE_ID,
    STAR_TABLES,
    VIEW_COLUMNS,
    VIEW_NAME,
    Table,
)
from caretally.operators.joins import fits_broadcast_by_key
from caretally.sources import folders
from caretally.sources.commits import COMMIT, MONTH

if TYPE_CHECKING:
    from caretally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_columns(layout: Table) -> list[str]:
    return [COMMIT, MONTH] if layout is FACT else [COMMIT]


def _build_partition_clauses(
    warehouse: Warehouse, layout: Table, commits: Sequence[str]
) -> list[str]:
    """Build a ``PARTITION`` clause for each partition directory of the given commits."""
    table = warehouse.table(layout)
    completed_commits = set(commits)
    pattern = "/".join(f"{column}=*" for column in _partition_columns(layout))
    clauses = []
    for path in folders.find(warehouse.spark, table.path, pattern):
        partition_values = dict(segment.split("=") for segment in path.split("/"))
        if partition_values[COMMIT] in completed_commits:
            partition_spec = ", ".join(
                f"{column} = {_quoted(value)}"
                for column, value in partition_values.items()
            )
            clauses.append(f"PARTITION ({partition_spec})")
    return clauses


def _build_view_sql(database: str) -> str:
    columns = ", ".join(f"{source} AS {name}" for name, source in VIEW_COLUMNS.items())
    joins = " ".join(
        f"JOIN {quote_identifier(database, dimension.name)} USING ({dimension.id})"
        for dimension in DIMENSIONS
    )
    return f"SELECT {columns} FROM {quote_identifier(database, FACT.name)} {joins}"


def _backing_table_name(database: str, layout: Table) -> str:
    return quote_identifier(database, f"{layout.name}_commits")


def _database_location(warehouse: Warehouse, database: str) -> str:
    return folders.qualify_path(warehouse.spark, f"{warehouse.root}/catalog/{database}")


def _publish_commits(warehouse: Warehouse, database: str) -> None:
    """Publish completed commits. Fact commits are listed first and exposed last, atomically."""
    spark = warehouse.spark
    commits = {layout: warehouse.table(layout).commits() for layout in STAR_TABLES}
    _define_dimension_views(warehouse, database)
    for layout in STAR_TABLES:
        if clauses := _build_partition_clauses(warehouse, layout, commits[layout]):
            table_name = _backing_table_name(database, layout)
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(clauses)}")
    predicate = f"{COMMIT} <= {_quoted(max(commits[FACT], default=''))}"
    if withdrawn_file_ids := warehouse.withdrawn(commits[FACT]):
        predicate += f" AND ({FILE_ID} IS NULL OR {FILE_ID} NOT IN ({', '.join(map(str, withdrawn_file_ids))}))"
    _define_view(spark, database, FACT, predicate)


def _define_dimension_views(warehouse: Warehouse, database: str) -> None:
    """Define each dimension view with a join hint based on its measured size, for any session.

    The catalog has no size statistics. Without hints, Spark would shuffle and sort all facts by
    each join key, skewing all rows of the busiest facility or care type into a single task.
    """
    can_broadcast = fits_broadcast_by_key(
        {layout.id: warehouse.members(layout) for layout in DIMENSIONS}
    )
    for dimension in DIMENSIONS:
        hint = (
            "/*+ BROADCAST */" if can_broadcast[dimension.id] else "/*+ SHUFFLE_HASH */"
        )
        _define_view(warehouse.spark, database, dimension, hint=hint)


def _define_view(
    spark: SparkSession,
    database: str,
    layout: Table,
    predicate: str = "true",
    hint: str = "",
) -> None:
    view_name = quote_identifier(database, layout.name)
    command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    source = f"{_backing_table_name(database, layout)} WHERE {predicate}"
    spark.sql(
        f"{command} VIEW {view_name} AS SELECT {hint} {', '.join(layout.columns)} FROM {source}"
    )


def register(warehouse: Warehouse, database: str) -> bool:
    """Create the database, its tables and its view if they do not exist.

    Returns whether the catalog persists beyond this application, and logs a warning if it does not.
    """
    spark = warehouse.spark
    location = _database_location(warehouse, database)
    with warehouse.writing():
        folders.make_dirs(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_quoted(location)}"
        )
        view_exists = spark.catalog.tableExists(quote_identifier(database, VIEW_NAME))
        if view_exists and not _is_registered(warehouse, database):
            raise ValueError(f"The database {database} shows another warehouse")
        for layout in STAR_TABLES:
            path = folders.qualify_path(spark, warehouse.table(layout).path)
            storage_layout = (
                layout.with_columns(**{FILE_ID: "bigint"}) if layout is FACT else layout
            )
            folders.make_dirs(spark, path)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {_backing_table_name(database, layout)} "
                f"({storage_layout.ddl}, {COMMIT} string) USING parquet "
                f"PARTITIONED BY ({', '.join(_partition_columns(layout))}) LOCATION {_quoted(path)}"
            )
        _publish_commits(warehouse, database)
        view_spec = (
            f"{quote_identifier(database, VIEW_NAME)} COMMENT {_quoted(location)}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_spec} AS {_build_view_sql(database)}"
        )
    is_persistent = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    if not is_persistent:
        log.warning(
            "The catalog is in memory, so %s will not outlive this application",
            database,
        )
    return is_persistent


def _is_registered(warehouse: Warehouse, database: str) -> bool:
    """Return whether the database is registered for this warehouse in the session's catalog."""
    catalog = warehouse.spark.catalog
    view_name = quote_identifier(database, VIEW_NAME)
    location = _database_location(warehouse, database)
    return (
        catalog.tableExists(view_name)
        and catalog.getTable(view_name).description == location
    )


def update(warehouse: Warehouse) -> None:
    """Publish the latest loads to each of the warehouse's databases in the session's catalog."""
    for database in folders.find(warehouse.spark, f"{warehouse.root}/catalog", "*"):
        if _is_registered(warehouse, database):
            _publish_commits(warehouse, database)


def unregister(spark: SparkSession, database: str) -> None:
    """Drop the view, the fact table and the three dimension tables if they exist."""
    if spark.catalog.databaseExists(quote_identifier(database)):
        spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(database, VIEW_NAME)}")
        for layout in STAR_TABLES:
            spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(database, layout.name)}")
            spark.sql(f"DROP TABLE IF EXISTS {_backing_table_name(database, layout)}")
