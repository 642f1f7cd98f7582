"""Dry runs of a load's dimension steps, to preview new members and unresolved keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import (
    CARE_TYPE,
    DIMENSIONS,
    EXTRACT,
    FACILITY,
    FILE_ID,
    LINE_NUMBER,
    PROCEDURE,
    Dimension,
)
from caretally.operators.cleaning import any_of, kept_rows
from caretally.operators.members import resolve_ids
from caretally.reports import report
from caretally.sources.tables import read_table
from caretally.sources.warehouse import Warehouse


def simulate_insert(
    existing: DataFrame, dimension: Dimension, insert_fn: Callable[[Warehouse], None]
) -> DataFrame:
    """Apply ``insert_fn`` to a temporary copy of a dimension and flag new rows as ``inserted``."""
    warehouse = Warehouse.temporary(existing.sparkSession)
    table = warehouse.table(dimension)
    table.write(existing)
    insert_fn(warehouse)
    base_commit, *new_commits = table.commits()
    return (
        table.read([base_commit])
        .withColumn("inserted", F.lit(False))
        .unionByName(table.read(new_commits).withColumn("inserted", F.lit(True)))
    )


def _simulate_extract_insert(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    incoming = kept_rows(read_table(spark, data_dir, EXTRACT))
    existing = read_table(spark, data_dir, dimension)
    return simulate_insert(
        existing,
        dimension,
        lambda warehouse: warehouse.add_members(dimension, incoming),
    )


@report
def ensure_care_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the care type dimension after inserting any missing standard care types.

    Existing rows are left unchanged, even if their label differs. New rows are flagged as
    ``inserted``.
    """
    existing = read_table(spark, data_dir, CARE_TYPE)
    return simulate_insert(existing, CARE_TYPE, Warehouse.add_care_types)


@report
def upsert_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility dimension after inserting new codes from the extracts.

    A new code takes the name from its first row, and an existing code keeps its stored name. New
    ids continue from the highest stored id, in order of first appearance.
    """
    return _simulate_extract_insert(spark, data_dir, FACILITY)


@report
def upsert_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the procedure dimension after inserting new codes from the extracts.

    A new code takes the attributes of its first row; nulls are not filled in from later rows. An
    existing code keeps its stored attributes.
    """
    return _simulate_extract_insert(spark, data_dir, PROCEDURE)


@report
def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys of each retained extract row, with null for unknown codes.

    Nothing is inserted, so rows that are not ``resolved`` would either need new dimension members
    or be rejected by a load.
    """
    existing = {
        dimension: read_table(spark, data_dir, dimension) for dimension in DIMENSIONS
    }
    null_checks = {
        dimension.id: F.col(dimension.id).isNull() for dimension in DIMENSIONS
    }
    resolved = resolve_ids(kept_rows(read_table(spark, data_dir, EXTRACT)), existing)
    return resolved.select(
        FILE_ID, LINE_NUMBER, *null_checks, (~any_of(null_checks)).alias("resolved")
    )
