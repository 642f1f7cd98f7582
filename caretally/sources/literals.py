"""Build small DataFrames and array literals from Python values."""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array of the given element type without a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Build a typed DataFrame with its rows embedded in the query plan, so no task runs Python."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_types)}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)
