"""Helpers for comparing a DataFrame with a DuckDB query over the same data folder."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from caretally.reports import prepend_shared_ctes
from tests.builders import TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the library's shared CTEs, such as ``view_rows``."""
    with connect(data_dir) as connection:
        return connection.sql(prepend_shared_ctes(sql)).df()


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
