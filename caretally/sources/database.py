"""JDBC access to a relational database, using connection settings supplied by the caller."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import CARE_TYPE, FACILITY, FACT, PROCEDURE, STAR_TABLES, Table
from caretally.operators.joins import union_all
from caretally.operators.star import Star
from caretally.parallel import map_concurrently
from caretally.sources import folders, scratch

SETTINGS_PREFIX = "spark.caretally.jdbc."
BATCH_ROWS = 200
EXPORT_ID = "export_id"

_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC ``options`` such as ``url``, ``user`` and ``password``."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database that the session's ``spark.caretally.jdbc.*`` settings describe, if any."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        connections = int(options.pop("numPartitions", cls.connections))
        return cls(spark, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-process Derby database for testing in local mode. It opens no port."""
        if not scratch.is_local(spark):
            raise RuntimeError("Executors on a cluster cannot see an embedded database")
        # Resolving turns file:/// into file:/. Derby would treat a leading // as a network address.
        _, hadoop_path = folders.resolve(spark, scratch.new_folder(spark, "database"))
        folder = hadoop_path.toString().removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, {"url": f"jdbc:derby:{folder}/data;create=true"})

    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.options}

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._read_options(), query=sql)
            .load()
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column ``split_by``."""
        predicates = self._ranges(table, self._quoted(split_by)) if split_by else None
        url = self.options["url"]
        options = self._read_options()
        df = self.spark.read.jdbc(url, table, predicates=predicates, properties=options)
        return df.coalesce(self.connections)

    def _ranges(self, table: str, column: str) -> list[str] | None:
        """Build range predicates that each select at most twice the average rows per connection.

        Ids can have arbitrary gaps, so count equal-width ranges and recursively split oversized ones.
        """
        stats_sql = f"MIN({column}) lo, MAX({column}) hi, COUNT(*) n"
        min_id, max_id, total_rows = self.query(
            f"SELECT {stats_sql} FROM {table}"
        ).first()
        max_rows = total_rows * 2 / max(self.connections, 3)

        def find_lower_bounds(low: int, high: int, row_count: int) -> list[int]:
            if row_count <= max_rows or low == high:
                return [low]
            stride = (high - low) // max(self.connections, 2) + 1
            upper_bounds = range(int(low + stride), int(high) + 1, int(stride))
            cases = " ".join(
                f"WHEN {column} < {end} THEN {i}" for i, end in enumerate(upper_bounds)
            )
            buckets = self.query(
                f"SELECT {stats_sql} FROM (SELECT {column}, CASE {cases} ELSE -1 END piece "
                f"FROM {table} WHERE {column} BETWEEN {low} AND {high}) pieces GROUP BY piece"
            )
            return [
                start
                for bucket in sorted(buckets.collect())
                for start in find_lower_bounds(*bucket)
            ]

        bounds = find_lower_bounds(min_id, max_id, total_rows)[1:]
        if not bounds:
            return None
        inner = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner,
            f"{column} >= {bounds[-1]}",
        ]

    def read_star(self) -> Star:
        """Read the star schema. Spark compares the strings, so database collation has no effect.

        Dimensions are materialized once, which also prevents filter pushdown to the database.
        """

        def read_table(table: Table) -> DataFrame:
            df = self.read(table.name, table.id).select(*table.columns)
            return df if table is FACT else scratch.materialize(df)

        return Star(map_concurrently(self.spark, read_table, STAR_TABLES))

    def summed_facts(self) -> DataFrame:
        """Sum ``quantidade`` by month, procedure and care type for facts with a matching facility.

        The aggregation is pushed down, one fact id range per connection, using a type that cannot
        overflow. Only numbers and dates are compared, so database collation has no effect.
        """
        fact_id, facility_id, quantity = map(
            self._quoted, (FACT.id, FACILITY.id, "quantidade")
        )
        grain = ["competencia", PROCEDURE.id, CARE_TYPE.id]
        keys = ", ".join(map(self._quoted, grain))
        partial_sums = [
            self.query(
                f"SELECT {keys}, SUM(CAST({quantity} AS DECIMAL(19))) total FROM {FACT.name} f "
                f"JOIN {FACILITY.name} d ON f.{facility_id} = d.{facility_id} WHERE {predicate} GROUP BY {keys}"
            ).toDF(*grain, "quantidade")
            for predicate in self._ranges(FACT.name, fact_id) or ["1 = 1"]
        ]
        sums_df = union_all(partial_sums).coalesce(self.connections)
        return sums_df.withColumn("quantidade", F.col("quantidade").cast("bigint"))

    def append(self, df: DataFrame, table: str, batch_size: int = BATCH_ROWS) -> None:
        """Append rows in bounded batches, creating the table if it does not exist.

        Each task is one transaction. A task lost just after committing is retried and duplicates
        its rows; :meth:`append_once` guards against that.
        """
        writer = df.write.format("jdbc").options(**self.options).mode("append")
        writer.options(
            dbtable=table, batchsize=batch_size, numPartitions=self.connections
        ).save()

    def append_once(
        self, df: DataFrame, table: str, export_id: int | None = None
    ) -> int:
        """Append every row exactly once, even if executors are lost; return the number added.

        Rows are tagged with an extra ``export_id`` column. If the write fails or the row count for
        that id is wrong, those rows are deleted. A fixed id makes the export idempotent: a complete
        export is skipped and a partial one is rewritten.
        """
        export_id = secrets.randbits(62) if export_id is None else export_id
        tagged_df = df.withColumn(EXPORT_ID, F.lit(export_id).cast("bigint"))
        expected_count = df.count()
        from_clause = f"FROM {table} WHERE {self._quoted(EXPORT_ID)} = {export_id:d}"

        def count_exported() -> int:
            return self.query(f"SELECT COUNT(*) n {from_clause}").first()[0]

        self.append(tagged_df.limit(0), table)
        stored_count = count_exported()
        if stored_count == expected_count:
            return 0
        if stored_count:
            self._execute(f"DELETE {from_clause}")
        for _ in range(_MAX_ATTEMPTS):
            try:
                self.append(tagged_df, table)
                stored_count = count_exported()
            finally:
                if stored_count != expected_count:
                    self._execute(f"DELETE {from_clause}")
            if stored_count == expected_count:
                return expected_count
        raise RuntimeError(
            f"Could not append {expected_count} rows to {table} exactly once"
        )

    def _quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.options["url"]).quoteIdentifier(column)

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.createStatement().executeUpdate(sql)
        finally:
            connection.close()
