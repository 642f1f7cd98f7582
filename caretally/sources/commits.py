"""Parquet tables with atomic commits.

Each write goes to its own numbered directory, and readers load only the directories that contain
Spark's ``_SUCCESS`` marker. Partial writes are therefore never visible, readers are isolated from
writers, and nothing is renamed or overwritten, which also suits object stores.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caretally.model import Table
from caretally.sources import folders

COMMIT = "commit_id"
MONTH = "competencia"
# Retention period: how long a version stays readable after it is superseded.
GRACE_SECONDS = 12 * 3600


def number_of(commit: str) -> int:
    return int(commit.partition("_")[0])


class CommittedTable:
    """A table stored as a directory of commits. Subclasses define how reads combine the commits."""

    def __init__(self, spark: SparkSession, path: str, layout: Table):
        self.spark = spark
        self.path = path
        self.layout = layout

    def commits(self) -> list[str]:
        """Return the ids of the completed commits, oldest first."""
        markers = folders.find(self.spark, self.path, f"{COMMIT}=*/_SUCCESS")
        return [marker.partition("/")[0].partition("=")[2] for marker in markers]

    def has(self, sequence_number: int) -> bool:
        """Return whether a commit with this sequence number has completed."""
        return bool(
            folders.find(
                self.spark, self.path, f"{COMMIT}={sequence_number:010d}_*/_SUCCESS"
            )
        )

    def new_commit(self, sequence_number: int | None = None) -> str:
        """Generate the next commit id. The random suffix avoids collisions with failed attempts."""
        if sequence_number is None:
            sequence_number = max(map(number_of, self.commits()), default=-1) + 1
        return f"{sequence_number:010d}_{uuid.uuid4().hex[:8]}"

    def folder(self, commit: str) -> str:
        return f"{self.path}/{COMMIT}={commit}"

    def write(
        self,
        rows: DataFrame,
        commit: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write the rows as a single commit and return its id."""
        commit = commit or self.new_commit()
        (
            rows.select(*self.layout.columns)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_by)
            .parquet(self.folder(commit))
        )
        return commit

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.layout.types.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(f"{self.layout.ddl}, {COMMIT} string")
        df = reader.option("basePath", self.path).parquet(*map(folders.literal, paths))
        return df.select(*self.layout.columns)


class AppendTable(CommittedTable):
    """A table where each commit appends rows."""

    def append_once(self, rows: DataFrame, sequence_number: int) -> None:
        """Append the rows idempotently, skipping a sequence number that is already committed."""
        if not self.has(sequence_number):
            self.write(rows, self.new_commit(sequence_number))

    def read(self, commits: Sequence[str] | None = None) -> DataFrame:
        """Read the given commits, or all currently completed commits by default."""
        commits = self.commits() if commits is None else commits
        return self._scan([self.folder(commit) for commit in commits])


class OverwriteTable(CommittedTable):
    """A table where each commit replaces all rows."""

    def __init__(self, spark: SparkSession, path: str, layout: Table):
        super().__init__(spark, path, layout)
        self._own_versions: list[tuple[str, float]] = []

    def replace(self, rows: DataFrame, commit: str | None = None) -> str:
        """Write a new version and delete expired versions written by this instance.

        Readers have ``GRACE_SECONDS`` to finish with a superseded version, regardless of write
        frequency. Versions from other writers, including earlier runs, are never deleted.
        """
        commit = self.write(rows, commit)
        versions = self._own_versions
        now = time.monotonic()
        versions.append((commit, now))
        while len(versions) > 1 and versions[1][1] + GRACE_SECONDS < now:
            file_system, location = folders.resolve(
                self.spark, self.folder(versions.pop(0)[0])
            )
            file_system.delete(location, True)
        return commit

    def read(self) -> DataFrame:
        return self._scan([self.folder(commit) for commit in self.commits()[-1:]])


class MonthlyOverwriteTable(CommittedTable):
    """A table where each commit replaces only the month partitions it contains."""

    def replace_months(self, rows: DataFrame, commit: str | None = None) -> str:
        return self.write(rows.hint("rebalance", MONTH), commit, partition_by=[MONTH])

    def read(self) -> DataFrame:
        completed_dirs = {f"{COMMIT}={commit}" for commit in self.commits()}
        latest_path_by_month = {}
        for path in folders.find(self.spark, self.path, f"{COMMIT}=*/{MONTH}=*"):
            commit, _, month = path.partition("/")
            if commit in completed_dirs:
                latest_path_by_month[month] = f"{self.path}/{path}"
        return self._scan(list(latest_path_by_month.values()))

    def read_months_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows for the months present in ``rows``, pruning other partitions."""
        months = [row[MONTH] for row in rows.select(MONTH).distinct().collect()]
        existing_df = self.read()
        return existing_df.where(
            existing_df[MONTH]
            .cast("string")
            .isin([month.isoformat() for month in months])
        )
