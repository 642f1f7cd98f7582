"""Storage for the star schema, plus a receipt and quarantined rows for each load."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caretally.model import (
    CARE_TYPE,
    DIMENSIONS,
    EXTRACT,
    FACILITY,
    FACT,
    FILE_ID,
    LINE_NUMBER,
    STANDARD_CARE_TYPES,
    STAR_TABLES,
    CareType,
    Dimension,
    Table,
)
from caretally.operators.members import (
    highest_id,
    get_missing_care_types,
    build_new_members,
)
from caretally.operators.partitioning import MonthPartitioner, month_key
from caretally.operators.star import Star
from caretally.parallel import run_concurrently
from caretally.session import with_concurrent_writers
from caretally.sources import catalog, folders, scratch, turns
from caretally.sources.commits import COMMIT, MONTH, AppendTable
from caretally.sources.literals import literal_table

LOADED_FACT = FACT.with_columns(**{FILE_ID: "bigint", LINE_NUMBER: "bigint"})
QUARANTINE = Table("quarentena", {**EXTRACT.types, "defects": "array<string>"})
WITHDRAWN_FILES = Table("arquivo_retirado", {FILE_ID: "bigint"})
RECEIPTS = Table(
    "recibo_carga",
    {
        FILE_ID: "bigint",
        "last_linha": "bigint",
        "rows_read": "bigint",
        "checksum": "bigint",
        "rows_loaded": "bigint",
        "last_atendimento_id": "bigint",
    },
)

# Sort order of stored facts, which enables Parquet data skipping by facility and care type.
FACT_SORT_COLUMNS = (MONTH, FACILITY.id, CARE_TYPE.id)

_GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class Warehouse:
    """A star schema stored under one folder. No setup is needed: missing tables read as empty.

    Writing the facts commits a load. Dimension members are written beforehand and are unreferenced
    until then. The receipt, quarantined rows and list of withdrawn files are also written first,
    under the same commit name as the facts, and become visible only once those facts exist. From
    then on, all readers exclude the withdrawn files' facts. A lock serializes writers.
    """

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, scratch.new_folder(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or create a temporary one if no root is given."""
        return cls(spark, root) if root else cls.temporary(spark)

    def writing(self) -> AbstractContextManager[None]:
        """Return a context manager that holds the exclusive write lock. Readers are never blocked.

        New ids depend on the stored data, so hold the lock from the first read to the last write.
        """
        return turns.turn(self.spark, self.root)

    def exists(self) -> bool:
        """Return whether the warehouse has ever been written to."""
        return bool(self._generations())

    def _generations(self) -> list[str]:
        return folders.find(self.spark, self.root, f"{_GENERATION_PREFIX}*")

    def _generation(self) -> int:
        generations = self._generations()
        return (
            int(generations[-1].removeprefix(_GENERATION_PREFIX)) if generations else 0
        )

    def _folder(self, generation: int) -> str:
        return f"{self.root}/{_GENERATION_PREFIX}{generation:06d}"

    def start_over(self) -> None:
        """Atomically reset all tables by starting a new, empty generation.

        The previous generation's folder is no longer read; deleting it is left to its owner.
        """
        with self.writing():
            folders.make_dirs(self.spark, self._folder(self._generation() + 1))

    def table(self, table_def: Table) -> AppendTable:
        path = f"{self._folder(self._generation())}/{table_def.name}"
        return AppendTable(self.spark, path, table_def)

    def loads(self) -> list[str]:
        """Return the commit names of all committed loads, oldest first."""
        return self.table(LOADED_FACT).commits()

    def facts(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the non-withdrawn facts of ``loads`` (default: all), with file id and line number."""
        loads = self.loads() if loads is None else loads
        return self.without_withdrawn(self.table(LOADED_FACT).read(loads), loads)

    def write_withdrawals(self, file_ids: Sequence[int], commit: str) -> None:
        """Write tombstones that permanently exclude the files' facts once this load commits."""
        for file_id in file_ids:
            folders.write_text(
                self.spark,
                f"{self.table(WITHDRAWN_FILES).folder(commit)}/{file_id}",
                "",
            )

    def withdrawn(self, loads: Sequence[str] | None = None) -> list[int]:
        """Return the ids of the files withdrawn by ``loads`` (default: all)."""
        tombstones = folders.find(
            self.spark, self.table(WITHDRAWN_FILES).path, f"{COMMIT}=*/[-0-9]*"
        )
        if not tombstones:
            return []
        committed = set(self.loads() if loads is None else loads)
        entries = [
            tombstone.removeprefix(f"{COMMIT}=").split("/") for tombstone in tombstones
        ]
        return sorted(
            {int(file_id) for commit, file_id in entries if commit in committed}
        )

    def without_withdrawn(
        self, df: DataFrame, loads: Sequence[str] | None = None
    ) -> DataFrame:
        withdrawn_ids = self.withdrawn(loads)
        return (
            df.where(~F.col(FILE_ID).isin(withdrawn_ids).eqNullSafe(True))
            if withdrawn_ids
            else df
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension).read()

    def receipts(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Return one audit row per load and file, with the last line read and the load results."""
        return self.table(RECEIPTS).read(self.loads() if loads is None else loads)

    def quarantine(self) -> DataFrame:
        """Return the raw rows rejected by committed loads, with their validation errors."""
        table = self.table(QUARANTINE)
        return table.read(sorted(set(self.loads()) & set(table.commits())))

    def star(self, loads: Sequence[str] | None = None) -> Star:
        """Return a snapshot of the star schema that later loads do not affect.

        Facts are listed before dimensions, the reverse of the write order, so the snapshot never
        includes a fact without its dimension members.
        """
        facts = self.facts(loads)
        members = {dimension: self.members(dimension) for dimension in DIMENSIONS}
        return Star({FACT: facts, **members})

    def last_fact_id(self) -> int:
        """Return the highest fact id in use, or 0 if there is none, without scanning the facts."""
        loads = self.loads()
        return highest_id(self.receipts(loads), "last_atendimento_id") if loads else 0

    def add_care_types(
        self, care_types: Sequence[CareType] = STANDARD_CARE_TYPES
    ) -> None:
        """Insert any of the given care types that are missing; never update existing ones."""
        with self.writing():
            if missing := get_missing_care_types(self.members(CARE_TYPE), care_types):
                self.table(CARE_TYPE).write(
                    literal_table(self.spark, missing, CARE_TYPE.types)
                )

    def add_members(
        self, dimension: Dimension, cleaned_df: DataFrame, file_col: str = FILE_ID
    ) -> None:
        """Insert dimension members for new codes in the cleaned rows; never update existing ones."""
        with self.writing(), scratch.scope(self.spark):
            new_members = build_new_members(
                cleaned_df, self.members(dimension), dimension, file_col
            )
            if not new_members.isEmpty():
                self.table(dimension).write(new_members)

    def write_receipt(
        self, file_stats: Sequence[Row], last_fact_id: int, commit: str
    ) -> None:
        """Record a load's per-file statistics and last fact id under the given commit."""
        entries = [
            {**stats.asDict(), "last_atendimento_id": last_fact_id}
            for stats in file_stats
        ]
        rows = [[entry.get(name) for name in RECEIPTS.columns] for entry in entries]
        self.table(RECEIPTS).write(
            literal_table(self.spark, rows, RECEIPTS.types), commit
        )

    def commit_facts(self, facts: DataFrame, commit: str) -> None:
        """Write facts already partitioned by :class:`MonthPartitioner` and mark the load finished.

        The month is omitted from the sort key: partition folders already separate the months, most
        tasks hold a single month, and a sort is fast only when its leading key varies.
        """
        with self.writing():
            sort_keys = [key for key in FACT_SORT_COLUMNS if key != MONTH]
            sorted_facts = with_concurrent_writers(facts).sortWithinPartitions(
                sort_keys
            )
            self.table(LOADED_FACT).write(sorted_facts, commit, partition_by=[MONTH])
            folders.write_text(self.spark, f"{self.root}/finished/{commit}", commit)
            catalog.update(self)

    def finished_loads(self) -> DataFrame:
        """Return a stream that emits one row per load once all of its facts are written."""
        folders.make_dirs(self.spark, f"{self.root}/finished")
        return self.spark.readStream.text(folders.literal(f"{self.root}/finished"))

    def require_empty(self, table_defs: Sequence[Table]) -> None:
        if any(self.table(table_def).commits() for table_def in table_defs):
            raise ValueError(
                f"The warehouse at {self.root} is not empty; reset it first"
            )

    def import_star(self, star: Star) -> None:
        """Import an external star schema into an empty warehouse, preserving its rows and ids."""
        with self.writing():
            self.require_empty(STAR_TABLES)
            self._copy(star)

    def _copy(self, star: Star) -> None:
        commit = self.table(LOADED_FACT).new_commit()
        stats_df = star[FACT].groupBy(month_key()).agg(F.count("*"), F.max(FACT.id))
        month_stats, *_ = run_concurrently(
            self.spark,
            stats_df.collect,
            *[
                partial(self.table(dimension).write, star[dimension])
                for dimension in DIMENSIONS
            ],
        )
        month_counts = {month: row_count for month, row_count, _ in month_stats}
        last_id = max((max_id or 0 for *_, max_id in month_stats), default=0)
        fact_count = sum(month_counts.values())
        self.write_receipt(
            [Row(rows_read=fact_count, rows_loaded=fact_count)], last_id, commit
        )
        null_bigint = F.lit(None).cast("bigint")
        facts_df = star[FACT].withColumns(
            {FILE_ID: null_bigint, LINE_NUMBER: null_bigint}
        )
        # The input partition id spreads out duplicate facts and is stable across task retries.
        salt = F.xxhash64(FACT.id, F.spark_partition_id())
        self.commit_facts(
            MonthPartitioner.of(self.spark, month_counts).of_rows(facts_df, salt),
            commit,
        )
