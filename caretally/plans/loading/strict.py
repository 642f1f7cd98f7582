"""Strict CSV loading: each file list is either loaded in full or rejected."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.model import FILE_ID, LINE_NUMBER
from caretally.operators import cleaning
from caretally.operators.source_order import FILE_POSITION
from caretally.operators.validation import (
    count_violations,
    find_row_violations,
    find_variant_violations,
)
from caretally.plans.loading.batch import Batch, store
from caretally.plans.loading.census import Census
from caretally.plans.loading.receipts import ChangedFileError
from caretally.sources import csv_extracts, scratch
from caretally.sources.csv_extracts import DEFAULT_DIALECT, Dialect, ExtractFile
from caretally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class ListLoadResult:
    """The result of loading one file list: rejection reasons, or loaded row counts by file."""

    refusals: list[str] = field(default_factory=list)
    rows_loaded: dict[int, int] = field(default_factory=dict)

    @property
    def accepted(self) -> bool:
        return not self.refusals


def resolve_file_lists(
    file_lists: DataFrame, resolve_path: Callable[[int, str], str]
) -> dict[int, list[ExtractFile]]:
    """Group files by list id in load order. ``resolve_path`` maps a file id and name to a path."""
    lists: dict[int, list[ExtractFile]] = {}
    entries = file_lists.select("lote_id", FILE_ID, "nome_arquivo").collect()
    for list_id, file_id, name in sorted(entries):
        lists.setdefault(list_id, []).append(
            ExtractFile(file_id, resolve_path(file_id, name))
        )
    return lists


def load_files(
    warehouse: Warehouse,
    files: Sequence[ExtractFile],
    dialect: Dialect = DEFAULT_DIALECT,
) -> ListLoadResult:
    """Load the files in the given order, or load nothing if any is missing, changed or invalid."""
    return load_lists(warehouse, {1: files}, dialect)[1]


def load_lists(
    warehouse: Warehouse,
    lists: Mapping[int, Sequence[ExtractFile]],
    dialect: Dialect = DEFAULT_DIALECT,
) -> dict[int, ListLoadResult]:
    """Load several file lists with the same result as loading them sequentially.

    A rejected list is treated as never seen and does not block later ones. All files are read in a
    single scan, and the accepted lists are stored as a single load.
    """
    spark = warehouse.spark
    file_ids = [file.file_id for files in lists.values() for file in files]
    if len(file_ids) != len(set(file_ids)):
        raise ValueError("A file may be listed only once")
    results = {}
    for list_id, files in lists.items():
        missing = csv_extracts.find_missing_files(spark, files)
        results[list_id] = ListLoadResult([f"missing: {file.path}" for file in missing])
    queue = [
        (list_id, file)
        for list_id, files in lists.items()
        if results[list_id].accepted
        for file in files
    ]
    if queue:
        with warehouse.writing(), scratch.scope(spark):
            _StrictLoadRun(warehouse, queue, results).load(dialect)
    else:
        warehouse.add_care_types()
    for list_id, result in results.items():
        if result.accepted:
            log.info("List %s loaded, rows by file: %s", list_id, result.rows_loaded)
        else:
            log.warning("List %s refused: %s", list_id, "; ".join(result.refusals))
    return results


def find_line_violations(census: Census) -> DataFrame:
    """Return violations that do not depend on other rows, including malformed CSV lines."""
    rule = F.lit(csv_extracts.CORRUPT_RECORD).alias("rule_name")
    malformed = csv_extracts.broken_lines(census.unsound).select(
        rule, FILE_POSITION, LINE_NUMBER
    )
    return find_row_violations(
        csv_extracts.records(census.unsound), FILE_POSITION
    ).unionByName(malformed)


def has_invalid_members(census: Census) -> bool:
    """Return whether any row could fail validation as the first occurrence of its code."""
    defects = cleaning.defects()
    return not census.unsound.where(defects["name"] | defects["procedure"]).isEmpty()


def find_first_row_violations(
    warehouse: Warehouse, census: Census, is_accepted: Column
) -> DataFrame:
    """Return violations in rows that would insert a member if only ``is_accepted`` rows were loaded."""
    variants = {
        dimension: df.where(is_accepted) for dimension, df in census.spellings.items()
    }
    existing = {dimension: warehouse.members(dimension) for dimension in variants}
    return find_variant_violations(variants, existing, FILE_POSITION)


@dataclass
class _StrictLoadRun:
    """State of a strict load over a queue of (list id, file) pairs in load order."""

    warehouse: Warehouse
    queue: list[tuple[int, ExtractFile]]
    results: dict[int, ListLoadResult]

    def load(self, dialect: Dialect) -> None:
        files = [file for _, file in self.queue]
        file_order = [file.file_id for file in files]
        batch = self._unread(
            csv_extracts.read_files(self.warehouse.spark, files, dialect, file_order)
        )
        census = batch.census()
        self._judge(census)
        is_accepted = self._standing()
        receipt = store(
            self.warehouse,
            batch.where(is_accepted),
            census=census.of_files(is_accepted),
        )
        row_counts = dict(receipt.select(FILE_ID, "rows_loaded").collect())
        for list_id, file in self.queue:
            if self.results[list_id].accepted:
                self.results[list_id].rows_loaded[file.file_id] = row_counts.get(
                    file.file_id, 0
                )

    def _unread(self, lines: DataFrame) -> Batch:
        """Return the unread lines, rejecting any list with a file that changed since its load."""
        while True:
            try:
                accepted_lines = lines.where(self._standing())
                return Batch.unread(
                    self.warehouse, accepted_lines, strict=True, file=FILE_POSITION
                )
            except ChangedFileError as error:
                for list_id, file in self.queue:
                    if file.file_id in error.file_ids:
                        self.results[list_id].refusals.append(f"changed: {file.path}")

    def _judge(self, census: Census) -> None:
        """Reject the lists that have violations, without rereading their records.

        Whether a row is the first occurrence of its code depends on which earlier lists are
        accepted. Only the earliest list with a first-row violation is certain to be invalid, so
        the rest are revalidated after it is rejected.
        """
        for list_id, reasons in self._reasons(find_line_violations(census)).items():
            self.results[list_id].refusals = reasons
        if not has_invalid_members(census.of_files(self._standing())):
            return
        while reasons_by_list := self._reasons(
            find_first_row_violations(self.warehouse, census, self._standing())
        ):
            first_list_id = next(iter(reasons_by_list))
            self.results[first_list_id].refusals = reasons_by_list[first_list_id]

    def _standing(self) -> Column:
        positions = [
            position
            for position, (list_id, _) in enumerate(self.queue)
            if self.results[list_id].accepted
        ]
        return F.col(FILE_POSITION).isin(positions)

    def _reasons(self, violations: DataFrame) -> dict[int, list[str]]:
        """Return one message per file and violated rule, grouped by list id in load order."""
        reasons: dict[int, list[str]] = {}
        for position, rule, count, line in sorted(
            count_violations(violations, FILE_POSITION).collect()
        ):
            list_id, file = self.queue[position]
            message = f"{rule}: {count} in {file.path}, first on line {line}"
            reasons.setdefault(list_id, []).append(message)
        return reasons
