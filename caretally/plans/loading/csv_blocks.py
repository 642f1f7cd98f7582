"""Block-wise CSV loading: each file list is written up to its first invalid block."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import sum_or_zero
from caretally.model import FACILITY, FACT, FILE_ID, LINE_NUMBER, PROCEDURE
from caretally.operators import source_order
from caretally.operators.joins import union_all
from caretally.operators.source_order import BLOCK_ROWS, FILE_POSITION
from caretally.operators.validation import count_violations
from caretally.plans.loading import strict
from caretally.plans.loading.batch import Batch, store
from caretally.plans.loading.blocks import block_index
from caretally.plans.loading.census import Census
from caretally.plans.loading.receipts import ChangedFileError
from caretally.sources import csv_extracts, scratch
from caretally.sources.csv_extracts import DEFAULT_DIALECT, Dialect, ExtractFile
from caretally.sources.literals import literal_array, literal_table
from caretally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_WHOLE_FILE = 2**63 - 1
_NEW_MEMBERS = {"new_facilities": FACILITY, "new_procedures": PROCEDURE}
_STORED_METRICS = ["facts_stored", "total", *_NEW_MEMBERS]


@dataclass
class _BlockLoadRun:
    """State of a block-wise load over a queue of (list id, file) pairs in load order.

    Attributes:
        ends: The exclusive upper bound on the line numbers to load from each file.
        failed: The first line number of each failed block, keyed by file position.
    """

    warehouse: Warehouse
    queue: list[tuple[int, ExtractFile]]
    ends: list[int]
    tell: Callable[[str], None]
    failed: dict[int, int] = field(default_factory=dict)
    causes: dict[int, str] = field(default_factory=dict)

    @property
    def order(self) -> list[int]:
        return [file.file_id for _, file in self.queue]

    def standing(self, line_col: str = LINE_NUMBER) -> Column:
        return F.col(line_col) < literal_array(self.ends, "long")[F.col(FILE_POSITION)]

    def _stop(self, position: int, block_start: int, cause: str) -> None:
        """Stop loading a list before the block at ``block_start`` in the file at ``position``."""
        list_id, file = self.queue[position]
        for other_position, (other_list_id, _) in enumerate(self.queue):
            if other_list_id == list_id and other_position > position:
                self.ends[other_position] = 0
                self.failed.pop(other_position, None)
        self.ends[position] = self.failed[position] = block_start
        self.causes[list_id] = f"{file.path}: {cause}"

    def _stop_at(self, blocks: DataFrame, position: int, line: int, rule: str) -> None:
        candidates = blocks.where(
            (F.col(FILE_POSITION) == position) & (F.col("last_linha") >= line)
        )
        block = candidates.orderBy("block_no").first()
        cause = f"block {block.block_no} failed, {rule} on line {max(line, block.first_linha)}"
        self._stop(position, block.first_linha, cause)

    def unread(self, lines: DataFrame, blocks: DataFrame) -> Batch:
        while True:
            try:
                return Batch.unread(
                    self.warehouse, lines.where(self.standing()), True, FILE_POSITION
                )
            except ChangedFileError as error:
                self._stop_at(
                    blocks, min(map(self.order.index, error.file_ids)), 0, "changed"
                )

    def judge(self, census: Census, blocks: DataFrame) -> None:
        """Stop loading each list at its first violation.

        Whether a row is the first occurrence of its code depends on where earlier lists stop, so
        first-row violations are resolved one at a time.
        """

        def collect_sorted(violations: DataFrame) -> list[tuple[int, int, str]]:
            earliest = count_violations(violations, FILE_POSITION).select(
                FILE_POSITION, LINE_NUMBER, "rule_name"
            )
            return sorted(earliest.collect())

        for position, line, rule in collect_sorted(strict.find_line_violations(census)):
            if line < self.ends[position]:
                self._stop_at(blocks, position, line, rule)
        while remaining := collect_sorted(
            strict.find_first_row_violations(self.warehouse, census, self.standing())
        ):
            self._stop_at(blocks, *remaining[0])

    def _instalments(
        self, valid_blocks: DataFrame, min_rows: int
    ) -> Iterator[list[int]]:
        """Yield the file positions for each write, batching small files to reach ``min_rows``."""
        positions, pending_rows = [], 0
        for position, row_count in sorted(
            valid_blocks.groupBy(FILE_POSITION).sum("rows_read").collect()
        ):
            positions = [*positions, position]
            pending_rows = pending_rows + row_count
            if pending_rows >= min_rows:
                yield positions
                positions, pending_rows = [], 0
        if positions:
            yield positions

    def _store(
        self, positions: list[int], valid_blocks: DataFrame, dialect: Dialect
    ) -> None:
        """Store the given files' valid blocks in one parallel write, and report each block."""
        files = [self.queue[position][1] for position in positions]
        spark = self.warehouse.spark
        with scratch.scope(spark):
            lines = csv_extracts.read_files(spark, files, dialect, self.order)
            batch = Batch.unread(self.warehouse, lines, strict=True, file=FILE_POSITION)
            store(self.warehouse, batch.where(self.standing()))
        running_counts = Counter()
        stored = valid_blocks.where(F.col(FILE_POSITION).isin(positions)).select(
            FILE_POSITION, "block_no", "rows_marked"
        )
        for position, block_no, row_count in stored.orderBy(
            FILE_POSITION, "block_no"
        ).toLocalIterator():
            running_counts[position] += row_count
            path = self.queue[position][1].path
            self.tell(
                f"{path}: block {block_no}, {row_count} rows, {running_counts[position]} in all"
            )

    def load(self, dialect: Dialect, block_rows: int) -> DataFrame:
        """Load each list up to its first failure; return each block's status and stored metrics."""
        spark = self.warehouse.spark
        files = [file for _, file in self.queue]
        lines = csv_extracts.read_files(spark, files, dialect, self.order)
        index = block_index(lines)
        blocks = source_order.split_into_blocks(index, block_rows)
        blocks = scratch.materialize(
            blocks.withColumn(FILE_POSITION, source_order.get_file_position(self.order))
        )
        self.judge(self.unread(lines, blocks).census(), blocks)
        valid_blocks = blocks.where(self.standing("first_linha"))
        for positions in self._instalments(valid_blocks, block_rows):
            self._store(positions, valid_blocks, dialect)
        for cause in self.causes.values():
            self.tell(cause)
        failed_at = literal_array(map(self.failed.get, range(len(files))), "long")[
            F.col(FILE_POSITION)
        ]
        status = (
            F.when(self.standing("first_linha"), "committed")
            .when(F.col("first_linha") == failed_at, "failed")
            .otherwise("not_run")
        )
        stored_metrics = _count_stored_by_block(self.warehouse, index, block_rows)
        return blocks.withColumn("status", status).join(
            stored_metrics, [FILE_ID, "block_no"], "left"
        )


def _count_stored_by_block(
    warehouse: Warehouse, index: DataFrame, block_rows: int
) -> DataFrame:
    """Aggregate stored facts by block and count the dimension members first referenced in each."""
    facts = warehouse.facts()
    parts = [
        facts.select(FILE_ID, LINE_NUMBER, F.lit(1), "quantidade").toDF(
            FILE_ID, LINE_NUMBER, *_STORED_METRICS[:2]
        )
    ]
    for name, dimension in _NEW_MEMBERS.items():
        first_occurrence = [
            F.min_by(column, FACT.id).alias(column) for column in (FILE_ID, LINE_NUMBER)
        ]
        parts.append(
            facts.groupBy(dimension.id).agg(*first_occurrence, F.lit(1).alias(name))
        )
    numbered = source_order.with_ordinal(
        union_all(parts, fill_missing=True), index, "place"
    )
    block_no = source_order.get_block_number(F.col("place"), block_rows).alias(
        "block_no"
    )
    return numbered.groupBy(FILE_ID, block_no).agg(
        *[sum_or_zero(name).alias(name) for name in _STORED_METRICS]
    )


def load_lists_in_blocks(
    warehouse: Warehouse,
    lists: Mapping[int, Sequence[ExtractFile]],
    dialect: Dialect = DEFAULT_DIALECT,
    block_rows: int = BLOCK_ROWS,
    tell: Callable[[str], None] = log.info,
) -> DataFrame:
    """Load each file list up to its first block with a malformed line or a fatal violation.

    A list with a missing file is skipped, and a failure does not block later lists. ``tell`` is
    called with a message for each stored block, failed block and missing file. Once a file is
    corrected, a rerun resumes from its failed block.

    Return one row per block or missing file, with its ``status`` and metrics read from the star
    schema. ``running_facts`` is the cumulative sum of ``facts_stored`` within the file.
    """
    spark = warehouse.spark
    listed_files = [
        (list_id, file) for list_id, files in lists.items() for file in files
    ]
    if len({file.file_id for _, file in listed_files}) < len(listed_files):
        raise ValueError("A file may be listed only once")
    warehouse.add_care_types()
    missing = csv_extracts.find_missing_files(spark, [file for _, file in listed_files])
    for file in missing:
        tell(f"{file.path}: missing")
    incomplete_list_ids = {list_id for list_id, file in listed_files if file in missing}
    queue = [(list_id, file) for list_id, file in listed_files if file not in missing]
    end_lines = [
        0 if list_id in incomplete_list_ids else _WHOLE_FILE for list_id, _ in queue
    ]
    with warehouse.writing():
        blocks = _BlockLoadRun(warehouse, queue, end_lines, tell).load(
            dialect, block_rows
        )

    entries = [
        (list_id, file.file_id, file in missing) for list_id, file in listed_files
    ]
    files = literal_table(
        spark, entries, {"lote_id": "long", FILE_ID: "long", "missing": "boolean"}
    )
    running_facts = F.sum("facts_stored").over(
        Window.partitionBy(FILE_ID).orderBy("block_no")
    )
    return (
        files.join(blocks, FILE_ID, "left")
        .where(F.col("missing") | F.col("status").isNotNull())
        .fillna(0)
        .fillna("missing")
        .select(
            *["lote_id", FILE_ID, "block_no", "status", "rows_read", "facts_stored"],
            running_facts.alias("running_facts"),
            *_STORED_METRICS[1:],
        )
    )
