"""Operations that depend on row order in the source files, implemented without sorting the rows.

Source order is by file, then line number. Line numbers are unique within a file but can have gaps
of any size, and one file may hold most of the rows.

A *line index* is a bitmap of the lines that exist: one 64-bit mask (a *word*) per 64 consecutive
line numbers, with the count of preceding rows. A row's ordinal is its word's offset plus a bit
count, so no window runs over the rows themselves, and no join key has more than 64 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.model import FILE_ID, LINE_NUMBER
from caretally.operators.joins import fits_broadcast, listed
from caretally.sources.literals import literal_array, literal_table
from caretally.sources.scratch import materialize

BLOCK_ROWS = 50_000
FILE_POSITION = "file_place"

# Columns for a word's index, its row count, and the bitmask of the months in those rows.
BITMAP_WORD = "_word"
ROWS = "_rows"
MONTH_BITS = "_months"

_WORD_BITS = 6
# Window partitions hold at most 2**20 rows. Longer or sparser files use a multi-level prefix sum.
_WINDOW_BITS = 20


def get_file_position(file_ids: Sequence[int]) -> Column:
    """Return the 0-based ``FILE_POSITION`` in load order. Linear search: use on aggregates only."""
    return F.array_position(literal_array(file_ids, "bigint"), F.col(FILE_ID)) - 1


def line_word_index() -> Column:
    return F.shiftright(LINE_NUMBER, _WORD_BITS)


def _line_bit() -> Column:
    return F.expr(f"shiftleft(1L, CAST({LINE_NUMBER} & 63 AS INT))")


def bitmap_word_aggregates() -> list[Column]:
    """Return the aggregates that build a bitmap word from rows grouped by :func:`line_word_index`."""
    return [F.bit_or(_line_bit()).alias("_lines"), F.count("*").alias(ROWS)]


def _with_preceding_row_count(counts: DataFrame, file_col: str, span: int) -> DataFrame:
    """Add ``_before``, the row count of the file's earlier words. ``span`` bounds the word range."""
    if span >> _WINDOW_BITS == 0:
        running_total = F.sum(ROWS).over(
            Window.partitionBy(file_col).orderBy(BITMAP_WORD)
        )
        return counts.withColumn("_before", running_total - F.col(ROWS))
    child_counts = counts.withColumn("_parent", F.shiftright(BITMAP_WORD, _WINDOW_BITS))
    parent_counts = child_counts.groupBy(
        file_col, F.col("_parent").alias(BITMAP_WORD)
    ).agg(F.sum(ROWS).alias(ROWS))
    offsets = _with_preceding_row_count(
        parent_counts, file_col, span >> _WINDOW_BITS
    ).select(
        file_col, F.col(BITMAP_WORD).alias("_parent"), F.col("_before").alias("_offset")
    )
    running_total = F.sum(ROWS).over(
        Window.partitionBy(file_col, "_parent").orderBy(BITMAP_WORD)
    )
    local_counts = child_counts.withColumn("_before", running_total - F.col(ROWS))
    return _apply_offsets(local_counts, offsets, [file_col, "_parent"]).drop("_parent")


def _apply_offsets(
    counts: DataFrame, offsets: DataFrame, join_keys: list[str]
) -> DataFrame:
    shifted_df = counts.join(offsets, join_keys).withColumn(
        "_before", F.col("_before") + F.col("_offset")
    )
    return shifted_df.drop("_offset")


def build_index_from_words(
    words: DataFrame,
    file_stats: Sequence[tuple[int, int, int]],
    file_col: str = FILE_ID,
    *,
    per_file: bool = False,
    after: int = 0,
) -> DataFrame:
    """Build a line index from materialized words, counting per file or continuing from ``after``.

    ``file_stats`` holds each file's id, row count and maximum distance between word indexes.
    """
    offsets, rows_before, max_span = [], after, 0
    for file_id, row_count, span in sorted(file_stats):
        offsets.append((file_id, rows_before))
        rows_before = rows_before + row_count
        max_span = max(max_span, span)
    index_cols = (file_col, BITMAP_WORD, ROWS, "_lines", "_marked", MONTH_BITS)
    available_cols = [name for name in index_cols if name in words.columns]
    index = _with_preceding_row_count(words.select(available_cols), file_col, max_span)
    if not per_file:
        offsets_df = literal_table(
            words.sparkSession, offsets, {file_col: "long", "_offset": "long"}
        )
        index = _apply_offsets(index, F.broadcast(offsets_df), [file_col])
    return index


def build_line_index(
    df: DataFrame,
    file_col: str = FILE_ID,
    *,
    per_file: bool = False,
    marked: Column | None = None,
) -> DataFrame:
    """Build and materialize the line index for ``df``.

    If ``marked`` is given, a second bitmask records the rows that satisfy that condition.
    """
    aggregates = bitmap_word_aggregates()
    if marked is not None:
        aggregates.append(
            F.bit_or(F.when(marked, _line_bit()).otherwise(0)).alias("_marked")
        )
    words = materialize(
        df.groupBy(file_col, line_word_index().alias(BITMAP_WORD)).agg(*aggregates)
    )
    file_stats = (
        words.groupBy(file_col)
        .agg(F.sum(ROWS), F.max(BITMAP_WORD) - F.min(BITMAP_WORD))
        .collect()
    )
    return materialize(
        build_index_from_words(words, file_stats, file_col, per_file=per_file)
    )


def with_ordinal(
    df: DataFrame, index: DataFrame, ordinal_col: str, file_col: str = FILE_ID
) -> DataFrame:
    """Keep the rows whose line is in the index and add their 1-based ordinal in it."""
    words = index.select(file_col, BITMAP_WORD, "_lines", "_before")
    words = F.broadcast(words) if fits_broadcast(words) else words
    return join_bitmap_words(df, words, ordinal_col, file_col)


def join_bitmap_words(
    df: DataFrame,
    words: DataFrame,
    ordinal_col: str,
    file_col: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Like :func:`with_ordinal`, for given words that may be co-partitioned by ``partition_col``."""
    # Shift this line's bit into the sign bit, discarding the bits of later lines.
    prefix_bits = F.expr(f"shiftleft(_lines, CAST(63 - ({LINE_NUMBER} & 63) AS INT))")
    words = words.withColumnRenamed(file_col, "_file")
    if partition_col is None:
        joined_df = df.join(
            words,
            (F.col(file_col) == F.col("_file"))
            & (line_word_index() == F.col(BITMAP_WORD)),
        )
    else:
        # Avoid equality predicates here: Spark would turn them into join keys and shuffle by them.
        difference = (
            F.col(file_col)
            .bitwiseXOR(F.col("_file"))
            .bitwiseOR(line_word_index() - F.col(BITMAP_WORD))
        )
        joined_df = df.join(words, partition_col).where(difference == 0)
    ordinal = F.col("_before") + F.bit_count(prefix_bits)
    return joined_df.where(prefix_bits < 0).select(
        *df.columns, ordinal.alias(ordinal_col)
    )


def get_block_number(ordinal: Column, block_rows: int) -> Column:
    """Return the 1-based number of the block that contains the row with this ordinal."""
    return (F.floor((ordinal - 1) / block_rows) + 1).cast("int")


def split_into_blocks(index: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Split each file into blocks of rows, using only a per-file index built with ``marked``.

    Returns ``block_no``, ``first_linha``, ``last_linha``, ``rows_read`` and ``rows_marked``. Only
    words on a block boundary are exploded into lines, to find where each block starts and ends.
    """
    first_ordinal = F.col("_before") + 1
    last_ordinal = F.col("_before") + F.col(ROWS)
    is_boundary = get_block_number(first_ordinal - 1, block_rows) != get_block_number(
        last_ordinal + 1, block_rows
    )
    interior_words = index.where(~is_boundary).select(
        FILE_ID,
        get_block_number(first_ordinal, block_rows).alias("block_no"),
        # Use the word's highest line number, in case the file ends here.
        (F.shiftleft(BITMAP_WORD, _WORD_BITS) + (F.length(F.bin("_lines")) - 1)).alias(
            LINE_NUMBER
        ),
        ROWS,
        F.bit_count("_marked").alias("_marks"),
    )
    ordinal = F.col("_before") + F.bit_count(F.expr("shiftleft(_lines, 63 - _bit)"))
    boundary_lines = (
        index.where(is_boundary)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.bit_get("_lines", "_bit") == 1)
        .select(
            FILE_ID,
            get_block_number(ordinal, block_rows).alias("block_no"),
            (F.shiftleft(BITMAP_WORD, _WORD_BITS) + F.col("_bit")).alias(LINE_NUMBER),
            F.lit(1).alias(ROWS),
            F.bit_get("_marked", "_bit").alias("_marks"),
        )
    )
    return (
        interior_words.unionByName(boundary_lines)
        .groupBy(FILE_ID, "block_no")
        .agg(
            F.min(LINE_NUMBER).alias("first_linha"),
            F.max(LINE_NUMBER).alias("last_linha"),
            F.sum(ROWS).alias("rows_read"),
            F.sum("_marks").alias("rows_marked"),
        )
    )


def get_first_rows(
    df: DataFrame,
    key: str | Sequence[str],
    attributes: Sequence[str],
    file_col: str = FILE_ID,
) -> DataFrame:
    """Return the position and attributes of each key's first row in source order.

    Rows with the same key usually have the same attributes, so a hash aggregate deduplicates them
    before the slower comparison of whole rows.
    """
    keys = listed(key)
    variants = df.groupBy(*keys, file_col, *attributes).agg(
        F.min(LINE_NUMBER).alias(LINE_NUMBER)
    )
    first_row = F.min(F.struct(file_col, LINE_NUMBER, *attributes))
    return (
        variants.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")
    )
