"""Reassemble CSV records that have a line break inside a quoted field.

Spark's ``multiLine`` option reads each file in a single task. Here files stay split by line. Only a
line with an odd number of quotes toggles the parser's quote state, so a multiline record spans the
run of lines from one such line to the next, regardless of the number or content of those between.
A run that does not form a valid record is left unmerged, so an unclosed quote cannot consume
the records after it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.csv_line import count_fields, has_odd_quotes
from caretally.model import FILE_ID, LINE_NUMBER
from caretally.operators.joins import lookup
from caretally.operators.source_order import (
    BITMAP_WORD,
    build_line_index,
    with_ordinal,
    line_word_index,
)
from caretally.sources.scratch import materialize

_RUN_KEYS = [FILE_ID, "run"]


def _find_continuation_runs(lines: DataFrame) -> DataFrame:
    """Find runs from a line that can open a field to the next odd-quote line, if it can close it.

    ``commas`` counts a line's field delimiters, and is null if the line is malformed in that run.
    """
    text = F.regexp_replace("text", r"\r\z", "")
    quote = F.lit('"')
    odd_quote_lines = materialize(lines.where(has_odd_quotes(F.col("text"))))
    numbered = with_ordinal(
        odd_quote_lines, build_line_index(odd_quote_lines, per_file=True), "run"
    )
    opening_lines = numbered.where(count_fields(F.concat(text, quote)).isNotNull())
    closing_lines = numbered.where(count_fields(F.concat(quote, text)).isNotNull())
    run_starts = opening_lines.select(*_RUN_KEYS, LINE_NUMBER, line_word_index()).toDF(
        *_RUN_KEYS, "first", "from"
    )
    run_ends = closing_lines.select(
        FILE_ID, F.col("run") - 1, LINE_NUMBER, line_word_index()
    ).toDF(*_RUN_KEYS, "last", "to")
    word_indices = F.explode(F.sequence("from", "to"))
    runs = materialize(
        run_starts.join(run_ends, _RUN_KEYS).withColumn(BITMAP_WORD, word_indices)
    )
    prefix, suffix = (
        F.when(F.col(LINE_NUMBER) != F.col(boundary), quote)
        for boundary in ("first", "last")
    )
    delimiter_count = count_fields(F.concat_ws("", prefix, text, suffix)) - 1
    return materialize(
        lookup(
            lines.withColumn(BITMAP_WORD, line_word_index()),
            runs,
            [FILE_ID, BITMAP_WORD],
            spread_by=LINE_NUMBER,
        )
        .where(F.col(LINE_NUMBER).between(F.col("first"), F.col("last")))
        .select(
            *_RUN_KEYS, *lines.drop(FILE_ID).columns, delimiter_count.alias("commas")
        )
    )


def _select_valid_records(runs: DataFrame, width: int) -> DataFrame:
    """Select runs that form valid records, keeping every other one if consecutive runs overlap."""
    is_valid = (F.count("commas") == F.count("*")) & (F.sum("commas") == width - 1)
    valid_runs = materialize(
        runs.groupBy(*_RUN_KEYS).agg(is_valid.alias("whole")).where("whole")
    )
    next_runs = valid_runs.withColumn("run", F.col("run") + 1)
    chain_id = F.col("run") - F.row_number().over(
        Window.partitionBy(FILE_ID).orderBy("run")
    )
    chain_position = F.row_number().over(
        Window.partitionBy(FILE_ID, "chain").orderBy("run")
    )
    overlapping_runs = valid_runs.join(next_runs, _RUN_KEYS, "left_semi").withColumn(
        "chain", chain_id
    )
    excluded_runs = overlapping_runs.withColumn("place", chain_position).where(
        F.col("place") % 2 == 1
    )
    return valid_runs.join(excluded_runs, _RUN_KEYS, "left_anti")


def merge_multiline_records(
    lines: DataFrame, width: int, line_separator: str = "\n"
) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping its first line number.

    ``lines`` and the result both contain the line number, ``text`` and file-level columns. Every
    line appears in exactly one output row. Only lines of the same record are collected together.
    """
    runs = _find_continuation_runs(lines)
    record_lines = materialize(
        runs.join(_select_valid_records(runs, width), _RUN_KEYS, "left_semi")
    )
    ordered_text = F.sort_array(F.collect_list(F.struct(LINE_NUMBER, "text")))["text"]
    records = record_lines.groupBy("run", *lines.drop(LINE_NUMBER, "text").columns).agg(
        F.min(LINE_NUMBER).alias(LINE_NUMBER),
        F.array_join(ordered_text, line_separator).alias("text"),
    )
    unmerged_lines = lookup(
        lines,
        record_lines.select(FILE_ID, LINE_NUMBER),
        [FILE_ID, LINE_NUMBER],
        "left_anti",
        spread_by=LINE_NUMBER,
    )
    return unmerged_lines.unionByName(records.drop("run"))
