"""Load receipts: track the line ranges read from each file so no line is loaded twice or lost."""

from collections import defaultdict
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.text import hash_columns
from caretally.model import FILE_ID, LINE_NUMBER, RAW_FIELDS
from caretally.operators.joins import lookup
from caretally.sources.literals import literal_table

# Columns that identify a previously read file segment when it is redelivered.
RECEIPT_COLUMNS = (FILE_ID, "last_linha", "rows_read", "checksum")


class ChangedFileError(ValueError):
    """Raised when files differ from the lines previously loaded under the same file ids."""

    def __init__(self, file_ids: list[int]):
        super().__init__(
            f"Files {file_ids} differ from what was loaded under those ids"
        )
        self.file_ids = file_ids


@cache
def fingerprint() -> Column:
    """Return the hash of a raw row. A segment's checksum is the XOR of its row hashes."""
    return hash_columns([LINE_NUMBER, *RAW_FIELDS])


def build_receipts(raw_rows: DataFrame) -> DataFrame:
    """Build one receipt per file with its last line number, row count and checksum."""
    aggregations = F.max(LINE_NUMBER), F.count("*"), F.bit_xor(fingerprint())
    return raw_rows.groupBy(FILE_ID).agg(*aggregations).toDF(*RECEIPT_COLUMNS)


def get_unread_rows(receipts: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the rows past each file's high watermark, the last line read by earlier loads.

    All other rows must match what those loads read. If they do not, because the file was edited,
    shares its id with another or arrived out of order, :class:`ChangedFileError` is raised
    instead of skipping rows that were never stored.

    Only receipts for files in the extract are collected. Their ids are inlined as literals in the
    filters, so that the check skips new files and the load skips fully loaded ones.
    """
    if not receipts.inputFiles():
        return extract
    matching_receipts = receipts.join(extract.groupBy(FILE_ID).count(), FILE_ID)
    loaded = set(matching_receipts.select(*RECEIPT_COLUMNS).dropna().collect())
    if not loaded:
        return extract
    watermarks = defaultdict(list)
    for segment in loaded:
        watermarks[segment[FILE_ID]].append(segment.last_linha)
    schema = {FILE_ID: "bigint", "_marks": "array<bigint>"}
    watermark_table = literal_table(
        extract.sparkSession, list(watermarks.items()), schema
    )
    with_watermarks = lookup(
        extract, watermark_table, FILE_ID, "left", spread_by=LINE_NUMBER
    )

    segment_end = F.array_min(
        F.filter("_marks", lambda watermark: watermark >= F.col(LINE_NUMBER))
    )
    incoming = (
        with_watermarks.where(F.col(FILE_ID).isin(list(watermarks)))
        .groupBy(FILE_ID, segment_end.alias("last_linha"))
        .agg(F.count("*"), F.bit_xor(fingerprint()))
        .collect()
    )
    appended_ids = {
        segment[FILE_ID] for segment in incoming if segment.last_linha is None
    }
    changed_ids = {
        segment[FILE_ID]
        for segment in incoming
        if segment.last_linha is not None and segment not in loaded
    }
    if changed_ids:
        raise ChangedFileError(sorted(changed_ids))

    if appended_ids:
        was_read = F.col(LINE_NUMBER) <= F.array_max("_marks")
        extract = with_watermarks.where(F.col("_marks").isNull() | ~was_read).drop(
            "_marks"
        )
    return extract.where(
        ~F.col(FILE_ID).isin(
            list({segment[FILE_ID] for segment in incoming} - appended_ids)
        )
    )
