"""Read the published monthly extracts: Latin-1 CSV with a header and twelve positional text columns.

An extract is either one CSV file or a folder of part files, ordered by name, each with its own
header. Files are split across tasks like any text input, yet every row gets its exact line number:
a first pass only counts the lines in each input split, and the files are never copied.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions import csv_line
from caretally.model import FILE_ID, LINE_NUMBER, RAW_FIELDS
from caretally.operators.continuation import merge_multiline_records
from caretally.operators.joins import lookup
from caretally.operators.source_order import FILE_POSITION, get_file_position
from caretally.sources import folders
from caretally.sources.literals import literal_table
from caretally.sources.scratch import materialize

ENCODING = "ISO-8859-1"
CORRUPT_RECORD = "broken_line"

_ID_FOLDER_PATTERN = rf"/{FILE_ID}=(-?[0-9]+)/"
_ID_HEX_DIGITS = 15


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a publisher's files.

    Attributes:
        null_tokens: Field values to read as null.
        multi_line: Whether quoted fields may contain line breaks. A multiline record takes the
            number of its first line.
        carriage_returns: Whether lines end in a bare CR instead of LF or CRLF. Without this option,
            such a file is read as a single corrupt record.
    """

    null_tokens: Sequence[str] = csv_line.NULL_TOKENS
    multi_line: bool = False
    carriage_returns: bool = False

    @property
    def line_end(self) -> str:
        return "\r" if self.carriage_returns else "\n"


DEFAULT_DIALECT = Dialect()


@dataclass(frozen=True)
class ExtractFile:
    """An extract's path and its file id in the warehouse."""

    file_id: int
    path: str

    @classmethod
    def at(cls, path: str) -> ExtractFile:
        """Derive the id from an ``arquivo_id=N`` folder in the path, or else hash the file name."""
        if id_match := re.search(_ID_FOLDER_PATTERN, f"/{path}/"):
            return cls(int(id_match[1]), path)
        name = path.rstrip("/").rpartition("/")[2]
        return cls(
            int(hashlib.sha256(name.encode()).hexdigest()[:_ID_HEX_DIGITS], 16), path
        )


def _with_id_from_path(splits: DataFrame) -> DataFrame:
    """Add a file id as in :meth:`ExtractFile.at`, using the path relative to the scanned folder."""
    explicit_id = F.regexp_extract("_file", _ID_FOLDER_PATTERN, 1).try_cast("bigint")
    segments = F.array_remove(F.split("_file", "/"), "")
    rel_path = F.array_join(
        F.slice(segments, F.col("_folder_depth") + 1, F.size(segments)), "/"
    )
    hashed_id = F.conv(
        F.substring(F.sha2(rel_path, 256), 1, _ID_HEX_DIGITS), 16, 10
    ).cast("bigint")
    return splits.withColumn(FILE_ID, F.coalesce(explicit_id, hashed_id))


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _parse_fields(
    lines: DataFrame, text: Column, dialect: Dialect, *keep_cols: Column | str
) -> DataFrame:
    """Parse each line into twelve fields or a corrupt record, passing ``keep_cols`` through."""
    line = F.col("_line")
    fields = F.col("_fields")
    num_fields = len(RAW_FIELDS)
    candidates = csv_line.parse_simple_quoted_fields(
        line, num_fields
    ), csv_line.parse_escaped_fields(line, num_fields)
    unescaped = {
        name: csv_line.unescape(F.get(fields, i)) for i, name in enumerate(RAW_FIELDS)
    }
    values = {
        name: csv_line.replace_null_tokens(F.col(name), dialect.null_tokens)
        for name in RAW_FIELDS
    }
    # Emit the fields from a generator so that filter pushdown cannot duplicate the parsing. Because
    # it references every column, codegen also starts a new method, which the JVM can still compile.
    record_struct = F.struct(
        *RAW_FIELDS, CORRUPT_RECORD, F.greatest(*keep_cols).alias("_unused")
    )
    return (
        lines.select(*keep_cols, text.alias("_line"))
        .withColumn("_fields", F.coalesce(*candidates))
        .withColumns(unescaped)
        .withColumns({**values, CORRUPT_RECORD: F.when(fields.isNull(), line)})
        .select(*keep_cols, F.inline(F.array(record_struct)))
        .drop("_unused")
    )


def _with_splits(text_df: DataFrame, folder: str = "/") -> DataFrame:
    """Select the raw bytes and input split metadata for each line of a text scan."""
    depth = sum(
        map(bool, folders.qualify_path(text_df.sparkSession, folder).split("/"))
    )
    return text_df.select(
        F.col("value").cast("binary").alias("_bytes"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.unix_millis("_metadata.file_modification_time").alias("_written"),
        F.lit(depth).alias("_folder_depth"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse extracts stored as a table of numbered lines, with output like :func:`read_files`."""
    non_empty = lines.where(F.octet_length("conteudo") > 0)
    headers = materialize(
        non_empty.groupBy(FILE_ID).agg(F.min(LINE_NUMBER).alias(LINE_NUMBER))
    )
    body = lookup(
        non_empty, headers, [FILE_ID, LINE_NUMBER], "left_anti", spread_by=LINE_NUMBER
    )
    return _parse_fields(
        body, F.decode("conteudo", ENCODING), DEFAULT_DIALECT, FILE_ID, LINE_NUMBER
    )


def _is_non_empty_line() -> Column:
    return (F.octet_length("_bytes") > 0) & (F.col("_bytes") != F.lit(b"\r"))


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the scan's input splits and their partition assignment without persisting any data.

    Otherwise Spark recomputes the splits for each query from the number of cores available then.
    """
    spark = df.sparkSession
    scan_rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        scan_rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


class _LineScan:
    """A text scan with per-partition sequence ids and the offsets that map them to line numbers."""

    def __init__(self, lines: DataFrame, add_file_id: Callable[[DataFrame], DataFrame]):
        self._lines = _pin_partitions(
            lines.withColumn("_seq", F.monotonically_increasing_id())
        )
        split_stats = self._lines.groupBy(
            "_path", "_start", "_written", "_folder_depth"
        ).agg(
            F.count("*").alias("_size"),
            F.max("_seq").alias("_last"),
            F.min(F.when(_is_non_empty_line(), F.col("_seq"))).alias("_first_filled"),
        )
        running_total = F.sum("_size").over(
            Window.partitionBy(FILE_ID).orderBy("_file", "_start")
        )
        header_line = F.min(F.col("_first_filled") + F.col("_shift"))
        self.splits = materialize(
            add_file_id(split_stats.withColumn("_file", _decode_uri(F.col("_path"))))
            .withColumn("_shift", running_total - F.col("_last"))
            .withColumn(
                "_header", header_line.over(Window.partitionBy(FILE_ID, "_file"))
            )
        )

    def _numbered(self, file_cols: list[Column | str]) -> DataFrame:
        """Add each line's number, its file's header line number and its split's ``file_cols``."""
        split_key = F.xxhash64("_path", "_start").alias("_split")
        offsets = self.splits.select(
            split_key, "_size", "_last", "_shift", "_header", *file_cols
        )
        in_range = (F.col("_last") - F.col("_seq")).between(0, F.col("_size") - 1)
        changed_error = F.raise_error(
            F.concat("_path", F.lit(" changed while it was being read"))
        )
        line_number = F.when(in_range, F.col("_seq") + F.col("_shift")).otherwise(
            changed_error
        )
        joined = lookup(
            self._lines.select("*", split_key), offsets, "_split", spread_by="_seq"
        )
        return joined.withColumn(LINE_NUMBER, line_number)

    def parsed(
        self, dialect: Dialect, load_order: Sequence[int] | None = None
    ) -> DataFrame:
        """Return parsed and corrupt records, with file positions if ``load_order`` is given."""
        file_cols = {FILE_ID: F.col(FILE_ID)}
        raw = F.col("_bytes")
        num_fields = len(RAW_FIELDS)
        if load_order is not None:
            file_cols[FILE_POSITION] = get_file_position(load_order)
        length = F.octet_length(raw) - (F.substring(raw, -1, 1) == F.lit(b"\r")).cast(
            "int"
        )
        content = F.decode(F.substring(raw, 1, length), ENCODING)
        has_stray_cr = content.contains("\r") & ~csv_line.is_valid_record(
            content, num_fields
        )
        body = (
            self._numbered([column.alias(name) for name, column in file_cols.items()])
            .where((F.col(LINE_NUMBER) != F.col("_header")) | has_stray_cr)
            .select(*file_cols, LINE_NUMBER, raw)
        )
        if dialect.multi_line:
            decoded = body.withColumn("text", F.decode(raw, ENCODING)).drop(raw)
            merged = merge_multiline_records(decoded, num_fields, dialect.line_end)
            body = merged.withColumn("_bytes", F.encode("text", ENCODING))
        return _parse_fields(
            body.where(_is_non_empty_line()), content, dialect, *file_cols, LINE_NUMBER
        )


def number_lines(lines: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Number and parse a :func:`stream_folder` micro-batch into the :func:`read_files` schema."""
    return _LineScan(lines, _with_id_from_path).parsed(dialect)


def number_lines_in_load_order(
    lines: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> tuple[DataFrame, list[ExtractFile]]:
    """Return :func:`number_lines` output with file positions, and the batch's files in load order.

    Files in ``arquivo_id=N`` folders come first, ordered by id. The rest are ordered by
    modification time, then by path.
    """
    scan = _LineScan(lines, _with_id_from_path)
    arrival = F.min(
        F.when(~F.col("_file").rlike(_ID_FOLDER_PATTERN), F.struct("_written", "_file"))
    )
    files = (
        scan.splits.groupBy(FILE_ID)
        .agg(F.min("_file"), arrival.alias("arrival"))
        .collect()
    )
    files.sort(key=lambda file: (file.arrival or (), file[FILE_ID]))
    ordered_files = [ExtractFile(file_id, path) for file_id, path, _ in files]
    return scan.parsed(dialect, [file.file_id for file in ordered_files]), ordered_files


def find_missing_files(
    spark: SparkSession, files: Sequence[ExtractFile]
) -> list[ExtractFile]:
    """Return the extracts that do not exist or contain zero bytes."""
    return [file for file in files if not folders.list_data_files(spark, file.path)]


def read_files(
    spark: SparkSession,
    files: Sequence[ExtractFile],
    dialect: Dialect = DEFAULT_DIALECT,
    load_order: Sequence[int] | None = None,
) -> DataFrame:
    """Read the given extracts in one scan, raising ``FileNotFoundError`` if any is missing.

    Returns the file id, the line number, the twelve fields and ``broken_line``, which holds the raw
    text of a corrupt record and is null otherwise. If ``load_order`` is given, each row also gets
    the position of its file id in that sequence.
    """
    parts_by_file = {file: folders.list_data_files(spark, file.path) for file in files}
    if missing := [
        file.path for file, file_parts in parts_by_file.items() if not file_parts
    ]:
        raise FileNotFoundError(", ".join(missing))
    parts = [
        (part, file.file_id)
        for file, file_parts in parts_by_file.items()
        for part in file_parts
    ]
    file_ids = literal_table(spark, parts, {"_file": "string", FILE_ID: "bigint"})
    paths = sorted({folders.literal(part) for part, _ in parts})
    lines = _with_splits(spark.read.text(paths, lineSep=dialect.line_end))
    return _LineScan(lines, lambda splits: splits.join(file_ids, "_file")).parsed(
        dialect, load_order
    )


def read_folder(
    spark: SparkSession, folder: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read every extract under a folder, like :func:`read_files`."""
    text_df = spark.read.text(
        folder, lineSep=dialect.line_end, recursiveFileLookup=True
    )
    return number_lines(_with_splits(text_df, folder), dialect)


def stream_folder(
    spark: SparkSession, folder: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Stream the raw lines of extracts as they arrive in a folder.

    Pass each micro-batch to :func:`number_lines` with the same dialect.
    """
    text_df = spark.readStream.text(
        folder, lineSep=dialect.line_end, recursiveFileLookup=True
    )
    return _with_splits(text_df, folder)


def records(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the corrupt record column."""
    return lines.where(F.col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)


def broken_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(CORRUPT_RECORD).isNotNull())
