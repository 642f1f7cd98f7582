"""Read and write web pages as a folder of byte-for-byte reproducible WARC archives.

Pages are range-partitioned and sorted by id. Each task writes one shard, rolling over to a new file
whenever the next record would exceed the compressed size limit. Files are committed atomically,
and the folder is complete only once its manifest has been written.
"""

from __future__ import annotations

import base64
import gzip
import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caretally.llm import files, warc_records
from caretally.llm.frames import prepare_session
from caretally.llm.ranges import nulls_last_sort_key, range_partition_and_sort
from caretally.llm.warc_records import (
    CorruptArchiveError,
    build_compressed_record,
    record_id,
)
from caretally.operators.joins import lookup
from caretally.sources import folders
from caretally.sources.scratch import materialize, scope

_MANIFEST_NAME = "manifest.jsonl"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int64(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_BYTES = 512
_READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveFormat:
    """Options for writing archives.

    Attributes:
        file_bytes: Maximum compressed file size. A file with a single page may exceed it.
        shard_bytes: Target payload bytes per task. Increased if there would be too many shards.
        min_revisit_bytes: Payloads smaller than this are never deduplicated.
        date: The date on every record, set explicitly so that the output is reproducible.
    """

    file_bytes: int = 1 << 30
    shard_bytes: int = 24 << 20
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "text/html; charset=utf-8"
    gzip_level: int = 6


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_page_record(page: dict, copy: int, layout: ArchiveFormat) -> bytes:
    """Build a page's WARC record. ``copy`` is its zero-based index among duplicate rows."""
    original = page["original"]
    digest = base64.b32encode(page["sha1"]).decode()
    is_revisit = page["payload"] is None or (copy > 0 and original is not None)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"], digest, copy),
        "WARC-Date": layout.date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page["page_id"],
    }
    http_header = warc_records.build_http_header(page["size"], layout.content_type)
    if not is_revisit:
        return build_compressed_record(
            fields, http_header + page["payload"], layout.gzip_level
        )
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": record_id(original["page_id"], original["url"], digest, 0),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": layout.date,
        "Refers-To-Page-Id": original["page_id"],
    }
    return build_compressed_record(fields, http_header, layout.gzip_level)


class _ArchiveWriter:
    """Writer for a single WARC file, which starts with a ``warcinfo`` record."""

    def __init__(self, folder: str, shard: int, file_index: int, layout: ArchiveFormat):
        self.file = files.AtomicFileWriter(folder)
        self._stem = f"pages-{shard:05d}-{file_index:05d}"
        self._entry = {"shard": shard, "records": 0}
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(self._stem, layout.date),
            "WARC-Date": layout.date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = b"software: caretally\r\nformat: WARC File Format 1.1\r\n"
        self.file.write(build_compressed_record(fields, warcinfo, layout.gzip_level))

    def add(self, page_id: int | None, record: bytes) -> None:
        self.file.write(record)
        self._entry.setdefault("first_page_id", page_id)
        self._entry |= {"last_page_id": page_id, "records": self._entry["records"] + 1}

    def commit(self) -> pa.RecordBatch:
        """Commit the file under its final name and return its manifest entry."""
        name = self.file.commit(self._stem, ".warc.gz")
        entry = {
            **self._entry,
            "file": name,
            "bytes": self.file.size,
            "sha256": self.file.sha256,
        }
        return pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _write_shard(
    folder: str, layout: ArchiveFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer, file_index = None, 0
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, duplicates in groupby(pages, itemgetter("page_id", "url", "sha1")):
        for duplicate_index, page in enumerate(duplicates):
            record = _build_page_record(page, duplicate_index, layout)
            if writer and writer.file.size + len(record) > layout.file_bytes:
                yield writer.commit()
                writer, file_index = None, file_index + 1
            writer = writer or _ArchiveWriter(folder, page["shard"], file_index, layout)
            writer.add(page["page_id"], record)
    if writer:
        yield writer.commit()


def write_archives(
    pages_df: DataFrame,
    folder: str,
    layout: ArchiveFormat = ArchiveFormat(),
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Write one WARC record per page and return the manifest.

    Payloads are deduplicated: the page with the smallest id gets a ``response`` record and the rest
    get ``revisit`` records, whose payloads are dropped before the sort. The write fails if the
    folder already has a manifest; an interrupted write can safely be rerun.

    A null payload is treated as empty. A null or empty URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Null ids sort last and ties are broken by row hash. Duplicate
    rows each get a record. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = prepare_session(pages_df.sparkSession)
    if files.exists(f"{folder}/{_MANIFEST_NAME}"):
        raise FileExistsError(f"{folder} already holds archives")
    df = pages_df.select(
        F.col(key).cast("long").alias("page_id"),
        F.make_valid_utf8(F.col(url).cast("string")).alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.length("payload")})
    row_hash = F.xxhash64("page_id", "url", "sha1")
    sort_key = nulls_last_sort_key(F.col("page_id"), row_hash)
    with scope(spark):
        metadata_df = materialize(df.drop("payload"))
        first_page = F.min(F.struct(sort_key.alias("order"), "page_id", "url"))
        originals_df = materialize(
            metadata_df.where(F.col("size") >= layout.min_revisit_bytes)
            .groupBy("sha1")
            .agg(first_page.alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .drop("copies")
        )
        is_response = F.col("original").isNull() | (F.col("original.order") == sort_key)
        records_df = lookup(
            df, originals_df, "sha1", "left", spread_by="page_id", keys_like=metadata_df
        )
        sorted_df = range_partition_and_sort(
            records_df.withColumn("payload", F.when(is_response, F.col("payload"))),
            sort_key,
            weight=F.col("size").cast("long") + _HEADER_BYTES,
            draw=row_hash,
            shard_weight=layout.shard_bytes,
            keys_like=metadata_df,
        )
        write_shard = partial(_write_shard, folder, layout)
        entries_df = materialize(
            sorted_df.mapInArrow(write_shard, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        manifest_writer = files.AtomicFileWriter(folder)
        for entry in entries_df.orderBy("file").toLocalIterator():
            manifest_writer.write(json.dumps(entry.asDict()).encode() + b"\n")
        manifest_writer.commit_as(_MANIFEST_NAME)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed write, with one row per archive."""
    if not files.exists(f"{folder}/{_MANIFEST_NAME}"):
        raise FileNotFoundError(f"{folder} has no manifest of archives")
    reader = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
    return reader.json(folders.literal(f"{folder}/{_MANIFEST_NAME}"))


def _parse_page_record(fields: dict[str, str], block: bytes, file: str) -> dict:
    http_headers, body = warc_records.parse_http_message(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response and warc_records.base32_sha1(body) != digest:
        raise CorruptArchiveError(
            f"The payload of {fields['warc-record-id']} was altered"
        )
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "file": file,
        "payload": body if is_response else None,
    }


def _read_archive(folder: str, entry: dict) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes, num_records = [], 0, 0
    with files.open_file(f"{folder}/{entry['file']}") as file, gzip.open(
        file
    ) as stream:
        for fields, block in warc_records.read_records(stream):
            if fields["warc-type"] != "warcinfo":
                pages.append(_parse_page_record(fields, block, entry["file"]))
                buffered_bytes, num_records = (
                    buffered_bytes + len(block) + _HEADER_BYTES,
                    num_records + 1,
                )
            if buffered_bytes > _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
        if (num_records, file.size()) != (entry["records"], entry["bytes"]):
            raise CorruptArchiveError(
                f"{entry['file']} differs from its entry in the manifest"
            )
    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records of all archives in the manifest, verifying every digest.

    A revisit record has a null ``payload`` but carries the size and digest of the original.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_archive(folder, entry)

    manifest_df = read_manifest(prepare_session(spark), folder)
    num_shards = (manifest_df.agg(F.max("shard")).first()[0] or 0) + 1
    partitioned_df = manifest_df.repartitionById(num_shards, F.col("shard").cast("int"))
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_PAGE_SCHEMA))
