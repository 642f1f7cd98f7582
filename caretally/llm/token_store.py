"""Token ids stored in flat binary files, with constant-time document lookup by key.

A store is a directory containing:

- ``tokens-*.bin``: raw little-endian token ids, sorted by document key. A trainer can mmap them.
- ``index-*.mph``: the index for one partition of the keys: an eight-byte length prefix, a
  serialised minimal perfect hash function, and one ``SLOT_DTYPE`` record per key.
- ``keys/``: the keys as Parquet, for full scans.
- ``manifest.json``: the token id dtype and the file names. It is written last.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm import files
from caretally.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    split_by_weight,
)
from caretally.llm.frames import prepare_session, rebatch_by_weight, to_valid_utf8
from caretally.llm.perfect_hash import PerfectHash, compute_fingerprints
from caretally.llm.ranges import nulls_last_sort_key, range_partition_and_sort
from caretally.llm.subwords import ENCODING_SLICE_BYTES, SubwordTokenizer
from caretally.sources import folders
from caretally.sources.literals import literal_array
from caretally.sources.scratch import materialize, scope

# Offset and length are measured in tokens.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("length", "<u4")]
)

_ROW_BYTES = 16
_IDS_PER_READ = 1 << 20
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, length long"


def _to_key_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [rows["doc_id"].fill_null(0).to_numpy(), rows["repeat"].to_numpy()]
    )


def _assign_index_partition(num_partitions: int) -> Column:
    """Return each key's index partition. Must match the hashing in :meth:`TokenStore.get`."""
    key_string = F.concat_ws(":", F.coalesce("doc_id", F.lit(0)), "repeat")
    return (F.crc32(key_string) % num_partitions).cast("int")


class _IndexFile:
    """Index file reader that loads the hash function into memory and leaves the slots on disk."""

    def __init__(self, path: str):
        self._path = path
        with files.open_file(path) as file:
            length = int.from_bytes(file.read(8), "little")
            self._function = PerfectHash.from_bytes(file.read(length))
            self._slots_at = 8 + length

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that are stored, and their slots, in a single read."""
        slot_ids = self._function.slots(keys)
        candidates = np.flatnonzero(slot_ids >= 0)
        if not len(candidates):
            return candidates, np.zeros(0, SLOT_DTYPE)
        low = int(slot_ids[candidates].min())
        high = int(slot_ids.max()) + 1
        size = SLOT_DTYPE.itemsize
        with files.open_file(self._path) as file:
            content = file.read_at((high - low) * size, self._slots_at + low * size)
        slots = np.frombuffer(content, SLOT_DTYPE)[slot_ids[candidates] - low]
        is_match = slots["fingerprint"] == compute_fingerprints(keys[candidates])
        return candidates[is_match], slots[is_match]


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed token store. ``starts`` holds each shard's global token offset."""

    folder: str
    kind: str
    shards: list[str | None]
    starts: list[int]
    indexes: list[str]
    keys: str

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        with files.open_file(f"{folder}/manifest.json") as file:
            return cls(folder, **json.loads(file.read()))

    @cached_property
    def _opened(self) -> dict[int, _IndexFile]:
        return {}

    def _index(self, partition_id: int) -> _IndexFile:
        return _IndexFile(f"{self.folder}/{self.indexes[partition_id]}")

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the token ids in the given spans of a shard, coalescing adjacent reads."""
        itemsize = np.dtype(self.kind).itemsize
        starts = offsets * itemsize
        ends = (offsets + lengths) * itemsize
        boundaries = [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1), len(offsets)]
        with files.open_file(f"{self.folder}/{self.shards[shard]}") as file:
            chunks = [
                file.read_at(int(ends[stop - 1] - starts[first]), int(starts[first]))
                for first, stop in pairwise(boundaries)
            ]
        return np.frombuffer(b"".join(chunks), self.kind, int(lengths.sum()))

    def get(self, key: int) -> np.ndarray | None:
        """Return the token ids of the key's first document, or None. Uses two reads and no Spark."""
        if not self.indexes:
            return None
        partition_id = zlib.crc32(f"{key}:0".encode()) % len(self.indexes)
        if partition_id not in self._opened:
            self._opened[partition_id] = self._index(partition_id)
        _, slots = self._opened[partition_id].locate(np.array([[key, 0]]))
        if not len(slots):
            return None
        return self._read(slots["shard"][0], slots["offset"], slots["length"])

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or self._index(batch["part"][0].as_py())
            row_indices, slots = index.locate(_to_key_matrix(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "shard": slots["shard"].astype(np.int32),
                    "offset": slots["offset"].astype(np.int64),
                    "length": slots["length"].astype(np.int64),
                }
            )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_weight(
                batch["length"].to_numpy(), _IDS_PER_READ
            ):
                rows = batch[start:stop]
                shard = batch["shard"][0].as_py()
                offsets = rows["offset"].to_numpy()
                lengths = rows["length"].to_numpy()
                token_ids = self._read(shard, offsets, lengths).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": self.starts[shard] + offsets,
                        "n_tokens": lengths,
                        "ids": RaggedArray(
                            token_ids, lengths_to_offsets(lengths)
                        ).to_binary(),
                    }
                )

    def _fetch(self, keys_df: DataFrame) -> DataFrame:
        prepare_session(keys_df.sparkSession)
        num_partitions = max(len(self.indexes), 1)
        return (
            keys_df.where(F.lit(bool(self.indexes)))
            .withColumn("part", _assign_index_partition(num_partitions))
            .repartitionById(num_partitions, "part")
            .mapInArrow(self._locate, _LOCATION_SCHEMA)
            .repartitionById(max(len(self.shards), 1), "shard")
            .sortWithinPartitions("offset")
            .mapInArrow(
                self._load, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def fetch(self, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return the first document matching each row's key. Null and unknown keys are dropped.

        The columns are ``doc_id``, ``start`` (the document's global token offset in the store),
        ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.
        """
        requested_df = keys_df.select(
            F.col(key).cast("long").alias("doc_id"), F.lit(0).alias("repeat")
        )
        return self._fetch(requested_df.where(F.col("doc_id").isNotNull()))

    def fetch_all(self, spark: SparkSession) -> DataFrame:
        """Fetch every document through the index, including those with null or duplicate keys."""
        reader = spark.read.schema("doc_id long, repeat long")
        return self._fetch(
            reader.parquet(folders.literal(f"{self.folder}/{self.keys}"))
        )


def _write_shard(
    folder: str,
    subwords: SubwordTokenizer,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield each document's location. Only the last row has the file name."""
    writer, locations, offset = None, None, 0
    for batch in rebatch_by_weight(batches, "weight", ENCODING_SLICE_BYTES):
        keys = batch["doc_id"].combine_chunks()
        is_first = is_run_start(keys.fill_null(0).to_numpy())
        if locations is None:
            writer = files.AtomicFileWriter(folder)
        else:
            is_first[0] = keys[0] != locations["doc_id"][-1]
            yield locations.append_column("file", pa.nulls(len(locations), pa.string()))
        token_ids = subwords.encode(batch["text"], end_id)
        writer.write(token_ids.values.tobytes())
        locations = pa.record_batch(
            {
                "doc_id": keys,
                "shard": batch["shard"].combine_chunks(),
                "offset": offset + token_ids.offsets[:-1],
                "length": token_ids.lengths,
                "first": pc.and_(is_first, keys.is_valid()),
            }
        )
        offset += len(token_ids.values)
    if locations is not None:
        file_name = writer.commit(f"tokens-{locations['shard'][0].as_py():05d}", ".bin")
        yield locations.append_column(
            "file", pa.array([None] * (len(locations) - 1) + [file_name])
        )


def _write_index(folder: str, partition_id: int, entries: pa.Table) -> str:
    keys = _to_key_matrix(entries)
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_ids = perfect_hash.slots(keys)
    slots["fingerprint"][slot_ids] = compute_fingerprints(keys)
    for name in ("offset", "shard", "length"):
        slots[name][slot_ids] = entries[name].to_numpy()
    writer = files.AtomicFileWriter(folder)
    header = perfect_hash.to_bytes()
    writer.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
    return writer.commit(f"index-{partition_id:05d}", ".mph")


def _write_indexes(
    entries_df: DataFrame, folder: str, num_partitions: int
) -> list[str]:
    def write_partition(partition_key: pa.Table, entries: pa.Table) -> pa.Table:
        partition_id = partition_key["part"][0].as_py()
        return pa.table(
            {
                "part": [partition_id],
                "file": [_write_index(folder, partition_id, entries)],
            }
        )

    partitions_df = entries_df.sparkSession.range(num_partitions).select(
        F.col("id").cast("int").alias("part")
    )
    grouped = entries_df.withColumn(
        "part", _assign_index_partition(max(num_partitions, 1))
    ).groupBy("part")
    files_df = (
        partitions_df.groupBy("part")
        .cogroup(grouped)
        .applyInArrow(write_partition, "part long, file string")
    )
    return [file_name for _, file_name in sorted(files_df.collect())]


def write_token_store(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 32 << 20,
    keys_per_index: int = 1 << 20,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending key order.

    Each shard covers about ``shard_bytes`` of text, or more if there would be too many shards. The
    write fails if the folder already has a manifest; an interrupted write can safely be rerun.

    A null or empty text encodes to just ``end_id``. Every row is stored: null keys sort last and
    duplicate keys sort by text hash. Other columns are ignored. Empty input gives an empty store.
    """
    spark = prepare_session(documents_df.sparkSession)
    if files.exists(f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer = SubwordTokenizer.load(spark, tokenizer_file)
    df = documents_df.select(
        F.col(key).cast("long").alias("doc_id"), to_valid_utf8(text).alias("text")
    )
    weight = F.octet_length("text").cast("long") + _ROW_BYTES
    df = df.withColumns({"weight": weight, "draw": F.xxhash64("doc_id", "text")})
    with scope(spark):
        sorted_df = range_partition_and_sort(
            df,
            nulls_last_sort_key(F.col("doc_id"), F.col("draw")),
            weight=F.col("weight"),
            draw=F.col("draw"),
            shard_weight=shard_bytes,
            keys_like=materialize(df.drop("text")),
        )
        write_shard = partial(_write_shard, folder, tokenizer, end_id)
        locations_df = materialize(
            sorted_df.mapInArrow(
                write_shard, f"{_LOCATION_SCHEMA}, first boolean, file string"
            )
        )

        last_row_by_shard = {
            row.shard: row
            for row in locations_df.where(F.col("file").isNotNull()).collect()
        }
        last_rows = [
            last_row_by_shard.get(shard)
            for shard in range(max(last_row_by_shard, default=-1) + 1)
        ]
        shard_offsets = [
            0,
            *accumulate(row.offset + row.length if row else 0 for row in last_rows),
        ]
        prev_shard_keys = literal_array(
            [None, *(row and row.doc_id for row in last_rows)], "long"
        )
        is_first = F.col("first") & ~F.col("doc_id").eqNullSafe(
            prev_shard_keys[F.col("shard")]
        )
        # Disambiguate null and duplicate keys by the document's position in the store.
        position = (
            literal_array(shard_offsets, "long")[F.col("shard")] + F.col("offset") + 1
        )
        entries_df = locations_df.withColumn(
            "repeat", F.when(is_first, 0).otherwise(position)
        ).drop("file")

        keys_path = f"keys/{uuid.uuid4().hex}"
        entries_df.select("doc_id", "repeat").write.parquet(f"{folder}/{keys_path}")
        index_files = _write_indexes(
            entries_df, folder, math.ceil(locations_df.count() / keys_per_index)
        )
    shard_files = [row and row.file for row in last_rows]
    store = TokenStore(
        folder,
        tokenizer.kind.str,
        shard_files,
        shard_offsets[:-1],
        index_files,
        keys_path,
    )
    manifest_writer = files.AtomicFileWriter(folder)
    metadata = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    manifest_writer.write(json.dumps(metadata, indent=1).encode())
    manifest_writer.commit_as("manifest.json")
    return store
