"""Byte-level BPE encoding that applies merges to many words in one batch.

A typical encoder repeatedly finds the best pair within a single word. Here, all distinct words that
a worker has not seen yet share one linked list, with an inverted index from each adjacent pair to
its positions. Each merge is applied once, in rank order, at all of its positions, and only the
neighbouring pairs are reindexed. The token ids match those of ``tiktoken``.
"""

from __future__ import annotations

import base64
import heapq
import uuid
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from caretally.llm import files
from caretally.llm.arrays import (
    RaggedArray,
    find_sorted_indices,
    lengths_to_offsets,
    is_run_start,
)
from caretally.llm.frames import arrow_function, prepare_session, to_valid_utf8
from caretally.llm.subwords import PieceCache
from caretally.llm.workers import kept_for_stage

# Pre-tokenization pattern for the rank files: contractions, then runs of letters, digits, symbols
# or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = -1
# Each merge applied has a fixed overhead, so use large batches to amortize it.
_REPLAY_SLICE_BYTES = 16 << 20


class _PairIndex:
    """Inverted index from merge rank to positions. An entry goes stale if its pair changes."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NO_MERGE)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NO_MERGE) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted positions, skipping stale entries."""
        rank = heapq.heappop(self._ranks)
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(positions[self.rank_at[positions] == rank])
        return rank, positions[is_run_start(positions)]


def _drop_overlapping_pairs(
    positions: np.ndarray, next_positions: np.ndarray
) -> np.ndarray:
    """Where pairs overlap, as in ``aaaa``, keep every other one, starting from the left."""
    overlaps = np.append(False, positions[1:] == next_positions[:-1])
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
    ]


class MergeRanks:
    """A BPE vocabulary in which each token's id is also its merge rank."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.strip().splitlines())
        self._ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._word_end = max(self._ids.values()) + 1
        self._byte_ids = np.array([self._ids[bytes([byte])] for byte in range(256)])
        tokens_by_rank = {rank: token for token, rank in self._ids.items()}
        self._spellings = RaggedArray.from_binary(
            pa.array([tokens_by_rank.get(rank, b"") for rank in range(self._word_end)])
        )
        merges = sorted(
            (self._ids[token[:split]] << 32 | self._ids[token[split:]], rank)
            for token, rank in self._ids.items()
            for split in range(1, len(token))
            if token[:split] in self._ids and token[split:] in self._ids
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), _NO_MERGE])

    def _replay(self, words: RaggedArray) -> RaggedArray:
        """Apply all merges, in rank order, to each row of token ids."""
        padded = words.padded(self._word_end, after=1)
        ids = np.append(self._word_end, padded.values)
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        index, last_rank = _PairIndex(len(ids)), _NO_MERGE

        def index_pairs(positions: np.ndarray) -> None:
            pairs = ids[positions] << 32 | ids[next_pos[positions]]
            index.add(positions, self._merged[find_sorted_indices(self._pairs, pairs)])

        index_pairs(np.arange(len(ids) - 1))
        while index:
            rank, positions = index.pop()
            if not len(positions):
                continue
            if rank < last_rank:
                raise ValueError(
                    f"Token {rank} ranks before a token that it is made of"
                )
            positions, last_rank = (
                _drop_overlapping_pairs(positions, next_pos[positions]),
                rank,
            )
            removed = next_pos[positions]
            ids[positions], ids[removed], index.rank_at[removed] = (
                rank,
                self._word_end,
                _NO_MERGE,
            )
            next_pos[positions] = next_pos[removed]
            prev_pos[next_pos[positions]] = positions
            index_pairs(np.append(prev_pos[positions], positions))
        return padded.holding(ids[1:]).where(ids[1:] != self._word_end)

    def encode(self, texts: list[str]) -> RaggedArray:
        """Return the token ids of each text. Words already in the vocabulary are not split."""
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        encoded = pa.array(
            chain.from_iterable(matches), pa.binary()
        ).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.array([self._ids.get(word, -1) for word in words], int)
        word_bytes = RaggedArray.from_binary(encoded.dictionary)
        ids = self._byte_ids[word_bytes.values]
        mask = (word_ids < 0).repeat(word_bytes.lengths)
        known_starts = word_bytes.offsets[:-1][word_ids >= 0]
        ids[known_starts], mask[known_starts] = word_ids[word_ids >= 0], True
        merged = self._replay(word_bytes.holding(ids).where(mask)).take(
            encoded.indices.to_numpy()
        )
        word_counts = np.fromiter(map(len, matches), np.int64)
        return RaggedArray(
            merged.values, merged.offsets[lengths_to_offsets(word_counts)]
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        if ((ids.values < 0) | (ids.values >= self._word_end)).any():
            raise ValueError("An id is not in the vocabulary")
        token_bytes = self._spellings.take(ids.values)
        return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes and decodes columns using a ``.tiktoken`` rank file, without special tokens."""

    rank_file: Broadcast = field(compare=False)
    job: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairCodec:
        with files.open_file(path) as file:
            return cls(
                prepare_session(spark).sparkContext.broadcast(file.read()),
                uuid.uuid4().hex,
            )

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add an array column of token ids, in one pass without a shuffle.

        Null or empty text yields an empty array. Words are merged whole regardless of length; when
        identical pairs overlap, the leftmost is merged. Each input row produces one output row.
        Other columns pass through, except that an existing ``output_col`` is replaced.
        """

        def encode(texts: pa.Array) -> pa.Array:
            return _load_worker_codec(self)[1](
                RaggedArray.from_binary(texts)
            ).to_lists()

        ids = arrow_function(encode, "array<int>", _REPLAY_SLICE_BYTES)(
            to_valid_utf8(text_col)
        )
        return df.withColumn(output_col, ids)

    def decoded(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; an unknown id is an error."""

        def decode(column: pa.Array) -> pa.Array:
            return (
                _load_worker_codec(self)[0]
                .decode(RaggedArray.from_lists(column))
                .to_binary()
            )

        return arrow_function(decode, "binary")(ids)


@kept_for_stage
def _load_worker_codec(codec: BytePairCodec) -> tuple[MergeRanks, PieceCache]:
    ranks = MergeRanks(codec.rank_file.value)
    return ranks, PieceCache(ranks.encode, np.int32)


def pack_little_endian(ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian unsigned 32-bit integers."""

    def pack(column: pa.Array) -> pa.Array:
        rows = RaggedArray.from_lists(column)
        return rows.holding(rows.values.astype("<u4")).to_binary()

    return arrow_function(pack, "binary")(ids)
