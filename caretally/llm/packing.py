"""Pack related documents into the same training sequence using lexical retrieval.

Documents are sorted by their most characteristic term and range-partitioned into shards, so that a
shard holds documents on similar topics. Each shard has its own BM25 index. A sequence starts with a
seed document and is filled with the unused documents that score highest against it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm import frames
from caretally.llm.arrays import RaggedArray, lengths_to_offsets
from caretally.llm.bm25 import Bm25, InvertedIndex
from caretally.llm.frames import (
    arrow_function,
    map_batches,
    prepare_session,
    rebatch_by_weight,
    slice_batches,
    to_valid_utf8,
)
from caretally.llm.ranges import range_partition_and_sort
from caretally.llm.subwords import SubwordTokenizer
from caretally.sources.scratch import materialize

# Per-document index overhead, in tokens. This bounds the number of very short documents per shard.
_DOCUMENT_OVERHEAD = 128
_INDEXES_PER_TASK = 4
_PIECE_FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _fit_bm25(tokens_df: DataFrame, tokenizer: SubwordTokenizer) -> Bm25:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(tokenizer.size, np.int64)
        num_docs = 0
        num_tokens = 0
        for batch in slice_batches(batches, "ids"):
            ids = RaggedArray.from_binary(batch["ids"], tokenizer.kind)
            doc_freqs += np.bincount(ids.tally()[0].values, minlength=tokenizer.size)
            num_docs = num_docs + len(ids)
            num_tokens = num_tokens + len(ids.values)
        yield frames.to_sparse_rows(np.append(doc_freqs, [num_docs, num_tokens]))

    partial_counts_df = map_batches(
        tokens_df.select("ids"), compute_stats, frames.SPARSE_VECTOR_SCHEMA
    )
    counts = frames.sum_sparse_vectors(partial_counts_df, tokenizer.size + 2)
    return Bm25.from_counts(counts[:-2], *counts[-2:].tolist())


def fill_windows(
    index: InvertedIndex, lengths: list[int], window: int, query_terms: int
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Yield (doc_idx, start, length, sequence_id, offset, score) until every token is packed.

    A document that overflows a window is split, and its remainder seeds the next window.
    """
    used_mask = np.zeros(len(lengths))
    num_unused = len(lengths)
    doc_idx = None
    start = 0
    sequence_id = 0
    while num_unused or doc_idx is not None:
        if doc_idx is None:
            doc_idx = int(used_mask.argmax())
        seed_idx = doc_idx
        scores = None
        offset = 0
        score = np.nan
        while offset < window and (num_unused or doc_idx is not None):
            if doc_idx is None:
                if scores is None:
                    scores = index.scores_like(seed_idx, query_terms) + used_mask
                doc_idx = int(scores.argmax())
                score, scores[doc_idx] = scores[doc_idx], -np.inf
            if start == 0:
                used_mask[doc_idx], num_unused = -np.inf, num_unused - 1
            length = min(lengths[doc_idx] - start, window - offset)
            yield doc_idx, start, length, sequence_id, offset, score
            start, offset = start + length, offset + length
            if start == lengths[doc_idx]:
                doc_idx, start = None, 0
        sequence_id += 1


def _pack_range(
    scoring: Bm25,
    kind: np.dtype,
    window: int,
    query_terms: int,
    shard_tokens: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = 0
    for shard in rebatch_by_weight(batches, "weight", shard_tokens):
        ids = RaggedArray.from_binary(shard["ids"], kind)
        index = InvertedIndex(ids, scoring)
        pieces = fill_windows(index, ids.lengths.tolist(), window, query_terms)
        doc_indices, starts, lengths, sequence_ids, offsets, scores = map(
            np.array, zip(*pieces)
        )
        ids_int32, flat_starts = (
            ids.values.astype("<i4"),
            ids.offsets[doc_indices] + starts,
        )
        piece_tokens = [
            ids_int32[pos : pos + length] for pos, length in zip(flat_starts, lengths)
        ]
        columns = {
            "doc_id": shard["doc_id"].combine_chunks().take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids_crc32": pa.array(map(zlib.crc32, piece_tokens), pa.int64()),
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + base_sequence_id
            + sequence_ids,
            "offset": offsets,
            "bm25": pa.array(scores, mask=offsets == 0),
        }
        if with_ids:
            columns["ids"] = RaggedArray(
                np.concatenate(piece_tokens), lengths_to_offsets(lengths)
            ).to_lists()
        yield pa.record_batch(columns)
        base_sequence_id += sequence_ids[-1] + 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 4096,
    query_terms: int = 32,
    shard_tokens: int = 1 << 22,
    with_ids: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens and return one row per piece.

    A piece is a span of ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. It is placed in ``sequence_id`` at ``offset``. ``bm25`` is its
    score against that sequence's seed, or null for the seed itself. ``ids_crc32`` is the checksum
    of its ``ids`` as little-endian 32-bit integers. Only the last sequence of each shard (about
    ``shard_tokens`` tokens) can be partially filled. Sequence ids are not contiguous.

    Terms are token ids, weighted by their frequency in the whole corpus, and a seed's query is its
    top ``query_terms`` terms by weight. Ties are broken by document order within the shard. The
    result does not depend on input order or partitioning.

    A null or empty text is just the EOS token, and a long text spans multiple sequences. Rows with
    null or duplicate keys are still packed. Other columns are ignored. Empty input returns no rows.
    """
    tokenizer = SubwordTokenizer.load(
        prepare_session(documents.sparkSession), tokenizer_file
    )
    dtype = tokenizer.kind
    encoded_df = documents.select(
        F.col(key).cast("long").alias("doc_id"),
        tokenizer.packed_ids(to_valid_utf8(text), end_id).alias("ids"),
    )
    weight = (F.length("ids") / dtype.itemsize).cast("long") + _DOCUMENT_OVERHEAD
    tokens_df = materialize(
        encoded_df.withColumns({"weight": weight, "draw": F.xxhash64("*")})
    )
    bm25 = _fit_bm25(tokens_df, tokenizer)

    def get_top_terms(column: pa.Array) -> pa.Array:
        return pa.array(
            bm25.leading_terms(RaggedArray.from_binary(column, dtype)).astype(np.int64)
        )

    partitioned_df = range_partition_and_sort(
        tokens_df,
        F.struct(arrow_function(get_top_terms, "long")("ids").alias("subject"), "draw"),
        weight=F.col("weight"),
        draw=F.col("draw"),
        shard_weight=_INDEXES_PER_TASK * shard_tokens,
    )
    fields = [f"{name} long" for name in ("doc_id", *_PIECE_FIELDS)] + ["bm25 double"]
    return map_batches(
        partitioned_df,
        partial(_pack_range, bm25, dtype, window, query_terms, shard_tokens, with_ids),
        ", ".join(fields + ["ids array<int>"] * with_ids),
    )


def assemble_sequences(
    pieces_df: DataFrame, *, pad_id: int, window: int = 4096
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and ``piece_lengths`` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.flatten(F.col("pieces.ids"))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.concat(ids, F.array_repeat(F.lit(pad_id), window - F.size(ids))).alias(
                "ids"
            ),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )
