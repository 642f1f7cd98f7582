"""An exact self-join of texts on the Jaccard similarity of their word shingles.

1. Each text's parity sketch is split into enough blocks for its size band that similar texts must
   match on at least one. Block keys are shuffled once, and keys unique to one text are dropped.
2. Each text prunes as many of its most frequent block keys as it can without losing matches, so
   common passages do not generate candidates.
3. Texts that still share keys are grouped into neighbourhoods (``hood``) and compared in tiles of
   bounded size: first by the Hamming distance of their sketches, then exactly.

Exact duplicates are treated as one text throughout, and candidate pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.arrays import (
    RaggedArray,
    factorize,
    mix,
    is_run_start,
    split_by_weight,
)
from caretally.llm.frames import (
    SLICE_BYTES,
    arrow_function,
    map_batches,
    prepare_session,
    get_row_sizes,
    slice_batches,
    to_valid_utf8,
)
from caretally.llm.parity_sketch import JaccardSimilarity
from caretally.llm.workers import releasing_memory
from caretally.operators.components import find_connected_components, follow
from caretally.operators.joins import lookup
from caretally.sources.literals import literal_array
from caretally.sources.scratch import materialize

TILE_SHINGLES = 1 << 20

_SHINGLES_PER_BUCKET = 1 << 21
# A tile's cost can be quadratic in its text count, so each text is weighted as at least
# 1 / _TEXTS_PER_TILE of a tile.
_TEXTS_PER_TILE = 512
_TILE_KEYS = ("hood", "low", "high")
_POSTING_FIELDS = ("key", "text_hash", "entry")
# An entry packs the number of prunable keys into these low bits and the band into the high bits.
_SPARE_BITS = 32
_SHARED_ELSEWHERE = -1


def _members(corpus: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def count_shingles(column: pa.Array) -> pa.Array:
        return pa.array(similarity.shingle_sets(column).lengths)

    return materialize(
        corpus.select(
            "doc_id",
            F.md5("text").alias("digest"),
            arrow_function(count_shingles, "long")("text").alias("n_shingles"),
        ).withColumn("row", F.monotonically_increasing_id())
    )


def _iter_postings(
    similarity: JaccardSimilarity, texts: pa.Array, text_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``_POSTING_FIELDS`` arrays in small slices, since shingling multiplies memory use."""
    for start, stop in split_by_weight(get_row_sizes(texts), SLICE_BYTES):
        shingles = similarity.shingle_sets(texts[start:stop])
        rows, bands = similarity.bands(shingles.lengths)
        keys, num_prunable = similarity.block_keys(shingles.take(rows), bands)
        row_hashes = text_hashes[start + rows]
        entries = bands << _SPARE_BITS | num_prunable
        yield keys.values, row_hashes.repeat(keys.lengths), entries.repeat(keys.lengths)


def _bucket_postings(
    similarity: JaccardSimilarity, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the postings of each slice of texts by block key, one row per bucket.

    A key repeated within a slice is already known to be shared. To avoid skew, its postings go to a
    salted bucket and a single marker goes to its unsalted bucket, which therefore receives at most
    one posting for that key per slice.
    """
    for batch in slice_batches(batches, "text", 4 << 20):
        text_hashes, unique_indices = np.unique(
            batch["text_hash"].to_numpy(), return_index=True
        )
        parts = _iter_postings(
            similarity, batch["text"].take(unique_indices), text_hashes
        )
        keys, posting_hashes, entries = map(np.concatenate, zip(*parts))
        codes, distinct_keys = factorize(keys)
        is_repeated = np.bincount(codes) > 1
        marker_keys = distinct_keys[is_repeated]
        sentinels = np.full(len(marker_keys), _SHARED_ELSEWHERE)
        postings = (
            np.append(keys, marker_keys).view(np.int64),
            np.append(posting_hashes, sentinels),
            np.append(entries, sentinels),
        )
        salted_keys = keys + is_repeated[codes] * mix(text_hashes[:1].view(np.uint64))
        bucket_ids = np.append(salted_keys, marker_keys) % np.uint64(buckets)
        bucket_ids = bucket_ids.astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        starts = np.flatnonzero(is_run_start(bucket_ids))
        packed = [
            RaggedArray(field[order], np.append(starts, len(order)))
            for field in postings
        ]
        yield pa.record_batch(
            [
                pa.array(bucket_ids[starts], pa.int64()),
                *[field.to_lists() for field in packed],
            ],
            ["bucket", *_POSTING_FIELDS],
        )


def _filter_shared_postings(bucket: pa.Table) -> pa.Table:
    """Return the postings whose key occurs in more than one text."""
    columns = bucket.select(_POSTING_FIELDS).columns
    keys, text_hashes, entries = (
        RaggedArray.from_lists(column).values for column in columns
    )
    order = np.argsort(keys)
    runs = RaggedArray(
        text_hashes[order],
        np.append(np.flatnonzero(is_run_start(keys[order])), len(keys)),
    )
    shared = order[
        (runs.reduce(np.minimum) != runs.reduce(np.maximum)).repeat(runs.lengths)
    ]
    shared = np.sort(shared[entries[shared] != _SHARED_ELSEWHERE])
    return pa.table(
        [keys[shared], text_hashes[shared], entries[shared]], _POSTING_FIELDS
    )


def _assign_chunk(num_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("hood", "text_hash"), F.col(num_chunks_col))


@dataclass(frozen=True)
class _SimilarityJoin:
    """A similarity self-join over a corpus whose block keys are partitioned into ``buckets``."""

    corpus: DataFrame
    buckets: int
    similarity: JaccardSimilarity
    tile_shingles: int
    every_link: bool

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialize in at most ``buckets`` files, enough for data no larger than the postings."""
        return materialize(df.coalesce(self.buckets))

    def _hoods(self) -> DataFrame:
        """Return neighbourhood assignments as (``hood``, ``text_hash``, ``weight``) rows.

        Texts that share a key share a neighbourhood. Keys with the same minimum text hash are
        merged, so near-duplicates, which share hundreds of keys, land in only a few neighbourhoods.
        """

        def filter_bucket(bucket: pa.Table) -> pa.Table:
            with releasing_memory():
                return _filter_shared_postings(bucket)

        bucketed_df = map_batches(
            self.corpus.select("text", F.xxhash64("text").alias("text_hash")),
            partial(_bucket_postings, self.similarity, self.buckets),
            "bucket long, key array<long>, text_hash array<long>, entry array<long>",
        )
        shared_postings_df = self._stored(
            bucketed_df.groupBy("bucket")
            .applyInArrow(filter_bucket, "key long, text_hash long, entry long")
            .distinct()
        )
        agg_exprs = F.count("*").alias("holders"), F.min("text_hash").alias("first")
        key_stats_df = self._stored(shared_postings_df.groupBy("key").agg(*agg_exprs))
        by_frequency = Window.partitionBy("text_hash", "entry").orderBy(
            F.desc("holders"), "key"
        )
        band = F.shiftright("entry", _SPARE_BITS).cast("int")
        weights = np.maximum(
            self.similarity.band_ends, self.tile_shingles // _TEXTS_PER_TILE
        )
        weight = literal_array(weights.tolist(), "long")[band]
        return self._stored(
            lookup(shared_postings_df, key_stats_df, "key", spread_by="text_hash")
            .withColumn("place", F.row_number().over(by_frequency))
            .where(F.col("place") > F.col("entry") % (1 << _SPARE_BITS))
            .select(
                F.xxhash64("first", band).alias("hood"),
                "text_hash",
                weight.alias("weight"),
            )
            .distinct()
        )

    def _seats_in_chunks(self, neighbourhoods_df: DataFrame) -> DataFrame:
        """Assign each text to one chunk per neighbourhood, and the anchor text to every chunk."""
        num_chunks = F.least(
            F.ceil(F.sum("weight") / self.tile_shingles), F.count("*") - 1
        )
        agg_exprs = num_chunks.alias("chunks"), F.min("text_hash").alias("anchor")
        layouts_df = self._stored(
            neighbourhoods_df.groupBy("hood").agg(*agg_exprs).where(F.col("chunks") > 0)
        )
        chunk_ids = F.when(
            F.col("text_hash") == F.col("anchor"),
            F.sequence(F.lit(0), F.col("chunks") - 1),
        ).otherwise(F.array(_assign_chunk("chunks")))
        return self._stored(
            lookup(neighbourhoods_df, layouts_df, "hood", spread_by="text_hash")
            .select(
                "hood",
                "text_hash",
                "weight",
                "chunks",
                F.explode(chunk_ids).alias("low"),
            )
            .withColumn("high", F.col("low"))
        )

    def _seats_across_chunks(self, oversized_df: DataFrame) -> DataFrame:
        """Assign tiles covering all pairs in a neighbourhood, except within its largest group."""
        sizes_df = oversized_df.groupBy("hood", "group").agg(
            F.sum("weight").alias("weight")
        )
        layouts_df = sizes_df.groupBy("hood").agg(
            F.max(F.struct("weight", "group"))["group"].alias("largest"),
            F.ceil(F.max("weight") * 2 / self.tile_shingles).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) * 2 / self.tile_shingles).alias(
                "outer"
            ),
        )
        in_largest = F.col("group") == F.col("largest")
        outer = F.col("outer")
        chunk = F.when(in_largest, outer + _assign_chunk("inner")).otherwise(
            _assign_chunk("outer")
        )
        num_paired_chunks = F.when(in_largest, outer).otherwise(outer + F.col("inner"))
        pair = F.least("chunk", "other").alias("low"), F.greatest(
            "chunk", "other"
        ).alias("high")
        return materialize(
            lookup(
                oversized_df,
                self._stored(layouts_df.where(outer > 0)),
                "hood",
                spread_by="text_hash",
            )
            .withColumn("chunk", chunk)
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_chunks - 1)))
            .select("hood", "text_hash", *pair)
        )

    def _compare(
        self, assignments_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Join candidate texts to their tile assignments and verify the links within each tile."""
        similarity = self.similarity
        every_link = self.every_link

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("digest")
            shingles = similarity.shingle_sets(tile["text"])
            groups = (
                tile["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            links = list(similarity.links(shingles, None if every_link else groups))
            left_idx, right_idx, scores = np.array(links).reshape(-1, 3).T
            left, right = (
                tile["digest"].take(idx.astype(np.int64))
                for idx in (left_idx, right_idx)
            )
            return pa.table({"left": left, "right": right, "jaccard": scores})

        assignments_df = assignments_df.select(*_TILE_KEYS, "text_hash")
        return materialize(
            lookup(candidates_df, assignments_df, "text_hash", spread_by="digest")
            .select(*_TILE_KEYS, "digest", "group", "text")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(compare_tile, "left string, right string, jaccard double")
        )

    def links(self) -> DataFrame:
        """Return verified (``left``, ``right``, ``jaccard``) links between distinct text digests.

        A neighbourhood too large for one tile is first compared chunk by chunk. Texts connected in
        that pass are not compared again, so a large cluster of near-duplicates takes linear time.
        """
        assignments_df = self._seats_in_chunks(self._hoods())
        hashed_df = self.corpus.withColumn("text_hash", F.xxhash64("text"))
        candidates_df = self._stored(
            lookup(
                hashed_df,
                assignments_df.select("text_hash"),
                "text_hash",
                "left_semi",
                spread_by="doc_id",
            )
            .select("text_hash", "text", F.md5("text").alias("digest"))
            .dropDuplicates(["digest"])
        ).withColumn("group", F.col("digest"))
        links_df = self._compare(assignments_df, candidates_df)

        oversized_df = assignments_df.where(F.col("chunks") > 1).select(
            "hood", "text_hash", "weight"
        )
        if oversized_df.isEmpty():
            return links_df
        if not self.every_link:
            candidates_df = follow(
                candidates_df, "group", find_connected_components(links_df), "digest"
            )
        grouped_df = oversized_df.distinct().join(
            candidates_df.select("text_hash", "group"), "text_hash"
        )
        assignments_df = self._seats_across_chunks(self._stored(grouped_df))
        return links_df.unionByName(self._compare(assignments_df, candidates_df))


def _find_members_and_links(
    documents: DataFrame, key: str, text: str, similarity: JaccardSimilarity, **options
) -> tuple[DataFrame, DataFrame]:
    prepare_session(documents.sparkSession)
    corpus = documents.select(
        F.col(key).cast("long").alias("doc_id"), to_valid_utf8(text).alias("text")
    )
    members_df = _members(corpus, similarity)
    total_shingles = members_df.agg(F.sum("n_shingles")).first()[0] or 1
    num_buckets = math.ceil(total_shingles / _SHINGLES_PER_BUCKET)
    return (
        members_df,
        _SimilarityJoin(corpus, num_buckets, similarity, **options).links(),
    )


def group_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per document with its connected component in the similarity graph.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id),
    ``component_size``, ``kept`` (true for one row per component, which has that id) and ``digest``
    (the MD5 of the text). Words are split on ASCII whitespace, and only A to Z are lowercased.

    A text that is null or has no words has no shingles and forms its own component. Rows stay
    distinct even if their ids are duplicated or null; ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input returns no rows.
    """
    members_df, links_df = _find_members_and_links(
        documents, key, text, similarity, tile_shingles=tile_shingles, every_link=False
    )
    digest_group = F.when(F.col("n_shingles") > 0, F.col("digest"))
    initial_df = members_df.withColumn(
        "group", F.coalesce(digest_group, F.col("row").cast("string"))
    )
    grouped_df = follow(initial_df, "group", find_connected_components(links_df), "row")
    components_df = grouped_df.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "row")).alias(
            "first"
        ),
        F.count("*").alias("size"),
    )
    canonical_cols = F.col("first.doc_id").alias("first_id"), F.col("first.row").alias(
        "first"
    )
    components_df = materialize(
        components_df.where(F.col("size") > 1).select("group", "size", *canonical_cols)
    )
    return lookup(grouped_df, components_df, "group", "left", spread_by="row").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (F.coalesce("first", "row") == F.col("row")).alias("kept"),
        "digest",
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the mapping from documents to digests.

    Pairs are (``left``, ``right``, ``jaccard``) with the smaller digest on the left. The mapping is
    (``doc_id``, ``digest``, ``n_shingles``). See :func:`group_near_duplicates` for edge cases.
    """
    members_df, links_df = _find_members_and_links(
        documents, key, text, similarity, tile_shingles=tile_shingles, every_link=True
    )
    pair = F.least("left", "right").alias("left"), F.greatest("left", "right").alias(
        "right"
    )
    return links_df.select(*pair, "jaccard").distinct(), members_df.drop("row")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` keeps, with their columns unchanged.

    Rows with the same id and text are deduplicated to one arbitrary row, unless the text has no
    words, in which case all are kept.
    """
    components_df = group_near_duplicates(documents, similarity, key=key, text=text)

    def build_join_key(doc_id: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, doc_id.cast("long").cast("string")).alias(
            "identity"
        )

    duplicate_keys_df = materialize(
        components_df.where(F.col("component_size") > 1)
        .groupBy(build_join_key(F.col("doc_id"), F.col("digest")))
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .where(~F.col("all_stay"))
        .drop("all_stay")
    )
    keyed_df = documents.select(
        build_join_key(F.col(key), F.md5(to_valid_utf8(text))),
        F.struct("*").alias("row"),
    )
    deduped_df = lookup(
        keyed_df,
        duplicate_keys_df.select("identity"),
        "identity",
        "left_anti",
        spread_by="identity",
    )
    canonical_keys_df = duplicate_keys_df.where("one_stays").select("identity")
    if not canonical_keys_df.isEmpty():
        exact_duplicates_df = lookup(
            keyed_df, canonical_keys_df, "identity", "left_semi", spread_by="identity"
        )
        deduped_df = deduped_df.unionByName(
            exact_duplicates_df.dropDuplicates(["identity"])
        )
    return deduped_df.select("row.*")
