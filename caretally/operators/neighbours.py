"""Nearest neighbours by cosine similarity, without comparing all pairs.

An inverted file (IVF) index assigns the vectors to about sqrt(n) cells around k-means centroids.
Each query first probes its nearest few cells, then every other cell that could still contain a
better neighbour, so the result is within the tolerance for every vector and at any data size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import array_sum
from caretally.functions.text import digest
from caretally.operators import kernels
from caretally.operators.joins import lookup
from caretally.operators.ranking import top_per_group
from caretally.parallel import task_count
from caretally.sources.scratch import materialize

_INITIAL_PROBE_CELLS = 3
# Better centroids only speed up the search, so k-means need not converge.
_KMEANS_ITERATIONS = 5
_VECTORS_PER_TASK = 50_000
# Approximate maximum number of vectors per side that one task compares at a time.
_BLOCK_SIZE = 2048

_CELL_KEYS = ["space", "cell"]
_BLOCK_KEYS = [*_CELL_KEYS, "resident_part", "visitor_part"]
_VECTOR_COLUMNS = ["space", "direction", "axes", "weights"]
_MATCH_SCHEMA = "direction binary, peer string, similarity double"


def build_unit_vectors(amounts: DataFrame) -> DataFrame:
    """Build sparse unit vectors from positive (``space``, ``id``, ``axis``, ``amount``) rows.

    Unit vectors in the same space that are equal to nine decimals share a ``direction`` hash.
    """
    components = F.sort_array(F.collect_list(F.struct("axis", "amount")))
    squares = F.transform("parts.amount", lambda amount: F.pow(amount, 2))
    weights = F.transform(
        "parts.amount", lambda amount: F.bround(amount / F.col("length"), 9)
    )
    return materialize(
        amounts.groupBy("space", "id")
        .agg(components.alias("parts"))
        .withColumn("length", F.sqrt(array_sum(squares)))
        .select(
            "space", "id", F.col("parts.axis").alias("axes"), weights.alias("weights")
        )
        .withColumn("direction", digest(F.struct("space", "axes", "weights")))
    )


def _fit_centroids(vectors: DataFrame, width: int) -> np.ndarray:
    """Fit k-means on all vectors and return the centroids, normalized to unit length."""
    count = vectors.count()
    weights_by_axis = F.map_from_arrays("axes", "weights")
    axes = F.sequence(F.lit(0), F.lit(width - 1))
    dense = F.transform(
        axes, lambda axis: F.zeroifnull(F.try_element_at("parts", axis))
    )
    # K-means samples initial centroids by position, so partitioning and order must be deterministic.
    features_df = (
        vectors.repartition(math.ceil(count / _VECTORS_PER_TASK), "direction")
        .sortWithinPartitions("direction")
        .withColumn("parts", F.explode(F.array(weights_by_axis)))
        .select(array_to_vector(dense).alias("features"))
    )
    num_cells = max(math.isqrt(count), 2)
    kmeans = KMeans(k=num_cells, distanceMeasure="cosine", initMode="random", seed=1)
    centroids = np.array(
        kmeans.setMaxIter(_KMEANS_ITERATIONS).fit(features_df).clusterCenters()
    )
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _count_parts(name: str) -> Column:
    return F.ceil(F.count("*") / _BLOCK_SIZE).alias(name)


def _explode_part_ids(num_parts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_parts_col) - 1))


@dataclass(frozen=True)
class _IvfIndex:
    """Vectors assigned to their nearest cell (``residents``), with each cell's radius and part count."""

    centres: np.ndarray
    residents: DataFrame
    cells: DataFrame

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> _IvfIndex:
        centroids = _fit_centroids(vectors, width)
        schema = vectors.schema.toDDL()
        assign_cells = partial(kernels.home_cells, centroids)
        indexed_df = materialize(
            vectors.mapInArrow(assign_cells, f"{schema}, cell long, angle double")
        )
        cell_stats = F.max("angle").alias("radius"), _count_parts("resident_parts")
        return cls(
            centroids,
            indexed_df,
            materialize(indexed_df.groupBy(*_CELL_KEYS).agg(*cell_stats)),
        )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every cell in its space where similarity may exceed its ``floor``."""
        cells_by_space = self.cells.groupBy("space").agg(
            F.collect_list(F.struct("cell", "radius")).alias("cells")
        )
        queries_with_cells = lookup(
            queries, cells_by_space, "space", spread_by="direction"
        )
        return queries_with_cells.select(*_VECTOR_COLUMNS, "floor", "cells").mapInArrow(
            partial(kernels.cells_to_visit, self.centres),
            f"{queries.select(_VECTOR_COLUMNS).schema.toDDL()}, cell long, nearness long",
        )

    def search(self, probes: DataFrame, count: int) -> DataFrame:
        """Find the top ``count`` matches per probe and block. Large cells are split on both sides."""
        probes = materialize(probes)
        width = self.centres.shape[1]
        part_counts = materialize(
            probes.groupBy(*_CELL_KEYS)
            .agg(_count_parts("visitor_parts"))
            .join(self.cells, _CELL_KEYS)
        )

        def group_by_block(
            df: DataFrame, key: str, hashed_col: str, replicated_col: str
        ):
            blocks_df = lookup(df, part_counts, _CELL_KEYS, spread_by=key).select(
                *[
                    F.col(name).alias(name)
                    for name in (*_CELL_KEYS, key, "axes", "weights")
                ],
                F.pmod(F.hash(key), F.col(f"{hashed_col}s")).alias(hashed_col),
                _explode_part_ids(f"{replicated_col}s").alias(replicated_col),
            )
            return blocks_df.repartition(
                task_count(df.sparkSession), *_BLOCK_KEYS
            ).groupBy(*_BLOCK_KEYS)

        def search_block(left: pa.Table, right: pa.Table) -> pa.Table:
            return kernels.find_top_k_matches(left, right.sort_by("id"), width, count)

        query_blocks = group_by_block(
            probes, "direction", "visitor_part", "resident_part"
        )
        index_blocks = group_by_block(
            self.residents, "id", "resident_part", "visitor_part"
        )
        return query_blocks.cogroup(index_blocks).applyInArrow(
            search_block, _MATCH_SCHEMA
        )


def _keep_top_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(matches, ["direction"], [F.desc("similarity"), "peer"], count)


def search(
    queries: DataFrame, vectors: DataFrame, width: int, count: int, tolerance: float = 0
) -> DataFrame:
    """Return each query's ``space``, ``id`` and nearest vectors in that space (``found``, best first).

    Both inputs come from :func:`build_unit_vectors`. Each match has a ``peer`` and its exact
    ``similarity``, which is within the tolerance of the best possible at that rank. Queries are
    deduplicated by direction, and at most ``count`` vectors per direction are indexed, so a large
    group of duplicates costs no more than a small one.
    """
    if vectors.isEmpty():
        null_matches = F.lit(None).cast(
            "array<struct<rank_no int, peer string, similarity double>>"
        )
        return queries.select("space", "id", null_matches.alias("found")).limit(0)
    index = _IvfIndex.of(
        materialize(top_per_group(vectors, ["direction"], ["id"], count)), width
    )
    distinct_queries = queries.select(_VECTOR_COLUMNS).distinct()
    is_initial_probe = F.col("nearness") < _INITIAL_PROBE_CELLS
    no_threshold = F.lit(-1.0)

    initial_probes = index.visits(
        distinct_queries.withColumn("floor", no_threshold)
    ).where(is_initial_probe)
    initial_matches = materialize(
        _keep_top_matches(index.search(initial_probes, count), count)
    )
    kth_matches = initial_matches.where(F.col("rank_no") == count)
    bounded_queries = distinct_queries.join(
        kth_matches, "direction", "left"
    ).withColumn("floor", F.coalesce(F.col("similarity") + tolerance, no_threshold))
    extra_matches = index.search(
        index.visits(bounded_queries).where(~is_initial_probe), count
    )

    sorted_matches = F.sort_array(
        F.collect_list(F.struct("rank_no", "peer", "similarity"))
    )
    top_matches = _keep_top_matches(
        initial_matches.drop("rank_no").unionByName(extra_matches), count
    )
    neighbours = materialize(
        top_matches.groupBy("direction").agg(sorted_matches.alias("found"))
    )
    return lookup(queries, neighbours, "direction", spread_by="id").select(
        "space", "id", "found"
    )


def find_nearest_neighbours(
    amounts: DataFrame, width: int, count: int, tolerance: float = 0.0199
) -> DataFrame:
    """Return ``count`` neighbours per ``id`` as ``peer``, with ``rank_no`` and exact ``similarity``."""
    vectors = build_unit_vectors(amounts.withColumn("space", F.lit(0)))
    # Search for one extra neighbour, because a vector may match itself.
    neighbours = F.slice(
        F.filter("found", lambda entry: entry["peer"] != F.col("id")), 1, count
    )
    return (
        search(vectors, vectors, width, count + 1, tolerance)
        .select("id", F.posexplode(neighbours).alias("place", "entry"))
        .select(
            "id",
            (F.col("place") + 1).alias("rank_no"),
            "entry.peer",
            "entry.similarity",
        )
    )
