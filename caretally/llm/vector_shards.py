"""Partition vectors into overlapping, size-bounded shards that co-locate near neighbours.

An oversized cell is split around centroids fitted on a sample of it, assigning each vector to its
few nearest centroids. This repeats while cells keep shrinking. A cell that cannot be split, such as
a cluster of near-duplicates, is divided into random chunks. Each pair of chunks then forms a shard,
so no pair of vectors in the cell is missed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import RaggedArray
from caretally.llm.flat_graph import compute_centroids
from caretally.llm.frames import hash_to_uniform
from caretally.operators.joins import lookup
from caretally.sources.scratch import materialize

_MAX_CENTROIDS = 64
_SAMPLES_PER_CELL = 4096
_ROWS_PER_ASSIGNMENT = 1 << 14
# A cell is split again only if it has less than this fraction of its parent cell's rows.
_SPLIT_PROGRESS_RATIO = 0.7


def to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalise the ``vector`` column. Vectors must be non-zero and of equal dimension."""
    vectors = (
        RaggedArray.from_lists(rows["vector"])
        .values.astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split(
    assigned_df: DataFrame,
    oversized_df: DataFrame,
    shard_rows: int,
    overlap: int,
    min_cosine: float,
) -> DataFrame:
    """Reassign the rows of oversized cells to their nearest sub-cells."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        num_centroids = min(
            math.ceil(2 * overlap * sample["rows"][0].as_py() / shard_rows),
            _MAX_CENTROIDS,
        )
        vectors = to_unit_vectors(sample.sort_by("draw"))
        centroids = compute_centroids(
            vectors, max(num_centroids, 4 * overlap), min_cosine
        )
        return sample.select(["cell", "rows"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def assign_to_centroids(rows: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.append_column("centre", pa.array([], pa.int64()))
        vectors = to_unit_vectors(rows)
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        nearest = np.argsort(-vectors @ centroids.T, axis=1)[:, :overlap]
        replicas = rows.take(np.arange(len(rows)).repeat(nearest.shape[1]))
        return replicas.append_column("centre", pa.array(nearest.ravel()))

    join_oversized = partial(
        lookup, assigned_df, oversized_df, "cell", spread_by="node"
    )
    num_partitions = F.ceil(F.col("rows") / _ROWS_PER_ASSIGNMENT)
    centroids_df = materialize(
        join_oversized()
        .where(
            hash_to_uniform(F.xxhash64("cell", "draw")) * F.col("rows")
            < _SAMPLES_PER_CELL
        )
        .groupBy("cell")
        .applyInArrow(fit_centroids, "cell long, rows long, centres binary")
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_partitions - 1)))
    )
    salted_df = join_oversized().withColumn("part", F.pmod("draw", num_partitions))
    reassigned_df = (
        salted_df.groupBy("cell", "part")
        .cogroup(centroids_df.groupBy("cell", "part"))
        .applyInArrow(assign_to_centroids, f"{salted_df.schema.toDDL()}, centre long")
        .withColumns(
            {"cell": F.xxhash64("cell", "centre"), "parent_rows": F.col("rows")}
        )
    )
    return materialize(
        join_oversized("left_anti").unionByName(
            reassigned_df.select(*assigned_df.columns)
        )
    )


def assign_overlapping_shards(
    nodes_df: DataFrame, shard_rows: int, overlap: int, min_cosine: float
) -> DataFrame:
    """Return one row per node and assigned ``shard``. Each shard covers a single ``space``.

    Args:
        nodes_df: A unique ``node``, its ``space``, its ``vector`` and the vector's hash as ``draw``.
        overlap: Number of sub-cells each vector is assigned to at each split.
        min_cosine: Vectors with at least this cosine similarity should stay co-located.
    """
    assigned_df = nodes_df.withColumns(
        {"cell": F.col("space"), "parent_rows": F.lit(None).cast("long")}
    )
    while True:
        cell_sizes_df = assigned_df.groupBy("cell", "parent_rows").agg(
            F.count("*").alias("rows")
        )
        oversized_df = materialize(cell_sizes_df.where(F.col("rows") > shard_rows))
        is_splittable = F.coalesce(
            F.col("rows") < _SPLIT_PROGRESS_RATIO * F.col("parent_rows"), F.lit(True)
        )
        if oversized_df.where(is_splittable).isEmpty():
            break
        splittable_df = oversized_df.where(is_splittable).drop("parent_rows")
        assigned_df = _split(
            assigned_df, splittable_df, shard_rows, overlap, min_cosine
        )
    num_chunks = F.coalesce(F.ceil(2 * F.col("rows") / shard_rows), F.lit(2))
    chunk_id = F.pmod(F.xxhash64("draw", "cell"), num_chunks)
    shard = F.xxhash64(
        "cell", F.least(chunk_id, "other"), F.greatest(chunk_id, "other")
    )
    return (
        lookup(
            assigned_df,
            oversized_df.drop("parent_rows"),
            "cell",
            "left",
            spread_by="node",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .where(F.col("other") != chunk_id)
        .select(shard.alias("shard"), *nodes_df.columns)
    )
