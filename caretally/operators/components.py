"""Connected components of a graph."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.joins import lookup
from caretally.parallel import run_concurrently
from caretally.sources.scratch import materialize

_STEPS_PER_PASS = 3
_EDGES_PER_TASK = 100_000


def _advance_to_parent(
    df: DataFrame, column: str, parents: DataFrame, spread_by: str
) -> DataFrame:
    parent_lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("_next")
    )
    joined = lookup(df, parent_lookup, column, "left", spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_next", column))


def follow(df: DataFrame, column: str, parents: DataFrame, spread_by: str) -> DataFrame:
    """Replace each value in the column with its parent, if it has one."""
    return _advance_to_parent(df, column, parents, spread_by).select(*df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root. Each pass divides the depth by four."""
    while True:
        compressed = parents
        for _ in range(_STEPS_PER_PASS):
            compressed = _advance_to_parent(
                compressed.drop("_next"), "parent", parents, "node"
            )
        compressed = materialize(compressed)
        parents = compressed.select("node", "parent")
        if compressed.where(F.col("_next").isNotNull()).isEmpty():
            return parents


def _deduplicate_edges(edges: DataFrame, tasks: int) -> DataFrame:
    """Drop self-loops and duplicates, orienting each edge from its larger node to its smaller."""
    endpoints = F.greatest("left", "right").alias("left"), F.least(
        "left", "right"
    ).alias("right")
    distinct_edges = (
        edges.where(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )
    return materialize(distinct_edges.coalesce(tasks))


def _contract_edges(edges: DataFrame, parents: DataFrame, tasks: int) -> DataFrame:
    left_contracted = follow(edges, "left", parents, "right")
    return _deduplicate_edges(follow(left_contracted, "right", parents, "left"), tasks)


def _choose_partition_count(edges: DataFrame) -> int:
    """Scale the partition count to the edge count, so a shrinking graph writes fewer files."""
    return math.ceil(edges.count() / _EDGES_PER_TASK)


def _merged(roots: DataFrame | None, parents: DataFrame) -> DataFrame:
    if roots is None:
        return parents
    return materialize(follow(roots, "parent", parents, "node").unionByName(parents))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of (``left``, ``right``) edges to its component's minimum as ``parent``.

    The minimum node has no row itself. Each pass links every node to its smallest neighbour and
    contracts the resulting trees, which at least halves the node count every two passes. A chain
    of any length therefore takes O(log n) passes, and no adjacency list is ever collected.
    The edges are read twice, so materialize them if they are expensive to compute.
    """
    edges = _deduplicate_edges(edges, max(_choose_partition_count(edges), 1))
    roots = None
    while num_partitions := _choose_partition_count(edges):
        min_neighbours = edges.groupBy(F.col("left").alias("node")).agg(
            F.min("right").alias("parent")
        )
        parents = _compress_paths(materialize(min_neighbours.coalesce(num_partitions)))
        edges, roots = run_concurrently(
            edges.sparkSession,
            partial(_contract_edges, edges, parents, num_partitions),
            partial(_merged, roots, parents),
        )
    return edges.toDF("node", "parent") if roots is None else roots
