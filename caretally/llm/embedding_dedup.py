"""Near-duplicate detection for embeddings using a flat nearest-neighbour graph.

Identical vectors are deduplicated into one node. A graph is built on each of many overlapping
shards, each node's adjacency lists are merged across shards, and every node is queried within each
of its shards. Candidates are verified in double precision and immediately reduced to counts and
spanning links, so tasks never emit the full list of pairs. Recall is audited by brute force, and
the search is retried with more overlap and a wider beam if it is too low.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm import flat_graph
from caretally.llm.arrays import RaggedArray, find_sorted_indices
from caretally.llm.frames import prepare_session, slice_batches
from caretally.llm.vector_shards import assign_overlapping_shards, to_unit_vectors
from caretally.operators.components import find_connected_components, follow
from caretally.operators.joins import lookup
from caretally.sources.scratch import materialize

log = logging.getLogger(__name__)

# The search also traverses nodes whose similarity is up to this far below the threshold.
_RANGE_MARGIN = 0.03
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class GraphSearchConfig:
    """Tuning parameters for the approximate nearest-neighbour search.

    Attributes:
        overlap: Number of neighbouring cells a vector is assigned to whenever its cell is split.
        audited_vectors: Number of vectors compared against all others to measure recall.
    """

    shard_rows: int = 2048
    overlap: int = 2
    degree: int = 20
    beam: int = 20
    alpha: float = 1.2
    audited_vectors: int = 2048
    min_recall: float = 0.95


def _build_distinct_nodes(df: DataFrame) -> DataFrame:
    first_aggs = [F.first(name).alias(name) for name in ("space", "vector")]
    return materialize(
        df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            *first_aggs, F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        .withColumns(
            {"draw": F.xxhash64("digest"), "node": F.monotonically_increasing_id()}
        )
    )


def _build_merged_graph(shards: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return one row per node and shard, with ``neighbours`` merged across all its ``shards``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = to_unit_vectors(shard).astype(np.float32)
        graph = flat_graph.build_graph(
            vectors, config.degree, config.beam, config.alpha
        )[:-1]
        adjacency = RaggedArray(
            graph.ravel(), config.degree * np.arange(len(graph) + 1)
        )
        adjacency = adjacency.where(adjacency.values < len(graph))
        neighbour_ids = adjacency.holding(shard["node"].to_numpy()[adjacency.values])
        return shard.append_column("neighbours", neighbour_ids.to_lists())

    shard_graphs = shards.groupBy("shard").applyInArrow(
        build_shard_graph, f"{shards.schema.toDDL()}, neighbours array<long>"
    )
    return (
        shard_graphs.groupBy("node", "draw", "copies")
        .agg(
            F.first("vector").alias("vector"),
            F.collect_list("shard").alias("shards"),
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
        )
        .withColumn("shard", F.explode("shards"))
    )


def _build_local_graph(shard: pa.Table) -> np.ndarray:
    nodes = shard["node"].to_numpy()
    adjacency = RaggedArray.from_lists(shard["neighbours"])
    order = np.argsort(nodes)
    indices = find_sorted_indices(nodes[order], adjacency.values)
    local_edges = adjacency.holding(order[indices]).where(indices >= 0).tally()[0]
    width = max(local_edges.lengths.max(), 1)
    return flat_graph.build_adjacency(
        local_edges.owners(), local_edges.values, len(nodes), width
    )


def _shares_earlier_shard(shard: pa.Table) -> np.ndarray:
    """Flag node pairs that also share a lower-numbered shard, where their link is counted."""
    shard_ids = RaggedArray.from_lists(shard["shards"])
    earlier = shard_ids.where(shard_ids.values < shard["shard"][0].as_py())
    distinct_shards, columns = np.unique(earlier.values, return_inverse=True)
    membership = np.zeros((len(shard), len(distinct_shards)), np.float32)
    membership[earlier.owners(), columns] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _find_links(
    nodes: DataFrame, threshold: float, config: GraphSearchConfig
) -> DataFrame:
    """Return the component ``root`` and neighbour counts of each linked node, per shard."""
    cutoff = threshold - _RANGE_MARGIN

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = to_unit_vectors(shard)
        linked = np.zeros((len(shard), len(shard)), bool)
        graph = _build_local_graph(shard)
        for src, dst in flat_graph.range_search(
            vectors.astype("f4"), graph, config.beam, cutoff
        ):
            verified = flat_graph.pair_cosines(vectors, src, dst) >= threshold
            linked[src, dst] = verified & (src != dst)
        linked = (linked | linked.T) & ~_shares_earlier_shard(shard)
        ids = shard["node"].to_numpy()
        has_links = linked.any(axis=1)
        return pa.table(
            {
                "node": ids[has_links],
                "root": ids[_find_component_roots(linked)[has_links]],
                "linked_nodes": linked[has_links].sum(axis=1),
                "linked_rows": np.einsum(
                    "ij,j->i", linked[has_links], shard["copies"].to_numpy()
                ),
            }
        )

    df = nodes.select("node", "space", "vector", "draw", "copies")
    shards = assign_overlapping_shards(
        df, config.shard_rows, config.overlap, cutoff
    ).drop("space")
    return materialize(
        _build_merged_graph(shards, config)
        .groupBy("shard")
        .applyInArrow(
            search_shard, "node long, root long, linked_nodes long, linked_rows long"
        )
    )


def _count_exact_neighbours(
    nodes: DataFrame, threshold: float, limit: int
) -> DataFrame:
    """Count the exact neighbours (``partners``) of up to ``limit`` sampled nodes by brute force."""
    sample = (
        nodes.select("node", "space", "vector", "draw")
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )

    def iter_space_masks(
        rows: pa.Table | pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        spaces = rows["space"].to_numpy()
        return (
            (space, spaces == space)
            for space in np.intersect1d(spaces, audited).tolist()
        )

    audited = np.unique(sample["space"].to_numpy())
    groups = {space: sample.filter(mask) for space, mask in iter_space_masks(sample)}
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(
        {
            space: (rows["node"].to_numpy(), to_unit_vectors(rows))
            for space, rows in groups.items()
        }
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector", 1 << 17):
            for space, mask in iter_space_masks(batch):
                (ids, vectors), block = sample_broadcast.value[space], batch.filter(
                    mask
                )
                is_similar = vectors @ to_unit_vectors(block).T >= threshold
                n_matches = (
                    is_similar & (ids[:, None] != block["node"].to_numpy())
                ).sum(axis=1)
                yield pa.record_batch({"node": ids, "partners": n_matches}).filter(
                    n_matches > 0
                )

    counts = nodes.select("node", "space", "vector").mapInArrow(
        count_matches, "node long, partners long"
    )
    return materialize(counts.groupBy("node").agg(F.sum("partners").alias("partners")))


def _compute_recall(links: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of the sample's micro- and macro-averaged recall, or None without links."""
    expected = dict(ground_truth.collect())
    if not expected:
        return None
    sampled = links.join(F.broadcast(ground_truth), "node")
    found = dict(sampled.groupBy("node").sum("linked_nodes").collect())
    macro_avg = sum(
        found.get(node, 0) / count for node, count in expected.items()
    ) / len(expected)
    return min(macro_avg, sum(found.values()) / sum(expected.values()))


def _find_links_with_recall_check(
    nodes: DataFrame, threshold: float, config: GraphSearchConfig
) -> tuple[DataFrame, float | None]:
    ground_truth = _count_exact_neighbours(nodes, threshold, config.audited_vectors)
    for _ in range(_MAX_ATTEMPTS):
        links = _find_links(nodes, threshold, config)
        recall = _compute_recall(links, ground_truth)
        if recall is None or recall >= config.min_recall:
            break
        log.warning("Recall is %.3f with %s", recall, config)
        config = replace(config, overlap=config.overlap + 1, beam=2 * config.beam)
    return links, recall


def _is_valid_vector(vector: Column) -> Column:
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    config: GraphSearchConfig = GraphSearchConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Group vectors into connected components, linked by cosine similarity >= ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the component's smallest id), ``kept`` (whether that is the row's own id) and
    ``audited_recall``, which is null if no audited vector has a link. Pairs below the threshold are
    never linked. Only vectors with the same dimension and the same value in the ``within`` column
    are compared.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null in ``within``. Identical vectors are linked to each other. Rows stay distinct even if their
    ids are duplicated or null. Other columns are ignored, and empty input produces no rows.
    """
    prepare_session(embeddings.sparkSession)
    label = F.col(within) if within else F.lit(0)
    vector = F.col(vector_col)
    digest = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), label, vector)) for seed in (1, 2)]
    )
    hashed_df = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.when(label.isNotNull() & _is_valid_vector(vector), digest).alias("digest"),
        F.xxhash64(label, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    nodes = _build_distinct_nodes(hashed_df)
    links, recall = _find_links_with_recall_check(nodes, threshold, config)

    parents = find_connected_components(
        links.select(F.col("node").alias("left"), F.col("root").alias("right"))
    )
    link_counts = links.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    n_links = F.coalesce("linked_rows", F.lit(0)) + F.col("copies") - 1
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .select(
            "digest", "first_id", F.col("node").alias("group"), n_links.alias("n_links")
        )
        .where(F.col("n_links") > 0)
    )
    grouped = materialize(follow(linked_nodes, "group", parents, "digest"))
    components = materialize(
        grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    assignments = materialize(
        lookup(grouped, components, "group", spread_by="digest").drop(
            "group", "first_id"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(hashed_df, assignments, "digest", "left", spread_by="vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )
