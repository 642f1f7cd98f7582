"""Test graph-based vector similarity search against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm import flat_graph, queries
from caretally.llm.embedding_dedup import GraphSearchConfig, group_similar_vectors
from caretally.llm.frames import prepare_session
from caretally.llm.vector_shards import assign_overlapping_shards
from tests.comparison import assert_same_rows
from tests.llm import corpus


def make_vectors_with_duplicates(num_base=900, crowd=150):
    """Generate random vectors plus noisy copies, a dense cluster and exact duplicates.

    The noisy copies fall on both sides of the similarity threshold. `crowd` is the cluster size.
    """
    random = np.random.default_rng(1)
    base = random.normal(size=(num_base, 32))
    noisy_copies = base[:300] + random.normal(size=(300, 32)) * random.uniform(
        0.1, 0.5, (300, 1)
    )
    cluster = base[-1] + random.normal(size=(crowd, 32)) * random.uniform(
        0.02, 0.3, (crowd, 1)
    )
    vectors = np.vstack([base, noisy_copies, cluster, base[:5].repeat(20, axis=0)])
    return random.permutation(vectors).astype(np.float32)


def l2_normalize(vectors):
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_expected_matches(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (
            min_ids := np.where(adjacency, component_ids, len(component_ids)).min(
                axis=1
            )
        )
    ).any():
        component_ids = min_ids
    return adjacency.sum(axis=1) - 1, component_ids


def embeddings(spark, vectors, labels):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def test_pruning_drops_candidates_occluded_by_a_closer_neighbor():
    angles = np.radians([0, 10, 12, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = flat_graph.robust_prune(
        vectors, np.array([0]), np.array([[2, 3, 1, 1, 0, 4]]), 3, 1.2
    )
    assert neighbors.tolist() == [[1, 3, 4]]


def test_greedy_search_from_medoids_reaches_nearly_every_node():
    vectors = l2_normalize(make_vectors_with_duplicates(crowd=0)).astype(np.float32)
    graph = flat_graph.build_graph(vectors, 20, 20, 1.2)
    nodes = np.arange(len(vectors))
    nearest = flat_graph.greedy_search(
        vectors, graph, nodes, flat_graph.find_medoids(vectors), 20
    )[:, 0]
    assert graph.shape == (len(vectors) + 1, 20)
    assert (flat_graph.pair_cosines(vectors, nodes, nearest) > 0.9999).mean() > 0.95


@pytest.mark.parametrize("shard_rows", [2048, 100])
def test_search_has_high_recall_and_no_false_positives(spark, shard_rows):
    vectors = make_vectors_with_duplicates()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    df = embeddings(spark, vectors, labels)
    config = GraphSearchConfig(shard_rows)
    actual = (
        group_similar_vectors(df, 0.93, config, within="label")
        .orderBy("vec_id")
        .toPandas()
    )
    link_counts, component_ids = compute_expected_matches(vectors, labels)
    assert (
        actual.n_links <= link_counts
    ).all() and actual.n_links.sum() >= 0.97 * link_counts.sum()
    assert (component_ids[actual.component_id] == component_ids).all()
    assert (actual.component_id == component_ids).mean() >= 0.97
    assert actual.audited_recall.min() >= 0.95
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_low_recall_triggers_retry_with_wider_search(spark, caplog):
    vectors = make_vectors_with_duplicates(crowd=0)
    df = embeddings(spark, vectors, np.zeros(len(vectors)))
    groups_df = group_similar_vectors(
        df, 0.93, GraphSearchConfig(shard_rows=200, overlap=1)
    )
    assert "Recall is" in caplog.text and groups_df.first().audited_recall >= 0.95


def test_dense_cluster_is_split_into_bounded_shards_covering_all_pairs(spark):
    cluster = 1 + np.random.default_rng(1).normal(0, 0.01, (300, 8))
    nodes_df = embeddings(prepare_session(spark), cluster, np.zeros(300, int))
    nodes_df = nodes_df.selectExpr(
        "vec_id node", "label space", "embedding vector", "xxhash64(*) draw"
    )
    assignments = (
        assign_overlapping_shards(nodes_df, 100, 2, 0.9)
        .select("shard", "node")
        .toPandas()
    )
    membership = (
        assignments.assign(inside=1)
        .pivot(index="node", columns="shard")
        .fillna(0)
        .to_numpy()
    )
    assert membership.sum(axis=0).max() <= 130 and (membership @ membership.T).all()


def test_edge_case_vectors_are_unmatched_and_null_or_duplicate_ids_stay_separate(
    spark, no_broadcast
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    unmatched += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1), (None, None, None)]
    matched = [(31, [1.0, 2.0], 1)] * 2 + [
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    df = spark.createDataFrame(
        unmatched + matched, "vec_id long, embedding array<double>, label int"
    )
    df = corpus.with_conflicting_columns(df.coalesce(2), "kept", "vector", "space")
    assert_same_rows(
        [row[:4] for row in group_similar_vectors(df, 0.93, within="label").collect()],
        [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in matched],
    )
    assert group_similar_vectors(df.limit(0), 0.93).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    source = corpus.read_pandas_table(small_dir, "embeddings").sort_values("vec_id")
    link_counts, component_ids = compute_expected_matches(
        np.stack(source.embedding), source.label.to_numpy()
    )
    actual = (
        queries.similar_embedding_groups(spark, small_dir).orderBy("vec_id").toPandas()
    )
    assert actual.n_links.tolist() == link_counts.tolist()
    assert (
        actual.component_id.tolist() == source.vec_id.to_numpy()[component_ids].tolist()
    )
