"""A robust-pruned neighbour graph over one shard of unit vectors (Vamana: Subramanya et al., 2019).

A graph is a matrix with one adjacency list per row. Rows are padded with a sentinel equal to the
node count, which indexes an extra row that is never visited. Searches are batched and advance in
lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from caretally.llm.arrays import lengths_to_offsets, is_run_start

_LLOYD_STEPS = 10
_MEDOIDS, _MEDOID_COSINE = 8, 0.9
_SEARCH_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 1 << 14


def compute_centroids(
    vectors: np.ndarray, max_clusters: int, max_seed_cosine: float
) -> np.ndarray:
    """Run spherical k-means, with seeds spaced so that a group of near duplicates gets only one."""
    seeds, eligible = [], np.ones(len(vectors), bool)
    while eligible.any() and len(seeds) < max_clusters:
        seeds.append(vectors[eligible.argmax()])
        eligible &= vectors @ seeds[-1] < max_seed_cosine
    centroids = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = (
            nearest == np.arange(len(centroids))[:, None]
        ) @ vectors + 1e-6 * centroids
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoids of a few clusters, for use as search entry points.

    With a single entry point, the search could get stuck in a cluster of near duplicates.
    """
    centroids = compute_centroids(vectors, _MEDOIDS, _MEDOID_COSINE)
    return np.unique((centroids @ vectors.T).argmax(axis=1))


def pair_cosines(vectors: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    cosines = np.zeros(len(src), vectors.dtype)
    for start in range(0, len(src), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        cosines[batch] = np.einsum("pd,pd->p", vectors[src[batch]], vectors[dst[batch]])
    return cosines


def _candidate_cosines(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each node's cosine similarity to its candidates, with ``-inf`` for padding."""
    cosines = (vectors.take(candidates, axis=0, mode="clip") @ vectors[nodes, :, None])[
        ..., 0
    ]
    return np.where(candidates < len(vectors), cosines, -np.inf)


def _select_top_k(
    k: int, cosines: np.ndarray, *aligned: np.ndarray
) -> list[np.ndarray]:
    """Return the top ``k`` cosines per row and the matching entries of each aligned matrix."""
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    order += cosines.shape[1] * np.arange(len(cosines))[:, None]
    return [matrix.take(order) for matrix in (cosines, *aligned)]


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Find each query's approximate nearest neighbours by beam search from the entry points."""
    sentinel = len(vectors)
    candidates = np.tile([*entry_points, *[sentinel] * beam], (len(queries), 1))
    cosines, candidates = _select_top_k(
        beam, _candidate_cosines(vectors, queries, candidates), candidates
    )
    frontier = candidates < sentinel
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, [*entry_points, sentinel]] = True
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        nearest = frontier[active].argmax(axis=1)
        frontier[active, nearest] = False
        neighbours = graph[candidates[active, nearest]]
        neighbours[visited[active[:, None], neighbours]] = sentinel
        visited[active[:, None], neighbours] = True
        cosines[active], candidates[active], frontier[active] = _select_top_k(
            beam,
            np.hstack(
                [
                    cosines[active],
                    _candidate_cosines(vectors, queries[active], neighbours),
                ]
            ),
            np.hstack([candidates[active], neighbours]),
            np.hstack([frontier[active], neighbours < sentinel]),
        )
    return candidates


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select candidates nearest first, pruning any ``alpha`` times closer to one already selected.

    If too many remain, a quarter of the slots go to the farthest candidates, whose long-range edges
    lead out of dense clusters.
    """
    cosines = _candidate_cosines(vectors, nodes, candidates)
    cosines, candidates = _select_top_k(candidates.shape[1], cosines, candidates)
    points = vectors.take(candidates, axis=0, mode="clip")
    # For unit vectors, 1 - cosine is half the squared distance.
    occludes = (
        alpha**2 * (1 - points @ points.transpose(0, 2, 1)) <= (1 - cosines)[:, None, :]
    )
    occludes |= candidates[:, :, None] == candidates[:, None, :]
    selected = (candidates < len(vectors)) & (candidates != nodes[:, None])
    for i in range(candidates.shape[1] - 1):
        selected[:, i + 1 :] &= ~(selected[:, i, None] & occludes[:, i, i + 1 :])
    cosines[selected[:, ::-1].cumsum(axis=1)[:, ::-1] <= degree // 4] = np.inf
    cosines[~selected], candidates[~selected] = -np.inf, len(vectors)
    return _select_top_k(degree, cosines, candidates)[1]


def build_adjacency(
    src: np.ndarray, dst: np.ndarray, n_nodes: int, max_degree: int
) -> np.ndarray:
    """Build padded adjacency lists from the first ``max_degree`` edges of each source node."""
    order = np.argsort(src, kind="stable")
    slots = (
        np.arange(len(order))
        - lengths_to_offsets(np.bincount(src, minlength=1))[src[order]]
    )
    graph = np.full((n_nodes + 1, max_degree), n_nodes)
    in_bounds = slots < max_degree
    graph[src[order][in_bounds], slots[in_bounds]] = dst[order][in_bounds]
    return graph


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Insert nodes in growing batches: search for candidates, prune, and add reverse edges."""
    n_nodes = len(vectors)
    medoids = find_medoids(vectors)
    graph = np.full((n_nodes + 1, degree), n_nodes)
    pending = np.delete(np.arange(n_nodes), medoids)
    while len(pending):
        nodes, pending = np.split(
            pending, [min(n_nodes - len(pending), _SEARCH_BATCH_SIZE)]
        )
        candidates = greedy_search(vectors, graph, nodes, medoids, max(beam, degree))
        graph[nodes] = robust_prune(vectors, nodes, candidates, degree, alpha)
        incoming = build_adjacency(
            graph[nodes].T.ravel(), np.tile(nodes, degree), n_nodes, degree
        )[:n_nodes]
        updated = np.flatnonzero(incoming[:, 0] < n_nodes)
        merged = np.sort(np.hstack([graph[updated], incoming[updated]]), axis=1)
        graph[updated] = merged[:, :degree]
        over_degree = np.flatnonzero(merged[:, degree] < n_nodes)
        for rows in np.array_split(
            over_degree, len(over_degree) // _SEARCH_BATCH_SIZE + 1
        ):
            graph[updated[rows]] = robust_prune(
                vectors, updated[rows], merged[rows], degree, alpha
            )
    return graph


def range_search(
    vectors: np.ndarray, graph: np.ndarray, beam: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, node) pairs with similarity >= ``min_cosine``, using every node as a query.

    A greedy search from the medoids finds the initial candidates. From those, and from the query
    node itself, the search keeps expanding for as long as it finds nodes in range. Edges are
    treated as undirected, because in a dense cluster they all point to the few most central nodes.
    """
    n_nodes = len(vectors)
    medoids = find_medoids(vectors)
    edges = np.zeros((n_nodes + 1, n_nodes + 1), bool)
    edges[np.arange(n_nodes + 1)[:, None], graph] = True
    neighbours = np.packbits((edges | edges.T)[:n_nodes, :n_nodes], axis=1)
    neighbours = np.pad(neighbours, [(0, 0), (0, -neighbours.shape[1] % 8)]).view(
        np.uint64
    )
    for queries in np.array_split(
        np.arange(n_nodes), n_nodes // _SEARCH_BATCH_SIZE + 1
    ):
        seeds = np.column_stack(
            [queries, greedy_search(vectors, graph, queries, medoids, beam)]
        )
        for batch in np.array_split(seeds, len(seeds) // _EXPANSION_BATCH_SIZE + 1):
            yield from _expand_within_range(vectors, neighbours, batch, min_cosine)


def _expand_within_range(
    vectors: np.ndarray, neighbours: np.ndarray, seeds: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a breadth-first search over in-range nodes from each row of ``seeds``.

    Each row starts with its query node. ``neighbours`` holds one adjacency bitset per node.
    """
    n_nodes, queries = len(vectors), seeds[:, 0]
    visited = np.zeros((len(queries), n_nodes + 1), bool)
    visited[np.arange(len(queries))[:, None], seeds] = True
    frontier = visited = visited[:, :n_nodes]
    while frontier.any():
        rows, nodes = np.nonzero(frontier)
        in_range = pair_cosines(vectors, queries[rows], nodes) >= min_cosine
        rows, nodes = rows[in_range], nodes[in_range]
        yield queries[rows], nodes
        row_starts = np.flatnonzero(is_run_start(rows))
        reached = np.zeros_like(visited)
        bits = np.bitwise_or.reduceat(neighbours[nodes], row_starts).view(np.uint8)
        reached[rows[row_starts]] = np.unpackbits(bits, axis=1, count=n_nodes)
        frontier = reached & ~visited
        visited = reached | visited
