"""Build and range-search a flat, robust-pruned proximity graph over a shard of unit vectors (Subramanya et al., 2019).

Construction and search are vectorized over the whole shard. Each adjacency row is padded with its own node index.
"""

import numpy as np

from tallyhouse.llm.batches import find_run_starts, spread

# A candidate is pruned when it is closer to a selected neighbour than to the node by more than this factor.
ALPHA = 1.2
RANDOM_CANDIDATES = 8
PAIR_BATCH_SIZE = 1 << 13


def paired_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute ``left[rows[i]] @ right[columns[i]]`` for every i, in batches that fit in the CPU cache."""
    products = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], axis=0),
            right.take(columns[batch], axis=0),
        )
    return products


def build_pruned_edges(
    vectors: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge sources and targets: up to ``degree`` robust-pruned edges and ``degree`` reverse edges per node.

    Candidates are a node's nearest neighbours plus a few random nodes. The last slots are reserved for the random
    candidates so that a search can escape a dense cluster.
    """
    num_nodes = len(vectors)
    nodes = np.arange(len(vectors))
    sq_distances = np.maximum(2 - 2 * vectors @ vectors.T, 0)
    k = min(2 * degree + 1, num_nodes)
    nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
    candidates = np.hstack(
        [
            nearest,
            np.random.default_rng(num_nodes).integers(
                num_nodes, size=(num_nodes, RANDOM_CANDIDATES)
            ),
        ]
    )
    distances = np.where(
        candidates == nodes[:, None],
        np.inf,
        np.take_along_axis(sq_distances, candidates, axis=1),
    )
    selected = []
    for slot in range(degree):
        if slot == degree - degree // 6:
            distances[:, :k] = np.inf
        closest = distances.argmin(axis=1)
        neighbours = np.where(
            np.isfinite(distances[nodes, closest]), candidates[nodes, closest], nodes
        )
        pruned = ALPHA**2 * sq_distances[neighbours[:, None], candidates] < distances
        distances[pruned | (candidates == neighbours[:, None])] = np.inf
        selected.append(neighbours)
    sources = np.tile(nodes, degree)
    targets = np.concatenate(selected)
    sources, targets = sources[sources != targets], targets[sources != targets]
    incoming = build_adjacency(targets, sources, num_nodes)[:, :degree]
    edges = np.union1d(
        sources * num_nodes + targets,
        (nodes[:, None] * num_nodes + incoming)[incoming != nodes[:, None]],
    )
    return np.divmod(edges, num_nodes)


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Build padded adjacency lists, with one row of targets per node in input order."""
    out_degrees = np.bincount(sources, minlength=num_nodes)
    adjacency = np.repeat(
        np.arange(num_nodes)[:, None], max(out_degrees.max(), 1), axis=1
    )
    adjacency[spread(out_degrees)] = targets[np.argsort(sources, kind="stable")]
    return adjacency


def find_medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def range_search(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean (query, node) matrix marking the nodes found with a similarity of at least ``threshold``.

    A greedy beam search from ``entry_points`` keeps the top ``beam`` nodes and expands the best unexpanded one until
    none remain. A breadth-first search then expands every node found in range, with no limit on their number.
    """
    visited = np.zeros((len(queries), len(vectors)), bool)
    in_range = np.zeros_like(visited)

    def visit(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = paired_dot_products(queries, query_ids, vectors, nodes)
        visited[query_ids, nodes], in_range[query_ids, nodes] = (
            True,
            similarities >= threshold,
        )
        return similarities

    query_ids, candidates = np.arange(len(queries)), entry_points
    beam_nodes = np.zeros((len(queries), beam), np.int64)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    unexpanded = np.zeros(beam_nodes.shape, bool)
    while len(query_ids):
        unvisited = ~visited[query_ids[:, None], candidates]
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[unvisited] = visit(
            np.repeat(query_ids, unvisited.sum(axis=1)), candidates[unvisited]
        )
        top_k = np.argpartition(
            -np.hstack([scores, candidate_scores]), beam - 1, axis=1
        )[:, :beam]
        to_merge = (
            (beam_nodes, candidates),
            (scores, candidate_scores),
            (unexpanded, unvisited),
        )
        beam_nodes, scores, unexpanded = (
            np.take_along_axis(np.hstack(pair), top_k, axis=1) for pair in to_merge
        )
        active = unexpanded.any(axis=1)
        query_ids, beam_nodes, scores, unexpanded = (
            query_ids[active],
            beam_nodes[active],
            scores[active],
            unexpanded[active],
        )
        to_expand = np.arange(len(query_ids)), np.where(
            unexpanded, scores, -np.inf
        ).argmax(axis=1)
        unexpanded[to_expand], candidates = False, neighbours[beam_nodes[to_expand]]

    query_ids, nodes = np.nonzero(in_range)
    while len(query_ids):
        reached = np.zeros_like(visited)
        starts = find_run_starts(query_ids)
        for query_id, frontier in zip(
            query_ids[starts], np.split(nodes, starts[1:]), strict=True
        ):
            reached[query_id].put(neighbours.take(frontier, axis=0), True)
        query_ids, nodes = np.nonzero(reached & ~visited)
        is_match = visit(query_ids, nodes) >= threshold
        query_ids, nodes = query_ids[is_match], nodes[is_match]
    return in_range
