"""Build and range-search a robust-pruned proximity graph over one shard of unit vectors.

The graph is Vamana (Subramanya et al., 2019), built by inserting batches of increasing size. It is
stored as a matrix with one adjacency list per row, padded with ``NO_NODE``. Searches are vectorized:
all queries in a batch advance together, one hop per step.
"""

from dataclasses import dataclass

import numpy as np

from tierseries.llm.ragged import Ragged, run_bounds, expand_ranges

NO_NODE = -1

# The search runs in single precision. This tolerance keeps rounding errors from rejecting a link.
_ROUNDING_TOLERANCE = 1e-4
_N_MEDOIDS = 8
_KMEANS_ITERATIONS = 6
_BATCH_SIZE = 64


@dataclass(frozen=True)
class GraphSettings:
    """Pruning keeps up to ``degree`` neighbours, dropping candidates that are ``alpha`` times
    closer to a selected neighbour than to the node. ``beam`` is the search beam width.
    """

    degree: int = 16
    alpha: float = 1.2
    beam: int = 24


def fit_centroids(
    vectors: np.ndarray, n_clusters: int, max_similarity: float
) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first vectors.

    Centroids more similar than ``max_similarity`` are deduplicated, so tight clusters are not split.
    """
    centroids = vectors[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.eye(len(centroids), dtype=vectors.dtype)[
            np.argmax(vectors @ centroids.T, axis=1)
        ]
        sums = assignments.T @ vectors + _ROUNDING_TOLERANCE * centroids
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > max_similarity, -1).any(axis=1)
        ]
    return centroids


def two_hop_threshold(threshold: float) -> float:
    """Return the minimum cosine similarity of two vectors that are both linked to a third."""
    return float(np.cos(min(2 * np.arccos(threshold), np.pi))) - _ROUNDING_TOLERANCE


def find_medoids(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of the vectors nearest to a few centroids, used as search entry points."""
    centroids = fit_centroids(vectors, _N_MEDOIDS, two_hop_threshold(threshold))
    return np.unique(np.argmax(centroids @ vectors.T, axis=1))


def build_graph(
    vectors: np.ndarray, entry_points: np.ndarray, settings: GraphSettings
) -> np.ndarray:
    """Build the graph by inserting the vectors in input order, which should be random.

    Each new vector gets edges to and from the pruned set of nodes visited while searching for it.
    Adjacency lists have capacity for twice the degree, so they only need occasional pruning.
    """
    graph = np.full((len(vectors), 2 * settings.degree), NO_NODE)
    pending = np.append(entry_points, np.delete(np.arange(len(vectors)), entry_points))
    batch_size = len(entry_points)
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, max(len(vectors) // 8, _N_MEDOIDS))
        visited = _greedy_search(vectors, graph, batch, entry_points, settings.beam)
        graph[batch, : settings.degree] = neighbours = robust_prune(
            vectors, batch, visited, settings
        )

        rows, columns = np.nonzero(neighbours != NO_NODE)
        targets, target_indices = np.unique(
            neighbours[rows, columns], return_inverse=True
        )
        reverse_edges = edges_to_adjacency(target_indices, batch[rows], len(targets))
        candidates = _deduplicate_neighbours(np.hstack([graph[targets], reverse_edges]))
        overflows = (candidates != NO_NODE).sum(axis=1) > graph.shape[1]
        graph[targets] = np.where(
            overflows[:, None], NO_NODE, candidates[:, : graph.shape[1]]
        )
        pruned = robust_prune(
            vectors, targets[overflows], candidates[overflows], settings
        )
        graph[targets[overflows], : settings.degree] = pruned
    return robust_prune(vectors, np.arange(len(vectors)), graph, settings)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select neighbours by repeatedly taking the nearest candidate and dropping any it occludes."""
    neighbours = np.full((len(nodes), settings.degree), NO_NODE)
    for batch in _split_batches(np.arange(len(nodes))):
        pool = np.where(
            candidates[batch] == nodes[batch, None], NO_NODE, candidates[batch]
        )
        pool = pool[:, (pool != NO_NODE).any(axis=0) | (np.arange(pool.shape[1]) == 0)]
        points = vectors[pool]
        rows = np.arange(len(batch))
        distances = np.where(
            pool == NO_NODE,
            np.inf,
            _half_squared_distances(points, vectors[nodes[batch]]),
        )
        for rank in range(settings.degree):
            nearest = distances.argmin(axis=1)
            neighbours[batch, rank] = np.where(
                distances[rows, nearest] < np.inf, pool[rows, nearest], NO_NODE
            )
            occluded = (
                settings.alpha**2
                * _half_squared_distances(points, points[rows, nearest])
                <= distances
            )
            distances[occluded | (pool == pool[rows, nearest, None])] = np.inf
    return neighbours


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a symmetric boolean matrix of the pairs found to meet ``threshold``, up to rounding.

    Runs a greedy search for each vector, then expands breadth-first from its matches through every
    neighbour that is also in range, with no limit on the number of results.
    """
    nodes = np.arange(len(vectors))
    candidates = np.hstack(
        [graph, _greedy_search(vectors, graph, nodes, entry_points, beam_width)]
    )
    sources, columns = np.nonzero(candidates != NO_NODE)
    targets = candidates[sources, columns]
    # Drop edges too long to connect two vectors that are in range of the same query.
    is_short = pair_similarities(vectors, sources, targets) >= two_hop_threshold(
        threshold
    )
    edges = np.zeros((len(nodes), len(nodes)), bool)
    edges[sources[is_short], targets[is_short]] = edges[
        targets[is_short], sources[is_short]
    ] = True
    np.fill_diagonal(edges, False)
    neighbours = Ragged.from_lengths(np.nonzero(edges)[1], edges.sum(axis=1))

    matches = np.zeros_like(edges)
    for queries in _split_batches(np.flatnonzero(neighbours.lengths())):
        visited = queries[:, None] == nodes
        rows, frontier = np.nonzero(visited)
        while len(frontier):
            reached = np.zeros_like(visited)
            next_hops = neighbours.take(frontier)
            reached[np.repeat(rows, next_hops.lengths()), next_hops.values] = True
            rows, frontier = np.nonzero(reached & ~visited)
            visited |= reached
            in_range = (
                pair_similarities(vectors, queries[rows], frontier)
                >= threshold - _ROUNDING_TOLERANCE
            )
            rows = rows[in_range]
            frontier = frontier[in_range]
            matches[queries[rows], frontier] = True
    return matches | matches.T


def pair_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot products of the given pairs of rows."""
    products = np.empty(len(left), vectors.dtype)
    step = max(1, 2**16 // vectors.shape[1])
    for start in range(0, len(left), step):
        lhs, rhs = (
            vectors.take(indices[start : start + step], axis=0)
            for indices in (left, right)
        )
        products[start : start + step] = np.einsum("ij,ij->i", lhs, rhs)
    return products


def edges_to_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Convert an edge list to a matrix of padded adjacency lists."""
    order = np.argsort(sources, kind="stable")
    degrees = np.diff(run_bounds(sources[order]))
    adjacency = np.full((n_nodes, degrees.max(initial=1)), NO_NODE)
    adjacency[sources[order], expand_ranges(np.zeros_like(degrees), degrees)] = targets[
        order
    ]
    return adjacency


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search until each query's beam is fully expanded, and return the expanded nodes."""
    active = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NO_NODE] = True
    beam, scores = np.empty((len(queries), 0), np.int64), np.empty(
        (len(queries), 0), np.float32
    )
    pending = np.empty(beam.shape, bool)
    candidates = np.tile(
        np.union1d(entry_points, graph[entry_points]), (len(queries), 1)
    )
    expanded = []
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        query_nodes = np.repeat(queries[active], is_new.sum(axis=1))
        candidate_scores[is_new] = pair_similarities(
            vectors, query_nodes, candidates[is_new]
        )

        pools = list(
            map(
                np.hstack,
                [(beam, candidates), (scores, candidate_scores), (pending, is_new)],
            )
        )
        order = np.argsort(-pools[1], axis=1, kind="stable")[:, :beam_width]
        beam, scores, pending = (
            np.take_along_axis(pool, order, axis=1) for pool in pools
        )
        has_pending = pending.any(axis=1)
        active, beam, scores, pending = (
            x[has_pending] for x in (active, beam, scores, pending)
        )

        selected = np.arange(len(active)), pending.argmax(axis=1)
        pending[selected] = False
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = beam[selected]
        candidates = graph[beam[selected]]
    return np.column_stack(expanded)


def _half_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return half the squared distance from each row's centre to each of its points."""
    return 1 - (points @ centres[:, :, None])[:, :, 0]


def _deduplicate_neighbours(rows: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row and move the padding to the end."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = NO_NODE
    return np.sort(rows, axis=1)[:, ::-1]


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BATCH_SIZE] for start in range(0, len(rows), _BATCH_SIZE)
    ]
