"""Clustering, robust-pruned graph construction and range search within one bounded shard of unit vectors.

The graph and the search follow Subramanya et al., "DiskANN" (2019).
"""

from collections.abc import Iterator

import numpy as np

from adlog.llm.arrays import sizes_to_offsets, parent_indices, chunk_ranges, ranges

DEGREE = 16
NEAR_CANDIDATES = 40
FAR_CANDIDATES = 8
ALPHA = 1.2
MIN_DISTANCE = 1e-5

BEAM_WIDTH = 12
KMEANS_STEPS = 8
ROWS_PER_STEP = 256
VALUES_PER_STEP = 1 << 20


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, without overflow. Zero rows stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(1, keepdims=True).astype(np.float64), np.finfo(float).tiny
    )
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def cluster_directions(
    points: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and the directions from it to ``n_clusters`` clusters found by spherical k-means.

    Mean-centring spreads even near-duplicates in all directions, which keeps the cluster sizes balanced.
    """
    centroid = points.mean(0)
    centred = l2_normalize(points - centroid)
    directions = l2_normalize(
        np.random.default_rng(0).normal(size=(n_clusters, points.shape[1]))
    )
    for _ in range(KMEANS_STEPS):
        sums = np.eye(n_clusters)[(centred @ directions.T).argmax(1)].T @ centred
        directions = l2_normalize(sums + 1e-9 * directions)
    return centroid, directions


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build bidirectional edges, sorted by source, by robust pruning of each point's nearest and random candidates."""
    points = points.astype(np.float32)
    rng = np.random.default_rng(0)
    edges = [np.empty((2, 0), np.int64)]
    for start in range(0, len(points) if len(points) > 1 else 0, ROWS_PER_STEP):
        sources = np.arange(start, min(start + ROWS_PER_STEP, len(points)))
        distances = 2 - 2 * points[sources] @ points.T
        distances[np.arange(len(sources)), sources] = np.inf
        k = min(NEAR_CANDIDATES, len(points) - 1)
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        candidates = np.hstack(
            [nearest, rng.integers(len(points), size=(len(sources), FAR_CANDIDATES))]
        )
        candidates = np.take_along_axis(
            candidates, np.take_along_axis(distances, candidates, 1).argsort(1), 1
        )
        rows, columns = np.nonzero(
            robust_prune(
                points[candidates], np.take_along_axis(distances, candidates, 1)
            )
        )
        edges.append(np.stack([sources[rows], candidates[rows, columns]]))
    a, b = np.hstack(edges)
    return np.divmod(np.union1d(a * len(points) + b, b * len(points) + a), len(points))


def robust_prune(candidates: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates to keep as neighbours. They must be sorted by ascending squared ``distances``.

    A candidate is pruned if a selected neighbour is ``ALPHA`` times closer to it than the point is. Distances within
    rounding error never cause pruning; otherwise duplicates would keep one neighbour each and become disconnected.
    """
    pairwise_distances = np.maximum(
        2 - 2 * candidates @ candidates.transpose(0, 2, 1), MIN_DISTANCE
    )
    occludes = ALPHA**2 * pairwise_distances <= distances[:, None, :]
    eligible = np.isfinite(distances)
    selected = np.zeros(distances.shape, bool)
    for i in range(distances.shape[1]):
        selected[:, i] = eligible[:, i] & (selected.sum(1) < DEGREE)
        eligible &= ~(occludes[:, i] & selected[:, i, None])
    return selected


def cosines(
    a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs, in chunks to bound memory use."""
    result = np.empty(len(rows_a), a.dtype)
    chunk_size = max(1, VALUES_PER_STEP // a.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(result), chunk_size)
    ):
        result[chunk] = np.einsum("ij,ij->i", a[rows_a[chunk]], b[rows_b[chunk]])
    return result


class Graph:
    """A proximity graph over unit vectors. Edges must be sorted by source."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self._points = points.astype(np.float32)
        self._targets = targets
        self._degrees = np.bincount(sources, minlength=len(points))
        self._offsets = sizes_to_offsets(self._degrees)
        self._medoid = (points @ points.mean(0)).argmax()

    def range_search(
        self, queries: np.ndarray, entry_points: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (query, point) index pairs whose single-precision cosine similarity is at least ``min_cosine``.

        Each query runs a greedy beam search from the medoid and its entry point, always expanding the best unexpanded
        point in the beam. A breadth-first search then expands every point in range, with no limit on their number.
        """
        queries, query_indices = queries.astype(np.float32), np.arange(len(queries))
        scores = np.full((len(queries), len(self._points)), -np.inf, np.float32)

        def score_pairs(query: np.ndarray, point: np.ndarray) -> np.ndarray:
            scores[query, point] = pair_scores = cosines(
                queries, query, self._points, point
            )
            return pair_scores

        beam = np.full((len(queries), BEAM_WIDTH), self._medoid)
        beam[:, 1] = entry_points
        beam_scores = np.full(beam.shape, -np.inf, np.float32)
        beam_scores[:, 0], beam_scores[:, 1] = score_pairs(
            query_indices, beam[:, 0]
        ), score_pairs(query_indices, entry_points)
        is_open = np.isfinite(beam_scores)
        while len(active := np.flatnonzero(is_open.any(1))):
            best = np.where(is_open[active], beam_scores[active], -np.inf).argmax(1)
            is_open[active, best] = False
            row, point = self._neighbours(beam[active, best])
            unvisited = np.isinf(scores[active[row], point])
            row, point = row[unvisited], point[unvisited]
            new_points = _to_padded_matrix(len(active), row, point, 0)
            new_scores = _to_padded_matrix(
                len(active), row, score_pairs(active[row], point), -np.inf
            )
            top = np.argsort(-np.hstack([beam_scores[active], new_scores]), axis=1)[
                :, :BEAM_WIDTH
            ]
            for state, added in (
                (beam, new_points),
                (beam_scores, new_scores),
                (is_open, np.isfinite(new_scores)),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], added]), top, 1
                )

        expanded = np.zeros(scores.shape, bool)
        while (frontier := (scores >= min_cosine) & ~expanded).any():
            expanded |= frontier
            reached = np.zeros(scores.shape, bool)
            for query, point in self._expansions(*np.nonzero(frontier)):
                reached[query, point] = True
            score_pairs(*np.nonzero(reached & np.isinf(scores)))
        return np.nonzero(expanded)

    def _neighbours(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        degrees = self._degrees[points]
        return (
            parent_indices(sizes_to_offsets(degrees)),
            self._targets[ranges(self._offsets[points], degrees)],
        )

    def _expansions(
        self, queries: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in chunk_ranges(self._degrees[points], VALUES_PER_STEP):
            row, neighbours = self._neighbours(points[start:stop])
            yield queries[start + row], neighbours


def _to_padded_matrix(
    n_rows: int, row: np.ndarray, values: np.ndarray, fill_value: float
) -> np.ndarray:
    """Scatter ``values`` into a matrix padded with ``fill_value``. The ``row`` indices must be sorted."""
    column = np.arange(len(row)) - np.searchsorted(row, row)
    matrix = np.full((n_rows, column.max(initial=0) + 1), fill_value, values.dtype)
    matrix[row, column] = values
    return matrix
