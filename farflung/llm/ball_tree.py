"""Exact maximum inner product search over sparse vectors (Ram and Gray, 2012).

Vectors have non-negative integer values and a query is a set of dimensions, so each inner product
is a sum of integers. Scores within a ball are bounded by the centroid's score plus the radius times
the query norm. Sparse vectors produce large radii, so this bound is capped at the sum of the ball's
per-dimension maxima. Bounds are rounded up so that pruning never drops a valid result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farflung.llm.arrays import counts_to_offsets, ragged_indices

_LEAF_VECTORS = 32
_EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in coordinate (COO) format, with one id per vector.

    Vector ``rows[i]`` has ``values[i]`` in dimension ``dims[i]``.
    """

    ids: np.ndarray
    n_dims: int
    rows: np.ndarray
    dims: np.ndarray
    values: np.ndarray

    def products(self, matrix: np.ndarray, matrix_rows: np.ndarray) -> np.ndarray:
        """Return the inner product of each vector ``i`` with ``matrix[matrix_rows[i]]``."""
        terms = (
            self.values
            * matrix.ravel()[matrix_rows[self.rows] * self.n_dims + self.dims]
        )
        return np.bincount(self.rows, terms, len(self.ids))

    def sums(
        self, groups: np.ndarray, n_groups: int, weights: np.ndarray
    ) -> np.ndarray:
        """Return the weighted sum of each group's vectors, one row per group."""
        flat_idx = groups[self.rows] * self.n_dims + self.dims
        total = np.bincount(
            flat_idx, self.values * weights[self.rows], n_groups * self.n_dims
        )
        return total.reshape(n_groups, self.n_dims)


class TopKResults:
    """The running top-k ``scores`` and their ``ids`` for each query. Empty slots score 0."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k), np.int64)
        self.ids = np.zeros((n_queries, k), np.int64)

    def floors(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum score that can enter each query's top k; ties go to the smaller id."""
        return np.maximum(self.scores[queries, -1], 1)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a row of scores and ids into each query's top k. ``queries`` must be distinct."""
        qualifies = scores.max(axis=1) >= self.floors(queries)
        queries = queries[qualifies]
        scores = np.hstack([self.scores[queries], scores[qualifies]])
        ids = np.hstack([self.ids[queries], ids[qualifies]])
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_idx, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_idx, axis=1)


class BallTree:
    """A balanced ball tree in which ball ``i`` has children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, vectors: SparseVectors):
        n_vectors = len(vectors.ids)
        depth = ((n_vectors - 1) // _LEAF_VECTORS).bit_length()
        sq_norms = np.bincount(
            vectors.rows, vectors.values.astype(float) ** 2, n_vectors
        )
        self._rounding = 4 * (vectors.n_dims + 4) * _EPSILON
        balls = np.zeros(n_vectors, np.int64)
        centroids = []
        radii = []
        for level in range(depth + 1):
            sizes = np.bincount(balls)
            centroids.append(vectors.sums(balls, len(sizes), 1 / sizes[balls]))
            sq_dists = self._sq_distances(vectors, sq_norms, centroids[-1], balls)
            farthest = _argmax_per_ball(balls, sq_dists)
            radii.append(np.sqrt(sq_dists[farthest]))
            if level < depth:
                pivots = _as_matrix(vectors, balls, farthest)
                opposite = _argmax_per_ball(
                    balls, self._sq_distances(vectors, sq_norms, pivots, balls)
                )
                directions = _as_matrix(vectors, balls, opposite) - pivots
                balls = 2 * balls + _split_balls(vectors, balls, directions)

        self._centroids = np.vstack(centroids)
        self._radii = np.concatenate(radii)
        self._first_leaf = (1 << depth) - 1
        slots = _ranks(balls, vectors.ids)
        self._ids = np.zeros((1 << depth, _LEAF_VECTORS), np.int64)
        self._ids[balls, slots] = vectors.ids
        # Sort values by leaf and dimension to match the query access pattern.
        flat_idx = balls[vectors.rows] * vectors.n_dims + vectors.dims
        order = flat_idx.argsort()
        self._starts = counts_to_offsets(
            np.bincount(flat_idx, minlength=vectors.n_dims << depth)
        )
        self._slots = slots[vectors.rows[order]]
        self._values = vectors.values[order]
        self._peaks = _peaks(vectors, flat_idx, depth)

    def search(self, offsets: np.ndarray, dims: np.ndarray, top_k: TopKResults) -> int:
        """Update ``top_k`` with all qualifying vectors and return the number of leaves scored.

        Query ``q`` consists of ``dims[offsets[q]:offsets[q + 1]]``. All queries run a best-first
        search in lockstep, each stopping when no upper bound reaches its top-k threshold.
        """

        def gather_terms(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            query_idx, positions = ragged_indices(
                offsets[queries + 1] - offsets[queries]
            )
            return query_idx, dims[offsets[queries][query_idx] + positions]

        active, n_scored = np.arange(len(offsets) - 1), 0
        frontier = np.zeros((len(active), len(self._radii)))
        frontier[:, 0] = self._bounds(np.zeros_like(active), *gather_terms(active))
        while len(active):
            balls = frontier[active].argmax(axis=1)
            meets_threshold = frontier[active, balls] >= top_k.floors(active)
            active = active[meets_threshold]
            balls = balls[meets_threshold]
            frontier[active, balls] = 0
            at_leaf = balls >= self._first_leaf
            non_leaf_queries = active[~at_leaf]
            terms = gather_terms(active[~at_leaf])
            for children in 2 * balls[~at_leaf] + 1, 2 * balls[~at_leaf] + 2:
                frontier[non_leaf_queries, children] = self._bounds(children, *terms)
            leaves = balls[at_leaf] - self._first_leaf
            scores = self._scores(leaves, *gather_terms(active[at_leaf]))
            top_k.offer(active[at_leaf], scores, self._ids[leaves])
            n_scored += len(leaves)
        return n_scored

    def _bounds(
        self, balls: np.ndarray, query_idx: np.ndarray, dims: np.ndarray
    ) -> np.ndarray:
        """Return score upper bounds. The query norm counts only the ball's nonzero dimensions."""
        flat_idx = balls[query_idx] * self._centroids.shape[1] + dims
        centroid_values = self._centroids.ravel()[flat_idx]
        norms = np.sqrt(np.bincount(query_idx, centroid_values > 0, len(balls)))
        bounds = (
            np.bincount(query_idx, centroid_values, len(balls))
            + norms * self._radii[balls]
        )
        max_scores = np.bincount(query_idx, self._peaks[flat_idx], len(balls))
        return np.ceil(np.minimum(bounds, max_scores) * (1 + self._rounding))

    def _scores(
        self, leaves: np.ndarray, query_idx: np.ndarray, dims: np.ndarray
    ) -> np.ndarray:
        flat_idx = leaves[query_idx] * self._centroids.shape[1] + dims
        starts = self._starts[flat_idx]
        terms, positions = ragged_indices(self._starts[flat_idx + 1] - starts)
        hits = starts[terms] + positions
        scores = np.zeros(len(leaves) * _LEAF_VECTORS, np.int64)
        np.add.at(
            scores,
            query_idx[terms] * _LEAF_VECTORS + self._slots[hits],
            self._values[hits],
        )
        return scores.reshape(-1, _LEAF_VECTORS)

    def _sq_distances(
        self,
        vectors: SparseVectors,
        sq_norms: np.ndarray,
        centers: np.ndarray,
        balls: np.ndarray,
    ) -> np.ndarray:
        """Return squared distances to the ball centers, inflated to cover cancellation error."""
        sq_norm_sums = sq_norms + np.einsum("ij,ij->i", centers, centers)[balls]
        return sq_norm_sums * (1 + self._rounding) - 2 * vectors.products(
            centers, balls
        )


def _peaks(vectors: SparseVectors, leaf_flat_idx: np.ndarray, depth: int) -> np.ndarray:
    """Return the per-dimension maxima of every ball, flattened in ball order."""
    leaf_maxima = np.zeros(vectors.n_dims << depth)
    np.maximum.at(leaf_maxima, leaf_flat_idx, vectors.values.astype(float))
    levels = [leaf_maxima.reshape(1 << depth, vectors.n_dims)]
    for _ in range(depth):
        levels.append(np.maximum(levels[-1][::2], levels[-1][1::2]))
    return np.vstack(levels[::-1]).ravel()


def _split_balls(
    vectors: SparseVectors, balls: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Split each ball at the median projection, then re-split along the axis between the halves."""

    def is_upper_half(axes: np.ndarray) -> np.ndarray:
        return (
            2 * _ranks(balls, vectors.products(axes, balls))
            >= np.bincount(balls)[balls]
        )

    return is_upper_half(
        vectors.sums(balls, len(directions), is_upper_half(directions) - 0.5)
    )


def _ranks(balls: np.ndarray, values: np.ndarray) -> np.ndarray:
    ranks = np.empty_like(balls)
    ranks[np.lexsort((values, balls))] = ragged_indices(np.bincount(balls))[1]
    return ranks


def _argmax_per_ball(balls: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.lexsort((values, balls))[np.bincount(balls).cumsum() - 1]


def _as_matrix(
    vectors: SparseVectors, balls: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    return vectors.sums(
        balls, len(selected), np.bincount(selected, minlength=len(balls))
    )
