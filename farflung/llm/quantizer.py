"""Coarse quantizer for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, and a *cell* is a pair of centroids. The
distance from a query to a cell is the sum over both halves of the negated inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12
_TILE_SIDE = 16


@dataclass(frozen=True)
class Quantizer:
    """Two codebooks of equal size. Centroids ``i`` and ``j`` map to cell id ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Quantizer:
        """Run k-means on each half of the sample vectors. Rows must be in random order."""
        return cls(*(_kmeans(subvectors, size) for subvectors in _halves(sample)))

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = _halves(vectors)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Lazily yield all cell ids by ascending summed distance, in batches of growing size.

        Uses the multi-sequence algorithm with a heap of square tiles of the sorted grid. Tiles are
        keyed by their nearest corner, so a cell is emitted once no tile in the heap is nearer.
        """
        left, right = _halves(query)
        rows, row_dists = _rank_centroids(self.first, left)
        columns, col_dists = _rank_centroids(self.second, right)
        size, n_tiles = len(rows), 1
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        cells = []
        distances = []
        while frontier:
            for _ in range(n_tiles):
                _, i, j = heapq.heappop(frontier)
                next_i, next_j = i + _TILE_SIDE, j + _TILE_SIDE
                cells.append((size * rows[i:next_i, None] + columns[j:next_j]).ravel())
                distances.append(
                    (row_dists[i:next_i, None] + col_dists[j:next_j]).ravel()
                )
                if next_j < size:
                    heapq.heappush(
                        frontier, (row_dists[i] + col_dists[next_j], i, next_j)
                    )
                if j == 0 and next_i < size:
                    heapq.heappush(
                        frontier, (row_dists[next_i] + col_dists[0], next_i, 0)
                    )
                if not frontier:
                    break
            order = (cell_dists := np.concatenate(distances)).argsort(kind="stable")
            cell_ids = np.concatenate(cells)[order]
            cell_dists = cell_dists[order]
            n_ready = (
                cell_dists.searchsorted(frontier[0][0], "right")
                if frontier
                else len(cell_ids)
            )
            yield cell_ids[:n_ready]
            cells = [cell_ids[n_ready:]]
            distances = [cell_dists[n_ready:]]
            n_tiles = 2 * n_tiles


def _rank_centroids(
    centroids: np.ndarray, subvector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid indices and their distances to ``subvector``, nearest first."""
    distances = -(centroids @ subvector)
    order = distances.argsort(kind="stable")
    return order, distances[order]


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(points: np.ndarray, size: int) -> np.ndarray:
    centroids = points[:size].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
