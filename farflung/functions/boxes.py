"""A k-d tree over the points of one block, built lazily during searches.

Floating-point rounding is monotonic, so bounds summed in the same order as the distances need no
tolerance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from farflung.functions.geometry import find_best_match, row_chunks, sq_distances
from farflung.functions.kernels import Block

_LEAF_POINTS = 128


class BoundingBox:
    """A k-d tree node: row indices ``rows``, their ``coords``, and bounds ``low`` and ``high``."""

    def __init__(self, coords: np.ndarray, rows: np.ndarray):
        self.coords, self.rows = coords, rows
        self.low = coords.min(axis=0)
        self.high = coords.max(axis=0)
        self._halves: list[BoundingBox] = []

    @classmethod
    def around(cls, coords: np.ndarray) -> BoundingBox:
        """Build the bounding box of all rows of a matrix, which must not be empty."""
        return cls(np.array(coords, order="F"), np.arange(len(coords)))

    def is_within(self, sq_radius: float) -> bool:
        """Return whether the box diagonal is within the radius, making all points neighbours."""
        return sq_distances(self.low, self.high) <= sq_radius

    def halves(self) -> list[BoundingBox]:
        """Return the child nodes, split at the median of the widest axis. A leaf has none."""
        if not self._halves and len(self.rows) > _LEAF_POINTS:
            middle = len(self.rows) // 2
            order = self.coords[:, (self.high - self.low).argmax()].argpartition(middle)
            self.coords.T[:], self.rows[:] = (
                self.coords.T.take(order, axis=1),
                self.rows[order],
            )
            splits = slice(middle), slice(middle, None)
            self._halves = [
                BoundingBox(self.coords[split], self.rows[split]) for split in splits
            ]
        return self._halves

    def pieces(self, sq_radius: float = -1.0) -> Iterator[BoundingBox]:
        """Partition the points into nodes, stopping at leaves or boxes within the radius."""
        if self.is_within(sq_radius) or not self.halves():
            yield self
        else:
            for child in self.halves():
                yield from child.pieces(sq_radius)

    def leaves_in_reach(
        self,
        coords: np.ndarray,
        get_sq_radii: Callable[[np.ndarray, BoundingBox], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, BoundingBox]]:
        """Yield batches of row indices into ``coords``, each with a leaf in their search radius.

        ``get_sq_radii`` is called at each node for the rows that visit it, so it can use results
        from earlier leaves. A negative value prunes the subtree for that row.
        """
        stack = [(np.arange(len(coords)), self)]
        while stack:
            rows, box = stack.pop()
            query = coords[rows]
            rows = rows[
                sq_distances(query, query.clip(box.low, box.high))
                <= get_sq_radii(rows, box)
            ]
            if len(rows) and box.halves():
                stack += [(rows, child) for child in box.halves()]
            else:
                yield from (
                    (rows[chunk], box) for chunk in row_chunks(len(rows), len(box.rows))
                )


def find_nearest_within_radius(
    points: Block,
    sites: Block,
    tree: BoundingBox,
    sq_radii: np.ndarray,
    squared: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest site, excluding the point itself.

    Only leaves within the point's radius are searched; the distance is NaN if there is no match.
    ``tree`` is the k-d tree over ``sites``. Ties are broken by the smallest id.
    """
    nearest = np.zeros(len(points), np.int64)
    dist = np.full(len(points), np.nan)
    for rows, leaf in tree.leaves_in_reach(
        points.coords, lambda rows, _: sq_radii[rows]
    ):
        site_rows = np.sort(leaf.rows)
        best_dist = dist[rows]
        tags = points.ids[rows], sites.ids[site_rows]
        match, match_dist = find_best_match(
            points.coords[rows], sites.coords[site_rows], squared=squared, tags=tags
        )
        is_better = (
            np.isnan(best_dist)
            | (match_dist < best_dist)
            | (match_dist == best_dist) & (site_rows[match] < nearest[rows])
        )
        nearest[rows[is_better]], dist[rows[is_better]] = (
            site_rows[match[is_better]],
            match_dist[is_better],
        )
    return nearest, dist
