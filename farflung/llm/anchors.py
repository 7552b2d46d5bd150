"""Nearest codebook entry search for integer points, using an anchors hierarchy (Moore, 2000).

The tree is built middle-out. About sqrt(n) of the n points are selected as *anchors*, and each
point is assigned to its nearest anchor. Anchors are merged bottom-up into larger balls, and each is
subdivided recursively in the same way. Every ball caches the count and the sum of its points.

During a search, each ball inherits its parent's remaining candidate entries. A candidate is pruned
if the ball lies entirely beyond the bisecting hyperplane between it and the entry nearest to the
ball's center. When one candidate remains, the whole ball is assigned to it without visiting its
points. All balls at the same depth are processed in one batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from farflung.llm.arrays import counts_to_offsets, ragged_indices

_LEAF_POINTS = 128
# Relative tolerance for rounding error. An entry is pruned only if it is farther by more than this.
_MARGIN = 1e-9
_MAX_EXACT_DOUBLE_INT = 1 << 53

# Either an array of point row indices, or a pair of subtrees that form one ball.
_Subtree = np.ndarray | tuple


class Assignment(NamedTuple):
    """Entries assigned to whole ``balls``, and to the remaining points at indices ``places``."""

    balls: np.ndarray
    ball_owners: np.ndarray
    places: np.ndarray
    point_owners: np.ndarray


@dataclass(frozen=True)
class AnchorTree:
    """A ball tree stored in depth-first order; each internal node is followed by its left child.

    Attributes:
        points: the points, reordered so that each ball's points are contiguous.
        rows: the input row index of each point.
        starts, counts: the offset and length of each ball's slice of ``points``.
        sums: the sum of each ball's points. Its center is their mean, rounded down.
        radii: the distance from each center to the ball's farthest point.
        second_halves: the index of each ball's right child, or 0 for a leaf.
    """

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    second_halves: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> AnchorTree:
        """Build a tree from an int64 matrix with at least one row."""
        leaves = []
        starts = []
        right_children = []
        n_placed = 0
        stack: list[tuple[_Subtree, int | None]] = [(np.arange(len(points)), None)]
        while stack:
            subtree, parent = stack.pop()
            if parent is not None:
                right_children[parent] = len(starts)
            if not isinstance(subtree, tuple) and len(subtree) > _LEAF_POINTS:
                subtree = _build_middle_out(points[subtree].astype(float), subtree)
            starts.append(n_placed)
            right_children.append(0)
            if isinstance(subtree, tuple):
                stack += [(subtree[1], len(starts) - 1), (subtree[0], None)]
            else:
                leaves.append(subtree)
                n_placed += len(subtree)

        ends = [*starts[1:], n_placed]
        for ball in reversed(range(len(starts))):
            ends[ball] = ends[right_children[ball] or ball]
        rows = np.concatenate(leaves)
        counts = np.subtract(ends, starts)
        points = points[rows]
        prefix_sums = np.pad(points.cumsum(axis=0), ((1, 0), (0, 0)))
        sums = prefix_sums[ends] - prefix_sums[starts]
        balls = zip(starts, ends, sums // counts[:, None])
        radii = np.array(
            [_row_norms(points[a:b] - center).max() for a, b, center in balls]
        )
        return cls(
            points,
            rows,
            np.array(starts),
            counts,
            sums,
            radii,
            np.array(right_children),
        )

    def totals(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and the sum of the points nearest to each codebook entry."""
        assignment = self.assign(codebook)
        labels = np.append(assignment.ball_owners, assignment.point_owners)
        counts = np.bincount(assignment.point_owners, minlength=len(codebook))
        np.add.at(counts, assignment.ball_owners, self.counts[assignment.balls])
        sums = np.zeros_like(codebook)
        partial_sums = np.vstack(
            [self.sums[assignment.balls], self.points[assignment.places]]
        )
        for total, values in zip(sums.T, partial_sums.T):
            np.add.at(total, labels, values)
        return counts, sums

    def nearest(self, codebook: np.ndarray) -> np.ndarray:
        """Return each point's nearest entry index, in input order; ties go to the lower index."""
        assignment = self.assign(codebook)
        labels = np.empty(len(self.rows), np.int64)
        expanded_labels = np.repeat(
            assignment.ball_owners, self.counts[assignment.balls]
        )
        labels[self.rows[self._places(assignment.balls)]] = expanded_labels
        labels[self.rows[assignment.places]] = assignment.point_owners
        return labels

    def assign(self, codebook: np.ndarray) -> Assignment:
        """Assign single-candidate balls as a whole, and the remaining leaves point by point."""
        balls, candidates = map(np.concatenate, zip(*self._descend(codebook)))
        is_resolved = candidates.sum(axis=1) == 1
        leaves = balls[~is_resolved]
        ball_labels = candidates[is_resolved].argmax(axis=1)
        indices = self._places(leaves)
        labels = _find_nearest_candidates(
            self.points[indices],
            self.counts[leaves],
            codebook,
            candidates[~is_resolved],
        )
        return Assignment(balls[is_resolved], ball_labels, indices, labels)

    def _descend(self, codebook: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the balls where the search stops, each with a mask of its remaining candidates."""
        bisectors = _Bisectors(codebook)
        centers = self.sums // self.counts[:, None]
        balls = np.zeros(1, np.int64)
        candidates = np.zeros((1, len(codebook)), bool)
        # Deduplicate the entries, since ties always go to the first occurrence.
        candidates[0, np.unique(codebook, axis=0, return_index=True)[1]] = True
        while len(balls):
            candidates = bisectors.narrowed(
                candidates, centers[balls], self.radii[balls]
            )
            should_descend = (candidates.sum(axis=1) > 1) & (
                self.second_halves[balls] > 0
            )
            yield balls[~should_descend], candidates[~should_descend]
            balls = np.append(
                balls[should_descend] + 1, self.second_halves[balls[should_descend]]
            )
            candidates = np.tile(candidates[should_descend], (2, 1))

    def _places(self, balls: np.ndarray) -> np.ndarray:
        ball_indices, positions = ragged_indices(self.counts[balls])
        return self.starts[balls][ball_indices] + positions


class _Bisectors:
    """The bisecting hyperplanes between all pairs of codebook entries."""

    def __init__(self, codebook: np.ndarray):
        self._entries = codebook.astype(float)
        self._sq_norms = _row_norms(codebook) ** 2
        sq_norm_sums = np.add.outer(self._sq_norms, self._sq_norms) * (1 + _MARGIN)
        self._spans = np.sqrt(sq_norm_sums - 2 * self._entries @ self._entries.T)

    def narrowed(
        self, candidates: np.ndarray, centers: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return each ball's candidate mask after pruning entries dominated across the whole ball.

        Between a ball's center and its boundary, the difference in squared distance to two entries
        changes by at most twice the radius times the distance between those entries.
        """
        costs = np.where(
            candidates, self._sq_norms - 2 * centers @ self._entries.T, np.inf
        )
        tolerance = _MARGIN * (self._sq_norms.max() + _row_norms(centers) ** 2)
        max_change = (2 + _MARGIN) * radii[:, None] * self._spans[costs.argmin(axis=1)]
        return costs <= (costs.min(axis=1) + tolerance)[:, None] + max_change


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float, copy=False)
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _find_nearest_candidates(
    points: np.ndarray,
    leaf_sizes: np.ndarray,
    codebook: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return each point's nearest entry among its leaf's candidates.

    Points must be grouped by leaf. The result is exact: it uses doubles when they can represent
    every sum exactly, and falls back to Python integers otherwise.
    """
    max_abs = int(max(np.abs(points).max(initial=0), np.abs(codebook).max()))
    dtype = (
        float if 3 * max_abs**2 * points.shape[1] < _MAX_EXACT_DOUBLE_INT else object
    )
    points = np.pad(points, ((0, 0), (0, 1)), constant_values=1).astype(dtype)
    codebook = codebook.astype(dtype)
    coeffs = np.column_stack([-2 * codebook, (codebook * codebook).sum(axis=1)])
    labels = np.empty(len(points), np.int64)
    for (start, stop), mask in zip(
        pairwise(counts_to_offsets(leaf_sizes).tolist()), candidates
    ):
        (ids,) = mask.nonzero()
        labels[start:stop] = ids[
            (points[start:stop] @ coeffs.take(ids, axis=0).T).argmin(axis=1)
        ]
    return labels


def _build_middle_out(points: np.ndarray, rows: np.ndarray) -> _Subtree:
    """Select anchors, then repeatedly merge the pair with the smallest enclosing ball."""
    anchors, labels, dists = _select_anchors(points, math.ceil(math.sqrt(len(points))))
    subtrees: list[_Subtree] = [
        rows[labels == anchor] for anchor in range(len(anchors))
    ]
    centers = points[anchors]
    radii = np.zeros(len(anchors))
    np.maximum.at(radii, labels, dists)

    def compute_merged_radii(ball: int) -> np.ndarray:
        merged_radii = (_row_norms(centers - centers[ball]) + radii + radii[ball]) / 2
        merged_radii[ball] = np.inf
        return np.maximum(merged_radii, np.maximum(radii, radii[ball]))

    pair_radii = np.array([compute_merged_radii(ball) for ball in range(len(subtrees))])
    dst = 0
    for _ in range(len(subtrees) - 1):
        dst, src = np.unravel_index(pair_radii.argmin(), pair_radii.shape)
        direction = centers[src] - centers[dst]
        radius_delta = pair_radii[dst, src] - radii[dst]
        centers[dst] += direction * min(
            1, radius_delta / (np.linalg.norm(direction) or 1)
        )
        subtrees[dst] = subtrees[dst], subtrees[src]
        radii[dst], radii[src] = pair_radii[dst, src], np.inf
        pair_radii[src] = pair_radii[:, src] = np.inf
        pair_radii[dst] = pair_radii[:, dst] = compute_merged_radii(dst)
    return subtrees[dst]


def _select_anchors(
    points: np.ndarray, n_anchors: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select anchors farthest-first; return them with each point's nearest anchor and distance."""
    anchors = [0]
    labels = np.zeros(len(points), np.int64)
    dists = _row_norms(points - points[0])
    while len(anchors) < n_anchors and dists[anchor := dists.argmax()] > 0:
        # By the triangle inequality, a point cannot be reassigned if it lies within half the
        # distance from its current anchor to the new one.
        eligible = np.flatnonzero(
            2 * dists > _row_norms(points[anchors] - points[anchor])[labels]
        )
        new_dists = _row_norms(points[eligible] - points[anchor])
        is_closer = new_dists < dists[eligible]
        labels[eligible[is_closer]], dists[eligible[is_closer]] = (
            len(anchors),
            new_dists[is_closer],
        )
        anchors.append(anchor)
    return anchors, labels, dists
