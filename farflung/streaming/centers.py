"""Single-pass k-center clustering over a stream of points."""

from bisect import bisect_left
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farflung.arguments import require_positive
from farflung.functions.geometry import find_best_match, distances
from farflung.functions.kernels import Block, SelectionKernel
from farflung.operators.sampling import sample_block
from farflung.operators.traversal import farthest_first
from farflung.plans.blocks import Groups
from farflung.plans.joins import union_all
from farflung.plans.literals import points_frame
from farflung.plans.ordering import first_rows
from farflung.streaming.job import StreamJob

# Zero, every power of two representable as a double, and infinity.
_SPACINGS = np.concatenate([[0], np.ldexp(1.0, np.arange(-1074, 1024)), [np.inf]])
_POINT_BATCH_SIZE = 256


class CoveringCenters(StreamJob):
    """Maintain ``k`` centers covering the stream, using a summary of ``k * points_per_center`` points.

    Points in the ``summary`` are more than ``spacing`` apart. When the summary exceeds its size
    limit, the spacing doubles and the points are thinned (Charikar et al., 2004). Every point seen
    therefore stays within twice the spacing of the summary, and the covering radius is at most 10
    times the optimum in any dimension. In 2D, no disk contains ``17**2`` points spaced an eighth of
    its radius apart, so the default size gives an approximation factor of 2.5.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int, points_per_center: int = 17**2
    ):
        require_positive(k=k, points_per_center=points_per_center)
        super().__init__(spark, folder)
        self.k = k
        self.size = k * points_per_center
        self.summary = self._stored(
            "summary", "id long, vec array<double>, spacing double"
        )
        self.centers = self._stored("centers", "pos long, id long, vec array<double>")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        groups = Groups.measure(batch_df.select("id", "vec"))
        previous_summary = Block.collect(self.summary.read(batch_id))
        ids = previous_summary.ids
        spacing = previous_summary.field("spacing").max(initial=0.0)
        coords = (
            previous_summary.coords
            if len(previous_summary)
            else np.empty((0, groups.dim))
        )

        # Sample points the summary doesn't cover yet, repeating until one pass returns all of them.
        n_sampled = sample_size = 2 * self.size
        with groups.blocks().cached() as blocks:
            while n_sampled == sample_size:
                sampler = partial(
                    _sample_uncovered_points,
                    sites=coords,
                    spacing=spacing,
                    n=sample_size,
                )
                sample = blocks.collect(SelectionKernel(sampler), sample_size)
                if n_sampled := len(sample):
                    ids, coords = np.append(ids, sample.ids), np.vstack(
                        [coords, sample.coords]
                    )
                    selected_indices, spacing = _thin_points(coords, spacing, self.size)
                    ids, coords = ids[selected_indices], coords[selected_indices]
        summary_df = points_frame(self.spark, ids, coords).withColumn(
            "spacing", lit(float(spacing))
        )
        self.summary.upsert(summary_df, batch_id)

        # If the stream has fewer than k distinct vectors, pad the centers with duplicate vectors.
        padding_dfs = self.centers.read(batch_id), groups.points.orderBy("id").limit(
            self.k
        )
        candidates_df = union_all(
            [self.summary.read(batch_id + 1), *padding_dfs]
        ).select("id", "vec")
        centers_df = farthest_first(candidates_df.dropDuplicates(["id"]), self.k)
        self.centers.upsert(first_rows(centers_df, self.k, ["id"]), batch_id)

    def result(self) -> DataFrame:
        return self.centers.read()


def _sample_uncovered_points(
    block: Block, sites: np.ndarray, spacing: float, n: int
) -> Block:
    return sample_block(block[_find_uncovered_indices(block.coords, sites, spacing)], n)


def _thin_points(
    coords: np.ndarray, spacing: float, size: int
) -> tuple[np.ndarray, float]:
    """Return the indices of at most ``size`` well-separated points, and their spacing.

    The spacing is either unchanged or twice a value that selected too many points.
    """
    selected_indices = _select_spaced_indices(coords, spacing)
    if len(selected_indices) > size and not spacing:
        level = bisect_left(
            _SPACINGS,
            True,
            key=lambda trial: len(_select_spaced_indices(coords, trial)) <= size,
        )
        return _select_spaced_indices(coords, _SPACINGS[level]), _SPACINGS[level]
    while len(selected_indices) > size:
        spacing *= 2
        selected_indices = _select_spaced_indices(coords, spacing)
    return selected_indices, spacing


def _select_spaced_indices(coords: np.ndarray, spacing: float) -> np.ndarray:
    """Greedily select points more than ``spacing`` apart, in input order, and return their indices."""
    if len(coords) > _POINT_BATCH_SIZE:
        mid = len(coords) // 2
        left_indices = _select_spaced_indices(coords[:mid], spacing)
        right_indices = mid + _find_uncovered_indices(
            coords[mid:], coords[left_indices], spacing
        )
        return np.append(
            left_indices,
            right_indices[_select_spaced_indices(coords[right_indices], spacing)],
        )
    is_separated = distances(coords[:, None], coords) > spacing
    is_selected = np.ones(len(coords), bool)
    for i in range(len(coords)):
        if is_selected[i]:
            is_selected[i + 1 :] &= is_separated[i, i + 1 :]
    return np.flatnonzero(is_selected)


def _find_uncovered_indices(
    coords: np.ndarray, sites: np.ndarray, spacing: float
) -> np.ndarray:
    """Return the indices of points more than ``spacing`` from every site, using an axis sweep."""
    is_uncovered = np.ones(len(coords), bool)
    if len(coords) and len(sites):
        axis = sites.var(axis=0).argmax()
        sites = sites[sites[:, axis].argsort()]
        order = coords[:, axis].argsort()
        site_projections = np.ascontiguousarray(sites[:, axis])
        for start in range(0, len(order), _POINT_BATCH_SIZE):
            indices = order[start : start + _POINT_BATCH_SIZE]
            lo = site_projections.searchsorted(coords[indices[0], axis] - spacing)
            hi = site_projections.searchsorted(
                coords[indices[-1], axis] + spacing, "right"
            )
            if lo < hi:
                is_uncovered[indices] = (
                    find_best_match(coords[indices], sites[lo:hi])[1] > spacing
                )
    return np.flatnonzero(is_uncovered)
