"""Approximate minimum enclosing ball of a point set.

A ball is fitted to a small coreset, and each pass over the table adds well-spread points that the
ball does not cover (Badoiu and Clarkson, 2003). The coreset's minimum enclosing radius is a lower
bound on the optimum, so the search terminates with a guaranteed approximation ratio.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farflung.functions.geometry import distances, sq_distances
from farflung.functions.kernels import Block, SelectionKernel
from farflung.operators.traversal import net
from farflung.plans.blocks import Groups

_POINTS_ADDED_PER_PASS = 64


def enclosing_ball(points: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row with the ball's ``center``, its exact covering ``radius`` and ``n_points``.

    The radius is at most ``1 + tolerance`` times the optimum. Empty input returns no rows.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    groups = Groups.measure(points.select("id", "vec"))
    coreset = np.empty((0, groups.dim))
    center = np.zeros(groups.dim)
    radius, lower_bound = 0.0, -1.0
    with groups.blocks().cached() as blocks:
        while groups.n_points:
            kernel = SelectionKernel(
                partial(_select_uncovered_points, center=center, radius=lower_bound)
            )
            candidates = blocks.collect(kernel, _POINTS_ADDED_PER_PASS + 1).coords
            radius = distances(candidates, center).max()
            prev_size, coreset = len(coreset), np.unique(
                np.vstack([coreset, candidates]), axis=0
            )
            if radius <= lower_bound * (1 + tolerance) or len(coreset) == prev_size:
                break
            center, lower_bound = _fit_ball(coreset, tolerance / 4)
    return points.sparkSession.range(min(1, groups.n_points), numPartitions=1).select(
        lit(center.tolist()).cast("array<double>").alias("center"),
        lit(float(radius)).alias("radius"),
        lit(groups.n_points).cast("long").alias("n_points"),
    )


def _select_uncovered_points(block: Block, center: np.ndarray, radius: float) -> Block:
    """Select the farthest point and a well-spread subset of the other points outside the ball."""
    dist = distances(block.coords, center)
    outside = block[dist >= min(radius, dist.max())]
    selected_ids = [*net(outside, _POINTS_ADDED_PER_PASS).ids, block.ids[dist.argmax()]]
    return block[np.isin(block.ids, selected_ids)]


def _fit_ball(coreset: np.ndarray, tolerance: float) -> tuple[np.ndarray, float]:
    """Return a center and a lower bound on the coreset's enclosing radius (Yildirim, 2008).

    The center is a weighted mean of the coreset, and the weighted variance bounds the squared
    radius from below. Each iteration shifts weight to the farthest point with an optimal step size.
    """
    offsets = coreset - coreset[0]
    mean, variance = offsets[0], 0.0
    while True:
        sq_dists = sq_distances(offsets, mean)
        farthest = sq_dists.argmax()
        if not sq_dists[farthest] > variance * (1 + tolerance) ** 2:
            return coreset[0] + mean, np.sqrt(variance)
        step_size = (1 - variance / sq_dists[farthest]) / 2
        variance = (1 - step_size) * (variance + step_size * sq_dists[farthest])
        mean = mean + step_size * (offsets[farthest] - mean)
