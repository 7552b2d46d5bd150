"""k-center with outliers: cover all but ``z`` points with as small a radius as possible.

Plain farthest-first traversal tends to select outliers as centers. Here the dataset is reduced to a
net large enough to include every outlier, each net point is weighted by the number of points
nearest to it, and the centers are selected from the weighted net (Ceccarello, Pietracaprina and
Pucci, 2019).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from farflung.arguments import require_positive
from farflung.functions.geometry import find_best_match, distance_chunks, distances
from farflung.functions.ids import uniform_hash
from farflung.functions.kernels import Block, SelectionKernel
from farflung.operators.assignment import farthest_points, collect_weighted_sites
from farflung.operators.traversal import net
from farflung.plans.blocks import Groups
from farflung.plans.checkpoints import checkpoint, snapshot
from farflung.plans.joins import union_all
from farflung.plans.literals import points_frame
from farflung.plans.tiles import random_tiles

_CANDIDATES_PER_CENTER = 32
_NETS_PER_TILE = 16
_N_TRIAL_RADII = 24
_GAINS_PER_REFRESH = 128
_COVER_SCHEMA = "radius double, centers array<long>"


def kcenter_with_outliers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Return up to ``k`` centers and up to ``z`` outliers that lie outside their ``radius``.

    ``role`` is ``center`` or ``outlier``. ``pos`` is 0-based within each role, with the farthest
    outlier first, and ``dist`` is the distance to the nearest center.
    """
    require_positive(k=k)
    if z < 0:
        raise ValueError(f"z must not be negative, got {z}")
    spark = points.sparkSession
    points = points.select("id", "vec")
    summary = collect_weighted_sites(points, _select_candidate_centers(points, k, z))
    selected = (
        summary[_find_best_cover(spark, summary, k, z)] if len(summary) else summary
    )
    centers = snapshot(points_frame(spark, selected.ids, selected.coords))

    # The farthest point that is not an outlier determines the radius.
    radius = F.max(when(col("pos") == z, col("dist")).otherwise(0.0))
    farthest = snapshot(farthest_points(points, centers, z + 1), radius=radius)
    radius = lit(farthest.metrics["radius"]).cast("double")
    role_dfs = (
        centers.df.withColumns({"role": lit("center"), "dist": lit(0.0)}),
        farthest.df.where(col("dist") > radius).withColumn("role", lit("outlier")),
    )
    return union_all(role_dfs).select(
        "role", "pos", "id", "vec", "dist", radius.alias("radius")
    )


def _select_candidate_centers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Select candidate centers by merging per-tile nets and adding a random sample.

    Tiles are assigned by id, so the result is independent of partitioning and configuration.
    """
    groups = Groups.measure(points)
    size = z + _CANDIDATES_PER_CENTER * k
    # Net points lie on cluster boundaries. A random sample adds candidates near cluster centers.
    sample = points.where(
        uniform_hash("id") * groups.n_points < _CANDIDATES_PER_CENTER * k
    )
    while groups.n_points > size:
        tiles = random_tiles(groups, _NETS_PER_TILE * size)
        groups = Groups.measure(
            checkpoint(SelectionKernel(partial(net, size=size)).rows(tiles))
        )
    return groups.points.union(sample).dropDuplicates(["id"])


def _find_best_cover(spark: SparkSession, summary: Block, k: int, z: int) -> list[int]:
    """Evaluate a range of radii in parallel and return the best greedy cover's center indices."""
    coords = summary.coords
    weight = summary.field("n_points")

    def compute_cover_radius(centers: list[int]) -> float:
        dist = find_best_match(coords, coords[centers])[1]
        order = np.argsort(-dist)
        return dist[order][weight[order].cumsum() > z].max(initial=0.0)

    def evaluate_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial in (trial for batch in batches for trial in batch.to_pylist()):
            centers = _greedy_disk_cover(coords, weight, k, **trial)
            yield pa.record_batch(
                {"radius": [compute_cover_radius(centers)], "centers": [centers]}
            )

    initial_centers = np.searchsorted(summary.ids, net(summary, k).ids).tolist()
    best = compute_cover_radius(initial_centers), initial_centers
    for scales in 0.5 ** np.arange(_N_TRIAL_RADII), np.linspace(0.5, 1, _N_TRIAL_RADII):
        radii = best[0] * scales
        trials = pa.table(
            {"radius": np.tile(radii, 2), "reach": np.append(radii, 3 * radii)}
        )
        covers = spark.createDataFrame(trials).mapInArrow(evaluate_radii, _COVER_SCHEMA)
        best = min(best, *map(tuple, covers.collect()))
    return best[1]


def _greedy_disk_cover(
    coords: np.ndarray, weight: np.ndarray, k: int, radius: float, reach: float
) -> list[int]:
    """Select the disk with the most uncovered weight, ``k`` times (Charikar et al., 2001).

    A disk's gain never increases, so gains are recomputed lazily, in small batches, and only for
    disks whose stale gain could still be the maximum. The full distance matrix is never built.
    """
    uncovered, centers = np.arange(len(coords)), []
    gain = np.full(len(coords), np.inf)
    for _ in range(min(k, len(coords))):
        uncovered_coords = coords[uncovered]
        uncovered_weight = weight[uncovered].astype(float)
        gain = np.minimum(gain, uncovered_weight.sum())
        is_stale = gain > 0
        while is_stale[gain.argmax()]:
            stale = np.flatnonzero(is_stale)
            rows = stale[np.argsort(-gain[stale], kind="stable")[:_GAINS_PER_REFRESH]]
            for chunk, dist in distance_chunks(coords[rows], uncovered_coords):
                gain[rows[chunk]] = (dist <= radius) @ uncovered_weight
            is_stale[rows] = False
        centers.append(int(gain.argmax()))
        gain[centers[-1]] = -1
        uncovered = uncovered[distances(uncovered_coords, coords[centers[-1]]) > reach]
    return centers
