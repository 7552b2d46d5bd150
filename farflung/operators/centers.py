"""K-center selection, with coverage and novelty metrics based on the centers."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nanvl,
    struct,
    try_divide,
    unix_date,
    when,
)

from farflung.functions.geometry import find_best_match, distances
from farflung.functions.kernels import Block, SelectionKernel, flat_map_blocks
from farflung.operators.assignment import assign, assign_per_site_set, covering_radius
from farflung.operators.coresets import kcenter_coreset, merge_coresets
from farflung.operators.traversal import farthest_first
from farflung.plans.blocks import pack_groups, pack
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import fan_out, lookup_join


def two_round_centers(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """Select ``k`` centers from per-bucket coresets, with the ``radius`` that covers all points."""
    centers = snapshot(merge_coresets(kcenter_coreset(points, k, buckets), k, buckets))
    radius = covering_radius(points, centers).scalar()
    return centers.df.select("pick", "id", "vec", radius.alias("radius"))


def extend_centers(
    points: DataFrame, sites: DataFrame, site_set: str, k: int
) -> DataFrame:
    """Extend each site set with ``k`` more centers using farthest-first traversal.

    Returns ``site_set, pick, id, vec`` and each center's ``dist`` to the set before it was added.
    """
    assigned = assign_per_site_set(points.select("id", "vec"), sites, site_set)
    candidates = assigned.select(site_set, "id", "vec", col("dist").alias("gap"))
    return farthest_first(candidates, k, [site_set]).select(
        site_set, "pick", "id", "vec", "dist"
    )


def kcenter_curve(points: DataFrame, max_k: int) -> DataFrame:
    """Compute the coverage and spread of the first ``k`` centers for each ``k`` up to ``max_k``.

    ``radius`` and ``avg_dist`` are the maximum and mean distance from a point to its nearest
    center. ``diameter`` and ``diversity`` are the maximum and mean distance between centers.
    All values of ``k`` are evaluated in one additional pass.
    """
    points = points.select("id", "vec")
    path = snapshot(pack_groups(farthest_first(points, max_k)).toDF("path"))
    coverage = (
        flat_map_blocks(
            lookup_join(pack(points), path, []),
            _coverage_by_step,
            "path",
            schema="k long, n long, total double, far double",
        )
        .groupBy("k")
        .agg(
            F.max("far").alias("radius"),
            (F.sum("total") / F.sum("n")).alias("avg_dist"),
        )
    )
    centers = path.df.toDF("points")
    step_stats = flat_map_blocks(
        centers, _spread_by_step, schema="k long, total double, far double"
    )
    cumulative_window = Window.orderBy("k")
    k = col("k")
    spread = step_stats.select(
        "k",
        F.max("far").over(cumulative_window).alias("diameter"),
        try_divide(F.sum("total").over(cumulative_window), k * (k - 1) / 2).alias(
            "diversity"
        ),
    )
    return coverage.join(spread, "k")


def score_novelty(points: DataFrame, day: Column, k: int) -> DataFrame:
    """Score points by distance to the nearest center of any earlier day (``k`` centers per day).

    Returns ``day, n_points``, the ``id`` of the most novel point, ``max_novelty`` and
    ``avg_novelty``. The last three are null on the first day.
    """
    daily_points = points.select(day.alias("day"), "id", "vec")
    epoch_day = coalesce(unix_date("day"), lit(-(1 << 31))).alias("turn")
    centers = snapshot(
        farthest_first(daily_points, k, ["day"]).select("id", "vec", epoch_day)
    )
    center_blocks = snapshot(
        (pack_groups(centers.df) if centers.is_small else pack(centers.df)).toDF(
            "known"
        )
    )
    kernel = SelectionKernel(
        _distance_to_earlier_centers, "known", epoch_day, adding="dist double"
    )
    scored = kernel.rows(fan_out(pack(daily_points, ["day"]), center_blocks), ["day"])
    if not centers.is_small:
        scored = scored.groupBy("day", "id").agg(F.min("dist").alias("dist"))
    most_novel = min_by("id", struct(-col("dist"), "id"))
    return (
        scored.withColumn("dist", nanvl("dist", lit(None)))
        .groupBy("day")
        .agg(
            count("*").alias("n_points"),
            when(count("dist") > 0, most_novel).alias("id"),
            F.max("dist").alias("max_novelty"),
            avg("dist").alias("avg_novelty"),
        )
    )


def _distance_to_earlier_centers(block: Block, known: Block, turn: int) -> tuple:
    earlier_centers = known.coords[known.field("turn") < turn]
    if not len(earlier_centers):
        return block, np.full(len(block), np.nan)
    return block, find_best_match(block.coords, earlier_centers)[1]


def _coverage_by_step(block: Block, path: Block) -> tuple:
    min_dist = np.full(len(block), np.inf)
    step_stats = []
    for k, center in enumerate(path.sorted_by("pick").coords, 1):
        np.minimum(min_dist, distances(block.coords, center), out=min_dist)
        step_stats.append((k, len(block), min_dist.sum(), min_dist.max()))
    return tuple(zip(*step_stats))


def _spread_by_step(path: Block) -> tuple:
    centers = path.sorted_by("pick").coords
    dists_to_earlier = np.tril(distances(centers[:, None], centers))
    return (
        np.arange(1, len(path) + 1),
        dists_to_earlier.sum(axis=1),
        dists_to_earlier.max(axis=1),
    )
