"""Find each point's farthest neighbour, exactly or within a guaranteed approximation ratio.

Only outer points can be a farthest neighbour. In 2D these are the vertices of the convex hull.
In higher dimensions the outermost points are searched first, and the triangle inequality
determines which points need a further search and the minimum radius that search must cover.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)

from farflung.functions.ids import hash_bucket_of
from farflung.functions.kernels import Block, SelectionKernel
from farflung.functions.vectors import mean_vector
from farflung.operators.assignment import assign
from farflung.plans.blocks import pack_groups, pack
from farflung.plans.checkpoints import Snapshot, cached, snapshot
from farflung.plans.joins import lookup_join, union_all
from farflung.plans.limits import Limits
from farflung.plans.ordering import first_rows

# The initial search covers the points at the top N distinct distances from the center.
_N_OUTERMOST_POINTS = 1024
# Number of nested shells used for points that the initial search leaves unresolved.
_N_SHELLS = 8
_SMALL_HULL_SIZE = 256
# Keeps the search bound valid despite floating-point rounding.
_SAFETY_FACTOR = 1 - 1e-9


def farthest_neighbours(points: DataFrame, dim: int, ratio: float = 1.0) -> DataFrame:
    """Return ``id, farthest_id, dist``, with ``dist`` at least ``ratio`` times the true maximum.

    With ratio 1 the result is exact and ties are broken by smallest id. A point with no
    neighbours gets nulls.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"ratio must lie in (0, 1], got {ratio}")
    points = points.select("id", "vec")
    matches = (
        _assign_farthest(points, _find_hull_candidates(points))
        if dim == 2
        else _search_by_shells(points, dim, ratio)
    )
    return matches.select("id", col("site_id").alias("farthest_id"), "dist")


def _assign_farthest(points: DataFrame, candidates: DataFrame | Snapshot) -> DataFrame:
    return assign(points, candidates, farthest=True, exclude_self=True)


def _find_hull_candidates(points: DataFrame) -> Snapshot:
    """Return a superset of the convex hull vertices.

    Per-block hulls are merged until the result is small or a round no longer halves it.
    """
    capacity = Limits.of(points.sparkSession).block_points(2)
    hull_kernel = SelectionKernel(_find_hull_vertices)
    candidates = snapshot(hull_kernel.rows(pack(points)), n=count("*"))
    n_before = np.inf
    while _SMALL_HULL_SIZE < candidates.metrics["n"] < n_before / 2:
        n_before = candidates.metrics["n"]
        bucketed = candidates.df.withColumn(
            "piece", hash_bucket_of("id", math.ceil(n_before / capacity))
        )
        candidates = snapshot(
            hull_kernel.rows(pack_groups(bucketed, ["piece"])), n=count("*")
        )
    return candidates


def _find_hull_vertices(block: Block) -> Block:
    """Return the quickhull vertices, plus the first two points in case all points coincide."""
    x, y = block.coords.T
    left = np.lexsort((y, x))[0]
    right = np.lexsort((-y, -x))[0]
    all_rows = np.arange(len(block))
    vertices = [*all_rows[:2], left, right]
    edges = [(left, right, all_rows), (right, left, all_rows)]
    while edges:
        a, b, rows = edges.pop()
        height = (x[b] - x[a]) * (y[rows] - y[a]) - (y[b] - y[a]) * (x[rows] - x[a])
        if not np.isfinite(height).all():
            vertices.extend(rows)
        elif (height > 0).any():
            apex = rows[height.argmax()]
            outside = rows[height > 0]
            vertices.append(apex)
            edges += [(a, apex, outside), (apex, b, outside)]
    return block[np.unique(vertices)]


def _search_by_shells(points: DataFrame, dim: int, ratio: float) -> DataFrame:
    # Any center is valid. Sampling by vector hash keeps duplicates from skewing it.
    sample = points.orderBy(xxhash64("vec"), "id").limit(_N_OUTERMOST_POINTS)
    center = sample.agg(
        F.min("id").alias("id"), mean_vector("vec", dim).alias("vec")
    ).dropna()
    with cached(
        assign(points, center).selectExpr("id", "vec", "dist AS radius")
    ) as with_radius:
        radii = (
            with_radius.select("radius")
            .distinct()
            .orderBy(desc("radius"))
            .limit(_N_OUTERMOST_POINTS)
        )
        (shell_radius,) = radii.agg(zeroifnull(F.min("radius"))).first()
        # Only points at least this far from the center can improve a match by more than the ratio.
        min_radius = col("dist") / ratio * _SAFETY_FACTOR - col("radius")
        matches = snapshot(
            _assign_farthest(with_radius, _select_shell(with_radius, shell_radius))
            .withColumn("depth", when(min_radius < shell_radius, min_radius))
            .withColumn("vec", when(isnotnull("depth"), col("vec"))),
            deepest=F.min("depth"),
        )
        if matches.metrics["deepest"] is None:
            return matches.df
        unresolved = matches.df.where(isnotnull("depth"))
        refined = snapshot(
            _refine_unresolved(
                unresolved, with_radius, matches.metrics["deepest"], shell_radius
            )
        )
    resolved = lookup_join(unresolved, refined, ["vec"], "left").selectExpr(
        "id",
        "coalesce(better_id, site_id) AS site_id",
        "coalesce(better_dist, dist) AS dist",
    )
    return union_all([matches.df.where(isnull("depth")), resolved])


def _select_shell(points: DataFrame, inner_radius: float) -> DataFrame:
    """Select the points at or beyond ``inner_radius``.

    Keeps the two smallest ids per vector, since no other duplicate can be a match.
    """
    return first_rows(
        points.where(col("radius") >= inner_radius), 2, ["id"], by=["vec"]
    )


def _refine_unresolved(
    unresolved: DataFrame, points: DataFrame, low: float, high: float
) -> DataFrame:
    """Search the shell each unresolved vector needs and return ``vec, better_id, better_dist``."""

    def shell_level(radius_column: str) -> Column:
        return width_bucket(radius_column, lit(low), lit(high), _N_SHELLS)

    queries = unresolved.dropDuplicates(["vec"]).select(
        "id", "vec", shell_level("depth").alias("level")
    )
    levels = explode(sequence(lit(1), shell_level("radius"))).alias("level")
    shells = _select_shell(points, low).select("id", "vec", levels)
    matches = assign(queries, shells, on="level", farthest=True).where(col("dist") > 0)
    return matches.selectExpr("vec", "site_id AS better_id", "dist AS better_dist")
