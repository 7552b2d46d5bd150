"""Exact and 2-approximate diameter (maximum pairwise distance) of a point set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from farflung.functions.geometry import find_best_match
from farflung.functions.ids import DEFAULT_SEED
from farflung.functions.kernels import Block, flat_map_blocks
from farflung.functions.vectors import distance
from farflung.operators.matching import farthest_pairs, greedy_matching
from farflung.operators.sampling import sample_points
from farflung.operators.traversal import farthest_first
from farflung.plans.blocks import Groups
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import union_all


def farthest_pair(points: DataFrame | Groups, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's exact ``diameter``, with ``n_points`` and the pair ``id_a < id_b``.

    Ties go to the smallest ids. With fewer than two points the ids are null and the diameter is 0.
    """
    groups = Groups.of(points, by)
    return _aggregate_endpoint_pairs(
        union_all([groups.sizes.df, farthest_pairs(groups)]), by, "n_points"
    )


def sampled_diameter(
    points: DataFrame | Groups, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the diameter by finding the farthest point from each of ``k`` sampled points.

    Returns ``pick, id, farthest_id, dist`` and the largest ``dist`` as ``diameter``. By the
    triangle inequality, that is at least half the true diameter.
    """
    groups = Groups.of(points)
    sample = sample_points(groups.points.select("id", "vec"), k, seed, groups.n_points)
    sample_block = Block.collect(sample)

    def find_farthest_from_sample(block: Block) -> tuple:
        indices, dist = find_best_match(
            sample_block.coords, block.coords, farthest=True
        )
        return sample_block.field("pick"), sample_block.ids, block.ids[indices], dist

    candidates = flat_map_blocks(
        groups.blocks().df,
        find_farthest_from_sample,
        schema="pick long, id long, farthest_id long, dist double",
    )
    return (
        candidates.groupBy("pick", "id")
        .agg(
            min_by("farthest_id", struct(-col("dist"), "farthest_id")).alias(
                "farthest_id"
            ),
            F.max("dist").alias("dist"),
        )
        .withColumn("diameter", F.max("dist").over(Window.partitionBy()))
    )


def kcenter_diameter(points: DataFrame | Groups, k: int) -> DataFrame:
    """Return ``n_centers, diameter, radius`` for ``k`` farthest-first centers.

    The true diameter is at least ``diameter``, at most twice that, and at most ``diameter`` plus
    twice the covering ``radius``. Empty input returns no rows.
    """
    centers = snapshot(farthest_first(points, k), n=count("*"), radius=F.min("radius"))
    return (
        _aggregate_endpoint_pairs(greedy_matching(centers.df, 2, at_most=k), [])
        .select(
            lit(centers.metrics["n"]).cast("long").alias("n_centers"),
            "diameter",
            lit(centers.metrics["radius"]).cast("double").alias("radius"),
        )
        .where(col("n_centers") > 0)
    )


def _aggregate_endpoint_pairs(
    df: DataFrame, by: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Pivot the rows at ``pos`` 0 and 1 of each group into one row with their distance."""
    endpoint_cols = [
        any_value(when(col("pos") == pos, col(name)), True).alias(f"{name}_{suffix}")
        for pos, suffix in enumerate("ab")
        for name in ("id", "vec")
    ]
    return (
        df.groupBy(*by)
        .agg(*(F.max(name).alias(name) for name in passthrough_cols), *endpoint_cols)
        .select(
            *by,
            *passthrough_cols,
            when(isnotnull("id_b"), col("id_a")).alias("id_a"),
            "id_b",
            coalesce(distance("vec_a", "vec_b"), lit(0.0)).alias("diameter"),
        )
    )
