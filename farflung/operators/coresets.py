"""Coresets: small sets of well-separated points from each bucket that summarize the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from farflung.arguments import require_positive
from farflung.operators.assignment import assign, describe_clusters
from farflung.operators.placement import with_bucket
from farflung.operators.traversal import farthest_first
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join
from farflung.plans.ordering import first_rows


def kcenter_coreset(
    points: DataFrame, k: int, buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Select up to ``k`` farthest-first centers per id ``bucket``, optionally within each group."""
    return farthest_first(with_bucket(points, buckets), k, [*by, "bucket"])


def coreset_order(k: Column | int) -> Column:
    """Return a sort key by ``bucket``, then ``pick``, for a coreset of ``k`` centers per bucket."""
    return col("bucket") * k + col("pick")


def merge_coresets(coresets: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Merge every ``fan_in`` adjacent buckets of ``k`` centers into one bucket of ``k`` centers."""
    require_positive(fan_in=fan_in)
    merged = coresets.select(
        "id", "vec", expr(f"bucket DIV {fan_in:d}").alias("bucket")
    )
    return farthest_first(merged, k, ["bucket"], at_most=k * fan_in)


def weighted_coreset(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """Build a coreset with the ``weight`` (point count) and ``radius`` of each center's cluster.

    Each point is assigned to the nearest center in its bucket. Ties go to the earliest center.
    """
    coreset = snapshot(kcenter_coreset(points, k, buckets))
    assigned = assign(
        with_bucket(points, buckets), coreset, on="bucket", site_id="pick"
    )
    cluster_stats = describe_clusters(assigned, coreset.df, "pick", ["bucket"])
    return cluster_stats.select(
        "bucket", "pick", "id", "vec", col("n_points").alias("weight"), "radius"
    )


def coreset_with_delegates(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """Build a coreset and add each center's ``k - 1`` nearest assigned points as its delegates.

    Returns ``id, vec, center_id``. With delegates, a tight cluster far from the rest can
    contribute up to ``k`` points (Ceccarello, Pietracaprina, Pucci and Upfal, 2017).
    """
    coreset = snapshot(kcenter_coreset(points, k, buckets))
    centers = coreset.df.select("id", "vec", col("id").alias("center_id"))
    if k == 1:
        return centers
    non_centers = lookup_join(
        with_bucket(points, buckets), coreset, ["id"], "left_anti"
    )
    delegates = first_rows(
        assign(non_centers, coreset, on="bucket"), k - 1, ["dist", "id"], ["site_id"]
    )
    return centers.unionByName(
        delegates.select("id", "vec", col("site_id").alias("center_id"))
    )
