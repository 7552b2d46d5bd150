"""Diversity maximization: select ``k`` points that are far from one another.

Selection runs in two rounds. The first reduces each bucket to a coreset of ``k`` farthest-first
centers, and the second runs greedy matching on those centers only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    try_multiply,
)

from farflung.arguments import require_positive
from farflung.operators.assignment import assign_per_site_set
from farflung.operators.coresets import (
    coreset_order,
    coreset_with_delegates,
    kcenter_coreset,
    merge_coresets,
)
from farflung.operators.matching import greedy_matching
from farflung.operators.pairwise import pair_statistics
from farflung.operators.placement import with_bucket
from farflung.operators.traversal import farthest_first
from farflung.plans.checkpoints import checkpoint, snapshot
from farflung.plans.joins import fan_out, lookup_join, union_all


def diverse_subset(
    points: DataFrame, k: int, buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Select up to ``k`` mutually distant points per group, with their ``pos`` and ``bucket``."""
    return match_coreset(kcenter_coreset(points, k, buckets, by), k, buckets, by)


def match_coreset(
    coreset: DataFrame, k: int, buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Run greedy matching on a coreset (the second round of :func:`diverse_subset`)."""
    centers = coreset.drop("dist", "radius")
    return greedy_matching(
        centers, k, by, order=coreset_order(k), at_most=k * buckets
    ).drop("pick")


def require_selection_size(selection: DataFrame, k: int) -> DataFrame:
    """Materialize a selection and raise unless it consists of exactly ``k`` distinct points."""
    materialized = snapshot(selection, n_rows=count("*"), n_ids=size(collect_set("id")))
    if not materialized.metrics["n_rows"] == materialized.metrics["n_ids"] == k:
        raise RuntimeError(
            f"selected {materialized.metrics['n_ids']} different points instead of {k}"
        )
    return materialized.df


def diverse_batches(
    points: DataFrame, k: int, buckets: int, n_batches: int
) -> DataFrame:
    """Select disjoint diverse subsets, numbered by ``batch``, each from the remaining points."""
    require_positive(n_batches=n_batches)
    batches = diverse_subset(points, k, buckets).withColumn(
        "batch", lit(0).cast("long")
    )
    for batch in range(1, n_batches):
        previous = snapshot(batches)
        selection = diverse_subset(
            lookup_join(points, previous, ["id"], "left_anti"), k, buckets
        )
        batches = previous.df.unionByName(selection.withColumn("batch", lit(batch)))
    return batches


def diverse_subset_with_delegates(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """Return ``id, center_id`` of all centers and delegates, and ``pos`` of the ``k`` selected."""
    candidates = checkpoint(coreset_with_delegates(points, k, buckets))
    selected = greedy_matching(candidates, k, at_most=k * k * buckets)
    return candidates.select("id", "center_id").join(
        selected.select("id", "pos"), "id", "left"
    )


def diverse_subset_of_distinct_labels(points: DataFrame, k: int) -> DataFrame:
    """Select up to ``k // 2`` distant pairs with no repeated ``label``, excluding null labels.

    The candidates are the ``k`` farthest-first centers of each label.
    """
    labelled = points.select("label", "id", "vec").where(isnotnull("label"))
    label_id = F.min("id").over(Window.partitionBy("label")).alias("family")
    candidates = farthest_first(labelled, k, ["label"]).select(
        "label", "id", "vec", label_id
    )
    materialized = snapshot(candidates, n=count("*"))
    return greedy_matching(materialized.df, k, at_most=materialized.metrics["n"]).drop(
        "family"
    )


def diversity_sweep(points: DataFrame, settings: DataFrame) -> DataFrame:
    """Score the diverse subset for each ``k, n_buckets`` row of ``settings``.

    Adds the selection's ``avg_distance`` and ``accepted``, which is true only if both values are
    positive and the table has at least ``k * n_buckets`` points. All settings run together. Those
    with the same ``n_buckets`` share one traversal, since a smaller ``k`` selects a prefix of it.
    """
    setting_cols = ["k", "n_buckets"]
    k, n_buckets = (col(name).cast("long") for name in setting_cols)
    is_valid = (
        (k > 0) & (n_buckets > 0) & (try_multiply(k, n_buckets) <= points.count())
    )
    validated = settings.withColumn("accepted", coalesce(is_valid, lit(False)))
    runs = snapshot(
        validated.where("accepted").select(*setting_cols).distinct(),
        k=F.max(k),
        coreset=F.max(k * n_buckets),
    )
    bucket_configs = snapshot(
        runs.df.groupBy("n_buckets").agg(F.max("k").alias("deepest"))
    )
    bucketed = with_bucket(
        fan_out(points.select("id", "vec"), bucket_configs), n_buckets
    )
    centers = farthest_first(
        bucketed, col("deepest"), ["n_buckets", "deepest", "bucket"]
    )
    coresets = checkpoint(
        lookup_join(centers, runs, ["n_buckets"]).where(col("pick") < k)
    )
    selected = greedy_matching(
        coresets,
        k,
        setting_cols,
        order=coreset_order(k),
        at_most=runs.metrics["coreset"],
    )
    scores = pair_statistics(selected, setting_cols, at_most=runs.metrics["k"])
    return validated.join(scores, setting_cols, "left").select(
        *validated.columns, "avg_distance"
    )


def compare_selections(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """Compare the spread and covering ``radius`` of ``k`` points across three selection methods.

    ``kcenter`` runs farthest-first on all points, ``two_round`` runs it on the coreset, and
    ``diverse`` runs greedy matching on the coreset. Selections of fewer than two points have no
    pairwise distances and are omitted.
    """
    coreset = checkpoint(kcenter_coreset(points, k, buckets))
    methods = {
        "kcenter": farthest_first(points, k),
        "two_round": merge_coresets(coreset, k, buckets),
        "diverse": match_coreset(coreset, k, buckets),
    }
    combined = union_all(
        df.withColumn("method", lit(name)) for name, df in methods.items()
    )
    selections = checkpoint(combined.select("method", "id", "vec"))
    coverage = assign_per_site_set(points, selections, "method").groupBy("method")
    return (
        pair_statistics(selections, ["method"], at_most=k)
        .where(col("n_points") > 1)
        .join(coverage.agg(F.max("dist").alias("radius")), "method")
        .select("method", "min_distance", "avg_distance", "radius")
    )
