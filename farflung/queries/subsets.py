"""Queries that select and score diverse (mutually distant) subsets of points."""

from pyspark.sql import DataFrame, SparkSession

from farflung.jobs import selection
from farflung.operators import (
    assignment,
    diversity,
    local_search,
    matching,
    sampling,
    shortlists,
)
from farflung.plans.checkpoints import run_folder
from farflung.sources.dataset import read_point_table, read_table

_POINT_ID_EXPR = "id AS point_id"


def diverse_subset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Select and save 15 diverse points by matching over the coresets of 32 buckets."""
    output = output or run_folder(spark, "diverse_subset")
    selected = selection.select_diverse(
        _read_points(spark, sf_dir), output, k=15, buckets=32
    )
    return selected.selectExpr("pos", _POINT_ID_EXPR, "bucket")


def greedy_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 7 diverse points by greedily matching the farthest pairs in the full table."""
    return matching.greedy_matching(_read_points(spark, sf_dir), 7).selectExpr(
        "pos AS pick", _POINT_ID_EXPR
    )


def diverse_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 3 successive, disjoint batches of 10 diverse points."""
    selected = diversity.diverse_batches(
        _read_points(spark, sf_dir), k=10, buckets=16, n_batches=3
    )
    return selected.selectExpr("batch", "pos", _POINT_ID_EXPR)


def diverse_subset_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 6 diverse points per class."""
    selected = diversity.diverse_subset(
        _read_points(spark, sf_dir, "label"), 6, buckets=8, by=["label"]
    )
    return selected.selectExpr("label", "pos", _POINT_ID_EXPR)


def diverse_subset_delegates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 10 diverse points from a coreset with delegates.

    Delegates allow a compact, distant cluster to contribute multiple points.
    """
    candidates = diversity.diverse_subset_with_delegates(
        _read_points(spark, sf_dir), k=10, buckets=8
    )
    return candidates.selectExpr(_POINT_ID_EXPR, "center_id AS center_point_id", "pos")


def diverse_subset_distinct_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 10 diverse points, with at most one per class."""
    selected = diversity.diverse_subset_of_distinct_labels(
        _read_points(spark, sf_dir, "label"), 10
    )
    return selected.selectExpr("pos", _POINT_ID_EXPR, "label")


def diversity_local_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine 10 diverse points by local search until no swap significantly improves the score."""
    points = _read_points(spark, sf_dir)
    improved = local_search.improve_selection(
        points, diversity.diverse_subset(points, 10, 32)
    )
    return improved.selectExpr("pos", _POINT_ID_EXPR, "score")


def diversity_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score diversity for each row of ``run_settings``, flagging and skipping invalid settings."""
    settings = read_table(spark, sf_dir, "run_settings")
    scored = diversity.diversity_sweep(_read_points(spark, sf_dir), settings)
    return scored.select("run_id", "accepted", "avg_distance")


def selection_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the spread and coverage of three strategies for selecting 10 feature vectors."""
    points = read_point_table(spark, sf_dir, "wide_points")
    return diversity.compare_selections(points, k=10, buckets=4)


def sample_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 1,000 points with replacement."""
    return sampling.sample_points(_read_points(spark, sf_dir), 1000).selectExpr(
        "pick", _POINT_ID_EXPR
    )


def exclude_selected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points not on any shortlist, as candidates for the next selection."""
    points_df, shortlists_df = (
        read_table(spark, sf_dir, name) for name in ("points", "shortlists")
    )
    return assignment.exclude_selected(points_df, shortlists_df, "point_id").select(
        "point_id", "label"
    )


def shortlist_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the closest pair, diameter and average distance for each shortlist."""
    return shortlists.score_lists(
        read_table(spark, sf_dir, "shortlists"), _read_points(spark, sf_dir)
    )


def shortlist_diversify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 5 diverse points from each shortlist."""
    shortlists_df = read_table(spark, sf_dir, "shortlists")
    selected = shortlists.diversify_lists(shortlists_df, _read_points(spark, sf_dir), 5)
    return selected.selectExpr("list_id", "pos", _POINT_ID_EXPR)


def _read_points(spark: SparkSession, sf_dir: str, *keep: str) -> DataFrame:
    return read_point_table(spark, sf_dir, "points", *keep)
