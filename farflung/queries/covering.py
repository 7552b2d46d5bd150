"""K-center and coreset queries based on farthest-first traversal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from farflung.jobs import selection
from farflung.operators import centers, coresets, traversal
from farflung.plans.checkpoints import run_folder
from farflung.sources.dataset import read_point_table
from farflung.sources.parquet import store

_POINT_ID_EXPR = "id AS point_id"


def kcenter(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Select and save 32 centers, each with its distance to the previously selected centers."""
    points = read_point_table(spark, sf_dir, "points")
    selected = selection.select_centers(
        points, output or run_folder(spark, "kcenter"), 32
    )
    return selected.selectExpr(
        "pick", _POINT_ID_EXPR, "IF(pick > 0, dist, NULL) AS dist"
    )


def kcenter_until_radius(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Select and save 2D centers until the covering radius is at most 1/8 of its initial value."""
    points = read_point_table(spark, sf_dir, "plane_points")
    output = output or run_folder(spark, "kcenter_until_radius")
    selected = selection.select_centers(points, output, until_ratio=1 / 8)
    return selected.selectExpr("pick", _POINT_ID_EXPR, "radius")


def kcenter_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 8 centers per class and report each class's covering radius."""
    points = read_point_table(spark, sf_dir, "points", "label")
    return (
        traversal.farthest_first(points, 8, ["label"])
        .withColumn("radius", F.min("radius").over(Window.partitionBy("label")))
        .selectExpr("label", "pick", _POINT_ID_EXPR, "radius")
    )


def kcenter_two_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 20 centers from the coresets of 16 buckets and report their exact covering radius."""
    points = read_point_table(spark, sf_dir, "wide_points")
    return centers.two_round_centers(points, 20, 16).selectExpr(
        "pick", _POINT_ID_EXPR, "radius"
    )


def kcenter_clusters(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster feature vectors around 16 centers, save the result and return cluster statistics."""
    points = read_point_table(spark, sf_dir, "wide_points")
    output = output or run_folder(spark, "kcenter_clusters")
    clusters = selection.cluster_around_centers(points, output, 16)
    return clusters.selectExpr("pick", _POINT_ID_EXPR, "n_points", "radius", "avg_dist")


def kcenter_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report coverage and spread for 1 to 24 centers, to help choose ``k``."""
    return centers.kcenter_curve(read_point_table(spark, sf_dir, "points"), 24)


def kcenter_coreset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a k-center coreset with 20 points from each of 64 buckets."""
    coreset = coresets.kcenter_coreset(
        read_point_table(spark, sf_dir, "points"), 20, 64
    )
    stored = store(coreset, output or run_folder(spark, "kcenter_coreset"), "coreset")
    return stored.selectExpr("bucket", "pick", _POINT_ID_EXPR)


def weighted_coreset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a coreset with each point's weight (points represented) and covering radius."""
    coreset = coresets.weighted_coreset(
        read_point_table(spark, sf_dir, "points"), 20, 16
    )
    stored = store(coreset, output or run_folder(spark, "weighted_coreset"), "coreset")
    return stored.selectExpr("bucket", "pick", _POINT_ID_EXPR, "weight", "radius")


def coreset_tree(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a coreset tree, merging 256 bucket coresets into one with a fan-in of 16."""
    points = read_point_table(spark, sf_dir, "points")
    output = output or run_folder(spark, "coreset_tree")
    tree = selection.build_coreset_tree(points, output, k=16, leaves=256, fan_in=16)
    return tree.selectExpr("level", "bucket AS node", "pick", _POINT_ID_EXPR)


def daily_novelty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift as the distance from each day's points to the centers of all previous days."""
    points = read_point_table(spark, sf_dir, "points", "arrived_at")
    return centers.score_novelty(points, to_date("arrived_at"), 10).withColumnRenamed(
        "id", "point_id"
    )
