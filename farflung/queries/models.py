"""Queries that fit and save small clustering and classification models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, posexplode

from farflung.operators import density, kmeans, kmedoids, outliers, prototypes
from farflung.operators.assignment import assign, describe_clusters
from farflung.plans.checkpoints import run_folder
from farflung.sources.dataset import read_point_table
from farflung.sources.parquet import store

_POINT_ID_EXPR = "id AS point_id"


def kmeans_from_kcenter(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save 16 centroids, returning their coordinates, cluster sizes and squared errors."""
    points = read_point_table(spark, sf_dir, "points")
    output = output or run_folder(spark, "kmeans_from_kcenter")
    centroids = store(kmeans.kmeans(points, k=16, iterations=10), output, "means")
    return (
        describe_clusters(assign(points, centroids), centroids)
        .select("id", posexplode("vec").alias("pos", "x"), "n_points", "sq_error")
        .selectExpr(
            "id AS cluster_id", "BIGINT(pos) AS pos", "x", "n_points", "sq_error"
        )
    )


def kmedoid_representatives(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save 16 medoids, returning the size and cost of each cluster."""
    points = read_point_table(spark, sf_dir, "points")
    output = output or run_folder(spark, "kmedoid_representatives")
    medoids = store(kmedoids.kmedoids(points, 16), output, "representatives")
    clusters = describe_clusters(assign(points, medoids), medoids)
    return clusters.selectExpr("pos", _POINT_ID_EXPR, "n_points", "cost")


def kcenter_with_outliers(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run k-center with 16 centers and 100 outliers, and save both the centers and the outliers."""
    cover = outliers.kcenter_with_outliers(
        read_point_table(spark, sf_dir, "points"), k=16, z=100
    )
    stored = store(cover, output or run_folder(spark, "kcenter_with_outliers"), "cover")
    return stored.selectExpr("role", "pos", _POINT_ID_EXPR, "dist", "radius")


def prototype_classifier(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a nearest-prototype classifier with up to 16 prototypes per class.

    Returns predictions for unlabelled points and for the holdout set (every fifth ID). Holdout
    accuracy is saved as ``accuracy``.
    """
    points = read_point_table(spark, sf_dir, "points", "label")
    output = output or run_folder(spark, "prototype_classifier")
    is_train = isnotnull("label") & (col("id") % 5 != 0)
    model = store(
        prototypes.learn_prototypes(points.where(is_train), 16), output, "prototypes"
    )
    classified = prototypes.classify(points.where(~is_train), model)
    predictions = store(classified.drop("vec"), output, "predictions")
    store(prototypes.accuracy(predictions), output, "accuracy")
    return predictions.selectExpr(_POINT_ID_EXPR, "label", "predicted_label")


def density_clusters(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster 2D points by density and save each one's role (core, border or noise) and cluster."""
    points = read_point_table(spark, sf_dir, "plane_points")
    clusters = density.density_clusters(points, radius=25, min_neighbours=10)
    output = output or run_folder(spark, "density_clusters")
    return store(
        clusters.selectExpr(_POINT_ID_EXPR, "role", "cluster_id"), output, "clusters"
    )
