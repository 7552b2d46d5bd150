"""Distance and assignment queries against existing centers and probes."""

from pyspark.sql import DataFrame, SparkSession

from farflung.operators import assignment, centers, silhouette
from farflung.sources.dataset import DIMENSIONS, read_point_table

_COLUMN_RENAMES = {"id": "point_id", "site_id": "center_id"}


def probe_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance and squared distance from each probe to every point."""
    points, probes = (
        read_point_table(spark, sf_dir, name) for name in ("points", "probes")
    )
    return assignment.probe_distances(points, probes).withColumnsRenamed(
        _COLUMN_RENAMES
    )


def nearest_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's nearest center and the distance to it."""
    points, sites = _read_points_and_centers(spark, sf_dir)
    return (
        assignment.assign(points, sites).drop("vec").withColumnsRenamed(_COLUMN_RENAMES)
    )


def farthest_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the point farthest from each center set, which determines its covering radius."""
    points, sites = _read_points_and_centers(spark, sf_dir)
    return assignment.farthest_point_per_site_set(
        points, sites, "center_set"
    ).withColumnsRenamed(_COLUMN_RENAMES)


def top_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 points farthest from their nearest center."""
    points, sites = _read_points_and_centers(spark, sf_dir, "label")
    outliers = assignment.farthest_points(points, sites, 100)
    return outliers.select("pos", "id", "label", "site_id", "dist").withColumnsRenamed(
        _COLUMN_RENAMES
    )


def center_majority_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the majority class and purity of each center's cluster."""
    points, sites = _read_points_and_centers(spark, sf_dir, "label")
    return assignment.site_purity(points, sites, "center_set").withColumnRenamed(
        "id", "center_id"
    )


def kcenter_extend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend each center set with 5 points chosen by farthest-first traversal."""
    points, sites = _read_points_and_centers(spark, sf_dir)
    new_centers = centers.extend_centers(points, sites, "center_set", 5)
    return new_centers.drop("vec").withColumnsRenamed(_COLUMN_RENAMES)


def approx_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the mean silhouette score for each center set."""
    points, sites = _read_points_and_centers(spark, sf_dir)
    return silhouette.approx_silhouette(
        points, sites, "center_set", DIMENSIONS["points"]
    )


def _read_points_and_centers(
    spark: SparkSession, sf_dir: str, *keep: str
) -> tuple[DataFrame, DataFrame]:
    points = read_point_table(spark, sf_dir, "points", *keep)
    return points, read_point_table(spark, sf_dir, "centers", "center_set")
