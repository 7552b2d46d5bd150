"""Data quality queries that validate points before a run."""

from pyspark.sql import DataFrame, SparkSession

from farflung.functions.lines import parse_points
from farflung.jobs.screening import screen_points
from farflung.operators import validation
from farflung.plans.checkpoints import run_folder
from farflung.sources.dataset import DIMENSIONS, read_table


def check_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count validation errors and check that there are enough points for k=10 with 16 buckets."""
    raw_df = read_table(spark, sf_dir, "points")
    return validation.check_points(raw_df, DIMENSIONS["points"], k=10, buckets=16)


def point_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which point files would fail strict validation, at which line and with what errors."""
    parsed = parse_points(
        read_table(spark, sf_dir, "point_lines"), DIMENSIONS["point_lines"]
    )
    return validation.audit_point_lines(parsed, order="line_id")


def isolated_points(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return points with fewer than 10 neighbours within a radius of 30, and save the rest."""
    raw_df = read_table(spark, sf_dir, "points")
    output = output or run_folder(spark, "isolated_points")
    quarantine = screen_points(
        raw_df, output, 8, radius=30, min_neighbours=10, id_column="point_id"
    )
    return quarantine.where("reason = 'isolated'").select(
        "point_id", "label", "n_neighbours"
    )
