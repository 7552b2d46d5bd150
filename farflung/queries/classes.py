"""Queries on class frequencies and the distribution of records across partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from farflung.jobs import records
from farflung.operators import counts, placement, sketches
from farflung.plans.checkpoints import run_folder
from farflung.sources.dataset import read_table

BUCKETS = 16


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per class."""
    return counts.class_counts(_read_records(spark, sf_dir))


def class_counts_by_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per class in two stages: within ID buckets, then across them."""
    return counts.merge_class_counts(bucket_class_counts(spark, sf_dir))


def bucket_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per class within each of 16 ID buckets."""
    return counts.bucket_class_counts(_read_records(spark, sf_dir), BUCKETS)


def sorted_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class counts with row numbers in class order."""
    return counts.sorted_class_counts(class_counts(spark, sf_dir))


def most_frequent_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class with the most records."""
    return counts.most_frequent_class(class_counts(spark, sf_dir))


def top_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most frequent classes and their shares of all records."""
    return counts.top_classes(class_counts(spark, sf_dir), 10)


def approx_top_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 20 most frequent classes without counting every class."""
    return sketches.approx_top_classes(_read_records(spark, sf_dir), 20)


def approx_distinct_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct class counts by arrival date."""
    return sketches.approx_distinct_classes(
        _read_records(spark, sf_dir), to_date("arrived_at")
    )


def max_partition_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the largest partition size after rebalancing the records into 16 partitions."""
    return placement.max_partition_size(
        placement.rebalance(_read_records(spark, sf_dir), BUCKETS)
    )


def bucket_skew_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure ID bucket skew for each bucket count in ``run_settings``."""
    return placement.bucket_skew(
        _read_records(spark, sf_dir), read_table(spark, sf_dir, "run_settings")
    )


def rebalance_records(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the records as 16 files of near-equal size and return the row count per file."""
    output = output or run_folder(spark, "rebalance_records")
    return records.write_balanced(_read_records(spark, sf_dir), output, BUCKETS)


def bucket_records(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records to 16 ID buckets that can be read independently."""
    output = output or run_folder(spark, "bucket_records")
    stored = records.write_buckets(_read_records(spark, sf_dir), output, BUCKETS)
    return stored.select("record_id", "label", "bucket")


def partition_class_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the distribution of each class across 16 balanced partitions."""
    output = output or run_folder(spark, "partition_class_counts")
    return records.profile_partitions(_read_records(spark, sf_dir), output, BUCKETS)


def merge_class_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the class totals table by merging the records in incremental loads."""
    output = output or run_folder(spark, "merge_class_counts")
    totals = records.ClassTotals(spark, f"{output}/totals")
    totals.backfill(_read_records(spark, sf_dir), n_loads=3)
    return totals.read()


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "class_records")
