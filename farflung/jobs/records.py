"""Jobs that write partitioned records and maintain persisted class counts."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    input_file_name,
    lit,
    regexp_extract,
    size,
    sort_array,
    to_date,
    zeroifnull,
)

from farflung.arguments import require_positive
from farflung.operators.counts import class_partition_stats, partition_class_counts
from farflung.operators.placement import rebalance, with_bucket
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import null_safe_join
from farflung.sources.parquet import store
from farflung.sources.stored import VersionedTable


def write_balanced(records: DataFrame, output: str, partitions: int) -> DataFrame:
    """Write the ``records`` table as ``partitions`` files of near-equal size and count their rows.

    Returns ``partition_id, n_rows, max_partition_size, total_rows``, including empty partitions.
    """
    stored = store(rebalance(records, partitions), output, "records")
    partition_id = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).cast(
        "long"
    )
    sizes = (
        stored.select(partition_id.alias("partition_id"))
        .groupBy("partition_id")
        .count()
    )
    n_rows = coalesce("count", lit(0))
    global_window = Window.partitionBy()
    all_partitions = records.sparkSession.range(partitions).toDF("partition_id")
    return all_partitions.join(sizes, "partition_id", "left").select(
        "partition_id",
        n_rows.alias("n_rows"),
        F.max(n_rows).over(global_window).alias("max_partition_size"),
        F.sum(n_rows).over(global_window).alias("total_rows"),
    )


def write_buckets(records: DataFrame, output: str, buckets: int) -> DataFrame:
    """Write the ``records`` table partitioned by id ``bucket``, and return it.

    Each task writes its own rows for every bucket, so there is no shuffle for a large bucket to
    skew.
    """
    return store(
        with_bucket(records, buckets, "record_id"), output, "records", ["bucket"]
    )


def profile_partitions(records: DataFrame, output: str, partitions: int) -> DataFrame:
    """Repartition the records, write ``partition_counts``, and return per-label statistics."""
    partition_counts = partition_class_counts(
        rebalance(records.select("label"), partitions)
    )
    return class_partition_stats(store(partition_counts, output, "partition_counts"))


class ClassTotals:
    """Persisted per-label totals, updated incrementally from batches of complete arrival days.

    Each label's merged days are written in the same row as its count. Merges are therefore
    idempotent: batches may arrive out of order, overlap, or be replayed after a crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, "label string, n long, days array<date>", ["label"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert label totals, skipping ``arrived_at`` days already merged for each label."""
        version = self.table.next_version()
        daily_counts = snapshot(
            batch.groupBy("label", to_date("arrived_at").alias("day")).count()
        )
        current_totals = self.table.read(version, matching=daily_counts)
        is_new = ~coalesce(array_contains("days", col("day")), lit(False))
        days = concat(coalesce("days", array()), collect_list("day"))
        updated_totals = (
            null_safe_join(daily_counts.df, current_totals, ["label"], "left")
            .where(is_new)
            .groupBy("label", "n", "days")
            .agg(
                (zeroifnull("n") + F.sum("count")).alias("new_n"),
                days.alias("new_days"),
            )
            .select(
                "label", col("new_n").alias("n"), sort_array("new_days").alias("days")
            )
        )
        self.table.upsert(updated_totals, version)

    def backfill(self, records: DataFrame, n_loads: int) -> None:
        """Merge historical records in up to ``n_loads`` batches of consecutive days."""
        require_positive(n_loads=n_loads)
        day = to_date("arrived_at")
        days = sorted(row[0] for row in records.select(day).distinct().collect())
        days_per_batch = math.ceil(len(days) / n_loads) or 1
        for start in range(0, len(days), days_per_batch):
            batch_days = days[start : start + days_per_batch]
            self.merge(records.where(day.between(batch_days[0], batch_days[-1])))

    def read(self) -> DataFrame:
        """Return ``label, n, n_days, first_day, last_day`` across all merged batches."""
        return self.table.read().select(
            "label",
            "n",
            size("days").cast("long").alias("n_days"),
            array_min("days").alias("first_day"),
            array_max("days").alias("last_day"),
        )
