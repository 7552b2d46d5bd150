"""Exact class frequencies.

Labels use binary comparison, and null is a distinct label that sorts last. Spark aggregates within
each partition before shuffling, so a skewed label shuffles only one row per partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnull,
    lit,
    min_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from farflung.functions.ids import bucket_of
from farflung.plans.checkpoints import snapshot
from farflung.plans.limits import Limits
from farflung.plans.ordering import (
    first_rows,
    exclusive_prefix_sum,
    with_exclusive_prefix_sum,
)


def class_counts(records: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``label``."""
    return records.groupBy("label").agg(count("*").alias("n"))


def bucket_class_counts(records: DataFrame, buckets: int) -> DataFrame:
    """Return partial counts ``bucket, label, n``, bucketed by ``record_id`` modulo ``buckets``."""
    bucket = bucket_of("record_id", buckets).alias("bucket")
    return records.groupBy(bucket, "label").agg(count("*").alias("n"))


def partition_class_counts(records: DataFrame) -> DataFrame:
    """Return partial counts ``partition_id, label, n`` for each physical partition."""
    with_partition_id = records.select(
        spark_partition_id().cast("long").alias("partition_id"), "label"
    )
    return with_partition_id.groupBy("partition_id", "label").agg(count("*").alias("n"))


def merge_class_counts(partials: DataFrame) -> DataFrame:
    """Sum per-bucket or per-partition counts into ``label, n``."""
    return partials.groupBy("label").agg(F.sum("n").alias("n"))


def class_partition_stats(partials: DataFrame) -> DataFrame:
    """Return each label's total count, number of partitions and maximum count per partition."""
    return partials.groupBy("label").agg(
        F.sum("n").alias("n"),
        count("*").alias("n_partitions"),
        F.max("n").alias("max_in_partition"),
    )


def sorted_class_counts(counts: DataFrame) -> DataFrame:
    """Return ``pos, label, n``, where ``pos`` numbers the labels from 0 in UTF-8 byte order."""
    numbered = with_exclusive_prefix_sum(
        counts, "pos", lit(1), [asc_nulls_last("label")]
    )
    return numbered.select("pos", "label", "n")


def rank_top_classes(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` classes by count with their rank ``pos``, breaking ties by label."""
    return first_rows(counts, n, [desc("n"), asc_nulls_last("label")])


def most_frequent_class(counts: DataFrame) -> DataFrame:
    """Return ``label, n`` for the most frequent class, or no rows if ``counts`` is empty."""
    return rank_top_classes(counts, 1).select("label", "n")


def top_classes(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent classes with their ``share`` of all rows."""
    total = counts.agg(F.sum("n")).scalar()
    share = try_divide("n", total).alias("share")
    return rank_top_classes(counts, n).select("pos", "label", "n", share)


def class_summary(partials: DataFrame) -> DataFrame:
    """Compute sorted counts, the most frequent class and the maximum bucket size from partials.

    One aggregation totals labels and buckets. Labels that fit in a block are numbered in one task.
    """
    is_label_total = isnull("bucket")
    sort_key = struct(~is_label_total, -col("n"), isnull("label"), "label")
    grouped = partials.groupingSets([["label"], ["bucket"]], "label", "bucket")
    totals = snapshot(
        grouped.agg(F.sum("n").alias("n")),
        top_label=min_by("label", sort_key),
        largest=F.max(when(~is_label_total, col("n"))),
    )
    counts = totals.df.where(is_label_total).drop("bucket")
    if totals.n_bytes <= Limits.of(partials.sparkSession).block_bytes:
        label_window = Window.orderBy(asc_nulls_last("label"))
        numbered = counts.coalesce(1).withColumn(
            "pos", exclusive_prefix_sum(lit(1), label_window)
        )
    else:
        numbered = sorted_class_counts(counts)
    return numbered.select(
        "label",
        "n",
        "pos",
        col("label").eqNullSafe(totals.metrics["top_label"]).alias("is_most_frequent"),
        lit(totals.metrics["largest"]).cast("long").alias("max_partition_size"),
    )
