"""Distribute records across partitions or buckets, and measure the resulting skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from farflung.arguments import require_positive
from farflung.functions.ids import bucket_of, hash_bucket_of
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import fan_out


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition rows round-robin into ``partitions`` evenly sized partitions."""
    require_positive(partitions=partitions)
    return df.repartition(partitions)


def with_bucket(
    df: DataFrame, buckets: Column | int, id_column: str = "id", hashed: bool = False
) -> DataFrame:
    """Add a ``bucket`` column: the id modulo ``buckets``. Set ``hashed`` to hash strided ids first."""
    return df.withColumn(
        "bucket", (hash_bucket_of if hashed else bucket_of)(id_column, buckets)
    )


def max_partition_size(df: DataFrame) -> DataFrame:
    """Return one row with the row count of the largest physical partition, or 0 for empty input."""
    sizes = (
        df.select(spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .count()
    )
    return sizes.agg(coalesce(F.max("count"), lit(0)).alias("max_partition_size"))


def bucket_skew(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Measure the skew of bucketing by id for each positive ``n_buckets`` in ``settings``.

    ``skew`` is the largest bucket size divided by the mean size. All settings share one scan.
    """
    bucket_settings = snapshot(
        settings.where(col("n_buckets") > 0)
        .select(col("n_buckets").cast("long"))
        .distinct()
    )
    sizes = (
        fan_out(records.select("record_id"), bucket_settings)
        .groupBy("n_buckets", bucket_of("record_id", col("n_buckets")).alias("bucket"))
        .agg(count("*").alias("n"))
    )
    return sizes.groupBy("n_buckets").agg(
        (col("n_buckets") - count("*")).alias("n_empty"),
        F.max("n").alias("max_partition_size"),
        min_by("bucket", struct(-col("n"), "bucket")).alias("fullest_bucket"),
        (F.max("n").cast("double") * col("n_buckets") / F.sum("n")).alias("skew"),
    )
