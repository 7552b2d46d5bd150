"""Tests that Arrow batches in Python workers stay bounded regardless of partition size."""

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from farflung.operators.diversity import diverse_batches, diverse_subset
from farflung.operators.kmeans import kmeans

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEMORY_LIMIT_BYTES = 6 << 20


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Track the largest Python worker input (``in``) and output (``out``) batch, in bytes."""
    max_bytes = {
        direction: spark.sparkContext.accumulator(0, MaxAccumulatorParam())
        for direction in ("in", "out")
    }
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def track_sizes(batches, direction):
        for batch in batches:
            max_bytes[direction].add(batch.nbytes)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: track_sizes(func(track_sizes(batches, "in")), "out"),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    return max_bytes


@pytest.fixture
def points(spark):
    """Return about 20 MB of points in one partition, plus one small partition per core."""
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 250_000, 1, 1).union(spark.range(-n_cores, 0, 1, n_cores))
    return df.withColumn(
        "vec", array(*(F.hash("id", lit(axis)) / 1e9 for axis in range(8)))
    )


def test_kmeans_reads_large_partition_in_small_batches(spark, points, largest_batch):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    assert kmeans(points, k=3, iterations=2).count() == 3
    assert 0 < largest_batch["in"].value < MEMORY_LIMIT_BYTES
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


@pytest.mark.parametrize("label", ["pmod(id, 25)", "if(id < 160000, NULL, id % 25)"])
def test_input_batches_are_bounded_for_any_class_size(
    configure, points, largest_batch, label
):
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": False})
    labelled_df = points.withColumn("label", expr(label))
    selected = diverse_subset(labelled_df, k=2, buckets=2, by=["label"]).collect()
    assert len(selected) == 2 * labelled_df.select("label").distinct().count()
    assert 0 < largest_batch["in"].value < MEMORY_LIMIT_BYTES


def test_diverse_batches_pack_and_read_large_buckets_in_small_batches(
    points, largest_batch
):
    selected = diverse_batches(points, k=2, buckets=2, n_batches=2).collect()
    assert len({row.id for row in selected}) == 4
    assert all(
        0 < max_bytes.value < MEMORY_LIMIT_BYTES for max_bytes in largest_batch.values()
    )
