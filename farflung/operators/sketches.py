"""Approximate class statistics from fixed-size sketches, for high-cardinality labels."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from farflung.arguments import require_positive
from farflung.operators.counts import class_counts, rank_top_classes, merge_class_counts
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join

# Keeping the 2 ** 14 lowest hashes gives a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14
_N_MERGE_BUCKETS = 256
# A frequent-label sketch is compacted once it exceeds this multiple of its target size.
_BUFFER_FACTOR = 16


def approx_top_classes(records: DataFrame, n: int, tracked: int = 10_000) -> DataFrame:
    """Return the approximate top ``n`` labels as ``pos, label, n_estimate, total_rows``.

    Each task builds a frequency sketch of ``tracked`` labels (Misra and Gries, 1982). The sketches
    are merged into ``tracked`` candidates, which a second pass counts exactly. An omitted label's
    count can only exceed a reported label's by less than ``1 / tracked`` of the total row count.
    """
    require_positive(n=n, tracked=tracked)
    labels = records.select("label")
    tracked = max(n, tracked)
    build_sketch = partial(_sketch_frequent_labels, tracked=tracked)
    sketches = labels.mapInArrow(build_sketch, "label string, n long")
    heavy_hitters = (
        merge_class_counts(sketches).orderBy(desc("n"), "label").limit(tracked)
    )
    candidates = lookup_join(labels, snapshot(heavy_hitters), ["label"], "left_semi")
    total_rows = labels.agg(count("*")).scalar().alias("total_rows")
    top_labels = rank_top_classes(class_counts(candidates), n)
    return top_labels.select("pos", "label", col("n").alias("n_estimate"), total_rows)


def approx_distinct_classes(records: DataFrame, day: Column) -> DataFrame:
    """Return each day's row count and its estimated daily and cumulative distinct label counts.

    Null labels are not counted. The cumulative estimate merges the daily theta sketches, so the
    records are read once. Estimates depend only on the set of labels, not on their order.
    """
    # Hash the labels first, because sketches ignore empty strings.
    label = when(isnotnull("label"), xxhash64("label"))
    daily_sketches = (
        _group_for_partial_merge(records, day.alias("day"))
        .agg(
            count("*").alias("n"),
            theta_sketch_agg(label, _LOG_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("day")
        .agg(F.sum("n").alias("n_rows"), theta_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = theta_union_agg("sketch").over(Window.orderBy("day"))
    return daily_sketches.select(
        "day",
        "n_rows",
        theta_sketch_estimate("sketch").alias("n_classes"),
        theta_sketch_estimate(cumulative_sketch).alias("n_classes_so_far"),
    )


def _group_for_partial_merge(records: DataFrame, *keys: Column) -> GroupedData:
    """Group by ``keys`` plus a salt, so that no single task merges every partition's sketches."""
    return records.withColumn("_lane", spark_partition_id() % _N_MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def _sketch_frequent_labels(
    batches: Iterator[pa.RecordBatch], tracked: int
) -> Iterator[pa.RecordBatch]:
    def compact(buffer: list[pa.Table]) -> pa.Table:
        counts = pa.concat_tables(buffer).group_by("label").aggregate([("n", "sum")])
        counts = counts.sort_by([("n_sum", "descending"), ("label", "ascending")])
        # Decrement every remaining counter by the largest evicted count.
        decrement = counts["n_sum"][tracked] if len(counts) > tracked else 0
        top_counts = counts[:tracked]
        return pa.table(
            {
                "label": top_counts["label"],
                "n": pc.subtract(top_counts["n_sum"], decrement),
            }
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(
            pa.table(pc.value_counts(batch["label"]).flatten(), ["label", "n"])
        )
        n_buffered += len(buffer[-1])
        if n_buffered > _BUFFER_FACTOR * tracked:
            buffer, n_buffered = [compact(buffer)], tracked
    if buffer:
        yield from compact(buffer).to_batches()
