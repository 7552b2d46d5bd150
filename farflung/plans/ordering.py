"""Row numbers, prefix sums and top-N queries that avoid a single-partition global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.window import WindowSpec

from farflung.arguments import require_positive
from farflung.plans.checkpoints import checkpoint, snapshot
from farflung.plans.joins import lookup_join

SortOrder = Sequence[Column | str]


def exclusive_prefix_sum(weight: Column | str, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window; the first row gets 0."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight).over(preceding_rows), lit(0))


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight: Column | str, order: SortOrder
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows. A weight of 1 gives the row index.

    Sums are computed within range partitions, then offset by the total of the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    # Only one row per shuffle partition, regardless of table size.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_range",
            exclusive_prefix_sum("_total", Window.orderBy("_range")).alias("_start"),
        )
    )
    local_prefix_sum = exclusive_prefix_sum(
        weight, Window.partitionBy("_range").orderBy(*order)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, col("_start") + local_prefix_sum)
        .drop("_range", "_start")
    )


def with_rank(
    df: DataFrame, output_col: str, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Add consecutive zero-based row numbers per group. A group may span many partitions.

    Spark samples ``df`` to find the range boundaries, so it should be cheap to read twice.
    """
    partitioned = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = checkpoint(partitioned.withColumns(position_cols))
    start_rank = exclusive_prefix_sum(
        "_rows", Window.partitionBy(*by).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*by, "_range", (start_rank - col("_first")).alias("_shift"))
    )
    return (
        lookup_join(partitioned, snapshot(offsets), [*by, "_range"])
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_shift", *position_cols)
    )


def first_rows(
    df: DataFrame, n: int, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with a zero-based ``pos`` column.

    Spark applies the limit within each partition before shuffling.
    """
    require_positive(n=n)
    candidates = df if by else df.orderBy(*order).limit(n)
    return (
        candidates.withColumn(
            "pos", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        .where(col("pos") <= n)
        .withColumn("pos", col("pos").cast("long") - 1)
    )
