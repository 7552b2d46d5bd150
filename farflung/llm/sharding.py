"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups of equal size are interchangeable, so the scheduler works on a histogram of group sizes and
only computes how many groups of each size a shard gets. Groups are then mapped to shards by rank.
"""

import heapq
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from farflung.arguments import require_positive
from farflung.llm.frames import scratch_table, with_row_struct
from farflung.plans.checkpoints import checkpoint, snapshot
from farflung.plans.joins import lookup_join, salted_join
from farflung.plans.ordering import with_rank
from farflung.sources.parquet import write_table

_SCHEDULE_COLUMNS = ("size_class", "first_rank", "last_rank", "shard")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    size_bits: int = 63,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row number within the shard by ``sort_key``.

    Rows with the same ``group_key``, including null, share a shard. Groups are assigned largest
    first to the least loaded shard; ties are broken by lower shard id and smaller ``group_key``.
    A null or negative ``size`` counts as 0. Duplicate rows each get a slot. All input columns are
    preserved, except that existing ``shard`` and ``slot`` columns are replaced.

    Sizes are exact by default. Groups of total size ``s`` have fewer than ``sqrt(2s) + 1`` distinct
    sizes, which bounds the histogram. With a smaller ``size_bits``, sizes are bucketed by that many
    leading bits and scheduled at the bucket mean, giving at most ``2 ** size_bits * 32`` classes.
    """
    require_positive(n_shards=n_shards, size_bits=size_bits)
    size = greatest(size.cast("long"), lit(0))
    helper_cols = size.alias("size"), group_key.alias("group"), sort_key.alias("order")
    with scratch_table(with_row_struct(df, *helper_cols), "unsharded") as unsharded:
        group_shards = _assign_group_shards(unsharded, n_shards, size_bits)
        sharded = salted_join(unsharded, group_shards, ["group"]).select(
            "row", "order", "shard"
        )
        with scratch_table(sharded, "sharded") as staged:
            ranked = with_rank(staged, "slot", ["order"], ["shard"])
    input_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return ranked.select(*input_cols, "shard", "slot")


def write_shards(sharded: DataFrame, folder: str, table: str) -> None:
    """Write the output of :func:`assign_shards`, partitioned by shard."""
    write_table(sharded.sortWithinPartitions("shard", "slot"), folder, table, ["shard"])


def _assign_group_shards(df: DataFrame, n_shards: int, size_bits: int) -> DataFrame:
    dropped_bits = f"greatest(length(bin(size)) - {size_bits}, 0)"
    size_class = expr(f"shiftleft(shiftright(size, {dropped_bits}), {dropped_bits})")
    groups = df.groupBy("group").agg(F.sum("size").alias("size"))
    groups = checkpoint(groups.withColumn("size_class", size_class))
    histogram = groups.groupBy("size_class").agg(F.count("*"), F.sum("size")).collect()
    schedule = snapshot(
        df.sparkSession.createDataFrame(_build_schedule(histogram, n_shards))
    )
    return (
        lookup_join(
            with_rank(groups, "rank", ["group"], ["size_class"]),
            schedule,
            ["size_class"],
        )
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .select("group", col("shard").cast("int").alias("shard"))
    )


def _build_schedule(
    histogram: Iterable[tuple[int, int, int]], n_shards: int
) -> pa.Table:
    """Return the range of group ranks assigned to each shard within each size class."""
    loads = [(0.0, shard) for shard in range(n_shards)]
    rank_ranges = []
    for size_class, n_groups, total_size in sorted(histogram, reverse=True):
        rank = 0
        for shard, count in sorted(
            _assign_to_least_loaded(loads, total_size / n_groups, n_groups).items()
        ):
            rank_ranges.append((size_class, rank, rank + count - 1, shard))
            rank += count
    columns = np.array(rank_ranges, np.int64).reshape(-1, len(_SCHEDULE_COLUMNS)).T
    return pa.table(dict(zip(_SCHEDULE_COLUMNS, columns)))


def _assign_to_least_loaded(
    loads: list[tuple[float, int]], size: float, n_groups: int
) -> Counter:
    """Greedily assign equal-sized groups, update the ``loads`` heap and return counts per shard."""
    if size == 0:
        return Counter({loads[0][1]: n_groups})
    counts = Counter()
    if n_groups > len(loads):
        # Water-filling: find the common load that the least loaded shards would reach. The heap
        # would first assign every group that fits below that level, so assign those in bulk.
        cumulative_loads = np.cumsum(sorted(load for load, _ in loads))
        target_load = (
            (cumulative_loads + size * n_groups) / np.arange(1, len(loads) + 1)
        ).min()
        counts = +Counter(
            {shard: int((target_load - load) // size) for load, shard in loads}
        )
        loads[:] = sorted((load + size * counts[shard], shard) for load, shard in loads)
    for _ in range(n_groups - counts.total()):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        counts[shard] += 1
    return counts
