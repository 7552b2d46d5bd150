"""Block layout for points: each row holds the group keys and a bounded ``points`` array.

A group that fits in one block is shuffled into a single row and processed by one kernel call. A
larger group is never collected in one task. It is split into blocks within its existing partitions,
and only the points selected from each block are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from farflung.functions.ids import hash_bucket_of
from farflung.functions.kernels import Block, SelectionKernel, group_indices_by_value
from farflung.plans.checkpoints import Snapshot, cached, checkpoint, snapshot
from farflung.plans.joins import lookup_join, union_all
from farflung.plans.limits import Limits
from farflung.plans.session import SMALL_ARROW_BATCH_CONF, settings

# Packed blocks are smaller than the block capacity by this factor, to fit in the CPU cache.
# Packing buffers this multiple of the capacity, so that interleaved groups still fill their blocks.
_PACKING_RATIO = 4
_MIN_FAN_IN = 4
# Tables of up to this many blocks can be sent to Python in one batch, which saves a Spark job.
_MAX_LAZY_BLOCKS = 2


def pack_groups(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate each group into a single block. The caller must ensure that every group fits."""
    blocks = points.groupBy(*keys).agg(
        collect_list(_point_struct(points, keys)).alias("points")
    )
    return blocks if keys else blocks.where(F.size("points") > 0)


def pack(
    points: DataFrame, keys: Sequence[str] = (), aside: str | None = None
) -> DataFrame:
    """Split each partition into single-group blocks, without a shuffle.

    Rows with a non-null ``aside`` column are treated as rejected. They pass through with that value
    and null ``points``, so one pass can both pack valid points and retain rejected records.
    """
    limits, keys = Limits.of(points.sparkSession), list(keys)
    reject_cols = [aside] if aside else []
    rows = points.select(
        *keys, _point_struct(points, keys + reject_cols).alias("point"), *reject_cols
    )
    fields = list(rows.schema.toNullable() if aside else rows.schema)
    fields[len(keys)] = StructField("points", ArrayType(fields[len(keys)].dataType))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            if aside:
                yield _with_null_points(
                    batch.filter(batch[aside].is_valid()), len(keys)
                )
                batch = batch.filter(batch[aside].is_null())
            if not len(batch):
                continue
            capacity = limits.block_points(len(batch["point"].field("vec")[0]))
            size = _packed_size(capacity)
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= _PACKING_RATIO * capacity:
                yield from _drain_into_blocks(buffer, keys, size)
                n_buffered = 0
        if buffer:
            yield from _drain_into_blocks(buffer, keys, size)

    return rows.mapInArrow(pack_partition, StructType(fields))


def repartition_for_parallelism(
    points: DataFrame, n_points: int, dim: int, n_partitions: int
) -> tuple[DataFrame, int]:
    """Repartition if most cores would otherwise idle. Return the points and the partition count."""
    spark = points.sparkSession
    n_blocks = math.ceil(n_points / _packed_size(Limits.of(spark).block_points(dim)))
    n_tasks = min(spark.sparkContext.defaultParallelism, n_blocks)
    if n_tasks > 2 * n_partitions:
        return points.repartition(n_tasks, "id"), n_tasks
    return points, n_partitions


def unpack(
    blocks: DataFrame, keys: Sequence[str] = (), block_column: str = "points"
) -> DataFrame:
    """Explode ``block_column`` into one row per point, with the key columns first."""
    return blocks.select(*keys, inline(block_column))


@dataclass(frozen=True)
class Blocks:
    """Groups of points split across multiple blocks.

    Attributes:
        df: one row per block.
        keys: the grouping columns.
        capacity: the maximum number of points per block.
        largest: the number of points in the largest group.
        most_per_group: an upper bound on the number of blocks per group.
        at_hand: whether the blocks are already cached.
    """

    df: DataFrame
    keys: Sequence[str]
    capacity: int
    largest: int
    most_per_group: int
    at_hand: bool = False

    def condense(
        self,
        kernel: SelectionKernel,
        max_points: int,
        context: Snapshot | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Apply ``kernel`` to every block and merge the selected points into one block per group.

        ``kernel`` selects up to ``max_points`` points per block, or up to the ``room`` column's
        value if that is larger. It may read the group's ``context`` row, which is also joined to
        the result. While a group's selected points could overflow a block, they are hash-bucketed
        into several blocks and reduced again, as in a tree reduction.
        """

        def join_context(blocks: DataFrame) -> DataFrame:
            return lookup_join(blocks, context, self.keys, how) if context else blocks

        fan_in = max(_MIN_FAN_IN, self.capacity // max_points)
        blocks, n_blocks = self.df, self.most_per_group
        while True:
            point_budget = lit(self.capacity // max(_MIN_FAN_IN, n_blocks))
            selected = kernel.rows(
                join_context(blocks).withColumn("room", point_budget), self.keys
            )
            n_blocks = math.ceil(n_blocks / fan_in)
            if n_blocks == 1:
                return join_context(pack_groups(selected, self.keys))
            bucketed = selected.withColumn("_piece", hash_bucket_of("id", n_blocks))
            blocks = pack_groups(bucketed, [*self.keys, "_piece"])

    def reduce(
        self, kernel: SelectionKernel, max_points: int, context: Snapshot | None = None
    ) -> DataFrame:
        """Run :meth:`condense`, then apply ``kernel`` to each merged block."""
        merged = self.condense(kernel, max_points, context)
        return kernel.blocks(
            merged, [name for name in merged.columns if name != "points"]
        )

    def collect(self, kernel: SelectionKernel, max_points: int) -> Block:
        """Run :meth:`reduce` on an ungrouped table and collect up to ``max_points`` points."""
        return Block.collect(unpack(self.reduce(kernel, max_points)))

    @contextmanager
    def cached(self) -> Iterator[Blocks]:
        """Cache the blocks for reuse across passes, unless they are already cached."""
        if self.at_hand:
            yield self
        else:
            with cached(self.df):
                yield replace(self, at_hand=True)


@dataclass(frozen=True)
class Groups:
    """Points grouped by ``keys``, with the ``n_points`` of each group in ``sizes``.

    Without keys the whole table is one group. ``smallest`` and ``largest`` are the minimum and
    maximum group sizes, and ``n_partitions`` is the number of partitions that the points span.
    """

    points: DataFrame
    keys: Sequence[str]
    sizes: Snapshot
    n_points: int
    smallest: int
    largest: int
    dim: int
    n_partitions: int
    packed: Blocks | None = None

    @classmethod
    def of(cls, points: DataFrame | Groups, keys: Sequence[str] = ()) -> Groups:
        """Compute group statistics, unless ``points`` is already a :class:`Groups`."""
        return points if isinstance(points, Groups) else cls.measure(points, keys)

    @classmethod
    def measure(cls, points: DataFrame, keys: Sequence[str] = ()) -> Groups:
        """Compute group sizes in a single pass, shuffling only partial counts."""
        return cls._measured(
            points, keys, points.selectExpr(*keys, "1 AS _n", "size(vec) AS _dim")
        )

    @classmethod
    def store(cls, points: DataFrame, keys: Sequence[str] = ()) -> Groups:
        """Checkpoint the points and compute group statistics, in the same job if ungrouped."""
        if keys:
            return cls.measure(checkpoint(points), keys)
        totals = {
            "n_points": count("*"),
            "dim": F.max(F.size("vec")),
            "n_partitions": expr("max(_partition) - min(_partition) + 1"),
        }
        checkpointed = snapshot(
            points.withColumn("_partition", spark_partition_id()), **totals
        )
        n, dim, n_partitions = (checkpointed.metrics[name] or 0 for name in totals)
        sizes = Snapshot(points.sparkSession.sql(f"SELECT {n}L AS n_points"), n_bytes=8)
        return cls(
            checkpointed.df.drop("_partition"), keys, sizes, n, n, n, dim, n_partitions
        )

    @classmethod
    def of_blocks(cls, blocks_df: DataFrame, keys: Sequence[str] = ()) -> Groups:
        """Compute group statistics from materialized blocks, which later passes read directly."""
        sizes = blocks_df.selectExpr(
            *keys, "size(points) AS _n", "size(points[0].vec) AS _dim"
        )
        groups = cls._measured(unpack(blocks_df, keys), keys, sizes)
        max_blocks = groups.sizes.metrics["most_rows"] or 1
        blocks = Blocks(
            blocks_df, keys, groups.capacity, groups.largest, max_blocks, at_hand=True
        )
        return replace(groups, packed=blocks)

    @classmethod
    def _measured(
        cls, points: DataFrame, keys: Sequence[str], rows: DataFrame
    ) -> Groups:
        """Aggregate group statistics from ``rows``, each of which represents ``_n`` points."""
        group_aggs = [
            "coalesce(sum(_n), 0) AS n_points",
            "count(*) AS _rows",
            "max(_dim) AS _dim",
            "min(_partition) AS _first",
            "max(_partition) AS _last",
        ]
        totals = {
            "n_points": F.sum("n_points"),
            "smallest": F.min("n_points"),
            "largest": F.max("n_points"),
            "dim": F.max("_dim"),
            "n_partitions": expr("max(_last) - min(_first) + 1"),
        }
        with_partition_id = rows.withColumn("_partition", spark_partition_id())
        counts = with_partition_id.groupBy(*keys).agg(*map(expr, group_aggs))
        sizes = snapshot(counts, most_rows=F.max("_rows"), **totals)
        stats = {name: sizes.metrics[name] or 0 for name in totals}
        return cls(points, keys, sizes.select(*keys, "n_points"), **stats)

    @property
    def capacity(self) -> int:
        """The maximum number of points per block."""
        return Limits.of(self.points.sparkSession).block_points(self.dim)

    def blocks(self) -> Blocks:
        """Return all groups as blocks, repartitioning only if there are too few partitions."""
        return self.packed or self._packed()

    @contextmanager
    def packed_once(self) -> Iterator[Groups]:
        """Cache the blocks so that multiple operators can share a single scan of the points."""
        with self.blocks().cached() as blocks:
            yield replace(self, packed=blocks)

    def solve(
        self,
        solve_small: Callable[[DataFrame], DataFrame],
        solve_large: Callable[[Blocks], DataFrame],
        limit: int | None = None,
        materialized: bool = False,
    ) -> DataFrame:
        """Route each group to ``solve_small`` or ``solve_large`` by size and union the results.

        ``solve_small`` receives one block per group of up to ``limit`` points, which defaults to
        the block capacity. Small and large groups share one evaluation of the points, unless the
        points are already ``materialized``.
        """
        limit = limit or self.capacity
        if self.largest <= limit:
            return self._in_small_batches(
                solve_small(pack_groups(self.points, self.keys))
            )
        if self.smallest > limit:
            return solve_large(self.blocks())
        oversized = self.sizes.where(col("n_points") > limit)
        if materialized:
            small_groups = lookup_join(self.points, oversized, self.keys, "left_anti")
            large_groups = replace(
                self, points=lookup_join(self.points, oversized, self.keys, "left_semi")
            )
            small_result = self._in_small_batches(
                solve_small(pack_groups(small_groups, self.keys))
            )
            return union_all([small_result, solve_large(large_groups.blocks())])
        with self.blocks().cached() as blocks:
            small_groups = unpack(
                lookup_join(blocks.df, oversized, self.keys, "left_anti"), self.keys
            )
            large_groups = replace(
                blocks, df=lookup_join(blocks.df, oversized, self.keys, "left_semi")
            )
            return checkpoint(
                union_all(
                    [
                        solve_small(pack_groups(small_groups, self.keys)),
                        solve_large(large_groups),
                    ]
                )
            )

    def _in_small_batches(self, result: DataFrame) -> DataFrame:
        """Materialize ``result`` using small Arrow batches if the input is large.

        Otherwise the caller's action would send thousands of groups to Python in a single batch.
        """
        if self.n_points <= _MAX_LAZY_BLOCKS * self.capacity:
            return result
        with settings(result.sparkSession, SMALL_ARROW_BATCH_CONF):
            return checkpoint(result)

    def _packed(self) -> Blocks:
        capacity = self.capacity
        points, n_partitions = repartition_for_parallelism(
            self.points, self.n_points, self.dim, self.n_partitions
        )
        n_buffers = n_partitions + self.n_points // (_PACKING_RATIO * capacity)
        max_blocks = max(1, n_buffers + self.largest // _packed_size(capacity))
        return Blocks(
            pack(points, self.keys), self.keys, capacity, self.largest, max_blocks
        )


def can_skip_count(points: DataFrame, at_most: int | None) -> bool:
    """Return whether the size bound ``at_most`` is low enough to pack groups without a count."""
    return at_most is not None and at_most <= Limits.of(points.sparkSession).tile_points


def _point_struct(points: DataFrame, keys: Sequence[str]) -> Column:
    fields = ", ".join(f"`{name}`" for name in points.columns if name not in keys)
    return expr(f"struct({fields})")


def _packed_size(capacity: int) -> int:
    return max(2, capacity // _PACKING_RATIO)


def _drain_into_blocks(
    buffer: list[pa.RecordBatch], keys: list[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Flush the buffer into blocks, copying about ``size`` points at a time."""
    rows = pa.concat_batches(buffer)
    buffer.clear()
    order = np.arange(len(rows))
    bounds = np.array([0, len(rows)])
    if keys:
        indexed = pa.table([*rows.select(keys).columns, order], [*keys, "_row"])
        groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
        group_indices = groups["_row_list"].combine_chunks()
        order = group_indices.flatten().to_numpy()
        bounds = group_indices.offsets.to_numpy()
    index_in_group = np.arange(len(rows)) - np.repeat(bounds[:-1], np.diff(bounds))
    starts = np.flatnonzero(index_in_group % size == 0)
    ends = np.append(starts[1:], len(rows))
    for _, block_indices in group_indices_by_value(starts // size):
        start = starts[block_indices[0]]
        end = ends[block_indices[-1]]
        chunk = rows.take(order[start:end]) if keys else rows[start:end]
        offsets = (np.append(starts[block_indices], end) - start).astype(np.int32)
        blocks = pa.ListArray.from_arrays(offsets, chunk["point"])
        yield chunk.take(offsets[:-1]).set_column(len(keys), "points", blocks)


def _with_null_points(rows: pa.RecordBatch, col_idx: int) -> pa.RecordBatch:
    return rows.set_column(
        col_idx, "points", pa.nulls(len(rows), pa.list_(rows[col_idx].type))
    )
