"""Spatial partitioning into k-d tree cells for neighbour queries.

Space is split at sample medians, so cells adapt to the data density, and oversized cells are split
again. Each location is then shuffled once into its home cell's block, where most queries can be
resolved locally. Only unresolved points are replicated to other cells: they are routed through the
stored splits to each cell whose bounding box is in range. All routing runs in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, size, xxhash64
from pyspark.sql.types import StructType

from farflung.functions.ids import hash_bucket_of, uniform_hash
from farflung.functions.kernels import Block, flat_map_blocks
from farflung.plans.blocks import pack_groups
from farflung.plans.checkpoints import Snapshot, checkpoint, compact_snapshot, snapshot
from farflung.plans.joins import lookup_join, salted_join
from farflung.plans.limits import Limits
from farflung.plans.literals import empty_frame

_MAX_DEPTH_PER_LEVEL = 10
_SAMPLE_PER_CELL = 32
# Cap the axes in the distance to a box to keep generated code short. It remains a lower bound.
_GAP_AXES = 16

# The sides of a split that a row is routed to: 0 below, 1 above. A null split sends all rows to 0.
_OWN_SIDE_SQL = "array(if(get(vec, _axis) >= _cut, 1, 0))"
_SIDES_IN_RANGE_SQL = """sequence(
    if(_from[_axis] >= _cut AND (_from[_axis] - _cut) * (_from[_axis] - _cut) > sq_reach, 1, 0),
    if(_to[_axis] >= _cut OR (_to[_axis] - _cut) * (_to[_axis] - _cut) <= sq_reach, 1, 0))"""


def distinct_locations(points: DataFrame) -> Snapshot:
    """Deduplicate points by ``vec``, returning the minimum ``id`` and row count ``n`` of each."""
    grouped = points.groupBy("vec").agg(F.min("id").alias("id"), count("*").alias("n"))
    return snapshot(grouped, dim=coalesce(F.max(size("vec")), lit(1)))


@dataclass(frozen=True)
class CellIndex:
    """Spatial index of distinct locations, partitioned by cell.

    Attributes:
        blocks: ``cell, points``, with one size-limited block per cell.
        boxes: ``cell, low, high``, the bounding box of each cell's points.
        levels: the split levels that define the cells, coarsest first. Empty for a single cell.
        dim: the vector dimension.
    """

    blocks: DataFrame
    boxes: Snapshot
    levels: Sequence[_SplitLevel]
    dim: int

    @classmethod
    def build(cls, locations: Snapshot) -> CellIndex:
        """Index the output of :func:`distinct_locations`. Each split level scans it twice."""
        dim, levels = locations.metrics["dim"], []
        capacity = Limits.of(locations.df.sparkSession).block_points(dim)
        assigned = _with_root_cell(locations.df)
        while (extents := _compute_cell_bounds(assigned, dim)).metrics[
            "largest"
        ] > capacity:
            levels.append(
                _SplitLevel.fit(assigned, extents, capacity, seed=len(levels))
            )
            assigned = levels[-1].route(assigned, _OWN_SIDE_SQL)
        blocks = _build_cell_blocks(replace(locations, df=assigned), ["cell"])
        return cls(blocks, extents.select("cell", "low", "high"), levels, dim)

    def neighbouring_cells(self, sq_reach: float) -> DataFrame:
        """Return ``home, cell`` once for each pair of cells whose bounding boxes are in range."""
        query_boxes = self.boxes.df.toDF("home", "_from", "_to").withColumn(
            "sq_reach", lit(sq_reach)
        )
        return self._within_reach(
            self._routed(query_boxes).where("home < cell")
        ).select("home", "cell")

    def visits(self, points: DataFrame, routes: Snapshot | None = None) -> DataFrame:
        """Replicate each point to every other cell within its ``sq_reach``, overwriting ``cell``.

        If ``routes`` is given, only its ``home`` to ``cell`` pairs are considered.
        """
        if not self.levels:
            return points.limit(0)
        query_boxes = points.withColumnRenamed("cell", "home")
        query_boxes = query_boxes.withColumns({"_from": col("vec"), "_to": col("vec")})
        routed = (
            lookup_join(query_boxes, routes, ["home"])
            if routes
            else self._routed(query_boxes)
        )
        return self._within_reach(routed.where("home != cell")).select(*points.columns)

    def meet(self, visits: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        """Join blocks of query points to the indexed blocks on ``cell`` and apply ``kernel``.

        To handle skew, a hot cell's queries are hashed into several blocks, each joined to it.
        """
        spark = visits.sparkSession
        queries = snapshot(visits)
        if queries.is_empty:
            return empty_frame(spark, StructType.fromDDL(schema))
        n_buckets = ceil(count("*") / Limits.of(spark).block_points(self.dim)).alias(
            "lanes"
        )
        bucketed = lookup_join(
            queries.df,
            compact_snapshot(queries.df.groupBy("cell").agg(n_buckets)),
            ["cell"],
        )
        bucketed = bucketed.withColumn("lane", hash_bucket_of("id", col("lanes"))).drop(
            "lanes"
        )
        query_blocks = _build_cell_blocks(
            replace(queries, df=bucketed), ["cell", "lane"]
        )
        site_blocks = self.blocks.withColumnRenamed("points", "sites")
        if queries.is_small:
            joined = lookup_join(
                site_blocks, replace(queries, df=query_blocks), ["cell"]
            )
        else:
            joined = salted_join(query_blocks, site_blocks, ["cell"])
        return flat_map_blocks(joined, kernel, "sites", schema=schema)

    def _routed(self, query_boxes: DataFrame) -> DataFrame:
        routed = _with_root_cell(query_boxes)
        for level in self.levels:
            routed = level.route(routed, _SIDES_IN_RANGE_SQL)
        return routed

    def _within_reach(self, routed: DataFrame) -> DataFrame:
        axes = range(min(self.dim, _GAP_AXES))
        gaps = (
            f"greatest(low[{axis}] - _to[{axis}], _from[{axis}] - high[{axis}], 0D)"
            for axis in axes
        )
        sq_gap = " + ".join(f"{gap} * {gap}" for gap in gaps)
        return lookup_join(routed, self.boxes, ["cell"]).where(f"{sq_gap} <= sq_reach")


@dataclass(frozen=True)
class _SplitLevel:
    """One k-d tree per oversized cell, stored as ``_axes`` and ``_cuts`` arrays in heap order."""

    trees: Snapshot
    depth: int

    @classmethod
    def fit(
        cls, assigned: DataFrame, extents: Snapshot, capacity: int, seed: int
    ) -> _SplitLevel:
        """Fit splits that yield cells of at most about half a block, subject to the depth limit."""
        required_depth = math.ceil(math.log2(2 * extents.metrics["largest"] / capacity))
        depth = min(_MAX_DEPTH_PER_LEVEL, required_depth)
        oversized_cells = extents.select("cell", "n_points").where(
            col("n_points") > capacity
        )
        is_sampled = (
            uniform_hash("id", seed) * col("n_points") < _SAMPLE_PER_CELL << depth
        )
        sample = (
            lookup_join(assigned, oversized_cells, ["cell"])
            .where(is_sampled)
            .select("cell", "id", "vec")
        )
        kernel = partial(_compute_median_splits, depth=depth)
        schema = "_axes array<int>, _cuts array<double>"
        trees = flat_map_blocks(
            pack_groups(sample, ["cell"]), kernel, schema=schema, keys=["cell"]
        )
        return cls(compact_snapshot(trees), depth)

    def route(self, rows: DataFrame, sides_sql: str) -> DataFrame:
        """Emit each row once per child cell selected by ``sides_sql``, overwriting ``cell``."""
        routed = lookup_join(rows, self.trees, ["cell"], "left").withColumn(
            "_node", lit(1)
        )
        passthrough_cols = [*rows.columns, "_axes", "_cuts"]
        for _ in range(self.depth):
            routed = (
                routed.selectExpr("*", "_axes[_node] AS _axis", "_cuts[_node] AS _cut")
                .selectExpr(
                    *passthrough_cols, "_node", f"explode({sides_sql}) AS _side"
                )
                .selectExpr(*passthrough_cols, "2 * _node + _side AS _node")
            )
        return routed.withColumn("cell", xxhash64("cell", "_node")).select(
            *rows.columns
        )


def _with_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", lit(0).cast("long"))


def _compute_cell_bounds(assigned: DataFrame, dim: int) -> Snapshot:
    """Compute ``cell, n_points, low, high``, with the maximum cell size as metric ``largest``."""
    bounds = (
        expr(
            f"array({', '.join(f'{agg_func}(get(vec, {axis}))' for axis in range(dim))}) AS {name}"
        )
        for agg_func, name in (("min", "low"), ("max", "high"))
    )
    extents = assigned.groupBy("cell").agg(count("*").alias("n_points"), *bounds)
    return compact_snapshot(extents, largest=coalesce(F.max("n_points"), lit(0)))


def _build_cell_blocks(points: Snapshot, keys: Sequence[str]) -> DataFrame:
    """Pack each group into one block, using partitions of about half the block size limit."""
    n_partitions = (
        1 + 2 * points.n_bytes // Limits.of(points.df.sparkSession).block_bytes
    )
    return checkpoint(pack_groups(points.df.repartition(n_partitions, *keys), keys))


def _compute_median_splits(sample: Block, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one row each of split axes and values. Every split has sample points on both sides."""
    axes = np.zeros(1 << depth, np.int32)
    splits = np.full(1 << depth, np.inf)
    stack = [(1, sample.coords)]
    while stack:
        node, coords = stack.pop()
        if node < len(splits) and len(coords) > 1:
            axes[node] = np.ptp(coords, axis=0).argmax()
            values = coords[:, axes[node]]
            splits[node] = max(
                np.sort(values)[len(values) // 2], values[values > values.min()].min()
            )
            is_above = values >= splits[node]
            stack += [(2 * node, coords[~is_above]), (2 * node + 1, coords[is_above])]
    return axes[None], splits[None]
