"""Linear-time estimates of pairwise distance statistics.

Points are randomly partitioned into tiles, and distances are computed only within each tile. Unlike
point sampling, this weights every point equally, so rare outliers are neither missed nor
overweighted. A group that fits in one tile is measured exactly.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    when,
)

from farflung.functions.geometry import distance_matrix, distances
from farflung.functions.kernels import Block, flat_map_blocks
from farflung.plans.blocks import Groups
from farflung.plans.tiles import random_tiles

# Each tile's sketch holds this many evenly spaced quantiles, for a rank error of at most 0.1%.
# Each round of merging sketches adds up to another 0.01%.
_QUANTILES_PER_TILE = 1000
_QUANTILES_PER_MERGE = 10_000
_FAN_IN = 128
_SKETCH_SCHEMA = "dist double, n_pairs long"
_MANTISSA_BITS = 53


def approx_average_distance(
    points: DataFrame, by: Sequence[str] = (), tile_size: int = 512
) -> DataFrame:
    """Return each group's exact ``n_points`` and estimated ``avg_distance`` (null below 2 points).

    The relative error is on the order of ``1 / tile_size`` and decreases as the group grows.
    """
    tiles = random_tiles(Groups.measure(points.select(*by, "id", "vec"), by), tile_size)
    means = flat_map_blocks(
        tiles, _mean_distance, schema="n long, mantissa long, exponent long", keys=by
    )
    # Mantissas with the same exponent sum exactly, so the result is independent of tile order.
    by_exponent = means.groupBy(*by, "exponent").agg(
        F.sum("n").alias("n"),
        F.sum(when(col("n") > 1, col("n"))).alias("weight"),
        F.sum(col("mantissa").cast("decimal(17)") * col("n")).alias("total"),
    )
    terms = array_sort(collect_list(col("total").cast("double") * F.pow(2, "exponent")))
    total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return by_exponent.groupBy(*by).agg(
        coalesce(F.sum("n"), lit(0)).alias("n_points"),
        (total / F.sum("weight")).alias("avg_distance"),
    )


def approx_distance_quantiles(
    points: DataFrame, percents: Sequence[int], tile_size: int = 1024
) -> DataFrame:
    """Estimate the pairwise distance ``dist`` at each requested percentile ``pct`` (1 to 100)."""
    groups = Groups.measure(points.select("id", "vec"))
    sketches = flat_map_blocks(
        random_tiles(groups, tile_size),
        _build_distance_sketch,
        schema=_SKETCH_SCHEMA,
        keys=["tile"],
    )
    n_tiles = math.ceil(groups.n_points / tile_size)
    while n_tiles > _FAN_IN:
        n_tiles = math.ceil(n_tiles / _FAN_IN)
        merge_groups = sketches.withColumn("tile", col("tile") % n_tiles).groupBy(
            "tile"
        )
        sketches = merge_groups.applyInArrow(
            _merge_quantile_sketches, f"tile long, {_SKETCH_SCHEMA}"
        )

    def compute_percentiles(marks: pa.Table) -> pa.Table:
        n_pairs = int(marks["n_pairs"].to_numpy().sum())
        ranks = [-(-pct * n_pairs // 100) for pct in percents]
        return pa.table(
            {
                "pct": pa.array(percents, pa.int64()),
                "dist": _get_values_at_ranks(marks, ranks),
            }
        )

    final_group = sketches.withColumn("tile", lit(0)).groupBy("tile")
    return final_group.applyInArrow(compute_percentiles, "pct long, dist double")


def _mean_distance(tile: Block) -> tuple:
    n = len(tile)
    mean = distance_matrix(tile.coords, tile.coords).sum() / max(1, n * (n - 1))
    fraction, exponent = math.frexp(mean) if math.isfinite(mean) else (0.5, 2048)
    return [n], [int(math.ldexp(fraction, _MANTISSA_BITS))], [exponent - _MANTISSA_BITS]


def _merge_quantile_sketches(marks: pa.Table) -> pa.Table:
    n_pairs = int(marks["n_pairs"].to_numpy().sum())
    ranks = np.unique(
        [
            step * n_pairs // _QUANTILES_PER_MERGE
            for step in range(_QUANTILES_PER_MERGE + 1)
        ]
    )
    tile = pa.repeat(marks["tile"][0], len(ranks) - 1)
    return pa.table(
        {
            "tile": tile,
            "dist": _get_values_at_ranks(marks, ranks[1:]),
            "n_pairs": np.diff(ranks),
        }
    )


def _get_values_at_ranks(marks: pa.Table, ranks: Sequence[int]) -> pa.ChunkedArray:
    """Return the sketch's distances at the given 1-based ranks."""
    marks = marks.sort_by("dist")
    return marks["dist"].take(marks["n_pairs"].to_numpy().cumsum().searchsorted(ranks))


def _build_distance_sketch(tile: Block) -> tuple:
    """Return evenly spaced distance quantiles, each with the pair count since the previous one."""
    row_idx, col_idx = np.triu_indices(len(tile), 1)
    order = distance_matrix(tile.coords, tile.coords)[row_idx, col_idx].argsort()
    ranks = np.unique(
        np.arange(_QUANTILES_PER_TILE + 1) * len(order) // _QUANTILES_PER_TILE
    )
    quantile_idx = order[ranks[1:] - 1]
    return distances(
        tile.coords[row_idx[quantile_idx]], tile.coords[col_idx[quantile_idx]]
    ), np.diff(ranks)
