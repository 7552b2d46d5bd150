"""Tiles: small random blocks of points for pairwise (quadratic-time) computations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, struct

from farflung.functions.ids import hash_bucket_of
from farflung.plans.blocks import Groups, pack_groups
from farflung.plans.joins import lookup_join
from farflung.plans.limits import Limits, get_parallelism

# Below this size, a tile costs more to shuffle than to process.
_MIN_SPLIT_SIZE = 256
_PAIRS_PER_TASK = 256
# The join buffers one band in memory while streaming the tiles of the other.
_MAX_TILES_PER_BAND = 32


def random_tiles(groups: Groups, size: int) -> DataFrame:
    """Hash-partition each group by point ID into tiles of about ``size`` points.

    Returns the group keys, ``tiles`` (tile count), ``tile`` (zero-based index) and ``points``.
    """
    keys = groups.keys
    if keys and groups.largest > size:
        oversized = groups.sizes.where(col("n_points") > size)
        points = lookup_join(groups.points, oversized, keys, "left")
        n_tiles = coalesce(ceil(col("n_points") / size), lit(1))
    else:
        points = groups.points
        n_tiles = lit(max(1, math.ceil(groups.largest / size)))
    n_tasks = min(
        get_parallelism(points.sparkSession), 1 + groups.n_points // _MIN_SPLIT_SIZE
    )
    partitioned = (
        points.withColumns({"tiles": n_tiles, "tile": hash_bucket_of("id", n_tiles)})
        .drop("n_points")
        .repartition(n_tasks, *keys, "tile")
    )
    return pack_groups(partitioned, [*keys, "tiles", "tile"])


def tile_pairs(groups: Groups) -> DataFrame:
    """Pair tiles so that each pair of points within a group is covered by exactly one row.

    Returns the group keys, ``points`` and ``others``. A null ``others`` means ``points`` is paired
    with itself. A kernel reduces each row directly, so point pairs are never materialized as rows.

    Consecutive tiles form *bands*. Each pair of bands has its own join key, which distributes a
    skewed group across the cluster. A tile is shuffled once per band it is joined with. Larger
    groups get wider bands, and more bands only once the maximum width is reached.
    """
    spark = groups.points.sparkSession
    keys = groups.keys
    n_tasks = get_parallelism(spark)
    target_bands = math.sqrt(4 * n_tasks)
    target_tile_size = math.ceil(groups.largest / target_bands)
    tile_size = min(
        Limits.of(spark).tile_points, max(_MIN_SPLIT_SIZE, target_tile_size)
    )
    tiles = random_tiles(groups, tile_size)
    null_others = lit(None).cast(tiles.schema["points"].dataType).alias("others")
    self_pairs = tiles.select(*keys, "points", null_others)
    if groups.largest <= tile_size:
        return self_pairs

    max_tiles = math.ceil(groups.largest / tile_size)
    band_width = min(
        _MAX_TILES_PER_BAND, math.ceil(max_tiles / math.ceil(target_bands))
    )
    band = F.expr(f"tile DIV {band_width}")
    later_expr = f"if(tile + 1 < tiles, sequence((tile + 1) DIV {band_width}, (tiles - 1) DIV {band_width}), NULL)"
    earlier_expr = f"if(tile > 0, sequence(0L, (tile - 1) DIV {band_width}), NULL)"
    # Wrap the group keys in a struct to make the join null-safe.
    group = struct(*keys, "tiles").alias("group")
    join_keys = ["group", "a", "b"]
    later_bands, earlier_bands = (
        explode(F.expr(expr)) for expr in (later_expr, earlier_expr)
    )
    left = tiles.select(
        group, band.alias("a"), later_bands.alias("b"), "tile", "points"
    )
    right = tiles.select(
        group, earlier_bands.alias("a"), band.alias("b"), "tile", "points"
    )

    n_pairs = math.ceil(groups.n_points / tile_size) * max_tiles // 2
    n_tasks = max(min(n_tasks, n_pairs), n_pairs // _PAIRS_PER_TASK)
    if band_width > 1:
        # Use twice as many tasks as the largest group has join keys, so few keys share a task.
        n_tasks = max(n_tasks, math.ceil(max_tiles / band_width) ** 2)
    left, right = (side.repartition(n_tasks, *join_keys) for side in (left, right))
    right = right.withColumnsRenamed({"tile": "other_tile", "points": "others"})
    joined = left.join(right.hint("merge"), join_keys).where("tile < other_tile")
    return self_pairs.unionByName(
        joined.select("group.*", "points", "others").drop("tiles")
    )
