"""Join helpers that broadcast based on measured size and otherwise salt skewed keys."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from farflung.functions.ids import hash_bucket_of
from farflung.plans.checkpoints import Snapshot, snapshot
from farflung.plans.limits import Limits, get_parallelism


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: Snapshot, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    If ``keys`` is empty, ``lookup`` must have a single row, which is attached to every input row.
    """
    if not keys:
        lookup_row = lookup.df.select(struct("*")).scalar()
        return df.withColumn("_row", lookup_row).select(*df.columns, "_row.*")
    if lookup.is_small:
        return null_safe_join(df, broadcast(lookup.df), keys, how)
    return salted_join(df, lookup.df, keys, how)


def fan_out(df: DataFrame, cases: Snapshot) -> DataFrame:
    """Cross join ``df`` with the cases to evaluate, such as probes, settings or center sets.

    A small ``cases`` table is sent to the tasks as a scalar subquery to avoid shuffling ``df``.
    A large one is split into shards that each fit in a task.
    """
    if cases.is_small:
        cases_array = cases.df.coalesce(1).agg(collect_list(struct("*"))).scalar()
        return df.withColumn("_cases", cases_array).select(
            *df.columns, inline("_cases")
        )
    spark = df.sparkSession
    n_salts = get_parallelism(spark)
    limits = Limits.of(spark)
    n_shards = math.ceil(
        cases.n_bytes / max(limits.broadcast_bytes, limits.block_bytes)
    )
    df = df.withColumn("_lane", _salt_column(df, n_salts))
    sharded = cases.df.withColumn("_shard", hash_bucket_of(struct("*"), n_shards))
    return (
        df.withColumn("_shard", explode(sequence(lit(0), lit(n_shards - 1))))
        .join(
            sharded.withColumn("_lane", explode(sequence(lit(0), lit(n_salts - 1)))),
            ["_lane", "_shard"],
        )
        .drop("_lane", "_shard")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its row count in ``df``."""
    key_counts = snapshot(
        df.groupBy(*keys).count(), total=F.sum("count"), most=F.max("count")
    )
    rows_per_task = max(
        1, (key_counts.metrics["total"] or 0) / get_parallelism(df.sparkSession)
    )
    if (key_counts.metrics["most"] or 0) <= rows_per_task:
        return null_safe_join(df, lookup.hint("merge"), keys, how)
    salt_counts = key_counts.df.select(
        *keys, ceil(col("count") / rows_per_task).alias("_lanes")
    )
    # Safe to broadcast: there are always fewer hot keys than tasks.
    hot_keys = broadcast(salt_counts.where(col("_lanes") > 1))
    n_salts = coalesce("_lanes", lit(1))
    salt = _salt_column(df, n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    df = null_safe_join(df, hot_keys, keys, "left").withColumn("_lane", salt)
    lookup = null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        "_lane", all_salts
    )
    lookup = lookup.drop("_lanes").hint("merge")
    return null_safe_join(df.drop("_lanes"), lookup, [*keys, "_lane"], how).drop(
        "_lane"
    )


def _salt_column(df: DataFrame, n_salts: Column | int) -> Column:
    """Build a salt by hashing each row's values and partition ID.

    The values spread a key confined to one partition; the partition ID spreads duplicate rows.
    """
    hashable_cols = [
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    return pmod(xxhash64(*hashable_cols, spark_partition_id()), lit(n_salts))
