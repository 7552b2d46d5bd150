"""Connected components by randomised contraction (Bögeholz et al., 2020), using DataFrame joins."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from farflung.plans.checkpoints import (
    Snapshot,
    compact_snapshot,
    short_lived_checkpoints,
)
from farflung.plans.joins import lookup_join
from farflung.plans.limits import Limits

# A star graph contracts in two steps with a fixed node ordering, but a path needs new orderings.
_STEPS_PER_ORDER = 3
# A single task can run this many steps on a graph this small within Spark's job startup time.
_SMALL_GRAPH_BYTES = 1 << 17
_STEPS_PER_JOB = 6


def distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Deduplicate unordered pairs from two columns as ``a < b``, dropping self-pairs."""
    pairs = df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    )
    return pairs.where(col("a") != col("b")).distinct()


def connected_components(edges: Snapshot) -> Snapshot:
    """Return ``node, component`` for every node in an edge list with columns ``a`` and ``b``.

    Each component is identified by its minimum node ID. Each step merges every node into the first
    of its neighbours and itself under a random ordering. The graph shrinks by a constant factor,
    so the number of steps is logarithmic in its size. Only the result's checkpoint is retained.
    """
    if edges.is_empty:
        return edges.select(col("a").alias("node"), col("b").alias("component"))

    spark = edges.df.sparkSession
    single_task_bytes = min(
        _SMALL_GRAPH_BYTES, Limits.of(spark).block_bytes // _STEPS_PER_JOB
    )
    with short_lived_checkpoints(spark) as retain:
        leader_maps = []
        while edges.n_bytes > single_task_bytes:
            leader_maps.append(
                _select_leaders(edges.df, seed=len(leader_maps) // _STEPS_PER_ORDER)
            )
            contracted = _replace_with_leaders(
                _replace_with_leaders(edges.df, "a", leader_maps[-1]),
                "b",
                leader_maps[-1],
            )
            edges = compact_snapshot(distinct_pairs(contracted, "a", "b"))

        if not leader_maps:
            return retain(_find_components_in_one_task(edges.df, "component"))
        leaders = (
            leader_maps.pop()
            if edges.is_empty
            else _find_components_in_one_task(edges.df, "leader")
        )
        while leader_maps:
            leaders = compact_snapshot(
                _replace_with_leaders(leader_maps.pop().df, "leader", leaders)
            )
        component_ids = compact_snapshot(
            leaders.df.groupBy("leader").agg(F.min("node").alias("component"))
        )
        return retain(
            compact_snapshot(
                lookup_join(leaders.df, component_ids, ["leader"]).select(
                    "node", "component"
                )
            )
        )


def _find_components_in_one_task(edges: DataFrame, output_col: str) -> Snapshot:
    """Contract the graph with window functions on a single partition, avoiding shuffles.

    Returns each node with the minimum node ID of its component in ``output_col``.
    """
    endpoints = edges.coalesce(1).selectExpr(
        "monotonically_increasing_id() AS link", "a", "b"
    )
    endpoints = endpoints.selectExpr("link", "explode(array(a, b)) AS node").selectExpr(
        "*", "node AS least"
    )
    for first_step in count(0, _STEPS_PER_JOB):
        endpoints = endpoints.selectExpr("link", "node", "least AS leader")
        for step in range(first_step, first_step + _STEPS_PER_JOB):
            seed = step // _STEPS_PER_ORDER
            neighbour_expr = f"min_by(leader, xxhash64({seed}, leader)) OVER (PARTITION BY link) AS near"
            leader_expr = f"min_by(near, xxhash64({seed}, near)) OVER (PARTITION BY leader) AS leader"
            endpoints = endpoints.selectExpr("*", neighbour_expr).selectExpr(
                "link", "node", leader_expr
            )
        min_node_expr = "min(node) OVER (PARTITION BY leader) AS least"
        unmerged_expr = "leader != max(leader) OVER (PARTITION BY link) AS is_open"
        state = compact_snapshot(
            endpoints.selectExpr("link", "node", min_node_expr, unmerged_expr),
            open=bool_or("is_open"),
        )
        endpoints = state.df
        if not state.metrics["open"]:
            return compact_snapshot(
                endpoints.selectExpr("node", f"least AS {output_col}").distinct()
            )


def _select_leaders(edges: DataFrame, seed: int) -> Snapshot:
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).withColumn("near", endpoints)
    leader = min_by("near", xxhash64(lit(seed), "near"))
    return compact_snapshot(neighbours.groupBy("node").agg(leader.alias("leader")))


def _replace_with_leaders(df: DataFrame, column: str, leaders: Snapshot) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("next"))
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("next", column)).drop("next")
