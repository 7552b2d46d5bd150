"""Tests that execution plans keep task sizes bounded under skew and preserve all rows."""

import math
import time
from collections import Counter
from itertools import combinations, product
from threading import Barrier, Event
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, spark_partition_id

from farflung.functions.kernels import SelectionKernel
from farflung.operators.counts import class_counts
from farflung.plans.blocks import Groups, pack_groups, pack, unpack
from farflung.plans.checkpoints import (
    checkpoint,
    get_checkpoint_dir,
    short_lived_checkpoints,
    snapshot,
)
from farflung.plans.concurrency import side_by_side
from farflung.plans.joins import fan_out, lookup_join
from farflung.plans.limits import BROADCAST_BYTES_KEY
from farflung.plans.ordering import first_rows, with_rank, with_exclusive_prefix_sum
from farflung.plans.tiles import tile_pairs
from farflung.sources.dataset import read_table
from tests.support import (
    assert_same_rows,
    list_checkpoint_dirs,
    create_df,
    get_physical_plan,
    spark_jobs,
)

KEYED_POINTS_SCHEMA = "key string, id long, vec array<double>"


def make_skewed_rows(n):
    """Return ``n`` rows, half with a null key and the rest in groups that double in size."""
    return [(None if i % 2 else f"g{i.bit_length()}", i, [float(i)]) for i in range(n)]


@pytest.mark.parametrize("splits_well", [True, False])
def test_packing_limits_block_size_and_shuffles_only_for_parallelism(
    spark, tiny_blocks, splits_well
):
    n_cores = spark.sparkContext.defaultParallelism
    df = create_df(
        spark,
        make_skewed_rows(3000),
        KEYED_POINTS_SCHEMA,
        n_cores if splits_well else 1,
    )
    groups = Groups.measure(checkpoint(df), ["key"])
    blocks = groups.blocks()
    rows = blocks.df.collect()
    assert ("Exchange" in get_physical_plan(blocks.df)) == (
        not splits_well and n_cores > 2
    )
    assert max(len(row.points) for row in rows) <= groups.capacity
    assert max(Counter(row.key for row in rows).values()) <= blocks.most_per_group
    assert_same_rows(unpack(blocks.df, ["key"]).collect(), make_skewed_rows(3000))


def test_kernel_input_size_is_bounded_for_skewed_groups(spark, tiny_blocks):
    groups = Groups.measure(
        create_df(spark, make_skewed_rows(4000), KEYED_POINTS_SCHEMA), ["key"]
    )
    max_points = 2 * groups.capacity

    def select_last_ten(block):
        if len(block) > max_points:
            raise ValueError(f"{len(block)} points in one call")
        return block[-10:]

    result_df = groups.solve(
        lambda small: SelectionKernel(select_last_ten).rows(small, ["key"]),
        lambda large: unpack(
            large.reduce(SelectionKernel(select_last_ten), 10), ["key"]
        ),
    )
    expected_df = first_rows(groups.points, 10, [desc("id")], ["key"]).drop("pos")
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_tile_pairs_cover_each_point_pair_in_group_exactly_once(spark, tiny_blocks):
    rows, id_pairs = make_skewed_rows(300), []
    for pair in tile_pairs(
        Groups.measure(create_df(spark, rows, KEYED_POINTS_SCHEMA), ["key"])
    ).collect():
        ids, other_ids = (
            [point.id for point in tile or []] for tile in (pair.points, pair.others)
        )
        assert len(ids) <= 80
        id_pairs += map(
            sorted, product(ids, other_ids) if other_ids else combinations(ids, 2)
        )
    assert sorted(id_pairs) == [
        [a[1], b[1]] for a, b in combinations(rows, 2) if a[0] == b[0]
    ]


def test_kernels_reject_mixed_dimensions(spark):
    df = create_df(
        spark, [(0, [1.0]), (1, [1.0, 2.0, 3.0])], "id long, vec array<double>", 1
    )
    for blocks in pack_groups(df), pack(df):
        with pytest.raises(PySparkException, match="same number"):
            SelectionKernel(lambda block: block).rows(blocks).collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe(spark, either_join, how):
    rows = [row[:2] for row in make_skewed_rows(64)]
    values = {None: 1, "g6": 2, "unused": 3}
    lookup = snapshot(create_df(spark, values.items(), "key string, value long"))
    expected = {
        "inner": [(*row, values[row[0]]) for row in rows if row[0] in values],
        "left": [(*row, values.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in values],
        "left_anti": [row for row in rows if row[0] not in values],
    }
    joined_df = lookup_join(
        create_df(spark, rows, "key string, id long"), lookup, ["key"], how
    )
    assert_same_rows(joined_df.collect(), expected[how])


@pytest.mark.parametrize("partitions", [1, 8])
def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, configure, partitions
):
    configure(
        {BROADCAST_BYTES_KEY: 0, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = spark.range(800, numPartitions=partitions).withColumn(
        "key", col("id") - col("id")
    )
    joined_df = lookup_join(df, snapshot(spark.range(3).toDF("key")), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) <= 400


def test_fan_out_repeats_each_row_for_each_case(spark, either_join):
    cases = snapshot(spark.range(400).toDF("case"))
    assert_same_rows(
        fan_out(spark.range(5), cases).collect(), product(range(5), range(400))
    )


def test_snapshot_size_includes_long_strings_and_nested_arrays(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS label",
        "array(struct(id, array_repeat(0D, 500) AS vec)) AS points",
    )
    assert snapshot(df).n_bytes == pytest.approx(10 * (1000 + 8 * 500), rel=0.05)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_prefix_sum_continues_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    totals_df = with_exclusive_prefix_sum(
        spark.range(100), "before", "id", [desc("id")]
    )
    assert_same_rows(
        totals_df.collect(), [(i, sum(range(i + 1, 100))) for i in range(100)]
    )


def test_first_rows_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        first_rows(
            create_df(spark, make_skewed_rows(8), KEYED_POINTS_SCHEMA),
            2,
            ["id"],
            ["vec"],
        )
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_class_counts_uses_column_pruning_and_partial_aggregation(spark, given_tables):
    plan = get_physical_plan(
        class_counts(read_table(spark, given_tables.folder, "class_records"))
    )
    assert "ReadSchema: struct<label:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_ranks_are_consecutive_across_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = make_skewed_rows(200)
    counts_by_key = Counter()
    ranked = with_rank(
        create_df(spark, rows, KEYED_POINTS_SCHEMA), "rank", ["id"], ["key"]
    ).collect()
    for row in sorted(ranked, key=lambda row: row.id):
        assert row.rank == counts_by_key[row.key]
        counts_by_key[row.key] += 1
    assert counts_by_key.total() == 200


def test_mixed_size_groups_are_scanned_once_after_counting(spark, tiny_blocks):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    groups = Groups.measure(
        create_df(spark, make_skewed_rows(600), KEYED_POINTS_SCHEMA).mapInArrow(
            count_rows, KEYED_POINTS_SCHEMA
        ),
        ["key"],
    )
    result_df = groups.solve(
        lambda small: unpack(small, ["key"]), lambda large: unpack(large.df, ["key"])
    )
    assert_same_rows(result_df.collect(), make_skewed_rows(600))
    assert rows_read.value == 2 * 600


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(1000, numPartitions=1)
    for _ in range(4):
        df = checkpoint(df.join(df, "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 1 << 63
    assert df.count() == 1000


@pytest.mark.parametrize("n_points", [0, 1, 500])
def test_store_computes_single_group_stats_without_extra_job(spark, n_points):
    points_df = spark.range(n_points, numPartitions=3).selectExpr(
        "id", "array(id / 2, 1D) AS vec"
    )
    with spark_jobs(spark) as jobs:
        stored = Groups.store(points_df)
    measured = Groups.measure(points_df)
    assert len(jobs) <= 1
    for name in "n_points", "smallest", "largest", "dim", "n_partitions":
        assert getattr(stored, name) == getattr(measured, name)
    assert stored.sizes.df.collect() == measured.sizes.df.collect()
    assert stored.points.collect() == points_df.collect()


def test_concurrent_actions_inherit_job_group_and_do_not_leak_checkpoints(spark):
    start_barrier = Barrier(2, timeout=60)

    def count_rows(n):
        spark.sparkContext.setLocalProperty("counting", str(n))
        start_barrier.wait()
        return checkpoint(spark.range(n)).count(), spark.sparkContext.getLocalProperty(
            "counting"
        )

    initial_checkpoints = list_checkpoint_dirs(spark)
    with spark_jobs(spark) as jobs, short_lived_checkpoints(spark):
        assert side_by_side(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
            (3, "3"),
            (5, "5"),
        ]
    assert len(jobs) >= 4 and list_checkpoint_dirs(spark) <= initial_checkpoints


def test_concurrent_actions_finish_before_error_propagates(spark):
    finished = Event()

    def run_slow_action():
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1 / 0, run_slow_action)
    assert finished.is_set()
