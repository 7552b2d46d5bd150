"""Test shard assignment against sequential greedy scheduling of the groups."""

import heapq
import random
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from farflung.llm import sharding
from farflung.llm.sharding import assign_shards, write_shards
from tests.brute_force import group_by
from tests.support import create_df

SCHEMA = "id long, group string, size long, row string, shard string"


def compute_greedy_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 300), st.integers(1, 40)), st.integers(1, 7))
def test_histogram_schedule_matches_greedy_loads(counts, n_shards):
    histogram = [(size, n, size * n) for size, n in counts.items()]
    loads = [0] * n_shards
    for assignment in sharding._build_schedule(histogram, n_shards).to_pylist():
        loads[assignment["shard"]] += assignment["size_class"] * (
            assignment["last_rank"] - assignment["first_rank"] + 1
        )
    assert sorted(loads) == compute_greedy_shard_loads(
        Counter(counts).elements(), n_shards
    )


def test_groups_are_colocated_and_slots_are_contiguous(spark, either_join, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, f"g{i % 150}" if i % 3 else None, rng.randint(1, 30), "x", "old")
        for i in range(600)
    ]
    rows += [(None, "odd", None, "x", "old"), (1, "odd", -4, "x", "old")] + rows[:5]
    df = create_df(spark, rows, SCHEMA)
    sharded_df = assign_shards(df, 5, col("size"), col("group"), col("id"))
    actual = sharded_df.collect()
    group_sizes = Counter()
    assert Counter(row[:4] for row in actual) == Counter(row[:4] for row in rows)
    assert len({(row.group, row.shard) for row in actual}) == len(
        {row[1] for row in rows}
    )

    shards = group_by(
        sorted(actual, key=lambda row: row.slot), lambda row: row.shard
    ).values()
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    for row in actual:
        group_sizes[row.group] += max(0, row.size or 0)
    loads = sorted(sum(max(0, row.size or 0) for row in shard) for shard in shards)
    assert loads == compute_greedy_shard_loads(group_sizes.values(), 5)

    write_shards(sharded_df, str(tmp_path), "shards")
    assert len(pq.read_table(tmp_path / "shards" / "shard=0")) == sum(
        r.shard == 0 for r in actual
    )
