"""Tests that grouping by pivots and graph contraction matches an all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, struct

from farflung.llm import linking
from farflung.llm.linking import Similarity, similar_groups
from farflung.plans.checkpoints import snapshot
from farflung.plans.components import connected_components
from farflung.plans.limits import BLOCK_BYTES_KEY, TILE_POINTS_KEY
from tests.llm.support import disable_checkpoint_cleanup, find_connected_components
from tests.support import list_checkpoint_dirs, create_df, record_calls


def link_adjacent_numbers(spark, rows):
    """Link nodes that share a bucket and whose numbers differ by at most one."""
    nodes = create_df(spark, rows, "node long, buckets array<long>, number long")
    nodes = nodes.withColumn("sketch", struct("buckets", "number"))
    similarity = Similarity(
        lambda a, b: arrays_overlap(a.buckets, b.buckets)
        & (F.abs(a.number - b.number) <= 5),
        lambda requested_nodes: nodes.select("node", col("number").alias("content")),
        lambda a, b: F.abs(a - b) <= 1,
        lambda content: lit(1 / 8),
    )
    return dict(similar_groups(nodes, col("buckets"), similarity).df.collect())


@pytest.mark.parametrize("block_bytes", [1, 1000, 1 << 20])
def test_path_forms_single_connected_component(spark, configure, block_bytes):
    configure({BLOCK_BYTES_KEY: block_bytes})
    edges = snapshot(
        create_df(spark, [(i, i + 1) for i in range(24) if i != 19], "a long, b long")
    )
    expected = {node: 20 if node >= 20 else 0 for node in range(25)}
    assert dict(connected_components(edges).df.collect()) == expected


def test_finds_edges_between_non_pivot_nodes(spark, configure):
    configure({TILE_POINTS_KEY: 8})
    rng = random.Random(0)
    rows = [(node, rng.sample(range(5), 2), rng.randrange(200)) for node in range(70)]

    def are_linked(a, b):
        return set(rows[a][1]) & set(rows[b][1]) and abs(rows[a][2] - rows[b][2]) <= 1

    checkpoints_before = list_checkpoint_dirs(spark)
    group_by_node = link_adjacent_numbers(spark, rows)
    assert len(list_checkpoint_dirs(spark) - checkpoints_before) == 1
    assert {
        node: group_by_node.get(node, node) for node in range(70)
    } == find_connected_components(range(70), are_linked)


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, either_join, monkeypatch
):
    disable_checkpoint_cleanup(monkeypatch)
    verify_calls = record_calls(monkeypatch, linking, "_verified")
    join_calls = record_calls(monkeypatch, linking, "_joined_links")
    variants = [(node, [node % 3], 9 + node % 2 * 2) for node in range(900)]
    assert link_adjacent_numbers(
        spark, [*variants, (900, [0, 1, 2], 10)]
    ) == dict.fromkeys(range(901), 0)
    assert [pairs.count() for pairs, _ in verify_calls] == [900] and not join_calls


def test_compares_outliers_to_large_cluster_without_materialising_pairs(
    spark, monkeypatch
):
    disable_checkpoint_cleanup(monkeypatch)
    distinct_pairs_calls = record_calls(monkeypatch, linking, "distinct_pairs")
    cluster = [(node, [0, 1, 2], 10) for node in range(100, 400)]
    outliers = [(node, [0, 1, 2], 13 + node % 3 * 2) for node in range(3)]
    chain = [(50, [0, 1, 2], 9), (51, [0, 1, 2], 8)]
    group_by_node = link_adjacent_numbers(spark, [*cluster, *outliers, *chain])
    assert group_by_node == dict.fromkeys([50, 51, *range(100, 400)], 50)
    assert distinct_pairs_calls[-1][0].count() == 1
