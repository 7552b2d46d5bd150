"""Tests that greedy matching and diameters are exact, even when pruning is ineffective."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from farflung.functions.kernels import Block
from farflung.operators import matching, pruning
from farflung.operators.diameter import (
    farthest_pair,
    kcenter_diameter,
    sampled_diameter,
)
from farflung.operators.diversity import diverse_subset, diverse_subset_with_delegates
from farflung.operators.matching import greedy_matching
from farflung.operators.traversal import net
from tests import brute_force as bf
from tests import shapes
from tests.support import (
    assert_same_rows,
    create_df,
    collect_ordered_ids,
    make_indexed_points,
    create_points_df,
    record_calls,
)

RECTANGLE_POINTS = make_indexed_points([[0, 0], [6, 0], [6, 8], [0, 8], [3, 4]])
COLLINEAR_POINTS = make_indexed_points([[5], [0], [9], [2], [20], [11], [1], [7]])


def get_candidate_points(points, k, n_pivots):
    block = Block.from_arrow(pa.array([{"id": p.id, "vec": p.vec} for p in points]))
    pivots = net(block, n_pivots)
    witnesses = pruning.witnesses(block, pivots, k)
    candidates = pruning.contenders(
        block, pivots, witnesses, matching._compute_lower_bound(witnesses, k), k
    )
    return [points[i] for i in candidates.ids]


@pytest.mark.parametrize(
    "points, k, wanted",
    [
        (RECTANGLE_POINTS, 1, [0]),
        (RECTANGLE_POINTS, 3, [0, 2, 1]),
        (RECTANGLE_POINTS, 4, [0, 2, 1, 3]),
        (RECTANGLE_POINTS, 5, [0, 1, 2, 3, 4]),
        (COLLINEAR_POINTS, 5, [1, 4, 5, 6, 0]),
        (make_indexed_points([[0], [10], [5], [5], [5]]), 4, [0, 1, 2, 3]),
    ],
)
def test_greedy_matching_on_small_inputs(spark, points, k, wanted):
    assert (
        collect_ordered_ids(greedy_matching(create_points_df(spark, points), k), "pos")
        == wanted
    )


def test_matching_distance_sum_is_at_least_half_of_optimal(spark):
    points = shapes.clouds(12, 2)
    selected = [
        points[i]
        for i in collect_ordered_ids(
            greedy_matching(create_points_df(spark, points), 4), "pos"
        )
    ]
    optimal_sum = max(
        bf.pair_distances(subset).sum() for subset in combinations(points, 4)
    )
    assert bf.pair_distances(selected).sum() >= optimal_sum / 2


def test_delegates_allow_multiple_points_from_dense_distant_cluster(spark):
    points_df = create_points_df(
        spark, make_indexed_points([[0]] * 10 + [[x] for x in range(1000, 1019)])
    )
    assert diverse_subset(points_df, 20, 1).where("id < 10").count() == 1
    selected_df = diverse_subset_with_delegates(points_df, 20, 1).where(
        "pos IS NOT NULL"
    )
    assert selected_df.where("id < 10").count() == 10


def test_diameter_estimates_satisfy_approximation_bounds(spark):
    points = shapes.clouds(300, 4)
    df = create_points_df(spark, points)
    exact = bf.diameter(points)
    assert exact / 2 <= sampled_diameter(df, 1).first().diameter <= exact
    bounds = kcenter_diameter(df, 2).first()
    assert (
        bounds.diameter
        <= exact
        <= min(2 * bounds.diameter, bounds.diameter + 2 * bounds.radius)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.integers(-3, 3) | st.floats(-1e9, 1e9)] * 2),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 7),
    st.integers(1, 4),
)
def test_pruning_preserves_matching(vectors, k, n_pivots):
    points = make_indexed_points(vectors)
    assert bf.match(get_candidate_points(points, k, n_pivots), k) == bf.match(points, k)


@pytest.mark.parametrize(
    "shape", [shapes.clouds, shapes.copies, shapes.strays, shapes.spot]
)
def test_pruning_removes_most_points(shape):
    assert len(get_candidate_points(shape(10_000, 8), 2, pruning.N_PIVOTS)) < 1000


@pytest.mark.parametrize(
    "n, spread", [(2100, False), (400, True)], ids=["in_task", "spread"]
)
def test_matching_is_exact_for_large_groups(spark, request, n, spread):
    if spread:
        request.getfixturevalue("tiny_blocks")
    groups = {
        (shape.__name__, 3 + i % 3): shape(n, 3)
        for i, shape in enumerate(shapes.ALL_SHAPES)
    }
    rows = [(*key, p.id, p.vec) for key, points in groups.items() for p in points]
    points = create_df(spark, rows, "shape string, k long, id long, vec array<double>")
    selected_df = greedy_matching(points, col("k"), ["shape", "k"], order=-col("id"))
    expected = [
        (name, pos, point.id)
        for (name, k), members in groups.items()
        for pos, point in enumerate(bf.match(members[::-1], k))
    ]
    assert_same_rows(selected_df.select("shape", "pos", "id").collect(), expected)


def test_tiled_search_finds_exact_sphere_diameter(spark, tiny_blocks):
    points = shapes.sphere(300, 20)
    a, b = bf.farthest_pair(points)
    expected = [(300, a.id, b.id, bf.diameter([a, b]))]
    assert farthest_pair(create_points_df(spark, points)).collect() == expected


def test_multi_block_matching_selects_each_family_at_most_once(spark, tiny_blocks):
    points = shapes.copies(400, 2)
    df = create_points_df(spark, points).withColumn("family", col("id") % 5)
    first_pair = bf.farthest_pair(points, lambda point: point.id % 5)
    remaining = [
        point
        for point in points
        if point.id % 5 not in {member.id % 5 for member in first_pair}
    ]
    expected = first_pair + bf.farthest_pair(remaining, lambda point: point.id % 5)
    assert collect_ordered_ids(greedy_matching(df, 7), "pos") == [
        point.id for point in expected
    ]


@pytest.mark.parametrize("n_families", [None, 9])
def test_high_dimensional_matching_scans_tiles_once(
    spark, tiny_blocks, monkeypatch, n_families
):
    points = make_indexed_points(
        np.random.default_rng(3).normal(size=(200, 50)).round()
    )
    df = create_points_df(spark, points)
    tile_pairs_calls = record_calls(monkeypatch, matching, "tile_pairs")
    if n_families:
        df, expected = df.withColumn("family", col("id") % n_families), []
        for _ in range(4):
            used_families = {member.id % n_families for member in expected}
            remaining = [
                point for point in points if point.id % n_families not in used_families
            ]
            expected += bf.farthest_pair(remaining, lambda point: point.id % n_families)
    else:
        expected = bf.match(points, 9)
    assert collect_ordered_ids(greedy_matching(df, 9), "pos") == [
        point.id for point in expected
    ]
    assert len(tile_pairs_calls) == 1
