"""Farthest-first traversal is exact in both single-task and distributed execution."""

from itertools import combinations

import pytest

from farflung.jobs.selection import select_centers
from farflung.operators import traversal
from farflung.operators.coresets import kcenter_coreset
from farflung.operators.traversal import UNLIMITED, farthest_first
from tests import brute_force as bf
from tests import shapes
from tests.support import (
    assert_same_rows,
    create_df,
    collect_ordered_ids,
    evict_cached_partitions,
    make_indexed_points,
    create_points_df,
)

COLLINEAR_POINTS = make_indexed_points([[5], [0], [9], [2], [20], [11], [1], [7]])


def test_pick_order_distances_and_radii_for_collinear_points(spark):
    picks = farthest_first(create_points_df(spark, COLLINEAR_POINTS), 4).select(
        "pick", "id", "dist", "radius"
    )
    expected_rows = [
        (0, 0, float("inf"), 15),
        (1, 4, 15, 6),
        (2, 5, 6, 5),
        (3, 1, 5, 2),
    ]
    assert sorted(picks.collect()) == expected_rows


def test_buckets_are_traversed_independently(spark):
    picks = kcenter_coreset(
        create_points_df(spark, COLLINEAR_POINTS), k=3, buckets=2
    ).orderBy("bucket", "pick")
    assert [row.id for row in picks.collect()] == [0, 4, 2, 1, 5, 7]


def test_duplicate_vectors_are_picked_last_and_ids_are_unique(spark):
    points_df = create_points_df(
        spark, make_indexed_points([[0, 0], [0, 0], [3, 4], [3, 4]])
    )
    assert collect_ordered_ids(farthest_first(points_df, 9), "pick") == [0, 2, 1, 3]


def test_radius_is_at_most_twice_the_optimum(spark):
    points = shapes.clouds(14, 2)
    radius = min(
        row.radius
        for row in farthest_first(create_points_df(spark, points), 3).collect()
    )
    assert radius <= 2 * min(
        bf.radius(points, centers) for centers in combinations(points, 3)
    )


@pytest.mark.parametrize("k, buckets", [(0, 1), (1, 0), (-1, 4)])
def test_rejects_non_positive_k_or_bucket_count(spark, k, buckets):
    with pytest.raises(ValueError, match="at least 1"):
        kcenter_coreset(create_points_df(spark, COLLINEAR_POINTS), k, buckets)


def test_groups_too_large_for_one_task_match_brute_force(spark, tiny_blocks):
    groups = {shape.__name__: shape(1500, 3) for shape in shapes.ALL_SHAPES} | {
        None: shapes.grid(9, 3)
    }
    rows = [(name, p.id, p.vec) for name, points in groups.items() for p in points]
    points_df = create_df(spark, rows, "shape string, id long, vec array<double>")
    picks = farthest_first(points_df, 12, ["shape"]).select(
        "shape", "pick", "id", "radius"
    )
    expected_rows = []
    for name, group_points in groups.items():
        path = bf.traverse(group_points, 12)
        expected_rows += [
            (name, i, p.id, bf.radius(group_points, path[: i + 1]))
            for i, p in enumerate(path)
        ]
    assert_same_rows(picks.collect(), expected_rows)


def test_distributed_traversal_stops_at_target_radius(spark, tiny_blocks):
    points = shapes.clouds(600, 2)
    picks = farthest_first(
        create_points_df(spark, points), UNLIMITED, until_ratio=0.01
    ).collect()
    radii = [row.radius for row in sorted(picks, key=lambda row: row.pick)]
    assert radii[-1] <= radii[0] * 0.01 < radii[-2]
    assert sorted((row.pick, row.id) for row in picks) == [
        (pick, point.id) for pick, point in enumerate(bf.traverse(points, len(picks)))
    ]


def test_resuming_from_stale_picks_does_not_change_result(spark, tiny_blocks):
    points = shapes.clouds(300, 2)
    stale_picks = [(0, 7, [1.0, 1.0]), (1, 999, [50.0, 0.0])]
    stale_picks_df = create_df(
        spark, stale_picks, "pick long, id long, vec array<double>"
    )
    picks = farthest_first(
        create_points_df(spark, points), 6, resume_from=stale_picks_df
    )
    assert collect_ordered_ids(picks, "pick") == [
        point.id for point in bf.traverse(points, 6)
    ]


def test_partitions_evicted_between_passes_are_recomputed(spark, tiny_blocks):
    points, evictions = shapes.clouds(600, 3), []

    def evict_cache(_):
        evictions.append(evict_cached_partitions(spark))

    picks = farthest_first(create_points_df(spark, points), 8, on_progress=evict_cache)
    assert evictions and all(evictions)
    assert collect_ordered_ids(picks, "pick") == [
        point.id for point in bf.traverse(points, 8)
    ]


@pytest.mark.parametrize(
    "goal, spread",
    [({"k": 10}, True), ({"k": 10}, False), ({"until_ratio": 0.4}, False)],
)
def test_interrupted_job_resumes_from_saved_picks(
    spark, request, tmp_path, monkeypatch, goal, spread
):
    if spread:
        request.getfixturevalue("tiny_blocks")
    points = shapes.sphere(1000, 3)
    points_df = create_points_df(spark, points)
    original_next_paths = traversal._next_paths
    candidate_paths = []

    def fail_on_second_pass(blocks, k, traverse, candidate, *args):
        candidate_paths.append(candidate and candidate.df.first().path)
        if len(candidate_paths) == 2:
            raise InterruptedError
        return original_next_paths(blocks, k, traverse, candidate, *args)

    monkeypatch.setattr(traversal, "_next_paths", fail_on_second_pass)
    with pytest.raises(InterruptedError):
        select_centers(points_df, str(tmp_path), **goal)
    centers = select_centers(points_df, str(tmp_path), **goal)
    k = goal.get("k") or centers.count()
    picks_at_failure, picks_at_resume = (
        {(p.pick, p.id) for p in path} for path in candidate_paths[1:3]
    )
    assert picks_at_resume == picks_at_failure
    assert collect_ordered_ids(centers, "pick") == [
        point.id for point in bf.traverse(points, k)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "centers")).where("size(vec) = 3").count()
        == k
    )
