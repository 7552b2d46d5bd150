"""Tests for site assignment and nearest and farthest neighbour search."""

import pytest
from pyspark.sql.functions import expr

from farflung.operators.assignment import assign
from farflung.operators.farthest import farthest_neighbours
from farflung.operators.nearest import nearest_neighbours
from tests import brute_force as bf
from tests import shapes
from tests.support import assert_same_rows, create_points_df


def neighbours_to_rows(neighbours):
    return [(point_id, *neighbour) for point_id, neighbour in neighbours.items()]


def test_assign_finds_nearest_site_with_same_join_key(spark, either_join):
    points = shapes.grid(90, 2)
    sites = shapes.grid(60, 2)[20:]
    points_df = create_points_df(spark, points).withColumn(
        "key", expr("nullif(id % 3, 0)")
    )
    sites_df = create_points_df(spark, sites).withColumn(
        "key", expr("nullif(id % 2, 0)")
    )
    expected = [(point.id, None, None) for point in points[2::3]]
    for key in 0, 1:
        matches = zip(points[key::3], *bf.nearest(points[key::3], sites[key::2]))
        expected += [
            (point.id, sites[key::2][index].id, dist) for point, index, dist in matches
        ]
    assigned_df = assign(points_df, sites_df, on="key")
    assert_same_rows(assigned_df.select("id", "site_id", "dist").collect(), expected)


@pytest.mark.parametrize("farthest", [False, True])
def test_assign_can_exclude_self_matches(spark, either_join, farthest):
    points = shapes.grid(70, 2)
    points_df = create_points_df(spark, points)
    assigned_df = assign(
        points_df, points_df, farthest=farthest, exclude_self=True
    ).drop("vec")
    assert_same_rows(
        assigned_df.collect(), neighbours_to_rows(bf.neighbours(points, farthest))
    )


@pytest.mark.parametrize(
    "shape, dim",
    [
        (shapes.copies, 2),
        (shapes.strays, 2),
        (shapes.line, 2),
        (shapes.grid, 3),
        (shapes.grid, 5),
    ],
)
def test_nearest_neighbours_across_cells(spark, tiny_blocks, shape, dim):
    points = shape(1500, dim)
    result_df = nearest_neighbours(create_points_df(spark, points))
    assert_same_rows(result_df.collect(), neighbours_to_rows(bf.neighbours(points)))


def test_nearest_neighbours_across_leaves_of_single_cell(spark):
    points = [
        p._replace(vec=tuple(round(4 * x) for x in p.vec))
        for p in shapes.strays(4000, 2)
    ]
    result_df = nearest_neighbours(create_points_df(spark, points))
    assert_same_rows(result_df.collect(), neighbours_to_rows(bf.neighbours(points)))


@pytest.mark.parametrize("dim", [2, 4])
@pytest.mark.parametrize("shape", shapes.ALL_SHAPES)
def test_exact_farthest_neighbours(spark, tiny_blocks, shape, dim):
    points = shape(1800, dim)
    result_df = farthest_neighbours(create_points_df(spark, points), dim)
    assert_same_rows(
        result_df.collect(), neighbours_to_rows(bf.neighbours(points, farthest=True))
    )


@pytest.mark.parametrize("shape", [shapes.clouds, shapes.copies, shapes.sphere])
def test_farthest_neighbours_satisfy_approximation_ratio(spark, shape):
    points = shape(4000, 20)
    exact = bf.neighbours(points, farthest=True)
    rows = farthest_neighbours(create_points_df(spark, points), 20, ratio=0.9).collect()
    assert sorted(row.id for row in rows) == sorted(exact)
    assert all(0.9 * exact[row.id][1] <= row.dist <= exact[row.id][1] for row in rows)
