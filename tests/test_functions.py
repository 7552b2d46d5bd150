"""Tests for column expressions and distance calculations."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException

from farflung.functions import geometry
from farflung.functions.lines import parse_points, parse_records
from farflung.functions.vectors import distance, is_valid_point, sq_distance
from farflung.operators.placement import with_bucket
from tests import brute_force as bf
from tests import shapes
from tests.odd_tables import POINT_LINES, RECORD_LINES
from tests.support import assert_same_rows, create_df, make_indexed_points

coordinates = st.one_of(
    st.integers(-2, 2).map(float), st.floats(-1e12, 1e12), st.floats(1e8, 1e8 + 1e-5)
)
matrices = arrays(
    float, st.tuples(st.integers(1, 30), st.just(3)), elements=coordinates
)


@settings(deadline=None)
@given(matrices, matrices, st.booleans())
def test_best_match_is_exact_and_breaks_ties_by_lowest_index(a, b, farthest):
    dist = bf.distances(make_indexed_points(a), make_indexed_points(b))
    indices, actual = geometry.find_best_match(a, b, farthest=farthest)
    assert (
        indices.tolist()
        == (dist.argmax(axis=1) if farthest else dist.argmin(axis=1)).tolist()
    )
    assert actual.tolist() == dist[np.arange(len(a)), indices].tolist()


@settings(deadline=None)
@given(matrices, matrices)
def test_distance_matrix_is_accurate_for_large_coordinates(a, b):
    expected = bf.distances(make_indexed_points(a), make_indexed_points(b))
    np.testing.assert_allclose(
        geometry.distance_matrix(a, b), expected, rtol=1e-10, atol=0
    )


def test_best_match_excludes_rows_with_equal_tags():
    points = np.array([[0.0], [1.0], [5.0]])
    tags = np.array([7, 7, 8])
    assert geometry.find_best_match(points, points, tags=(tags, tags))[0].tolist() == [
        2,
        2,
        1,
    ]
    assert np.isnan(
        geometry.find_best_match(points[:1], points[:2], tags=(tags[:1], tags[:2]))[1]
    )


@pytest.mark.parametrize("length, dim", [(12, 12), (50, 50), (50, None)])
def test_column_distances_match_numpy_exactly(spark, length, dim):
    a, b = (bf.coords(shapes.clouds(40, length, seed)) for seed in (1, 2))
    pairs_df = create_df(
        spark, zip(a.tolist(), b.tolist()), "a array<double>, b array<double>"
    )
    actual = pairs_df.select(
        sq_distance("a", "b", dim), distance("a", "b", dim)
    ).collect()
    assert sorted(actual) == sorted(
        zip(geometry.sq_distances(a, b), geometry.distances(a, b))
    )


@pytest.mark.parametrize("dim", [None, 2])
def test_distance_raises_on_vector_length_mismatch(spark, dim):
    pairs_df = create_df(
        spark, [([1.0, 2.0], [1.0])], "a array<double>, b array<double>"
    )
    with pytest.raises(PySparkException, match="differ in length"):
        pairs_df.select(distance("a", "b", dim)).collect()


def test_is_valid_point_requires_finite_values_and_matching_dimension(spark):
    invalid_vectors = [[1.0, x] for x in (None, math.nan, math.inf, -math.inf)]
    vectors = [[-0.0, 1e308], None, [], [1.0], [1.0, 2.0, 3.0], *invalid_vectors]
    df = create_df(spark, enumerate(vectors), "id long, vec array<double>")
    actual = df.select("id", is_valid_point("vec", 2)).collect()
    assert_same_rows(actual, [(i, i == 0) for i in range(len(vectors))])


def test_buckets_are_non_negative_and_hashing_distributes_strided_ids(spark):
    assert with_bucket(spark.range(-7, -6), 16).first().bucket == 9
    strided_df = spark.range(0, 16_000, 16)
    assert with_bucket(strided_df, 16).select("bucket").distinct().count() == 1
    assert (
        with_bucket(strided_df, 16, hashed=True).select("bucket").distinct().count()
        == 16
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parsers_handle_edge_case_lines(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    lines = RECORD_LINES + POINT_LINES
    df = create_df(spark, enumerate(lines), "id long, line string")
    records = (
        parse_records(df).orderBy("id").select("status", "record_id", "label").collect()
    )
    assert records == [bf.parse_record(line) for line in lines]
    vectors = [
        row.vec and tuple(row.vec) for row in parse_points(df).orderBy("id").collect()
    ]
    assert vectors == [bf.parse_point(line) for line in lines]
