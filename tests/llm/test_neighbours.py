"""Tests for multi-index recall, exact scores and tie-breaking against brute-force search."""

import math

import numpy as np
import pytest

from farflung.llm.neighbours import MultiIndex, nearest_by_inner_product
from farflung.llm.quantizer import Quantizer
from tests.support import assert_same_rows, create_df

VECTORS_SCHEMA = "id long, vec array<double>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        inner_products = (
            (i, np.cumsum([x * y for x, y in zip(vec, vectors[query_id])])[-1])
            for i, vec in vectors.items()
        )
        top_k = sorted((-score, i) for i, score in inner_products if i != query_id)[:k]
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("size", [1, 7, 16, 17, 100])
def test_cells_are_traversed_by_summed_distance_in_few_batches(size):
    rng = np.random.default_rng(0)
    quantizer = Quantizer.fit(rng.normal(size=(400, 5)), size)
    query = rng.normal(size=5)
    cell_distances = -np.add.outer(
        quantizer.first @ query[:3], quantizer.second @ query[3:]
    )
    batches = list(quantizer.traverse(query))
    assert np.concatenate(batches).tolist() == cell_distances.ravel().argsort().tolist()
    assert len(batches) <= 8 and len(batches[0]) <= 256


def test_recall_on_clustered_vectors_with_many_duplicates(spark, tiny_blocks):
    rng = np.random.default_rng(1)
    matrix = rng.normal(0, 3, (20, 12))[rng.integers(20, size=1500)] + rng.normal(
        size=(1500, 12)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors_df, sample_size=600)
    queries = vectors_df.where("id % 10 = 0")
    calibration = index.calibrate(queries, 10, recall=0.97, n_trials=50)
    assert (
        index.counts.sum() == 1500
        and calibration.n_candidates < 750
        and calibration.recall >= 0.97
    )

    actual = {
        (q, i, score)
        for q, _, i, score in index.search(
            queries, 10, calibration.n_candidates
        ).collect()
    }
    expected = {
        (q, i, score)
        for q, _, i, score in brute_force_top_k(vectors, range(0, 1500, 10), 10)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_exhaustive_search_of_large_page_is_exact(spark):
    vectors = dict(
        enumerate((np.random.default_rng(2).integers(-4, 4, (500, 4)) + 0.5).tolist())
    )
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = MultiIndex.build(vectors_df).search(
        vectors_df.where("id % 3 = 0"), 3, n_candidates=500
    )
    assert_same_rows(actual.collect(), brute_force_top_k(vectors, range(0, 500, 3), 3))


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {
        1: [1.0, 2.0, 0.5],
        2: [1.0, 2.0, 0.5],
        3: [-4.0],
        4: [0.0, -1.0, 0.0],
        5: [1.0, 2.0, 0.5],
    }
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [math.nan], [math.inf, 1.0]]
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_df(
        spark, [(*row, "extra") for row in rows], f"{VECTORS_SCHEMA}, cell string"
    )
    assert_same_rows(
        nearest_by_inner_product(vectors_df, vectors_df, 20).collect(),
        brute_force_top_k(valid_vectors, valid_vectors, 20),
    )
    assert nearest_by_inner_product(vectors_df, vectors_df.limit(0), 20).isEmpty()
    assert nearest_by_inner_product(
        vectors_df.where("id = 3"), vectors_df.where("id = 3"), 20
    ).isEmpty()


def test_single_cell_index_scores_high_dimensional_vectors_without_truncation(spark):
    vectors = {i: [float(i), 1.0] for i in range(1, 40)} | {
        50: [0.5] * 5000,
        51: [0.0] * 4999 + [90.0],
    }
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = nearest_by_inner_product(
        vectors_df, vectors_df.where("id >= 39"), 3, max_centroids=1
    )
    assert_same_rows(actual.collect(), brute_force_top_k(vectors, [39, 50, 51], 3))
