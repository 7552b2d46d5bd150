"""Tests that ball tree search matches brute-force BM25 scoring."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm import lexical_search
from farflung.llm.arrays import counts_to_offsets
from farflung.llm.ball_tree import BallTree, TopKResults, SparseVectors
from farflung.llm.lexical_search import Bm25, build_index, rank_documents, search
from tests.llm.support import (
    split_ascii_words,
    create_documents_df,
    generate_words,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, create_df

ITEMS_SCHEMA = "item_id string, text string, term string"


def brute_force_search(rows, items, k, bm25):
    term_freqs = [(doc_id, Counter(split_ascii_words(text))) for doc_id, text in rows]
    n_docs = sum(bool(tf) for _, tf in term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    queries = defaultdict(set)
    for item_id, text, _ in items:
        queries[item_id].update(split_ascii_words(text))

    def score(terms, tf):
        length_norm = (
            100 - bm25.b_percent + bm25.b_percent * tf.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            * (10**9 * tf[t] // (1000 * tf[t] + bm25.k1_tenths * length_norm))
            for t in terms & tf.keys()
        )

    for item_id, terms in queries.items():
        ranked = sorted(
            (-score(terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )
        yield from (
            (item_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
            if neg_score
        )


def search_matrix(matrix, ids, queries, k):
    rows, dims = np.nonzero(matrix)
    tree = BallTree(SparseVectors(ids, matrix.shape[1], rows, dims, matrix[rows, dims]))
    top_k = TopKResults(len(queries), k)
    n_scored = tree.search(
        counts_to_offsets(queries.sum(axis=1)), np.nonzero(queries)[1], top_k
    )
    for scores, actual_scores, actual_ids in zip(
        queries @ matrix.T, top_k.scores, top_k.ids
    ):
        expected = [pair for pair in sorted(zip(-scores, ids))[:k] if pair[0]]
        assert [pair for pair in zip(-actual_scores, actual_ids) if pair[0]] == expected
    return n_scored


@settings(deadline=None)
@given(
    st.integers(1, 400),
    st.integers(1, 12),
    st.sampled_from([0, 3 * 10**10, 10**17]),
    st.integers(1, 9),
)
def test_ball_tree_is_exact_with_ties_and_values_beyond_double_precision(
    n_vectors, n_dims, base, k
):
    rng = np.random.default_rng(n_vectors)
    matrix = (base + rng.integers(1, 4, (n_vectors, n_dims))) * (
        rng.random((n_vectors, n_dims)) < 0.6
    )
    search_matrix(
        matrix, rng.permutation(n_vectors) - 50, rng.random((6, n_dims)) < 0.4, k
    )


def test_ball_tree_prunes_unrelated_topics():
    rng = np.random.default_rng(0)
    topics = np.repeat(np.eye(8, dtype=np.int64), 5, axis=1)
    matrix = 1000 * np.repeat(topics, 256, axis=0) + rng.integers(1, 20, (2048, 40))
    n_leaves = 2048 // 32
    assert (
        search_matrix(rng.permutation(matrix), np.arange(2048), topics > 0, 10)
        < 8 * n_leaves / 3
    )


def test_rankings_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BLOCK_TERMS", 20)
    monkeypatch.setattr(lexical_search, "_HELD_RESULTS", 30)
    rng = random.Random(0)
    words = [*generate_words(60, 0), "É", "é", "X1", "x1"]

    def make_random_text(n_words):
        return "_".join(rng.choices(words, k=n_words))

    rows = make_edge_case_rows() + [
        (i, make_random_text(rng.randint(0, 25))) for i in range(250)
    ]
    rows += [(i, "a hot copy") for i in range(900, 780, -1)]
    items = [(str(i % 9), make_random_text(6), "extra") for i in range(12)]
    items += [
        ("copies", "HOT", ""),
        (None, rows[6][1], ""),
        ("twin", rows[7][1], ""),
        items[0],
    ]
    items += [
        ("null", None, ""),
        ("empty", "", ""),
        ("unknown", "zzz", ""),
        ("odd", rows[5][1], ""),
    ]
    index = build_index(create_documents_df(spark, rows), segment_bytes=25_000)
    actual = search(index, create_df(spark, items, ITEMS_SCHEMA), 7, Bm25())
    assert_same_rows(actual.collect(), brute_force_search(rows, items, 7, Bm25()))


def test_stored_index_supports_incremental_appends(spark, tmp_path):
    rng = random.Random(1)
    words = generate_words(30, 1)
    rows = [
        (i, " ".join(rng.choices(words[: 5 + i // 4], k=1 + i // 5)))
        for i in range(100)
    ]
    items = [(str(i), " ".join(rng.choices(words, k=4)), "") for i in range(5)]
    for batch in rows[:40], [], rows[40:]:
        build_index(create_documents_df(spark, batch)).write.mode("append").parquet(
            str(tmp_path)
        )
    actual = search(
        spark.read.parquet(str(tmp_path)), create_df(spark, items, ITEMS_SCHEMA), 6
    )
    assert_same_rows(actual.collect(), brute_force_search(rows, items, 6, Bm25()))


def test_returns_empty_result_without_queries(spark):
    actual = rank_documents(
        create_documents_df(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA), 3
    )
    assert actual.columns == ["item_id", "rank", "doc_id", "score"] and actual.isEmpty()


def test_length_normalisation_is_exact_for_large_corpus():
    assert Bm25(20, 50).damping(np.array([10**8]), 10**11, 10**14) == 20 * (
        50 + 5 * 10**6
    )


def test_ball_tree_prunes_large_radius_nodes_of_sparse_vectors():
    # Each vector has a large value in its own dimension and a small one in the shared last dimension.
    ids = np.arange(512)
    dims = np.append(ids, np.full(512, 512))
    values = np.append(np.full(512, 10**6), ids + 1)
    values[-1] = 2000
    tree = BallTree(SparseVectors(ids, 513, np.tile(ids, 2), dims, values))
    top_k = TopKResults(1, 1)
    assert tree.search(np.array([0, 1]), np.array([512]), top_k) == 1
    assert (top_k.ids.item(), top_k.scores.item()) == (511, 2000)
