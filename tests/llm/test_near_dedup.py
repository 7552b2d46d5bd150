"""Tests that signatures estimate probability Jaccard and duplicate classes match brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm import near_dedup
from farflung.llm.near_dedup import drop_near_duplicates, find_duplicate_classes
from farflung.llm.probminhash import (
    SimilarityBounds,
    Shingles,
    probability_jaccard,
    compute_signatures,
)
from tests.llm.support import (
    split_ascii_words,
    replace_words,
    create_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, record_calls


def count_shingles(text, width=5):
    words = split_ascii_words((text or "").lower())
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def probability_jaccard_similarity(a, b):
    return sum(
        1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in {*a, *b})
        for i in a.keys() & b.keys()
    )


@settings(deadline=None)
@given(st.text("ab  ", max_size=60), st.text("ab  ", max_size=60))
def test_probability_jaccard_matches_definition(a, b):
    shingles = Shingles.of(pa.array([a, b]), 2)
    expected = probability_jaccard_similarity(
        count_shingles(a, 2), count_shingles(b, 2)
    )
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    if a.strip() and b.strip():
        assert (
            SimilarityBounds(shingles).ceilings(0, np.array([1]))[0] >= expected - 1e-12
        )


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = ["a " * 30 + "b c d e", "a b b b c d e f", "", generate_text(3000, 1)]
    signatures = compute_signatures(Shingles.of(pa.array(texts), 1), 4000)
    expected = probability_jaccard_similarity(
        *(count_shingles(text, 1) for text in texts[:2])
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)
    assert (
        compute_signatures(Shingles.of(pa.array(texts[1:2]), 1), 4000) == signatures[1]
    ).all()


def test_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_BYTES", 5000)
    base_text = generate_text(200, "base")
    short_text = generate_text(49, "short")
    texts = [replace_words(base_text, *range(10, 10 + 12 * n, 12)) for n in range(9)]
    texts += [replace_words(base_text, pos) for pos in range(100, 130)] + [
        base_text.upper()
    ] * 20
    # The first two share exactly 40 of 50 shingles.
    texts += [
        short_text,
        replace_words(short_text, 20),
        "a b",
        "A, b!",
        "spam " * 90 + "x",
        "spam " * 60 + "y",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    text_by_id = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    shingle_counts = {
        doc_id: count_shingles(text) for doc_id, text in text_by_id.items()
    }

    def are_linked(a, b):
        return (
            text_by_id[a] == text_by_id[b]
            or probability_jaccard_similarity(shingle_counts[a], shingle_counts[b])
            >= 0.8 - 1e-9
        )

    class_by_id = find_connected_components(text_by_id, are_linked)
    assert class_by_id[60] == 59
    expected = [(doc_id, class_by_id.get(doc_id)) for doc_id, _ in rows]
    tile_search_calls = record_calls(monkeypatch, near_dedup, "_links_by_tiles")
    assert_same_rows(
        find_duplicate_classes(create_documents_df(spark, rows)).collect(), expected
    )
    assert tile_search_calls


def test_keeps_one_row_per_duplicate_class(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (None, "a"), (5, "b")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 3, 5, None]
    )
