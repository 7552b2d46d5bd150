"""Tests that index-based decontamination matches a brute-force n-gram scan."""

import random

import pytest

from farflung.llm import decontamination
from farflung.llm.decontamination import (
    build_index,
    contamination,
    drop_contaminated,
    find_matches,
)
from farflung.plans.limits import BLOCK_BYTES_KEY
from tests.llm.support import (
    split_ascii_words,
    create_documents_df,
    disable_checkpoint_cleanup,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, record_calls

ITEMS_SCHEMA = "item_id long, text string"


def find_match_end(words, start, ngram, slop):
    """Return the end of a match at ``start`` with at most ``slop`` extra words, or ``start`` if none."""
    remaining = list(ngram)
    for end, word in enumerate(words[start : start + len(ngram) + slop], start + 1):
        remaining = remaining[1:] if word == remaining[0] else remaining
        if not remaining:
            return end
    return start


def scan_for_contamination(doc_id, text, items, ngram_size, slop):
    words = split_ascii_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        terms = split_ascii_words(item_text)
        for offset in range(max(len(terms) - ngram_size + 1, bool(terms))):
            ngram = terms[offset : offset + ngram_size]
            for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
                if span := range(start, find_match_end(words, start, ngram, slop)):
                    matched_positions.update(span)
                    matched_item_ids.add("" if item_id is None else str(item_id))
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("slop", [0, 2])
def test_contamination_matches_brute_force_scan(spark, configure, slop):
    configure({BLOCK_BYTES_KEY: 2000})
    rng = random.Random(slop)

    def make_random_text(n_words):
        return ", ".join(rng.choices(["A", "a", "b", "É", "é", "7"], k=n_words))

    rows = (
        make_edge_case_rows()
        + [(i, make_random_text(rng.randint(0, 30))) for i in range(150)]
        + [(150, "a " * 500)]
    )
    items = [(i, make_random_text(rng.randint(3, 9))) for i in range(12)]
    items += [
        (20, None),
        (21, "..."),
        (None, rows[4][1][-40:]),
        (22, "a a a a a a"),
        items[0],
    ]
    index = build_index(create_documents_df(spark, rows), segment_bytes=5000)
    matches = find_matches(index, create_df(spark, items, ITEMS_SCHEMA), 5, slop)
    expected = [scan_for_contamination(*row, items, 5, slop) for row in rows]
    assert_same_rows(contamination(index, matches).collect(), expected)


def test_locates_quoted_span_and_drops_contaminated_document(spark):
    item_words = generate_text(30, "item").split()
    contaminated_text = " ".join(["one", "two", *item_words[5:20], "three"])
    docs = create_documents_df(
        spark,
        [
            (1, contaminated_text),
            (2, " ".join(item_words[:9])),
            (3, " ".join(item_words[9:18])),
        ],
        1,
    )
    items = create_df(spark, [(8, " ".join(item_words))], ITEMS_SCHEMA)
    matches = find_matches(build_index(docs), items).select(
        "doc_id", "item_id", "start", "end"
    )
    assert matches.collect() == [(1, "8", 2, 17)]
    assert_same_rows(
        drop_contaminated(docs, items).collect(), docs.where("doc_id > 1").collect()
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 3


def test_find_matches_does_not_collect_items_to_driver(
    spark, configure, either_join, monkeypatch
):
    configure({BLOCK_BYTES_KEY: 4000})
    rows = [(i, generate_text(15, i)) for i in range(20)]
    index = build_index(create_documents_df(spark, rows), segment_bytes=500)
    items = create_df(spark, rows, ITEMS_SCHEMA)
    methods = ("toArrow", "toPandas", "collect", "toLocalIterator")
    collect_calls = [record_calls(monkeypatch, type(items), name) for name in methods]
    matches = find_matches(index, items).select("doc_id", "item_id", "start", "end")
    assert not any(collect_calls)
    assert_same_rows(matches.collect(), [(i, str(i), 0, 15) for i, _ in rows])


def test_postings_are_shuffled_once_for_all_item_blocks(spark, configure, monkeypatch):
    configure({BLOCK_BYTES_KEY: 2000})
    disable_checkpoint_cleanup(monkeypatch)
    fan_out_calls, search_calls = (
        record_calls(monkeypatch, decontamination, name)
        for name in ("fan_out", "_search")
    )
    index = build_index(
        create_documents_df(spark, [(i, generate_text(15, "same")) for i in range(20)]),
        segment_bytes=500,
    )
    matches = find_matches(
        index,
        create_df(
            spark, [(i, generate_text(15, "same")) for i in range(40)], ITEMS_SCHEMA
        ),
    )
    ((posting_lists, blocks),) = fan_out_calls
    assert blocks.df.count() > 5 and matches.count() == 20 * 40
    assert posting_lists.selectExpr("sum(size(listed))").first()[0] == index.count()
    assert "hashpartitioning" not in get_physical_plan(*search_calls[0][:1])
