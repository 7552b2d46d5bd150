"""Tests that line deduplication matches an all-pairs comparison and uses no Python UDFs."""

import random
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from farflung.llm import frames, line_candidates, line_dedup, linking
from farflung.llm.frames import PLAIN_PARQUET_OPTIONS, stage_to_parquet
from farflung.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    replace_words,
    create_documents_df,
    disable_checkpoint_cleanup,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, record_calls


def words_of(line):
    return tuple(regex.findall(r"\p{L}[\p{L}\p{M}\p{N}]*", line.lower()))


def collect_candidates(spark, lines, min_similarity):
    """Return each candidate line's buckets, SimHash and sketch, keyed by line index."""
    docs = create_df(
        spark,
        [(i, i, line) for i, line in enumerate(lines)],
        "doc_id long, doc long, text string",
    )
    occurrences = stage_to_parquet(
        line_dedup._extract_line_occurrences(docs, line_dedup._WORD),
        "lines",
        PLAIN_PARQUET_OPTIONS,
    )
    distinct_lines = occurrences.select("node", "n_words", "words").distinct()
    with line_candidates.candidate_lines(distinct_lines, min_similarity) as candidates:
        rows = (
            line_dedup._with_fingerprints(candidates)
            .join(occurrences.select("node", "doc"), "node")
            .collect()
        )
    return {row.doc: row for row in rows}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def are_similar(a, b):
    max_edits = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


def test_line_dedup_matches_brute_force(spark, monkeypatch):
    notice = generate_text(60, "notice")
    rows = [
        (i, f"{generate_text(12, i)}\n\n{replace_words(notice, i)}\nPage {i}, TOP!")
        for i in range(40)
    ]
    rows += [
        *make_edge_case_rows(),
        (50, " ".join(reversed(notice.split()))),
        (51, "once\r\nOnce.\n12\n12"),
    ]
    distinct_lines = {
        w for _, text in rows for w in map(words_of, (text or "").split("\n")) if w
    }
    group_by_line = find_connected_components(distinct_lines, are_similar)
    seen = set()
    expected = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            group = group_by_line.get(words_of(line))
            retained_lines += [line] * (group is None or group not in seen)
            seen.add(group)
        expected[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    assert sum(expected[i][2] == 2 for i in range(40)) > 30

    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    cleaned = remove_repeated_lines(
        create_documents_df(spark, rows), ignore_numbers=True
    )
    assert cleaned.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed",
    ]
    assert_same_rows(
        cleaned.drop(*CONFLICTING_COLUMNS).collect(),
        [(i, *expected[i]) for i, _ in rows],
    )
    plans = "".join(get_physical_plan(df) for df, *_ in [*checkpoint_calls, [cleaned]])
    assert not any(
        operator in plans
        for operator in ("Python", "InArrow", "NestedLoop", "Cartesian")
    )


def test_removes_lines_only_within_edit_distance_threshold(spark):
    rows, expected = [], []
    for n_words in (5, 10, 15, 40, 200, 3000):
        for extra_edits in (0, 1):
            words = [f"w{n_words}x{extra_edits}x{i}" for i in range(n_words)]
            edited = [
                w + "y" * (i % 5 == 2 or i < extra_edits) for i, w in enumerate(words)
            ]
            rows.append((len(rows), f"{' '.join(words)}\n{' '.join(edited)}"))
            expected.append((len(expected), 1 - extra_edits))
    cleaned = remove_repeated_lines(create_df(spark, rows, "doc_id long, text string"))
    assert_same_rows(cleaned.select("doc_id", "n_removed").collect(), expected)


@pytest.mark.parametrize("percent", [30, 50, 70, 75, 80, 90])
def test_similar_lines_share_bucket_and_pass_prefilter(spark, monkeypatch, percent):
    monkeypatch.setattr(line_candidates, "_SHARD_GRAMS", 200)
    monkeypatch.setattr(line_candidates, "_SAMPLE_STRIDE", 20)
    monkeypatch.setattr(line_candidates, "_CROWD", 16)
    rng, pairs = random.Random(percent), []
    while len(pairs) < 500:
        vocabulary = [
            "w" * rng.randint(1, 8) + str(i) for i in range(rng.choice([2, 5, 100]))
        ]
        a = rng.choices(vocabulary, k=rng.randint(1, 30))
        b = list(a)
        for _ in range(len(a) * (100 - percent) // 100 + rng.randint(0, 2)):
            pos, (n_deleted, n_inserted) = rng.randint(0, len(b)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            b[pos : pos + n_deleted] = [f"inserted{pos}"] * n_inserted
        if 0 < 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b)):
            pairs.append((a, b))

    candidates = collect_candidates(
        spark, [" ".join(line) for pair in pairs for line in pair], percent / 100
    )
    candidates = [(candidates[2 * i], candidates[2 * i + 1]) for i in range(len(pairs))]
    assert all(set(a.buckets) & set(b.buckets) for a, b in candidates)

    sketch_type = f"struct<{', '.join(f'{name}: long' for name in candidates[0][0].sketch.asDict())}>"
    sketches = create_df(
        spark,
        [(a.sketch, b.sketch) for a, b in candidates],
        f"a {sketch_type}, b {sketch_type}",
    )
    assert (
        sketches.where(
            line_dedup._could_be_similar(col("a"), col("b"), percent / 100)
        ).count()
        == 500
    )


def test_shared_passage_does_not_skew_buckets_and_near_duplicates_have_close_simhashes(
    spark,
):
    passage = generate_text(50, "passage")
    original = generate_text(100, "original")
    lines = [
        original,
        *(replace_words(original, i) for i in range(20)),
        generate_text(100, "alone"),
    ]
    lines += [
        f"{generate_text(15, i)} {passage} {generate_text(15, -i - 1000)}"
        for i in range(1500)
    ]
    candidates = collect_candidates(spark, lines, 0.8)
    assert set(range(21)) <= set(candidates) and 21 not in candidates
    assert (
        max(
            Counter(
                bucket for row in candidates.values() for bucket in row.buckets
            ).values()
        )
        <= 21
    )
    distances = [
        (candidates[0].simhash ^ candidates[i].simhash).bit_count()
        for i in range(1, 21)
    ]
    assert (
        sum(distance < 4 for distance in distances) >= 18
        and 0 < candidates[0].simhash.bit_count() < 32
    )


def test_line_quoted_in_much_longer_line_is_not_a_candidate(spark):
    quotes = [generate_text(20, i) for i in range(30)]
    lines = [
        *quotes,
        *(f"{quote} {generate_text(20, quote)}" for quote in quotes),
        replace_words(quotes[0], 9),
    ]
    assert set(collect_candidates(spark, lines, 0.8)) == {0, 60}


@pytest.mark.parametrize("percent", [50, 80])
def test_lines_at_max_length_difference_share_bucket(spark, percent):
    lengths = [*range(5, 130), 1500, 1600, 1900, 4000]
    lines = []
    for n_words in lengths:
        words = [f"w{n_words}x{i}" for i in range(n_words)]
        lines += [" ".join(words), " ".join(words[n_words * (100 - percent) // 100 :])]
    candidates = collect_candidates(spark, lines, percent / 100)
    assert all(
        set(candidates[2 * i].buckets) & set(candidates[2 * i + 1].buckets)
        for i in range(len(lengths))
    )


def test_lines_are_normalised_to_space_separated_words(spark):
    # Synthetic lines cover Latin-1, other scripts, combining marks and assorted whitespace.
    rng = random.Random(0)
    latin = [chr(code) for code in range(256) if code != 10]
    characters = [*latin, *"İẞЖ中٣́ \U0001f539\U00020000" * 8, *" " * 150]
    lines = ["".join(rng.choices(characters, k=rng.randint(0, 30))) for _ in range(500)]
    lines += [" " * 50_000, f"a{' ' * 50_000}!", "ж " * 50_000]
    docs = create_df(
        spark,
        [(i, i, line) for i, line in enumerate(lines)],
        "doc_id long, doc long, text string",
    )
    tokenized_lines = enumerate(
        regex.findall(r"[\p{L}\p{M}\p{N}+<=>]+", line.lower()) for line in lines
    )
    occurrences = line_dedup._extract_line_occurrences(docs, line_dedup._WORD).select(
        "doc", "n_words", "words"
    )
    assert_same_rows(
        occurrences.collect(),
        [(i, len(words), " ".join(words)) for i, words in tokenized_lines if words],
    )


def test_lines_are_tokenized_only_once(spark, monkeypatch):
    write_calls = record_calls(monkeypatch, frames, "_write_and_read")
    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    line = generate_text(30, "line")
    docs = create_df(
        spark, [(1, line), (2, replace_words(line, 9))], "doc_id long, text string"
    )
    assert dict(remove_repeated_lines(docs).select("doc_id", "text").collect()) == {
        1: line,
        2: "",
    }
    assert (
        sum(
            "split(" in get_physical_plan(df)
            for df, *_ in [*write_calls, *checkpoint_calls]
        )
        == 1
    )


def test_row_counts_scale_linearly_for_variants_without_original(spark, monkeypatch):
    join_calls = record_calls(monkeypatch, linking, "_join_sides")
    component_calls = record_calls(monkeypatch, linking, "connected_components")
    disable_checkpoint_cleanup(monkeypatch)

    def count_join_rows_and_edges(n_variants):
        rng = random.Random(0)
        base = generate_text(20, "base").split()
        rows = []
        for i in range(n_variants):
            edit_positions = rng.sample(range(20), 3)
            rows.append(
                (
                    i,
                    " ".join(
                        f"v{i}x{pos}" if pos in edit_positions else w
                        for pos, w in enumerate(base)
                    ),
                )
            )
        cleaned = remove_repeated_lines(
            create_df(spark, rows, "doc_id long, text string")
        )
        assert [row.doc_id for row in cleaned.where("n_removed = 0").collect()] == [0]
        n_rows = sum(side.count() for sides in join_calls for side in sides)
        n_edges = sum(edges.df.count() for (edges,) in component_calls)
        del join_calls[:], component_calls[:]
        return n_rows, n_edges

    for n_variants in 1000, 4000:
        n_rows, n_edges = count_join_rows_and_edges(n_variants)
        assert n_rows <= 20 * n_variants and n_edges <= 5 * n_variants


def test_numbers_and_comparison_operators_distinguish_lines(spark):
    lines = [
        "Dose: 5 mg",
        "Dose: 500 mg",
        "if (a < b) x = 1;",
        "if (a > b) x = 2;",
        "12",
        "...",
    ]
    docs = create_df(
        spark,
        [(1, "\n".join([*lines, "DOSE 5 mg.", "12", "..."]))],
        "doc_id long, text string",
    )
    assert remove_repeated_lines(docs).first().text == "\n".join([*lines, "..."])


def test_long_lines_are_verified_exactly(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_ALIGNED_WORDS", 8)
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("\U00010000\U00010001\U0010ffff", k=30)) for _ in range(60)
    ]
    pairs = [(line, line[i % 9 :] + line[: i % 4]) for i, line in enumerate(lines)]
    is_similar = line_dedup._are_similar(col("a"), col("b"), 0.8)
    actual = create_df(spark, pairs, "a string, b string").withColumn(
        "similar", is_similar
    )
    assert_same_rows(actual.collect(), [(a, b, are_similar(a, b)) for a, b in pairs])


def test_drop_repeated_lines_drops_emptied_documents_and_updates_n_chars(spark):
    rows = [
        (1, "one\ntwo", 7, "x"),
        (2, "Two\n\none", 8, "x"),
        (3, "one\nsix", 7, "x"),
        (4, "", 0, "x"),
    ]
    docs = create_df(
        spark, rows, "doc_id long, text string, n_chars long, n_removed string"
    )
    assert sorted(drop_repeated_lines(docs).collect()) == [
        rows[0],
        (3, "six", 3, "x"),
        rows[3],
    ]
