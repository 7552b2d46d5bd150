"""Test the built-in queries and the pipeline on the provided tables, synthetic cases and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from html.parser import HTMLParser
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farflung.llm import frames, queries
from tests.brute_force import group_by
from tests.llm.support import (
    replace_words,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.llm.test_bpe import encode_with_library
from tests.llm.test_neighbours import brute_force_top_k
from tests.llm.test_packing import tokenize_and_chunk
from tests.llm.test_sharding import compute_greedy_shard_loads
from tests.llm.test_vector_codes import compute_reference_pq_codes
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    list_checkpoint_dirs,
    create_df,
)

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings"]
QUERIES = [
    queries.packed_documents,
    queries.balanced_shards,
    queries.page_texts,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.embedding_neighbours,
    queries.near_duplicate_classes,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.ranked_documents,
    queries.encoded_documents,
    queries.embedding_codes,
]


def run_queries(spark, data_dir, query_fns):
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda query: query(spark, str(data_dir)).collect(), query_fns
        )
        return {query.__name__: rows for query, rows in zip(query_fns, results)}


@pytest.fixture(scope="module")
def results(spark, given_tables):
    return run_queries(spark, given_tables.folder, QUERIES)


@pytest.fixture(scope="module")
def texts(given_tables):
    return {row["doc_id"]: row["text"] for row in given_tables.rows("documents")}


def test_packed_documents(results, texts):
    expected = [
        (*p[:3], zlib.crc32(p[4]), p[3])
        for p in tokenize_and_chunk(texts.items(), tokenizer_path(), 2048)
    ]
    assert_same_rows([row[:5] for row in results["packed_documents"]], expected)
    for chunks in group_by(
        results["packed_documents"], lambda row: row.sequence_id
    ).values():
        offsets, lengths = zip(*sorted((row.offset, row.length) for row in chunks))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 2048


def test_balanced_shards(results, texts):
    rows = results["balanced_shards"]
    encoded = {i: text.encode() for i, text in texts.items()}
    expected = [
        (i, len(text) + 8, zlib.crc32(text), "bytes") for i, text in encoded.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 24 and loads.min() > 0.95 * np.median(loads)
    group_sizes = [n * (len(text) + 8) for text, n in Counter(encoded.values()).items()]
    assert sorted(loads) == compute_greedy_shard_loads(group_sizes, 24)


class ArticleReader(HTMLParser):
    """Extract the text blocks from a page's single ``<article>`` element."""

    def __init__(self, page):
        super().__init__()
        self.blocks = [""]
        self.feed(page[page.index("<article") : page.rindex("</article>")])
        self.close()

    def handle_starttag(self, tag, attributes=()):
        if tag == "br":
            self.handle_data(" ")
        elif tag not in ("a", "b", "em", "i", "span", "strong"):
            self.blocks.append("")

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.blocks[-1] += data

    def text(self):
        return "\n\n".join(
            " ".join(block.split()) for block in self.blocks if block.strip()
        )


def test_page_texts(results, given_tables):
    pages = {row["page_id"]: row["html"] for row in given_tables.rows("pages")}
    assert sorted(row.page_id for row in results["page_texts"]) == sorted(pages)
    for row in results["page_texts"]:
        assert (
            row.n_chars == len(row.text) > 0
            and "©" not in row.text
            and "track(" not in row.text
        )
        assert row.text == ArticleReader(pages[row.page_id]).text()


@pytest.mark.parametrize(
    "name, sql",
    [
        ("benchmark_contamination", queries.CONTAMINATION_SQL),
        ("ranked_documents", queries.RANKING_SQL),
    ],
    ids=["contamination", "ranking"],
)
def test_query_matches_reference_sql(results, given_tables, name, sql):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.register(
                table, pq.read_table(Path(given_tables.folder, f"{table}.parquet"))
            )
        expected = conn.sql(sql).fetchall()
    assert_same_rows(results[name], expected)
    assert any(row[-1] for row in expected)


def test_encoded_documents(results, texts):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            texts.items(), encode_with_library(texts.values())
        )
    ]
    assert_same_rows(results["encoded_documents"], expected)


def test_embedding_codes(results, given_tables):
    rows = sorted(given_tables.rows("embeddings"), key=lambda row: row["vec_id"])
    codes, errors, codebooks = compute_reference_pq_codes(
        [row["embedding"] for row in rows], 4, 256, 4
    )
    digest = sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(results["embedding_codes"], expected)


def test_deduplication_removes_all_exact_duplicates(results, texts):
    lines = [
        line for row in results["deduplicated_lines"] for line in row.text.split("\n")
    ]
    lines_with_letters = [line for line in lines if any(map(str.isalpha, line))]
    retained_texts = [
        texts[row.doc_id] for row in results["near_duplicate_classes"] if row.keep
    ]
    assert len(lines_with_letters) == len(set(lines_with_letters))
    assert 0.8 * len(texts) < len(retained_texts) == len(set(retained_texts))


def test_embedding_neighbours(results, given_tables):
    vectors = {
        row["vec_id"]: row["embedding"] for row in given_tables.rows("embeddings")
    }
    expected = {
        (q, i, s)
        for q, _, i, s in brute_force_top_k(
            vectors, [i for i in vectors if i % 20 == 0], 20
        )
    }
    actual = {(q, i, s) for q, _, i, s in results["embedding_neighbours"]}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_scores_agree_with_labels(results, given_tables):
    labels = {row["doc_id"]: row for row in given_tables.rows("labels")}
    quality_rows = results["quality_scores"]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in quality_rows
    )
    held_out_rows = [
        row for row in quality_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean(
            [row.predicted == labels[row.doc_id]["quality"] for row in held_out_rows]
        )
        > 0.85
    )
    labelled_rows = [row for row in results["toxicity_scores"] if row.doc_id in labels]
    assert (
        np.mean([row.toxic == labels[row.doc_id]["toxic"] for row in labelled_rows])
        > 0.95
    )


def test_empty_tables_give_empty_results(spark, given_tables, tmp_path):
    for name in TABLES:
        table = pq.read_table(Path(given_tables.folder, f"{name}.parquet"))
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    assert not any(
        run_queries(spark, tmp_path, [corpus_pipeline.run, *QUERIES]).values()
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # "qwoph" is a synthetic toxic word.
    texts = {i: generate_text(120, i) + " qwoph" * (i % 4 == 3) for i in range(60)}
    texts[60] = texts[0]
    texts[61] = texts[1].replace(" ", "\n", 40)
    texts[62] = f"{generate_text(50, 62)} {generate_text(12, 'item')}"
    texts[63] = f"{texts[2]}\n{generate_text(50, 63)}"
    tables = {
        "documents": (texts.items(), "doc_id long, text string"),
        "labels": ([(i, int(i % 4 == 3)) for i in range(40)], "doc_id long, toxic int"),
        "benchmark": ([(0, generate_text(12, "item"))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(create_arrow_table(rows, schema), tmp_path / f"{name}.parquet")
    retained_texts = {i: texts[i] for i in range(60) if i % 4 != 3} | {
        63: generate_text(50, 63)
    }
    expected = [
        (p[0], zlib.crc32(p[4]))
        for p in tokenize_and_chunk(retained_texts.items(), tokenizer_path(), 2048)
    ]
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(packed_df.select("doc_id", "ids_crc32").collect(), expected)


def test_near_duplicate_with_several_edited_lines_is_fully_removed(spark, tmp_path):
    lines = [generate_text(20, f"line {i}") for i in range(12)]
    edited_lines = [
        replace_words(line, 2, 9, 16) if i % 3 == 0 else line
        for i, line in enumerate(lines)
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(edited_lines)),
        (3, generate_text(40, "other")),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES:
        if name in ("line_dedup", "near_dedup", "packing"):
            docs_df = stage(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in docs_df.collect()} == {1, 3}


def test_pipeline_handles_edge_cases_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    rows = make_edge_case_rows()
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        create_arrow_table([(-1, None), (None, 1)], "doc_id long, toxic int"),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table([(0, None)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    run_dirs = (str(tmp_path / "shared" / str(i)) for i in range(100))
    monkeypatch.setattr(frames, "run_folder", lambda spark, name: next(run_dirs))
    initial_checkpoints = list_checkpoint_dirs(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        len(list((tmp_path / "shared").iterdir())) == 1
        and list_checkpoint_dirs(spark) <= initial_checkpoints
    )

    retained_texts = {
        doc_id: text for doc_id, text in rows if doc_id not in (-1, 2**63 - 1)
    }
    expected = [
        (p[0], zlib.crc32(p[4]))
        for p in tokenize_and_chunk(retained_texts.items(), tokenizer_path(), 2048)
    ]
    assert_same_rows(packed_df.select("doc_id", "ids_crc32").collect(), expected)
