"""Test that BPE encoding and decoding match the ``tokenizers`` library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farflung.llm import bpe
from farflung.llm.byte_pieces import PreTokenizer
from tests.llm.support import create_documents_df, make_edge_case_rows, tokenizer_path
from tests.support import assert_same_rows, create_df

TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 　'sdtmlrveS1٣½!<|>éß́語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def library():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


@cache
def vocabulary():
    return bpe.Vocabulary.load(tokenizer_path(TOKENIZER_FILE))


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_with_library(texts):
    return [
        serialize_token_ids(library().encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def encode_with_index(texts):
    pre_tokenizer = PreTokenizer(list(vocabulary().special))
    return bpe._encode_texts(
        pa.array(texts, pa.string()), pre_tokenizer, vocabulary()
    ).to_pylist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_library(texts):
    assert encode_with_index(texts) == encode_with_library(texts)


def test_merges_match_library_for_repeated_symbols_and_vocabulary_tokens():
    texts = [
        symbol * n
        for symbol in ("a", "=", "0", " ", "ab", "—", "\n")
        for n in (*range(70), 20_001)
    ]
    texts += [
        library().decode([id_, id_ // 2, id_], False) for id_ in range(0, 50_257, 2)
    ]
    assert encode_with_index(texts) == encode_with_library(texts)


def test_tokenization_matches_library_across_unicode_planes():
    code_points = (c for c in range(0, 0x33000, 13) if not 0xD800 <= c < 0xE000)
    texts = [f"a{chr(c)}'s 1{chr(c)}  {chr(c)}" for c in code_points]
    assert encode_with_index(texts) == encode_with_library(texts)


def test_edge_case_documents_round_trip(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "end <|endoftext|><|endoftext|> it's <|endoftext"),
        (2, "|>"),
    ]
    expected_ids = encode_with_library(text for _, text in rows)
    actual_df = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), vocabulary()), vocabulary()
    )
    expected = [
        (doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_invalid_utf8_encodes_as_replacement_characters(spark):
    docs = create_df(spark, [(1, b"a\xff\xc3")], "doc_id long, text binary")
    assert bpe.encode(docs, vocabulary()).collect() == [
        (1, *encode_with_library(["a��"]))
    ]


def test_decoding_arbitrary_ids_matches_library(spark):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(0, high, 12).tolist() for high in (256, 60_000) for _ in range(200)
    ]
    rows = [
        (i, serialize_token_ids(ids) + b"x" * (i % 4), "extra")
        for i, ids in enumerate(sequences)
    ]
    encoded_df = create_df(
        spark, [*rows, (None, None, None)], "doc_id long, ids binary, text string"
    )
    expected = [
        (i, library().decode(ids, skip_special_tokens=False))
        for i, ids in enumerate(sequences)
    ]
    assert_same_rows(
        bpe.decode(encoded_df, vocabulary()).drop("ids").collect(),
        [*expected, (None, "")],
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(tokenizer_path())
    definition = json.loads(Path(tokenizer_path(TOKENIZER_FILE)).read_text("utf-8"))
    definition["model"]["merges"].reverse()
    (tmp_path / TOKENIZER_FILE).write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="after those of its parts"):
        bpe.Vocabulary.load(str(tmp_path / TOKENIZER_FILE))
