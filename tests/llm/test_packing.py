"""Tests that sequence packing preserves all tokens and matches greedy per-chunk packing."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farflung.llm import tokens
from farflung.llm.packing import pack_pieces, assemble_sequences, shortest_pack_first
from farflung.llm.tokens import token_pieces
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.support import create_df


def tokenize_and_chunk(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(ids), np.array(chunk, "<u4").tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=200))
def test_shortest_pack_first_matches_greedy_reference(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= 24:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    patterns = shortest_pack_first(Counter(lengths), 24)
    assert sorted(p.used for p in patterns for _ in range(p.n_packs)) == sorted(packs)
    assert len(patterns) <= 2 * 24


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    rows = make_edge_case_rows() + [(i, generate_text(80, i)) for i in range(30)]
    path = tokenizer_path(name)
    actual = token_pieces(
        create_documents_df(spark, rows, 1), path, 512, end_id=1
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(tokenize_and_chunk(rows, path, 512))


def test_sequences_preserve_all_chunks_with_little_padding(spark):
    rows = make_edge_case_rows()[:4] + [
        (i // 2, generate_text(i * 7 % 60, i // 2) if i % 3 else "hot")
        for i in range(300)
    ]
    packed = pack_pieces(
        token_pieces(create_documents_df(spark, rows), tokenizer_path(), 64, end_id=1),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    actual = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    ]
    assert Counter(actual) == Counter(tokenize_and_chunk(rows, tokenizer_path(), 64))
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [7] * (
            64 - sum(row.lengths)
        )
    assert sum(chunk[2] for chunk in actual) > 0.98 * 64 * len(sequences)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, start long, length long, rank string, offset string"
    packed = pack_pieces(create_df(spark, [(1, 0, 2, "kept", "old")] * 2, schema), 4)
    assert sorted(packed.collect()) == [
        (1, 0, 2, "kept", 0, 0),
        (1, 0, 2, "kept", 0, 2),
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(spark, [(1, 0, 5, "", ""), (1, 0, None, "", "")], schema), 4
        )
