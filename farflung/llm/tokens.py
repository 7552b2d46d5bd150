"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farflung.arguments import require_positive
from farflung.llm.arrays import (
    list_array,
    counts_to_offsets,
    slice_by_budget,
    split_text_batches,
    ragged_indices,
)
from farflung.llm.frames import select_doc_texts
from farflung.llm.words import NON_SPACE, Words

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 4 << 20
_CALL_BYTES = 1 << 11
_REMEMBERED_WORDS = 1 << 20
_SEPARATOR = "~"
_SPACING_PROBE = " It's  2 words,\tor\r\n\nmore: über 100 .\x0b\x0c. "


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id, start, length, doc_tokens, ids``, where ``start`` is the piece's token offset
    in the document and ``ids`` holds little-endian unsigned 32-bit integers. An empty text yields
    only ``end_id``. Rows with null or duplicate ids are also tokenized.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver.
    """
    require_positive(max_length=max_length)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _Encoder(
                    broadcast_state.value["definition"]
                )
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            yield _split_into_pieces(
                batch["doc_id"], ids, np.diff(offsets) + 1, max_length
            )

    return select_doc_texts(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = ragged_indices(-(-counts // max_length))
    starts = piece_indices * max_length
    lengths = np.minimum(counts[doc_indices] - starts, max_length)
    byte_offsets = (ID_BYTES * counts_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": counts[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encode_each(self._words)
        probe_text = pa.array([_SPACING_PROBE])
        probe_words = pa.array(_SPACING_PROBE.split())
        self._by_word = (
            self._encode_each(probe_text).values
            == self._encode_each(probe_words).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words.split(texts, NON_SPACE)
        dict_encoded = words.strings().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _recall(self, unique_words: pa.Array) -> pa.ListArray:
        hits = pc.index_in(self._words, value_set=unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        words = pa.concat_arrays([self._words, unique_words.take(misses)])
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(unique_words.take(misses))]
        )
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        retained_indices = np.arange(min(len(words), _REMEMBERED_WORDS))
        is_full = len(retained_indices) < len(words)
        self._words = words.take(retained_indices) if is_full else words
        self._word_ids = word_ids.take(retained_indices) if is_full else word_ids
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk by joining them with a separator and splitting the ids on it."""
        chunks = [self._encode_each(words[:0])]
        separator_ids = self._encode_each(pa.array([_SEPARATOR])).values.to_numpy()
        for rows in slice_by_budget(pc.binary_length(words).to_numpy(), _CALL_BYTES):
            joined = f" {_SEPARATOR} ".join([*words[rows].to_pylist(), ""])
            (encoding,) = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            word_ends = np.flatnonzero(np.isin(ids, separator_ids))
            if len(separator_ids) == 1 and len(word_ends) == len(words[rows]):
                offsets = np.append(0, word_ends - np.arange(len(word_ends)))
                chunks.append(list_array(offsets, np.delete(ids, word_ends)))
            else:
                chunks.append(self._encode_each(words[rows]))
        return pa.concat_arrays(chunks)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for rows in slice_by_budget(pc.binary_length(texts).to_numpy(), _CALL_BYTES):
            text_batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)
