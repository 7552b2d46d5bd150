"""Batched byte-level byte-pair encoding (BPE) and decoding (Sennrich et al., 2016).

Each task pre-tokenizes a few megabytes of text at a time, deduplicates the pieces, and indexes
every adjacent symbol pair by merge rank. The lowest-ranked merge is applied at all its positions at
once, and the resulting pairs are added to the index. The iteration count therefore depends on the
number of merges used, not on the number of texts or words.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, substring

from farflung.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    counts_to_offsets,
    split_text_batches,
)
from farflung.llm.byte_pieces import END_OF_TEXT, PreTokenizer
from farflung.llm.frames import select_doc_texts
from farflung.llm.tokens import ID_BYTES

_ENCODED_BYTES = 8 << 20
_DECODED_BYTES = 1 << 20
_NONE = -1
# Tokenizer files map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a tokenizer.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        byte_ids: the token id of each byte value.
        special: the ids of special tokens, which are matched whole anywhere in a text.
        merges: the left, right and merged token ids of each merge, indexed by rank.
    """

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    special: dict[bytes, int]
    merges: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from the driver's local filesystem.

        Truncation and padding settings are ignored. Raises ``ValueError`` for anything other than
        plain byte-level BPE.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_map = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(unprintable, 0x100)
        )
        ids = config["model"]["vocab"]
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {id_: content for content, id_ in special.items()}
        for name, id_ in ids.items():
            tokens[id_] = tokens.get(id_) or name.translate(byte_map).encode("latin-1")

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        rank_by_id = np.full(max(tokens) + 1, _NONE)
        np.maximum.at(rank_by_id, merges[:, 2], np.arange(len(merges)))
        token_ranks = rank_by_id[merges]
        ranks = np.arange(len(merges))
        if (token_ranks[:, :2].max(axis=1) >= ranks).any() or (
            token_ranks[:, 2] != ranks
        ).any():
            raise ValueError(
                f"{path} must make each token by one merge, after those of its parts"
            )
        return cls(
            pa.array(
                [tokens.get(id_, b"") for id_ in range(len(rank_by_id))],
                pa.large_binary(),
            ),
            np.array(
                [ids.get(chr(c), _NONE) for c in sorted(byte_map, key=byte_map.get)],
                np.int32,
            ),
            special,
            merges,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents into ``doc_id, ids`` rows, with ``ids`` packed as little-endian uint32.

    The ids match the ``tokenizers`` library with ``add_special_tokens=False``. Null or empty text
    produces no ids, malformed bytes are treated as U+FFFD, and text is never truncated. Every input
    row produces an output row, even if its ``doc_id`` is null or duplicated.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(list(vocabulary.special))
        for batch in split_text_batches(batches, _ENCODED_BYTES):
            ids = _encode_texts(batch["text"], pre_tokenizer, vocabulary)
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield from split_text_batches([encoded], _DECODED_BYTES, "ids")

    return select_doc_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, ids, text``, keeping special tokens in the text.

    Null ids decode to an empty string. Unknown ids and a truncated trailing id are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.concat_arrays(
            [vocabulary.tokens, pa.array([b""], pa.large_binary())]
        )
        for batch in split_text_batches(batches, _DECODED_BYTES, "ids"):
            data, offsets = binary_buffers(batch["ids"])
            data, ends = binary_buffers(
                tokens.take(np.minimum(data.view("<u4"), len(tokens) - 1))
            )
            raw_texts = binary_array(ends[offsets // ID_BYTES], data).to_pylist()
            texts = pa.array(
                [text.decode(errors="replace") for text in raw_texts], pa.string()
            )
            yield batch.append_column("text", texts)

    ids = coalesce("ids", lit(b""))
    complete_ids = substring(ids, 1, length(ids) - length(ids) % ID_BYTES).alias("ids")
    df = encoded.select(col("doc_id").cast("long"), complete_ids)
    return df.mapInArrow(decode_batches, "doc_id long, ids binary, text string")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    affixes = "continuing_subword_prefix", "end_of_word_suffix"
    flags = "single_word", "lstrip", "rstrip"
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, ("dropout", "unk_token", "ignore_merges", *affixes)))
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _encode_texts(
    texts: pa.Array, pre_tokenizer: PreTokenizer, vocabulary: Vocabulary
) -> pa.BinaryArray:
    pieces, offsets = pre_tokenizer.split(texts)
    dict_encoded = pieces.dictionary_encode()
    ids = _encode_pieces(dict_encoded.dictionary, vocabulary).take(dict_encoded.indices)
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return binary_array(
        ID_BYTES * ids.offsets.to_numpy()[offsets].astype(np.int64), values
    )


def _encode_pieces(pieces: pa.LargeBinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = binary_buffers(pieces)
    symbols = np.where(data == END_OF_TEXT, _NONE, vocabulary.byte_ids[data])
    special_idx = pc.index_in(
        pieces, value_set=pa.array(vocabulary.special, pieces.type)
    )
    for piece in pc.indices_nonzero(special_idx.is_valid()).to_pylist():
        symbols[offsets[piece] : offsets[piece + 1]] = _NONE
        symbols[offsets[piece]] = vocabulary.special[pieces[piece].as_py()]
    _PairIndex(symbols, offsets, vocabulary.merges).merge_all()
    token_positions = np.flatnonzero(symbols != _NONE)
    return list_array(token_positions.searchsorted(offsets), symbols[token_positions])


class _PairIndex:
    """An index from merge rank to pair positions, over a doubly linked list of symbols per piece.

    A merge writes the new symbol at the left position and ``_NONE`` at the right. Stale positions,
    whose pair has changed since it was indexed, are dropped lazily when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self._symbols, self._merges = symbols, merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1]] = self._after[offsets[1:] - 1] = _NONE
        pairs = _pack_int64(merges[:, 0], merges[:, 1])
        self._ranks = pairs.argsort()
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._add(positions)

    def merge_all(self) -> None:
        """Apply the merges to the symbols in place."""
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        while self._active:
            rank = heapq.heappop(self._active)
            left_id, right_id, merged_id = self._merges[rank].tolist()
            left = np.concatenate(self._positions.pop(rank))
            left = left[
                (symbols[left] == left_id) & (symbols[next_pos[left]] == right_id)
            ]
            if left_id == right_id:
                left = self._without_overlaps(np.sort(left))
            if not len(left):
                continue
            right = next_pos[left]
            following = next_pos[right]
            symbols[left], symbols[right], next_pos[left] = merged_id, _NONE, following
            prev_pos[following[following != _NONE]] = left[following != _NONE]
            preceding = prev_pos[left]
            preceding = preceding[
                (preceding != _NONE) & (symbols[preceding] != merged_id)
            ]
            self._add(np.concatenate([left, preceding]))

    def _add(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at these positions."""
        positions = positions[self._after[positions] != _NONE]
        pairs = _pack_int64(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        pair_idx = self._pairs.searchsorted(pairs)
        is_mergeable = self._pairs[pair_idx] == pairs
        entries = np.sort(
            _pack_int64(self._ranks[pair_idx[is_mergeable]], positions[is_mergeable])
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of a repeated symbol by keeping every other pair from the left."""
        indices = np.arange(len(left))
        is_run_start = np.append(True, self._after[left[:-1]] != left[1:])[: len(left)]
        return left[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
