"""Word embeddings by random indexing (Kanerva et al., 2000), and pooled document features.

Each word has two sparse random *index vectors* with entries of +1 and -1, one for left context and
one for right. A word's embedding is the sum of the index vectors of its left and right neighbours
across the corpus. Tokenization is case-sensitive and treats punctuation runs as words. All words
are hashed into a fixed number of embedding table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.arguments import require_positive
from farflung.llm.arrays import split_text_batches
from farflung.llm.frames import sanitize_text
from farflung.llm.words import ALPHANUMERIC_AND_MARKS, Words

# The low bits of a word's hash encode the sign and position of each nonzero index vector entry.
_ENTRY_BITS = 10
_ENTRIES_PER_SIDE = 2
_ROW_SHIFT = 2 * _ENTRIES_PER_SIDE * _ENTRY_BITS
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash bucket; unpopulated buckets are zero."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        """The number of features that :meth:`pool` returns per text."""
        return self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Compute one feature vector per text; all zeros for a text without words.

        The features are the mean word vector, its L2 norm, the mean cosine similarity of adjacent
        words, and ``log1p`` of the word count. The norm and similarity grow with repetitiveness.
        """
        words = Words.split(texts, ALPHANUMERIC_AND_MARKS)
        rows = _hashes_to_row_indices(words.hashes(), len(self.table))
        sums = np.zeros((len(texts), self.table.shape[1]))
        cosines = np.zeros(len(texts))
        for text_idx, (first, end) in enumerate(pairwise(words.offsets.tolist())):
            for start in range(first, end, _WORD_BATCH_SIZE):
                vectors = self.table.take(
                    rows[start:end][: _WORD_BATCH_SIZE + 1], axis=0
                )
                sums[text_idx] += vectors[:_WORD_BATCH_SIZE].sum(axis=0)
                cosines[text_idx] += np.einsum("ij,ij->", vectors[1:], vectors[:-1])
        means = sums / np.maximum(words.counts, 1)[:, None]
        cosines /= np.maximum(words.counts - 1, 1)
        norms = np.linalg.norm(means, axis=1)
        return np.column_stack([means, norms, cosines, np.log1p(words.counts)])


def learn_word_vectors(
    docs: DataFrame, n_rows: int = 1 << 15, dim: int = 64
) -> WordVectors:
    """Train word vectors, summing contexts as integers so the result is order-independent."""
    require_positive(n_rows=n_rows, dim=dim)
    dim_cols = [f"x{i}" for i in range(dim)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = np.arange(1 << _ENTRY_BITS)
        positions = (entries >> 1) % dim
        signs = 1 - 2 * (entries & 1)
        sums = np.zeros(n_rows * dim, np.int64)
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], ALPHANUMERIC_AND_MARKS)
            hashes = words.hashes()
            same_text = np.diff(words.owners) == 0
            row_offsets = _hashes_to_row_indices(hashes, n_rows) * dim
            bits = hashes.view(np.int64)
            for word, neighbour in (np.s_[1:], np.s_[:-1]), (np.s_[:-1], np.s_[1:]):
                for _ in range(_ENTRIES_PER_SIDE):
                    entry = bits[neighbour] & entries[-1]
                    bits = bits >> _ENTRY_BITS
                    np.add.at(
                        sums,
                        row_offsets[word] + positions[entry],
                        signs[entry] * same_text,
                    )
        sums = sums.reshape(n_rows, dim)
        nonzero = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero, *np.ascontiguousarray(sums[nonzero].T)], ["row", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ("row", *dim_cols))
    partial_sums = docs.select(sanitize_text()).mapInArrow(sum_contexts, schema)
    rows, *totals = (
        partial_sums.groupBy("row").agg(*map(F.sum, dim_cols)).toArrow().columns
    )
    table = np.zeros((n_rows, dim), np.float32)
    if len(rows):
        normalized = _l2_normalize(
            np.column_stack([total.to_numpy() for total in totals]).astype(float)
        )
        # Mean-center to remove the contribution of frequent context words that all words share.
        table[rows.to_numpy()] = normalized
        table[rows.to_numpy()] = _l2_normalize(
            normalized - table.sum(axis=0, dtype=float) / len(rows)
        )
    return WordVectors(table)


def _hashes_to_row_indices(hashes: np.ndarray, n_rows: int) -> np.ndarray:
    return (hashes >> _ROW_SHIFT).view(np.int64) * n_rows >> 64 - _ROW_SHIFT


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
