"""Phrase matching of test item windows (word n-grams) against the postings of one index segment."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from farflung.llm.arrays import (
    counts_to_offsets,
    single_row_batch,
    slice_by_budget,
    ragged_indices,
)
from farflung.llm.words import ALPHANUMERIC, Words

_INTEGER_FIELDS = ("terms", "item_offsets", "starts", "window_offsets")
PHRASES_SCHEMA = "item_ids array<string>, vocabulary array<string>, " + ", ".join(
    f"{name} array<int>" for name in _INTEGER_FIELDS
)

# A term or window id is bit-packed with a position into one key that sorts by id, then position.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATES_PER_BATCH = 1 << 18

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode_terms(texts: pa.Array) -> tuple[Words, pa.DictionaryArray]:
    """Lowercase ASCII letters, tokenize, and return the words along with their dictionary encoding."""
    words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
    return words, words.strings().dictionary_encode()


def terms_expr(text: Column) -> Column:
    """Return a column expression that tokenizes ``text`` the same way as :func:`encode_terms`."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[0-9a-z\P{ASCII}]+"), 0)


@dataclass(frozen=True)
class Postings:
    """Positional posting lists: the sorted positions of each phrase term within a segment."""

    keys: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Array, terms: pa.Array, positions: pa.ListArray
    ) -> Postings:
        """Reindex a segment's posting lists by the term ids in ``vocabulary``."""
        posting_lists = positions.take(
            pc.index_in(vocabulary, value_set=terms.cast(vocabulary.type))
        )
        counts = posting_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        keys = np.repeat(np.arange(len(posting_lists)) << _POSITION_BITS, counts)
        keys += posting_lists.flatten().to_numpy()
        return cls(
            np.append(keys, np.iinfo(np.int64).max), counts, counts_to_offsets(counts)
        )

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is a sentinel position past the end of any segment.
        """
        base = terms << _POSITION_BITS
        next_keys = self.keys[self.keys.searchsorted(base + positions)]
        return np.minimum(next_keys - base, _POSITION_MASK)


@dataclass(frozen=True)
class Phrases:
    """The distinct word windows of a batch of items, stored as three integers per word.

    Attributes:
        item_ids: Id of each item.
        vocabulary: Distinct words across all items.
        terms: Concatenated term ids of all items. Each item starts at ``item_offsets[item]``.
        starts: Window start positions in ``terms``, with identical windows grouped together. Each
            group starts at ``window_offsets[window]``.
        width: Number of words in a full window.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    item_offsets: np.ndarray
    starts: np.ndarray
    window_offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> Phrases:
        """Build sliding windows of ``width`` words. A shorter item yields one, unless it has no words."""
        words, encoded = encode_terms(texts)
        items, positions = ragged_indices(
            np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        )
        terms = encoded.indices.to_numpy()
        starts = words.offsets[items] + positions
        windows = _build_windows(terms, starts, words.offsets[items + 1], width)
        _, window_ids, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        starts = starts[window_ids.ravel().argsort()]
        vocabulary = encoded.dictionary.cast(pa.string())
        return cls(
            item_ids,
            vocabulary,
            terms,
            words.offsets,
            starts,
            counts_to_offsets(counts),
            width,
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar, width: int) -> Phrases:
        """Deserialize a row produced by :meth:`as_row`."""
        int_arrays = (row[name].values.to_numpy() for name in _INTEGER_FIELDS)
        return cls(row["item_ids"].values, row["vocabulary"].values, *int_arrays, width)

    def as_row(self) -> pa.RecordBatch:
        """Serialize to a single-row batch matching ``PHRASES_SCHEMA``."""
        int_arrays = {
            name: getattr(self, name).astype(np.int32) for name in _INTEGER_FIELDS
        }
        return single_row_batch(
            item_ids=self.item_ids, vocabulary=self.vocabulary, **int_arrays
        )

    def find(self, postings: Postings, doc_offsets: np.ndarray, slop: int) -> Spans:
        """Return the item index, start and end of each segment span covered by matching windows.

        A window matches when its words appear in order within one document, with at most ``slop``
        intervening words in total. Overlapping matches for the same item are merged.
        """
        item_by_start = ragged_indices(np.diff(self.item_offsets))[0][self.starts]
        first_idx = self.window_offsets[:-1]
        item_ends = self.item_offsets[item_by_start[first_idx] + 1]
        distinct_windows = _build_windows(
            self.terms, self.starts[first_idx], item_ends, self.width
        )
        # Treat the -1 padding as more frequent than any real term.
        frequencies = np.append(postings.counts, _POSITION_MASK).astype(np.uint32)[
            distinct_windows
        ]
        min_frequencies = frequencies.min(axis=1).astype(np.int64)
        candidates = np.flatnonzero(min_frequencies)
        matches = [np.empty((3, 0), np.int64)]
        for batch in slice_by_budget(
            min_frequencies[candidates] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            batch_windows = candidates[batch]
            frequency_order = frequencies[batch_windows].argsort(axis=1, kind="stable")
            terms = distinct_windows[batch_windows].astype(np.int64)
            rows, starts, ends = _find_occurrences(
                terms, frequency_order, postings, slop
            )
            in_doc = ends <= doc_offsets[doc_offsets.searchsorted(starts, "right")]
            windows, starts, ends = _merge_spans(
                batch_windows[rows[in_doc]], starts[in_doc], ends[in_doc]
            )
            span_idx, copy_idx = ragged_indices(np.diff(self.window_offsets)[windows])
            items = item_by_start[self.window_offsets[windows[span_idx]] + copy_idx]
            matches.append(
                np.stack(_merge_spans(items, starts[span_idx], ends[span_idx]))
            )
        return _merge_spans(*np.hstack(matches))


def _build_windows(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of ``width`` terms per start, padded with -1 from the corresponding end onward."""
    positions = starts[:, None] + np.arange(width, dtype=starts.dtype)
    return np.where(positions < ends[:, None], np.pad(terms, (0, width))[positions], -1)


def _find_occurrences(
    terms: np.ndarray, frequency_order: np.ndarray, postings: Postings, slop: int
) -> Spans:
    """Generate candidate starts from each window's rarest term, then filter by the rest, rarest first."""
    rarest_terms = np.take_along_axis(terms, frequency_order[:, :1], axis=1).ravel()
    rows, posting_idx = ragged_indices(postings.counts[rarest_terms])
    anchor_positions = (
        postings.keys[postings.offsets[rarest_terms[rows]] + posting_idx]
        & _POSITION_MASK
    )
    candidate_starts = (anchor_positions - frequency_order[rows, 0])[
        :, None
    ] - np.arange(slop + 1)
    keys = np.unique(
        ((rows[:, None] << _POSITION_BITS) + candidate_starts)[candidate_starts >= 0]
    )
    rows = keys >> _POSITION_BITS
    starts = keys & _POSITION_MASK

    for rank in range(1, terms.shape[1]):
        term_offsets = frequency_order[rows, rank]
        term_ids = terms[rows, term_offsets]
        expected = starts + term_offsets
        is_match = (term_ids < 0) | (
            postings.next_position(np.maximum(term_ids, 0), expected) <= expected + slop
        )
        rows, starts = rows[is_match], starts[is_match]

    # Every term is within slop of its expected position. Scan in phrase order to find the match end.
    ends = starts
    for term_ids in terms[rows].T:
        ends = np.where(
            term_ids < 0,
            ends,
            postings.next_position(np.maximum(term_ids, 0), ends) + 1,
        )
    is_match = postings.next_position(terms[rows, 0], starts) == starts
    is_match &= ends - starts <= (terms[rows] >= 0).sum(axis=1) + slop
    return rows[is_match], starts[is_match], ends[is_match]


def _merge_spans(groups: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping spans within each group."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    base = groups << _POSITION_BITS
    running_max_end = np.append(-1, np.maximum.accumulate(base + ends))
    first_idx = np.flatnonzero(base + starts >= running_max_end[:-1])
    return groups[first_idx], starts[first_idx], np.maximum.reduceat(ends, first_idx)
