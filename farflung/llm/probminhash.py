"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farflung.llm.arrays import mix64, counts_to_offsets, ragged_indices
from farflung.llm.words import ALPHANUMERIC, Words

# 64-bit golden ratio constant: an odd multiplier that distributes counters and positions evenly.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MAX_BURST = 64

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, as sorted hashes weighted by occurrence count.

    The shingles of text ``i`` are stored at ``offsets[i]:offsets[i + 1]``.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` lowercase words. A shorter text yields one, unless it has no words."""
        words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
        # Zero-pad after each text so that shingles never cross text boundaries.
        padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.starts)) + width * words.owners] = words.hashes()
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for i in range(width):
            rolling_hashes *= _STEP
            rolling_hashes += padded[i : i + len(rolling_hashes)]

        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        text_idx, positions = ragged_indices(counts)
        hashes = mix64(
            rolling_hashes[words.offsets[text_idx] + width * text_idx + positions]
        )
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        run_starts = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
        weights = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], weights, run_starts.searchsorted(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> WeightedSet:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]


class SimilarityBounds:
    """Upper bounds on the similarity between one text and many others in the same :class:`Shingles`."""

    def __init__(self, shingles: Shingles):
        distinct_hashes, self._codes = np.unique(shingles.hashes, return_inverse=True)
        self._weights = shingles.weights
        self._offsets = shingles.offsets
        self._totals = np.diff(counts_to_offsets(shingles.weights)[shingles.offsets])
        self._marked = np.zeros(len(distinct_hashes))

    def ceilings(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the probability Jaccard between ``text`` and each candidate.

        The bound is ``1 / (1 / p + 1 / q - 1)``, where ``p`` and ``q`` are the fractions of each
        text's total weight on shared shingles. It is exact when neither text repeats a shingle.
        Every text must have at least one shingle.
        """
        text_slice = slice(self._offsets[text], self._offsets[text + 1])
        counts = self._offsets[candidates + 1] - self._offsets[candidates]
        starts = counts_to_offsets(counts)[:-1]
        shingle_idx = np.repeat(self._offsets[candidates] - starts, counts) + np.arange(
            counts.sum()
        )
        self._marked[self._codes[text_slice]] = self._weights[text_slice]
        shared_weights = self._marked[self._codes[shingle_idx]]
        self._marked[self._codes[text_slice]] = 0
        p = np.add.reduceat(shared_weights, starts) / self._totals[text]
        q = (
            np.add.reduceat(self._weights[shingle_idx] * (shared_weights > 0), starts)
            / self._totals[candidates]
        )
        return np.divide(
            p * q, p + q - p * q, out=np.zeros(len(candidates)), where=p > 0
        )


def probability_jaccard(a: WeightedSet, b: WeightedSet) -> float:
    """Return the sum of ``1 / sum_j max(a_j / a_i, b_j / b_i)`` over shared elements ``i``.

    With equal weights this reduces to the Jaccard index (Moulton and Jiang, 2018).
    """
    (a_hashes, a_weights), (b_hashes, b_weights) = a, b
    _, a_idx, b_idx = np.intersect1d(
        a_hashes, b_hashes, assume_unique=True, return_indices=True
    )
    # After sorting by weight ratio, the maximum is b's term for j <= i and a's term for j > i.
    order = np.argsort(a_weights[a_idx] / b_weights[b_idx])
    a_shared = a_weights[a_idx[order]]
    b_shared = b_weights[b_idx[order]]
    a_terms = a_weights.sum() - a_shared.cumsum()
    b_terms = b_weights.sum() - b_shared.sum() + b_shared.cumsum()
    return float((1 / (a_terms / a_shared + b_terms / b_shared)).sum())


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` registers for each text.

    The probability that two texts match in a register equals their probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    register, which stores the shingle with the earliest arrival. A shingle is pruned once its
    elapsed time exceeds its text's maximum register time, since it can no longer update a register.
    """
    min_times = np.full(len(shingles) * size, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    text_idx = np.repeat(np.arange(len(shingles)), np.diff(shingles.offsets))
    hashes = shingles.hashes
    rates = shingles.weights
    elapsed = np.zeros(len(text_idx))
    n_drawn = 0
    while len(hashes):
        # Shingles of short texts need hundreds of arrivals, so draw in progressively larger batches.
        batch_size = min(max(1, n_drawn // 2), _MAX_BURST)
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        draws = mix64(hashes + _STEP * counters[:, None])
        times = np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40) / -rates
        times[0] += elapsed
        for arrival in range(1, batch_size):
            times[arrival] += times[arrival - 1]
        registers = text_idx * size + ((draws & 0xFFFFFF).view(np.int64) * size >> 24)

        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        elapsed = times[-1][active]
        n_drawn += batch_size
    return signatures.reshape(-1, size)
