"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farflung.llm.arrays import mix64, counts_to_offsets, ragged_indices

_WHITE_SPACE = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Tokenization tables map each byte to a class. A word is a maximal run of one nonzero class.
# ASCII letters and digits, and all non-ASCII bytes:
ALPHANUMERIC = bytes(byte in _WORD_BYTES for byte in range(256))
# Everything except ASCII whitespace:
NON_SPACE = bytes(byte not in _WHITE_SPACE for byte in range(256))
# Alphanumeric words, with punctuation runs as separate words:
ALPHANUMERIC_AND_MARKS = bytes(a + b for a, b in zip(ALPHANUMERIC, NON_SPACE))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch, in order. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    classes: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, classes: bytes) -> Words:
        """Tokenize texts using one of the tables above. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = values[offsets[0] : offsets[-1]].to_pybytes() if values else b""
        offsets = offsets - offsets[0]

        class_ids = np.frombuffer(data.translate(classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[runs]
        return cls(
            data,
            classes,
            starts,
            boundaries[runs + 1] - starts,
            starts.searchsorted(offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def strings(self) -> pa.LargeStringArray:
        """Return the words as an Arrow string array."""
        separators = bytes(
            byte for byte, class_id in enumerate(self.classes) if not class_id
        )
        values = pa.py_buffer(self.data.translate(None, separators))
        offsets = pa.py_buffer(counts_to_offsets(self.lengths))
        return pa.LargeStringArray.from_buffers(len(self.starts), offsets, values)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        # Sliding window view: element i holds the eight bytes starting at offset i.
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        rows, chunk_indices = ragged_indices((lengths[long_words] - 1) // 8)
        word_indices = long_words[rows]
        byte_offsets = 8 * (chunk_indices + 1)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        chunks = windows[self.starts[word_indices] + byte_offsets] & masks
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + byte_offsets.view(np.uint64))
        )
        return hashes
