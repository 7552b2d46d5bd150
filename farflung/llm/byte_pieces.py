"""Pre-tokenization for byte-level BPE: split texts into the pre-tokens that merges apply within.

A pre-token is a run of letters, digits or other symbols with at most one leading space; a run of
whitespace; an English contraction; or a special token. Splitting is vectorized over all texts in a
batch, using the character class of each byte.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from farflung.llm.arrays import counts_to_offsets

# This byte never occurs in valid UTF-8. It terminates each text as a separate pre-token.
END_OF_TEXT = 0xFF

_LETTER, _DIGIT, _SIGN, _BLANK, _APART = range(5)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits texts into pre-tokens, caching the character class of each code point it sees."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._standard = ByteLevel(add_prefix_space=False)
        self._known = {}
        self._ascii = bytes(
            self._kind_of(byte) if byte < 128 else _APART for byte in range(256)
        )

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split valid UTF-8 texts, returning a flat pre-token array and each text's offset in it."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        text_offsets = counts_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
        data = bytes([END_OF_TEXT]).join([*encoded, b""])
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = self._kinds(data)
        special_spans = [match.span() for match in self._special.finditer(data)]
        for start, end in special_spans:
            char_classes[start:end] = _APART

        is_start = np.ones(len(data) + 1, bool)
        np.not_equal(char_classes[1:], char_classes[:-1], out=is_start[1:-1])
        is_start[
            np.concatenate([text_offsets, text_offsets[1:] - 1, *special_spans])
        ] = True
        _split_trailing_whitespace(byte_values, char_classes, is_start)
        _split_contractions(byte_values, char_classes, is_start)
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return pre_tokens, starts.searchsorted(text_offsets)

    def _kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero((byte_values >= 0x80) & (byte_values != END_OF_TEXT))
        code_points = np.frombuffer(
            byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        class_lookup = np.bincount(code_points)
        class_lookup[class_lookup > 0] = [
            *map(self._kind_of, np.flatnonzero(class_lookup).tolist())
        ]
        n_bytes = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        char_classes[non_ascii] = np.repeat(class_lookup[code_points], n_bytes)
        return char_classes

    def _kind_of(self, code_point: int) -> int:
        """Classify a code point by probing ``tokenizers``, since classes vary by Unicode version."""
        if code_point not in self._known:
            probes = (f"{prefix}{chr(code_point)}" for prefix in "a1!")
            is_same_class = [
                len(self._standard.pre_tokenize_str(probe)) == 1 for probe in probes
            ]
            self._known[code_point] = [*is_same_class, True].index(True)
        return self._known[code_point]


def _split_trailing_whitespace(
    byte_values: np.ndarray, char_classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Attach the last whitespace character before a pre-token to it if a space; else isolate it."""
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK) & (char_classes[1:] < _BLANK)
    )
    is_start[last_whitespace + 1] = byte_values[last_whitespace] != ord(" ")
    while (is_continuation_byte := byte_values[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True


def _split_contractions(
    byte_values: np.ndarray, char_classes: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(byte_values == ord("'"))
    apostrophes = apostrophes[
        is_start[apostrophes] & (char_classes[apostrophes] == _SIGN)
    ]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (byte_values[matches + offset] == letter)
                & (char_classes[matches + offset] == _LETTER)
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
