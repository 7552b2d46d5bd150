"""Test vectorised word splitting against a regex reference implementation."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.support import split_ascii_words

TEXTS = st.lists(st.text("aB1é\U0001f539 \n,\x00", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_in_sliced_array(texts):
    array = pa.array(["skipped", *texts])[1:]
    words = Words.split(pc.ascii_lower(array), ALPHANUMERIC)
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_ascii_words(text)
    ]
    assert Words.split(array, NON_SPACE).counts.tolist() == [
        len(text.split()) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    words = Words.split(
        pa.array([*texts, f"{'a' * 99}b {'a' * 99}c {'a' * 99}b"]), ALPHANUMERIC
    )
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))
