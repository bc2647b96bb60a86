from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopshed.llm.arrays import TextBuffer, hash_slices, slice_by_weight
from shopshed.llm.minhash import IS_WORD_BYTE


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \n", max_size=40), max_size=6))
def test_words_respect_text_boundaries_and_hash_without_collisions(strings):
    buffer = TextBuffer(pa.array(["left out", *strings])[1:])
    starts, ends, offsets = buffer.words(IS_WORD_BYTE)
    words = [buffer.data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == [
        text.encode().split() for text in strings
    ]
    hashes = hash_slices(buffer.data, starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_slice_by_weight_puts_oversized_element_in_its_own_slice():
    assert list(slice_by_weight(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
