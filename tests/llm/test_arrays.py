"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caserelay.llm.arrays import NormalizedTextBatch, WordBatch, rolling_hashes
from caserelay.llm.corpus import iter_batch_slices
from tests.llm.texts import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é😀\u00a0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_match(texts):
    word_batch = WordBatch.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(word_batch.firsts).tolist() == [
        len(split_words(text)) for text in texts
    ]
    hashes = word_batch.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(
    st.lists(st.sampled_from([2**63 + 12_345, 987_654_321_987]), max_size=30),
    st.integers(1, 9),
)
def test_rolling_hashes_match_iff_windows_match(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_normalization_tracks_original_offsets():
    normalized = NormalizedTextBatch.of(["¡Él,  SÍ!", "", "--", "😀a1"], "LN")
    assert "".join(map(chr, normalized.points)) == " él sí " + " " + " " + " a1 "
    assert normalized.original(
        np.flatnonzero(normalized.points != ord(" "))
    ).tolist() == [1, 2, 6, 7, 1, 2]


def test_batch_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * 500, None, "b" * 5_000, "", "c" * 900, "d"])
    batches = [
        texts[batch_slice].to_pylist()
        for batch_slice in iter_batch_slices(texts, 1_000)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()
