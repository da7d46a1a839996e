"""Tests for word tokenization and hashing."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.tasks import SLICE_ROWS, text_slices
from tabwright.llm.words import Alphabet, split_on_whitespace
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("aAbé1\x00 \n.\u00a0漢", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_on_whitespace(pa.array(["before", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert list(actual.offsets[1:] - actual.offsets[:-1]) == [
        len(words) for words in expected
    ]
    word_hash_pairs = set(zip(sum(expected, []), actual.hashes))
    assert (
        len(word_hash_pairs) == len(set(sum(expected, []))) == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_match_source_text_offsets(texts):
    words = Alphabet().words(pa.array(texts))
    for row, text in enumerate(texts):
        row_slice = slice(*words.offsets[row : row + 2])
        text_start = words.origins[row]
        spans = list(
            zip(
                words.starts[row_slice] - text_start, words.ends[row_slice] - text_start
            )
        )
        assert spans == [match.span() for match in regex.finditer("[aAbé1]+|漢", text)]


def test_text_slices_are_bounded_and_cover_all_rows():
    texts = pa.array([""] * 10_000 + ["x" * 2_000_000] + ["y" * 1000] * 2000)
    slices = list(text_slices(texts))
    assert [row for rows in slices for row in range(rows.start, rows.stop)] == [
        *range(len(texts))
    ]
    assert max(rows.stop - rows.start for rows in slices) <= SLICE_ROWS
    assert slice(10_000, 10_001) in slices
