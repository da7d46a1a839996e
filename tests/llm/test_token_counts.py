"""Tests comparing the compiled transducer's token counts with the tokenizer library."""

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm.token_counts import compose_maps, count_tokens, with_token_counts
from tabwright.llm.transducer import CountingTransducer
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

FRAGMENTS = [
    *"'strevmldSLK1³!<| \n\u00a0\u0301\u0338éİΣ가\u11a8😀>",
    "<|endoftext|>",
    "ing",
    "the",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=200).map("".join)


@pytest.fixture(scope="module")
def machine(word_tokenizer):
    return CountingTransducer(Path(word_tokenizer).read_text("utf-8"))


@pytest.fixture(scope="module")
def library_counts(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(TRICKY_TEXTS | st.text(), min_size=1))
def test_token_counts_match_tokenizer_library(machine, library_counts, texts):
    assert list(count_tokens(machine, texts)) == library_counts(texts)


def test_state_propagates_across_chunks_without_whitespace(machine, library_counts):
    letters = "".join(random.Random(0).choices("etaoinsé漢", k=20_000))
    texts = [
        letters,
        *("x" + pattern * 5001 for pattern in ("a", "ha", "abc", "-", "!?", "😀", "'")),
    ]
    assert list(count_tokens(machine, texts)) == library_counts(texts)


def test_full_transition_table_is_rebuilt_mid_word(word_tokenizer, library_counts):
    transducer = CountingTransducer(
        Path(word_tokenizer).read_text("utf-8"), table_bits=13
    )
    texts = ["".join(random.Random(1).choices("etaoinshrdlué", k=30_000)), "and more"]
    assert list(count_tokens(transducer, texts)) == library_counts(texts)
    assert transducer.n_transitions < 1 << 13


def test_compose_maps_applies_transitions_in_order():
    successor = np.array([2, 3, 4, 5, 6, 5, 6])
    emitted = np.array([1, 10, 20, 300, 400, 0, 0])
    path, prefix_sums = compose_maps(successor, emitted, first=0, n_chunks=3)
    assert list(path) == [0, 2, 4, 6] and list(prefix_sums) == [0, 1, 21, 421]


def test_edge_case_rows_are_counted_and_preserved(
    spark, word_tokenizer, library_counts
):
    docs = documents(spark, EDGE_CASE_TEXTS)
    actual = with_token_counts(docs.union(docs), word_tokenizer)
    expected = sorted(2 * list(enumerate(library_counts(EDGE_CASE_TEXTS))))
    assert actual.columns == docs.columns
    assert collect_sorted_rows(actual.select("doc_id", "n_tokens")) == expected
    assert with_token_counts(docs.limit(0), word_tokenizer).collect() == []


def test_rejects_unsupported_tokenizer(byte_tokenizer):
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(Path(byte_tokenizer).read_text("utf-8"))
