"""Tests for tokenizing documents into pieces and packing the pieces into sequences."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack,
    plan_packing,
    reduce_by_dominance,
)
from tabwright.llm.token_pieces import WordEncoder, token_pieces
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [*"'sreA1.,!<|  \n\t\u00a0\u2003\u0085é×漢😀", "<|endoftext|>", "the"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


def expand_length_counts(counts):
    return np.repeat(np.arange(len(counts)), counts)[::-1].tolist()


def min_sequence_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bin_loads[:n], load + length, *bin_loads[n + 1 :]]))
            for bin_loads in packings
            for n, load in enumerate([*bin_loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def assert_contiguous(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values("offset")
    ends = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset == ends - packed_pdf.length
    ).all() and ends.max() <= capacity


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=10))
def test_dominance_reduction_preserves_optimality(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(
        np.bincount(lengths, minlength=31)
    )
    packed_lengths = [length for pattern, n in fixed_patterns for length in pattern * n]
    assert sorted(packed_lengths + expand_length_counts(remaining_counts)) == sorted(
        lengths
    )
    assert all(sum(pattern) <= 30 for pattern, _ in fixed_patterns)
    n_fixed = sum(n for _, n in fixed_patterns)
    assert n_fixed + min_sequence_count(
        expand_length_counts(remaining_counts), 30
    ) == min_sequence_count(lengths, 30)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_best_fit_on_counts_matches_per_piece_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        bin_loads = [
            *(Counter(bin_loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    patterns = best_fit_decreasing(np.bincount(lengths, minlength=21))
    assert sorted(sum(pattern) for pattern, n in patterns for _ in range(n)) == sorted(
        bin_loads
    )


def test_plan_size_is_bounded_for_billions_of_pieces():
    counts = np.random.default_rng(0).integers(10**8, size=2049) * (np.arange(2049) > 0)
    patterns = plan_packing(counts)
    assert len(patterns) < 4 * 2048
    assert sum(sum(pattern) * n for pattern, n in patterns) == counts @ np.arange(2049)


def test_pack_assigns_unique_positions_regardless_of_partitioning(spark):
    rng = random.Random(7)
    rows = [(n, 0, rng.choice([7, rng.randint(1, 100)])) for n in range(3000)]
    rows += rows[:40] + [(None, None, 100)]
    pieces = create_local_table(spark, rows, "doc_id long, piece int, tokens int")
    pieces = (
        with_conflicting_columns(pieces)
        .drop("length")
        .withColumnRenamed("tokens", "length")
    )
    packed_df = pack(pieces, 100)
    assert collect_sorted_rows(
        packed_df.select("doc_id", "piece", "length")
    ) == collect_sorted_rows(pieces.select("doc_id", "piece", "length"))
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(pieces.repartition(3), 100)
    )
    assert_contiguous(packed_pdf := packed_df.toPandas(), 100)
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 100


def test_sequences_are_assembled_in_offset_order(spark):
    rows = [
        (n, 0, len(ids), ids) for n, ids in enumerate([b"a", b"bbb", b"cc", b"dddd"])
    ]
    pieces = create_local_table(
        spark, rows, "doc_id long, piece int, length int, ids binary"
    )
    actual = collect_sorted_rows(
        assemble_sequences(pack(pieces, 5)).drop("sequence_id")
    )
    assert actual == [(b"bbbcc", [0, 3]), (b"dddda", [0, 4])]


def test_pack_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(
            create_local_table(
                spark, [(1, 0, 101)], "doc_id long, piece int, length int"
            ),
            100,
        )


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def encoders(request):
    tokenizer_path = request.getfixturevalue(request.param)
    return WordEncoder(Path(tokenizer_path).read_text("utf-8")), Tokenizer.from_file(
        tokenizer_path
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(TRICKY_TEXTS | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = np.split(*encoder.encode(pa.array(texts)))[1:-1]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


def test_token_pair_merges_match_tokenizer_library(encoders):
    encoder, tokenizer = encoders
    stems = [
        token.lstrip("Ġ") for token in sorted(tokenizer.get_vocab()) if token.isalpha()
    ]
    text = " ".join(
        stems + [*map("".join, zip(stems, random.Random(8).sample(stems, len(stems))))]
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_concatenated_pieces_match_document_token_ids(spark, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    docs = documents(spark, EDGE_CASE_TEXTS)
    packed_pdf = pack(token_pieces(docs, byte_tokenizer, 512, end_id=0), 512).toPandas()
    assert_contiguous(packed_pdf, 512)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        pieces = packed_pdf[packed_pdf.doc_id == doc_id].sort_values("piece")
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == [*ids, 0]
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
        assert (pieces.length[1:] == 512).all()
    assert pack(
        token_pieces(docs.limit(0), byte_tokenizer, 512, end_id=0), 512
    ).isEmpty()
