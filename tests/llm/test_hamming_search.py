"""Tests for exact nearest-neighbour search over binary codes."""

import random

import numpy as np
import pytest

from tabwright.llm.hamming_search import MultiIndex, find_nearest_neighbors, sign_codes
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def coded(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "vec_id long, code binary")
    )


def brute_force_knn(queries, corpus, k, exclude_self):
    for query_id, query_code in queries:
        distances = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in corpus
            if len(code) == len(query_code)
            and not (exclude_self and vec_id == query_id)
        )
        yield from (
            (query_id, rank, vec_id, d)
            for rank, (d, vec_id) in enumerate(distances[:k], 1)
        )


@pytest.mark.parametrize("exclude_self, codes_per_task", [(True, 25), (False, 10_000)])
def test_search_matches_brute_force(spark, exclude_self, codes_per_task):
    rng = random.Random(1)
    codes = [rng.randbytes(8) for _ in range(400)] + [b"hot code"] * 200
    codes += [rng.randbytes(3) for _ in range(4)] + [
        rng.randbytes(16) for _ in range(30)
    ]
    rng.shuffle(codes)
    corpus = list(enumerate(codes, -5))
    queries = corpus[::7] + [(9000, b"abc"), (9001, b"alone")]
    invalid_rows = [(None, codes[0]), (8000, None), (8001, b"")]
    actual = find_nearest_neighbors(
        coded(spark, queries * 2 + invalid_rows),
        coded(spark, corpus + corpus[:50] + invalid_rows),
        k=6,
        exclude_self=exclude_self,
        codes_per_task=codes_per_task,
    )
    assert collect_sorted_rows(actual) == sorted(
        brute_force_knn(queries, corpus, 6, exclude_self)
    )


def test_index_verifies_few_candidates_for_close_neighbours():
    rng = np.random.default_rng(0)
    codes = rng.integers(1 << 16, size=(100_000, 4), dtype=np.uint16)
    index = MultiIndex(codes)
    query_indices, row_indices, distances = index.search(
        codes[:50] ^ 0x0100, 1, np.full(50, 64)
    )
    assert list(query_indices) == list(row_indices) == list(range(50)) and set(
        distances
    ) == {4}
    assert index.n_verified < 50 * len(codes) / 1000


def test_empty_corpus_returns_no_neighbours(spark):
    assert find_nearest_neighbors(coded(spark, [(1, b"a")]), coded(spark, [])).isEmpty()


def test_sign_codes_are_null_for_invalid_vectors(spark):
    vectors = [
        [1.0, -1.0, 0.0] * 3,
        None,
        [],
        [1.0, None],
        [float("nan")],
        [float("inf")],
    ]
    df = create_local_table(spark, enumerate(vectors), "n int, vector array<float>")
    codes = [
        code for _, code in collect_sorted_rows(df.select("n", sign_codes("vector")))
    ]
    assert codes == [bytes([0b10010010, 0]), None, None, None, None, b"\x80"]
