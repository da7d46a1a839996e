"""Test that train/test splits and folds have exact sizes and depend only on the keys."""

import numpy as np
import pytest

from tabwright.operators import splits
from tabwright.operators.splits import (
    find_holdouts,
    kfold_assign,
    stable_split,
    train_test_split,
)
from tests import brute_force as plain
from tests.comparing import collect_sorted_rows


def held_out_ids(split_df) -> list[int]:
    return [
        row[0] for row in collect_sorted_rows(split_df.where("is_test").select("id"))
    ]


def test_split_of_ten_rows_matches_known_ids(spark):
    assert held_out_ids(train_test_split(spark.range(10), "id", 0.3)) == [0, 1, 6]


@pytest.mark.parametrize(
    ("n_rows", "share"),
    [(0, "0.3"), (1, "0.3"), (100, "0.07"), (20_000, "0.001"), (90_000, "0.2")],
)
def test_holdout_contains_keys_with_smallest_hashes(spark, n_rows, share):
    keys = range(-5, 3 * n_rows - 5, 3)
    df = spark.range(keys.start, keys.stop, keys.step).repartition(5)
    for holdout in find_holdouts(df, "id", float(share), [0, 9]):
        expected = [
            key
            for key, is_test in zip(keys, plain.is_test(keys, holdout.seed, share))
            if is_test
        ]
        assert held_out_ids(df.withColumn("is_test", holdout.is_test)) == expected


@pytest.mark.parametrize(
    ("name", "value"), [("COUNTS_PER_PASS", 16), ("STANDARD_ERRORS", 0)]
)
def test_holdout_cutoff_is_exact_when_multiple_passes_are_needed(
    spark, monkeypatch, name, value
):
    df = spark.range(50_000)
    monkeypatch.setattr(splits, name, value)
    for holdout in find_holdouts(df, "id", 0.3, range(4)):
        expected = np.flatnonzero(plain.is_test(range(50_000), holdout.seed)).tolist()
        assert held_out_ids(df.withColumn("is_test", holdout.is_test)) == expected
        assert (holdout.n_train, holdout.n_test) == (35_000, 15_000)


def test_split_supports_string_keys(spark):
    df = spark.range(1000).selectExpr("'case ' || id AS id")
    assert len(held_out_ids(train_test_split(df, "id", 0.25))) == 250


def test_split_rejects_duplicate_key_at_cutoff(spark):
    with pytest.raises(ValueError, match="not unique"):
        train_test_split(spark.range(10).selectExpr("1 AS id"), "id", 0.3)


@pytest.mark.parametrize("share", [0, 1, 30])
def test_split_rejects_out_of_range_test_size(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(spark.range(10), "id", share)


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before = held_out_ids(stable_split(spark.range(10_000), "id", 0.2))
    after = held_out_ids(stable_split(spark.range(20_000), "id", 0.2))
    assert before == after[: len(before)]
    assert abs(len(after) - 4000) < 2 * 20_000**0.5


@pytest.mark.parametrize(
    ("n_rows", "folds"), [(0, 5), (3, 5), (12, 5), (12, 1), (5003, 7)]
)
def test_folds_are_contiguous_with_remainder_in_first_folds(spark, n_rows, folds):
    keys = [i**3 - 50 if i % 2 else 2**62 + i for i in range(n_rows)]
    actual = collect_sorted_rows(
        kfold_assign(spark.createDataFrame(zip(keys), "id long"), "id", folds)
    )
    assert actual == sorted(zip(keys, plain.folds(keys, folds).tolist()))
