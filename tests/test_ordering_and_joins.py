"""Test that global ordering and joins are exact regardless of partitioning or data skew."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import bit_xor, count, expr, spark_partition_id, xxhash64

from tabwright.functions.columns import bucket_index
from tabwright.operators import joins
from tabwright.operators.joins import (
    join_lookup,
    hot_keys,
    skew_inner_join,
    interval_join,
    compute_salt_counts,
)
from tabwright.operators.ordered import OrderedRows, compute_range_boundaries
from tabwright.operators.splits import kfold_assign
from tabwright.session import fallback_settings
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("n_edges", [0, 1, 31, 32, 33, 100, 127, 128, 1024, 1100, 5000])
def test_bucket_index_matches_searchsorted(spark, n_edges):
    edges = [2.0 * i for i in range(n_edges)]
    df = spark.range(-1, 2 * n_edges + 1)
    actual = collect_sorted_rows(
        df.select("id", bucket_index("id", edges).alias("below"))
    )
    assert actual == [
        (v, np.searchsorted(edges, v)) for v in range(-1, 2 * n_edges + 1)
    ]


@pytest.mark.parametrize("edges", [None, [], [-1e9], [3.0, 3.5, 250.0, 1e9]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_lead_and_row_number_span_range_partitions(
    spark, edges, descending
):
    df = spark.range(600).selectExpr(
        "nullif(id % 3, 0) AS team", "id AS key", "id % 7 AS amount"
    )
    ordered = OrderedRows.of(df, "key", ["team"], descending, edges)
    sums_df = ordered.with_next_key("next_key").running_sums({"so_far": "amount"})
    filtered = OrderedRows.of(
        sums_df.where("amount != 2"), "key", ["team"], descending, edges
    )
    actual = filtered.numbered("position").toPandas()
    expected = df.toPandas().sort_values("key", ascending=not descending)
    teams = expected.groupby("team", dropna=False)
    expected = expected.assign(
        next_key=teams.key.shift(-1),
        so_far=teams.amount.cumsum(),
        so_far_total=teams.amount.transform("sum"),
    ).query("amount != 2")
    expected["position"] = expected.groupby("team", dropna=False).cumcount()
    pd.testing.assert_frame_equal(
        actual.sort_values("key", ignore_index=True),
        expected.sort_values("key", ignore_index=True),
    )


def test_range_partitions_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(50_000).selectExpr(
        "if(id % 100 = 0, id, 0.5 + id * 1e-13) AS value"
    )
    edges = compute_range_boundaries(skewed_df, "value")
    sizes = skewed_df.groupBy(bucket_index("value", edges)).count().toPandas()["count"]
    assert sizes.max() < 3 * 50_000 / len(sizes)
    assert len(sizes) >= 16


@pytest.mark.parametrize("prefix", ["", "k\\'é"])
def test_string_keys_produce_equal_folds_in_lexicographic_order(spark, prefix):
    df = spark.range(1000).selectExpr(f"'{prefix}' || id AS key")
    assert [fold for _, fold in collect_sorted_rows(kfold_assign(df, "key"))] == list(
        np.arange(1000) // 200
    )


def test_kfold_assign_rejects_unsupported_key_type(spark):
    with pytest.raises(TypeError, match="at must be a number or a text"):
        kfold_assign(spark.range(5).selectExpr("timestamp_seconds(id) AS at"), "at")


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )


def test_only_hot_key_is_salted(skewed):
    salt_counts = hot_keys(skewed, "key")
    assert list(salt_counts) == [7]
    assert salt_counts[7] >= 4


def test_only_frequent_keys_are_salted_with_many_shuffle_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "shuffle_width", lambda spark: 8000)
    assert hot_keys(spark.range(600), "id") == {}
    assert hot_keys(skewed, "key") == {7: pytest.approx(5, abs=2)}


@pytest.mark.parametrize(
    ("wanted", "given"),
    [
        ((3, 5), (3, 5)),
        ((1, 900), (1, 100)),
        ((400, 100), (20, 5)),
        ((2, 5000), (1, 100)),
    ],
)
def test_salt_combinations_are_capped_at_task_count(wanted, given):
    assert compute_salt_counts(*wanted, n_tasks=100) == given


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.range(5, 400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(skewed, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot", [{}, {7: 3}])
def test_distinct_join_lookup_matches_deduplicated_builtin_join(spark, how, hot):
    scores = [-0.0, 0.0, 0.5, float("inf"), float("nan"), None]
    same_id = [
        (1, key, name, x)
        for key in (7, 8, 9, None)
        for name in ("", None)
        for x in scores
    ]
    edge_cases = [
        *same_id,
        (2, 7, "a", -0.0),
        (2, 8, "a", -0.0),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        2 * edge_cases, "id long, key long, name string, `score.raw` double"
    )
    lookup_df = spark.createDataFrame(
        [(7, 1), (8, None), (10, 0), (None, 1)], "key long, label int"
    )
    for left, right in [
        (df, lookup_df),
        (df.limit(0), lookup_df),
        (df, lookup_df.limit(0)),
    ]:
        actual = join_lookup(left, right, "key", how, hot, distinct=True)
        expected = left.distinct().join(right, "key", how)
        assert actual.dtypes == expected.dtypes
        # Compare reprs so that NaN equals NaN and -0.0 differs from 0.0.
        assert sorted(map(repr, actual.collect())) == sorted(
            map(repr, expected.collect())
        )


def test_distinct_join_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(5, 400).selectExpr("id AS key", "id * 2 AS value")
    with fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_lookup(skewed.union(skewed), lookup_df, "key", distinct=True)
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined_pdf.id) == list(range(30_000))
    assert joined_pdf.query("key == 7").task.value_counts(normalize=True).max() < 0.6


def test_hot_key_rows_are_deduplicated_before_sort(spark, monkeypatch):
    monkeypatch.setattr(joins, "_distinct_for_join", lambda df, on: df)
    left = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert (
        join_lookup(left, spark.range(5).toDF("key"), "key", distinct=True).count()
        == 20_001
    )


def test_skew_join_matches_builtin_join_with_hot_key_on_either_side(spark, skewed):
    uniform_df = spark.range(60).selectExpr("id % 20 AS key", "id AS other")
    for left, right in [(skewed, uniform_df), (uniform_df, skewed)]:
        assert collect_sorted_rows(
            skew_inner_join(left, right, "key")
        ) == collect_sorted_rows(left.join(right, "key"))


def test_skew_join_matches_builtin_join_with_hot_keys_on_both_sides(spark, skewed):
    right = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 2, id % 2000) AS key", "id AS other"
    )
    checksum_exprs = [count("*"), bit_xor(xxhash64("key", "id", "other"))]
    actual = skew_inner_join(skewed, right, "key").agg(*checksum_exprs).collect()
    assert actual == skewed.join(right, "key").agg(*checksum_exprs).collect()


def test_interval_join_matches_filtered_join(spark, skewed):
    left = skewed.withColumn("sent", expr("timestamp_seconds(id % 1000 - 500)"))
    right = spark.range(2000).selectExpr(
        "id % 20 AS key",
        "id AS other",
        "timestamp_seconds(id * 7 % 1100 - 550) AS seen",
    )
    checksum_exprs = [count("*"), bit_xor(xxhash64("key", "id", "other"))]
    actual = interval_join(left, right, "key", ("sent", "seen"), timedelta(seconds=60))
    expected = left.join(right, "key").where(
        "seen BETWEEN sent AND sent + INTERVAL 60 SECONDS"
    )
    assert (
        actual.agg(*checksum_exprs).collect() == expected.agg(*checksum_exprs).collect()
    )
