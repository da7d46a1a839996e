"""Tests for the table transformation and profiling operators on small DataFrames."""

from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from tabwright.operators import profile, table
from tests.comparing import collect_sorted_rows


@pytest.fixture
def people(spark):
    rows = [
        (30, 1.5, "?", 2),
        (10, nan, None, 0),
        (20, None, "", None),
        (40, inf, "NA", 1),
    ]
    return spark.createDataFrame(
        rows, "id long, `size.m` double, note string, kind int"
    )


def test_select_columns_uses_given_order(people):
    assert table.select_columns(people, ["size.m", "id"]).columns == ["size.m", "id"]


def test_drop_columns_raises_on_unknown_column(people):
    assert table.drop_columns(people, ["size.m"]).columns == ["id", "note", "kind"]
    with pytest.raises(KeyError, match="sise"):
        table.drop_columns(people, ["sise"])


def test_assign_column_overwrites_in_place_or_appends(people):
    doubled_df = table.assign_column(people, "id", col("id") * 2)
    assert doubled_df.columns == people.columns
    assert collect_sorted_rows(doubled_df.select("id")) == [(20,), (40,), (60,), (80,)]
    assert table.assign_column(people, "one", lit(1)).columns == [
        *people.columns,
        "one",
    ]


def test_features_exclude_key_and_target(people):
    assert table.feature_columns(people, "id") == ["size.m", "note"]
    assert table.feature_columns(people, "id", "note") == ["size.m", "kind"]
    assembled_df = table.features_and_label(people, "id", "note")
    assert collect_sorted_rows(assembled_df)[:2] == [
        (10, [None, 0.0], None),
        (20, [None, None], ""),
    ]


def test_exclude_class_keeps_missing_values(people):
    assert collect_sorted_rows(
        table.exclude_class(people, "kind", 0).select("kind")
    ) == [(None,), (1,), (2,)]


def test_recode_values_applies_mappings_simultaneously(people):
    swapped_df = table.recode_values(people, "kind", {1: 2, 2: 1}).select("id", "kind")
    assert collect_sorted_rows(swapped_df) == [(10, 0), (20, None), (30, 1), (40, 2)]


def test_only_null_and_nan_count_as_missing(people):
    assert collect_sorted_rows(table.missing_rows(people, "size.m").select("id")) == [
        (10,),
        (20,),
    ]
    assert collect_sorted_rows(
        table.drop_missing(people, ["size.m", "note"]).select("id")
    ) == [(30,), (40,)]
    assert collect_sorted_rows(profile.missing_counts(people)) == [
        ("id", 0, 4, 0.0),
        ("kind", 1, 4, 0.25),
        ("note", 1, 4, 0.25),
        ("size.m", 2, 4, 0.5),
    ]


def test_matrix_to_table_expands_array_into_named_columns(spark):
    rows = [(1, [1.0, nan], 0), (2, [1.0], 0), (3, None, 0), (4, [None, 2.0], 1)]
    matrix_df = spark.createDataFrame(rows, "id int, x array<double>, y int")
    expanded_df = table.matrix_to_table(matrix_df, "x", ["a", "b"])
    assert expanded_df.columns == ["id", "a", "b", "y"]
    assert collect_sorted_rows(expanded_df) == [(1, 1.0, None, 0), (4, None, 2.0, 1)]


def test_head_and_tail_order_by_key(people):
    ids_df = people.select("id")
    assert table.head(ids_df, "id", 2).collect() == [(0, 10), (1, 20)]
    assert table.tail(ids_df, "id", 2).collect() == [(2, 30), (3, 40)]
    assert table.tail(ids_df, "id", 9).count() == 4


def test_distinct_values_are_ordered_by_first_occurrence(people):
    assert collect_sorted_rows(profile.distinct_values(people, "size.m", "id")) == [
        (0, None, 10),
        (1, 1.5, 30),
        (2, inf, 40),
    ]


def test_table_info_and_row_count(people):
    assert profile.row_count(people).collect() == [(4,)]
    assert collect_sorted_rows(profile.table_info(people))[1] == (
        1,
        "size.m",
        "double",
        4,
        2,
    )


def test_encoding_widths_are_within_tolerance_and_exact_at_low_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS every",
        "id % 5000 / 7 AS many",
        "id % 2 = 0 AS two",
        "double('nan') AS none",
    )
    actual = {name: width for name, _, width in profile.encoding_widths(df).collect()}
    assert actual == pytest.approx(
        {"every": 300_000, "many": 5000, "two": 2, "none": 0}, rel=0.03
    )


def test_latest_per_key_breaks_ties_by_the_second_order_column(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "x"),
    ]
    log_df = spark.createDataFrame(rows * 2, "key string, at int, id int, value string")
    latest_df = table.latest_per_key(log_df, ["key"], ["at", "id"])
    assert collect_sorted_rows(latest_df) == [(None, 1, 1, "x"), ("a", 2, 2, None)]
