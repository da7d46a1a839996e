"""Test label encoding, one-hot encoding and feature scaling."""

from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col

from tabwright.operators.encoding import (
    MAX_INLINE_VALUES,
    Vocabulary,
    code_column,
    decode_one_hot_vector,
    get_dummies,
)
from tabwright.operators.scaling import scaler_statistics, standard_scale
from tests.comparing import collect_sorted_rows

parametrize_inline_and_table = pytest.mark.parametrize(
    "inline", [MAX_INLINE_VALUES, 0], ids=["inline", "table"]
)


@pytest.fixture
def mixed(spark):
    rows = zip(
        [1, 2, 3, 4], ["b", None, "\U0001f600", "～"], [10.0, 2.0, nan, 9.0], [None] * 4
    )
    return spark.createDataFrame(
        rows, "id int, text string, number double, nothing boolean"
    )


@parametrize_inline_and_table
def test_codes_follow_numeric_and_code_point_order(mixed, inline):
    vocabulary = Vocabulary.fit(mixed, ["text", "nothing", "number"], inline)
    assert dict(vocabulary.sizes) == {"text": 3, "nothing": 0, "number": 3}
    actual = vocabulary.encode(mixed).select(
        "id",
        "text_code",
        "number_code",
        vocabulary.hot_positions().alias("hot"),
        vocabulary.indicators(["nothing", "number"]).alias("indicators"),
    )
    assert collect_sorted_rows(actual) == [
        (1, 0, 2, [0, 5], [0, 0, 1]),
        (2, None, 0, [3], [1, 0, 0]),
        (3, 2, None, [2], [0, 0, 0]),
        (4, 1, 1, [1, 4], [0, 1, 0]),
    ]


@parametrize_inline_and_table
def test_saved_vocabulary_rejects_or_reports_unseen_values(
    spark, mixed, inline, tmp_path
):
    Vocabulary.fit(mixed, ["text"], inline).save(str(tmp_path / "codes"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "codes"), inline)
    new_df = spark.createDataFrame(
        [(7, "B"), (8, "b"), (9, "B"), (10, None)], "id int, text string"
    )
    encoded_df = vocabulary.encode(new_df, reject_unseen=False)
    assert collect_sorted_rows(encoded_df.select("id", "text_code")) == [
        (7, None),
        (8, 0),
        (9, None),
        (10, None),
    ]
    assert collect_sorted_rows(vocabulary.unseen_values(new_df, "id")) == [
        ("text", "B", 2, 7)
    ]
    with pytest.raises(PySparkException, match="text has an unseen value: B"):
        vocabulary.encode(new_df).collect()


def test_large_vocabulary_with_skewed_values_uses_lookup_table(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) / 2 AS size")
    vocabulary = Vocabulary.fit(df, ["size"])
    assert vocabulary.levels is None
    assert vocabulary.width == 20_001
    mismatch_expr = "NOT size_code <=> if(id % 3 = 0, 0, id - id div 3)"
    encoded_df = vocabulary.encode(df)
    assert encoded_df.selectExpr(
        "count(*)", f"count_if({mismatch_expr})"
    ).collect() == [(30_000, 0)]


def test_dummies_include_all_categories_of_large_vocabulary(spark):
    df = spark.range(4100, numPartitions=1).selectExpr(
        "id", "string(id) AS a", "'x' AS b"
    )
    wide_df = get_dummies(df)
    assert len(wide_df.columns) == 1 + 4100 + 1
    assert collect_sorted_rows(
        wide_df.where("a_4099 = 1").select("id", "a_0", "b_x")
    ) == [(4099, 0, 1)]


@pytest.mark.parametrize("names", [["text", "nothing", "number"], ["text"]])
def test_sparse_vectors_match_indicators_and_codes(mixed, names):
    vocabulary = Vocabulary.fit(mixed, names)
    decoded_col = array(
        *decode_one_hot_vector("features", list(vocabulary.sizes.values()))
    )
    encoded_df = vocabulary.encode(vocabulary.sparse_vectors(mixed)).select(
        "features",
        vocabulary.indicators(names),
        decoded_col,
        array(*map(code_column, names)),
    )
    for vector, indicators, decoded_codes, codes in encoded_df.collect():
        assert list(vector.toArray()) == indicators and decoded_codes == codes


def test_medium_cardinality_column_is_encoded_with_join(spark):
    values = [None, nan, -0.0, inf, *map(float, range(100))]
    df = spark.createDataFrame(enumerate(values), "id int, size double")
    vocabulary = Vocabulary.fit(df, ["size"])
    indicators = vocabulary.indicators(["size"])
    actual = collect_sorted_rows(
        vocabulary.encode(df).select("id", "size_code", indicators)
    )
    assert [row[1] for row in actual] == [None, None, 0, 100, *range(100)]
    assert all(
        flags == [int(i == code) for i in range(101)] for _, code, flags in actual
    )


def test_dummies_replace_string_columns(spark):
    df = spark.createDataFrame(
        [("b", 1), (None, 2), ("a", 3), ("?", 4)], "c string, n int"
    )
    wide_df = get_dummies(df)
    assert wide_df.columns == ["n", "c_?", "c_a", "c_b"]
    assert collect_sorted_rows(wide_df) == [
        (1, 0, 0, 1),
        (2, 0, 0, 0),
        (3, 0, 1, 0),
        (4, 1, 0, 0),
    ]
    assert get_dummies(df.select("n")).columns == ["n"]


def test_dummy_column_names_for_numbers_classes_and_collisions(spark):
    rows = [(22.0, 1, "male"), (17.5, 0, "Male"), (9.0, 1, "a`b")]
    df = spark.createDataFrame(rows, "age double, target int, sex string")
    assert get_dummies(df, ["age"]).columns[2:] == ["age_9.0", "age_17.5", "age_22.0"]
    assert get_dummies(df).columns[2:] == ["sex_Male", "sex_a`b", "sex_male_2"]
    assert Vocabulary.fit(df, ["target"]).dummies(df, prefix=False).columns[2:] == [
        "0",
        "1",
    ]


def test_vocabulary_rejects_timestamp_columns(spark):
    with pytest.raises(TypeError, match="cannot be a category"):
        Vocabulary.fit(spark.range(1).selectExpr("timestamp_seconds(id) AS at"), ["at"])


def test_scaling_uses_population_stddev_of_training_rows(spark):
    rows = [
        (1, 1.0, 0.1, None),
        (2, 2.0, 0.1, nan),
        (3, 3.0, 0.1, None),
        (4, inf, 1.1, 5.0),
    ]
    df = spark.createDataFrame(
        rows, "id int, x double, constant double, unknown double"
    )
    actual = collect_sorted_rows(
        standard_scale(df, df.columns[1:], fit_on=df.where("id < 4"))
    )
    assert actual == [
        (1, pytest.approx(-(1.5**0.5)), 0.0, None),
        (2, 0.0, 0.0, None),
        (3, pytest.approx(1.5**0.5), 0.0, None),
        (4, None, pytest.approx(1.0), None),
    ]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    df = spark.range(10_000).selectExpr("array(1e12 + id % 2) AS x")
    (row,) = scaler_statistics(df, col("x"), 1).collect()
    assert row.deviation == pytest.approx(0.5, rel=1e-3)
