"""Test athlete model jobs against brute-force reference fits and verify their output tables."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import NaiveBayes

from tabwright.operators.encoding import Vocabulary
from tabwright.plans import athletes
from tabwright.plans.shared_sql import classified_lines_sql, valid_records_sql
from tests import brute_force as plain
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql

NUMERIC = list(athletes.NUMERIC)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def prepare_valid_rows(pdf: pd.DataFrame, required_cols=NUMERIC) -> pd.DataFrame:
    rows = pdf[
        pdf.sex.isin(["female", "male"]) & np.isfinite(pdf[required_cols]).all(axis=1)
    ]
    return rows.assign(label=(rows.sex == "male").astype(int)).sort_values(
        rows.columns[0]
    )


def load_athletes(data_dir: str, required_cols=NUMERIC) -> pd.DataFrame:
    return prepare_valid_rows(
        pd.read_parquet(f"{data_dir}/athletes.parquet"), required_cols
    )


def test_logistic_coefficients(spark, data_dir):
    rows = load_athletes(data_dir)
    actual = athletes.athlete_logistic_coefficients(spark, data_dir).toPandas()
    assert actual.position.tolist() == list(range(6))
    assert actual.term.tolist() == ["intercept", *NUMERIC]
    assert_allclose(
        actual.coefficient, plain.logistic(rows[NUMERIC], rows.label), atol=1e-9
    )


def test_per_sport_models(spark, data_dir):
    actual = {
        row.sport: row
        for row in athletes.athlete_per_sport_models(spark, data_dir).collect()
    }
    by_sport = load_athletes(data_dir).groupby("sport")
    sports = {sport: rows for sport, rows in by_sport if rows.label.nunique() == 2}
    assert set(actual) == set(sports)
    for sport, rows in sports.items():
        weights = plain.logistic(rows[NUMERIC], rows.label)
        p = plain.scores(rows[NUMERIC], weights)
        assert actual[sport][1:3] == (len(rows), rows.label.sum())
        assert_allclose(actual[sport].coefficients, weights, atol=1e-7)
        losses = -np.log(np.where(rows.label, p, 1 - p))
        assert actual[sport].log_loss == pytest.approx(losses.mean())
        assert actual[sport].accuracy == pytest.approx(((p > 0.5) == rows.label).mean())


def test_sparse_model_comparison_uses_mllib_compatible_vectors(
    spark, data_dir, tmp_path
):
    rows = load_athletes(data_dir, ["height", "weight"])
    x = pd.get_dummies(
        rows[list(athletes.ONE_HOT)], columns=list(athletes.ONE_HOT)
    ).to_numpy(float)
    y = rows.label.to_numpy()
    test = plain.is_test(rows.row_id, 0)
    predicted = {
        "lda": plain.lda_margins(x[~test], y[~test], x[test])[1].argmax(axis=1),
        "logistic": plain.scores(x[test], plain.logistic(x[~test], y[~test])) > 0.5,
        "tree": plain.leaf_counts(
            plain.tree(x[~test], y[~test], 5, 2), x[test], 5
        ).argmax(axis=1),
    }
    actual = athletes.athlete_sparse_model_comparison(spark, data_dir, str(tmp_path))
    sizes = x.shape[1], x.sum(), test.sum()
    assert collect_sorted_rows(actual) == [
        (m, *sizes, (p == y[test]).mean()) for m, p in predicted.items()
    ]
    matrix = spark.read.parquet(str(tmp_path / "matrix"))
    assert np.array_equal(
        [r.features.toArray() for r in matrix.orderBy("row_id").collect()], x
    )
    assert NaiveBayes().fit(matrix).numFeatures == x.shape[1]


def test_one_hot_classifier(spark, data_dir):
    rows = load_athletes(data_dir, ["height", "weight"])
    x = pd.get_dummies(
        rows[list(athletes.ONE_HOT)], columns=list(athletes.ONE_HOT)
    ).to_numpy(float)
    actual = (
        athletes.athlete_one_hot_classifier(spark, data_dir)
        .toPandas()
        .sort_values("row_id")
    )
    train = ~actual.is_test.to_numpy()
    assert actual.row_id.tolist() == rows.row_id.tolist()
    assert actual.label.tolist() == rows.label.tolist()
    assert actual.is_test.sum() == -(-3 * len(rows) // 10)
    weights = plain.logistic(x[train], rows.label[train])
    assert_allclose(actual.p_male, plain.scores(x, weights), atol=1e-8)


def test_sex_classifier(spark, data_dir, tmp_path):
    records = run_sql(valid_records_sql("athletes_csv"), data_dir).to_pandas()
    cleaned = records.dropna(subset=["height", "weight"])
    rows = prepare_valid_rows(records)
    test = plain.is_test(rows.line_id, 0)
    weights = plain.logistic(rows[NUMERIC][~test], rows.label[~test])
    scores = plain.scores(rows[NUMERIC][test], weights)
    (actual,) = athletes.athlete_sex_classifier(
        spark, data_dir, str(tmp_path)
    ).collect()
    null_counts = records[["height", "weight", "sport"]].isna().sum()
    auc = plain.roc_auc(scores, rows.label[test])
    counts = (len(records), *null_counts, len(cleaned), (~test).sum(), test.sum())
    assert actual == pytest.approx((*counts, auc))

    profile = pd.read_parquet(tmp_path / "profile").set_index("column_name")
    assert profile.present_before.to_dict() == records.iloc[:, 2:].count().to_dict()
    assert profile.present_after.to_dict() == cleaned.iloc[:, 2:].count().to_dict()
    assert profile.data_type["captain"] == "boolean"
    curve = pd.read_parquet(tmp_path / "roc_curve").sort_values("point")
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)


def test_csv_load_quarantines_all_malformed_lines(spark, data_dir, tmp_path):
    athletes.athlete_csv_load(spark, data_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "records" / "outcome=rejected"))
    assert_matches_sql(
        rejected_df.select("line_id", "file_name", "line_no", "reason", "raw_line"),
        f"""SELECT line_id, file_name, line_no, status AS reason, raw_line
            FROM ({classified_lines_sql("athletes_csv")}) WHERE status LIKE 'bad%'""",
        data_dir,
    )


def test_saved_vocabulary_encodes_subset_consistently(spark, small_dir, tmp_path):
    encoded_df = athletes.athlete_label_encode(spark, small_dir, str(tmp_path))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "vocabulary"))
    judo_df = spark.read.parquet(f"{small_dir}/athletes.parquet").where(
        "sport = 'judo'"
    )
    actual = vocabulary.encode(judo_df).select(encoded_df.columns)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        encoded_df.join(judo_df, "row_id", "left_semi")
    )


def test_saved_vocabulary_decodes_sparse_matrix(spark, small_dir, tmp_path):
    matrix = athletes.athlete_one_hot_sparse(spark, small_dir, str(tmp_path))
    entries = spark.read.parquet(str(tmp_path / "vocabulary")).collect()
    category_by_position = {
        row.position: (row.column_name, row.value[row.column_name]) for row in entries
    }
    for row in matrix.join(
        athletes.athlete_drop_missing(spark, small_dir), "row_id"
    ).collect():
        expected = [
            (name, row[name]) for name in athletes.ONE_HOT if row[name] is not None
        ]
        assert [
            category_by_position[position] for position in row.hot_positions
        ] == expected
