"""Tests for the survey modeling jobs against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabwright.models.pipeline import FittedPipeline
from tabwright.plans import survey
from tabwright.plans.shared_sql import valid_records_sql
from tabwright.plans.survey_study import survey_full_study
from tests import brute_force as plain
from tests.comparing import run_sql

ANSWERS = list(survey.ANSWERS)
FAMILY = ["age", "children"]
SETTINGS = {
    "l1_0.01": (0.01, "l1", True),
    "l2_0.01": (0.01, "l2", True),
    "l2_1": (1.0, "l2", True),
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_valid_rows(df: pd.DataFrame, required_cols=ANSWERS) -> pd.DataFrame:
    return df[df.affair.isin([0, 1]) & np.isfinite(df[required_cols]).all(axis=1)]


def load_respondents(data_dir: str, required_cols=ANSWERS) -> pd.DataFrame:
    return filter_valid_rows(
        pd.read_parquet(f"{data_dir}/survey.parquet"), required_cols
    )


def load_valid_csv_records(data_dir: str) -> pd.DataFrame:
    return run_sql(valid_records_sql("survey_csv"), data_dir).to_pandas()


def held_out(
    df: pd.DataFrame, seed: int, feature_cols=ANSWERS, setting=()
) -> pd.DataFrame:
    """Split by the first column, fit on the training rows and return the scored test rows."""
    is_test = plain.is_test(df.iloc[:, 0], seed)
    weights = plain.logistic(df[feature_cols][~is_test], df.affair[~is_test], *setting)
    test = df[is_test].assign(score=plain.scores(df[feature_cols][is_test], weights))
    test.attrs["weights"] = weights.tolist()
    return test


def test_holdout_scores(spark, data_dir):
    actual = (
        survey.survey_holdout_scores(spark, data_dir).toPandas().sort_values("row_id")
    )
    expected = held_out(load_respondents(data_dir), 0).sort_values("row_id")
    assert actual.row_id.tolist() == expected.row_id.tolist()
    assert actual.label.tolist() == expected.affair.tolist()
    assert_allclose(actual.p_positive, expected.score, atol=1e-10)
    assert_allclose(actual.p_negative, 1 - expected.score, atol=1e-10)
    assert (actual.predicted == (actual.p_positive > 0.5)).all()


def test_repeated_holdout(spark, data_dir):
    df = load_respondents(data_dir)
    actual = survey.survey_repeated_holdout(spark, data_dir).collect()
    assert [row.seed for row in actual] == list(range(10))
    for row in actual:
        test = held_out(df, row.seed)
        assert (row.n_train, row.n_test) == (len(df) - len(test), len(test))
        assert row.accuracy == pytest.approx(((test.score > 0.5) == test.affair).mean())


def test_penalized_coefficients(spark, data_dir):
    df = load_respondents(data_dir)
    actual = survey.survey_penalized_coefficients(spark, data_dir).toPandas()
    for name, setting in SETTINGS.items():
        setting_df = actual[actual.setting == name].sort_values("position")
        expected = plain.logistic(df[ANSWERS], df.affair, *setting)
        assert setting_df.term.tolist() == ["intercept", *ANSWERS]
        assert_allclose(setting_df.coefficient, expected, atol=1e-9)
        assert ((setting_df.coefficient == 0) == (expected == 0)).all()


def test_penalty_grid_search_saves_refitted_best_model(spark, data_dir, tmp_path):
    df = load_respondents(data_dir)
    x = df[ANSWERS].to_numpy()
    y = df.affair.to_numpy()
    fold = plain.folds(df.row_id)
    actual = survey.survey_penalty_grid_search(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    for row in actual.itertuples():
        settings = SETTINGS[row.setting]
        fits = [plain.logistic(x[fold != k], y[fold != k], *settings) for k in range(5)]
        scores = [
            ((plain.scores(x, w) > 0.5) == y)[fold == k].mean()
            for k, w in enumerate(fits)
        ]
        assert (row.mean_score, row.worst_score) == pytest.approx(
            (np.mean(scores), min(scores))
        )
        assert row.score_rank == 1 + (actual.mean_score > row.mean_score).sum()
    (best,) = actual.setting[actual.is_best]
    assert best == actual.setting[actual.score_rank == 1].iloc[0]
    saved_model = FittedPipeline.load(str(tmp_path / "model")).model
    assert_allclose(
        saved_model.weights, plain.logistic(x, y, *SETTINGS[best]), atol=1e-9
    )


def test_model_report(spark, data_dir, tmp_path):
    records = load_valid_csv_records(data_dir)
    test = held_out(filter_valid_rows(records), 9)
    y_pred = test.score >= 0.5
    y_true = test.affair == 1
    (actual,) = survey.survey_model_report(spark, data_dir, str(tmp_path)).collect()
    assert actual.asDict() == pytest.approx(
        {
            "n_train": len(filter_valid_rows(records)) - len(test),
            "n_test": len(test),
            "tp": (y_pred & y_true).sum(),
            "fp": (y_pred & ~y_true).sum(),
            "fn": (~y_pred & y_true).sum(),
            "tn": (~y_pred & ~y_true).sum(),
            "accuracy": (y_pred == y_true).mean(),
            "precision": y_true[y_pred].mean(),
            "average_precision": plain.average_precision(test.score, test.affair),
            "roc_auc": plain.roc_auc(test.score, test.affair),
        }
    )
    profile = pd.read_parquet(tmp_path / "profile").set_index("column_name")
    assert profile.n_present.to_dict() == records.iloc[:, 2:].count().to_dict()
    roc = pd.read_parquet(tmp_path / "roc_curve").sort_values("point")
    assert np.trapezoid(roc.tpr, roc.fpr) == pytest.approx(actual.roc_auc)
    pr = pd.read_parquet(tmp_path / "pr_curve").sort_values("point")
    assert -np.diff(pr.recall) @ pr.precision[:-1] == pytest.approx(
        actual.average_precision
    )


def test_feature_set_comparison(spark, data_dir, tmp_path):
    df = load_respondents(data_dir)
    result = survey.survey_feature_set_comparison(spark, data_dir, str(tmp_path))
    actual = {row.feature_set: row[1:] for row in result.collect()}
    for name, feature_cols in {"all": ANSWERS, "age_children": FAMILY}.items():
        test = held_out(df, 0, feature_cols)
        auc = plain.roc_auc(test.score, test.affair)
        assert actual[name] == pytest.approx((len(df) - len(test), len(test), auc, auc))
    assert set(pd.read_parquet(tmp_path / "roc_curves").feature_set) == set(actual)


def test_regularization_study(spark, data_dir, tmp_path):
    result = survey.survey_regularization_study(spark, data_dir, str(tmp_path))
    actual = {row.setting: row[1:] for row in result.collect()}
    for name, setting in SETTINGS.items():
        test = held_out(load_respondents(data_dir), 0, setting=setting)
        weights = test.attrs["weights"]
        auc = plain.roc_auc(test.score, test.affair)
        assert actual[name] == pytest.approx(
            (len(test), weights[0], weights.count(0), auc)
        )
    assert set(pd.read_parquet(tmp_path / "roc_curves").setting) == set(SETTINGS)


def test_dummy_regularization_study(spark, data_dir):
    family_df = load_respondents(data_dir, FAMILY)[["row_id", "affair", *FAMILY]]
    dummies = pd.get_dummies(family_df, columns=FAMILY)
    actual = survey.survey_dummy_regularization_study(spark, data_dir).toPandas()
    for name, setting in SETTINGS.items():
        test = held_out(dummies, 0, list(dummies.columns[2:]), setting)
        thresholds = np.r_[test.score.max() + 1, np.unique(test.score)[::-1]]
        curve = actual[actual.setting == name].sort_values("point")
        assert curve.point.tolist() == list(range(len(thresholds)))
        assert_allclose(curve.threshold, thresholds, atol=1e-9)
        assert_allclose(
            curve[["fpr", "tpr"]], plain.rates(test.score, test.affair, thresholds)
        )


def test_threshold_study(spark, data_dir, tmp_path):
    test = held_out(load_respondents(data_dir), 9)
    sweep = survey.survey_threshold_study(spark, data_dir, str(tmp_path))
    actual = sweep.toPandas().sort_values("step")
    assert actual.threshold.tolist() == [step / 100 for step in range(1, 100)]
    assert_allclose(
        actual[["fpr", "tpr"]], plain.rates(test.score, test.affair, actual.threshold)
    )
    overlay = pd.read_parquet(tmp_path / "roc_overlay").sort_values("point")
    assert_allclose(overlay[overlay.series == "sweep"].tpr[::-1], actual.tpr)
    exact = overlay[overlay.series == "exact"]
    auc = plain.roc_auc(test.score, test.affair)
    assert np.trapezoid(exact.tpr, exact.fpr) == pytest.approx(auc)
    assert pd.read_parquet(tmp_path / "pr_curve").recall.max() == 1


def test_numeric_dummies_writes_named_columns(spark, small_dir, tmp_path):
    survey.survey_numeric_dummies(spark, small_dir, str(tmp_path))
    df = pd.read_parquet(f"{small_dir}/survey.parquet", columns=["row_id", *FAMILY])
    expected = pd.get_dummies(df, columns=FAMILY, dtype="int32")
    expected = expected.sort_values("row_id", ignore_index=True)
    actual = pd.read_parquet(tmp_path / "wide").sort_values("row_id", ignore_index=True)
    pd.testing.assert_frame_equal(actual, expected)


def test_full_study_matches_individual_studies(spark, medium_dir, tmp_path):
    records = load_valid_csv_records(medium_dir)
    valid_df = filter_valid_rows(records)
    metrics_df = survey_full_study(spark, medium_dir, str(tmp_path))
    actual = {row[:3]: row.value for row in metrics_df.collect()}
    assert actual["profile", "age", "n_present"] == records.age.count()
    for seed in range(10):
        test = held_out(valid_df, seed)
        accuracy = ((test.score > 0.5) == test.affair).mean()
        assert actual["holdout", f"seed_{seed}", "accuracy"] == pytest.approx(accuracy)

    family_df = filter_valid_rows(records, FAMILY)[["line_id", "affair", *FAMILY]]
    dummies = pd.get_dummies(family_df, columns=FAMILY)
    test_sets = {
        ("report", "all"): held_out(valid_df, 9),
        ("feature_set", "all"): held_out(valid_df, 0),
        ("feature_set", "age_children"): held_out(valid_df, 0, FAMILY),
    }
    for name, setting in SETTINGS.items():
        test_sets["penalty", name] = held_out(valid_df, 0, setting=setting)
        test_sets["dummy_penalty", name] = held_out(
            dummies, 0, list(dummies.columns[2:]), setting
        )
    for model, test in test_sets.items():
        assert actual[*model, "roc_auc"] == pytest.approx(
            plain.roc_auc(test.score, test.affair)
        )
    for output in ("coefficients", "roc_curves", "pr_curves", "sweeps"):
        output_df = pd.read_parquet(tmp_path / output)
        assert set(zip(output_df.study, output_df.subject)) == set(test_sets)
