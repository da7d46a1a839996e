"""Test census model jobs against brute-force reference fits."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabwright.models.pipeline import FittedPipeline
from tabwright.plans import census
from tabwright.plans.shared_sql import valid_records_sql
from tests import brute_force as plain
from tests.comparing import run_sql

NUMERIC = list(census.NUMERIC)
TEXT = list(census.TEXT)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def prepare_valid_rows(
    pdf: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    rows = pdf[pdf.income.isin(["lower", "upper"])].dropna(subset=NUMERIC)
    rows = rows.sort_values(rows.columns[0])
    return (
        rows,
        pd.get_dummies(rows[NUMERIC + TEXT]),
        (rows.income == "upper").to_numpy(int),
    )


def check_and_get_split(
    actual: pd.DataFrame, data_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate the result's rows and split, then return scaled features, labels and training mask."""
    rows, x, y = prepare_valid_rows(pd.read_parquet(f"{data_dir}/census.parquet"))
    assert actual.row_id.tolist() == rows.row_id.tolist()
    assert actual.label.tolist() == y.tolist()
    assert actual.is_test.sum() == -(-len(rows) // 5)
    train = ~actual.is_test.to_numpy()
    return plain.standardize(x, train), y, train


def test_lda_predictions(spark, data_dir):
    actual = (
        census.census_lda_predictions(spark, data_dir).toPandas().sort_values("row_id")
    )
    x, y, train = check_and_get_split(actual, data_dir)
    _, margins = plain.lda_margins(x[train], y[train], x)
    assert actual.predicted.tolist() == margins.argmax(axis=1).tolist()


def test_logistic_predictions(spark, data_dir):
    actual = (
        census.census_logistic_predictions(spark, data_dir)
        .toPandas()
        .sort_values("row_id")
    )
    x, y, train = check_and_get_split(actual, data_dir)
    assert_allclose(
        actual.p_upper, plain.scores(x, plain.logistic(x[train], y[train])), atol=1e-9
    )
    assert (actual.predicted == (actual.p_upper > 0.5)).all()


def test_svm_predictions_approximate_exact_svm(spark, data_dir):
    actual = (
        census.census_rbf_svm_predictions(spark, data_dir)
        .toPandas()
        .sort_values("row_id")
    )
    x, y, train = check_and_get_split(actual, data_dir)
    exact_margins = plain.exact_svm_margins(x[train], y[train], x, 1 / x.shape[1])
    assert (actual.predicted == (actual.margin > 0)).all()
    assert (actual.predicted == (exact_margins > 0)).mean() >= 0.96


def test_income_comparison(spark, data_dir):
    rows, x, y = prepare_valid_rows(
        run_sql(valid_records_sql("census_csv"), data_dir).to_pandas()
    )
    test = plain.is_test(rows.line_id, 0, "0.2")
    x = plain.standardize(x, ~test)
    expected = {
        "lda": plain.lda_margins(x[~test], y[~test], x[test])[1].argmax(axis=1),
        "logistic": plain.scores(x[test], plain.logistic(x[~test], y[~test])) > 0.5,
        "svm": plain.exact_svm_margins(x[~test], y[~test], x[test], 1 / x.shape[1]) > 0,
    }
    actual = {
        row.model: row
        for row in census.census_income_comparison(spark, data_dir).collect()
    }
    assert set(actual) == set(expected)
    for name, predicted in expected.items():
        assert actual[name][1:4] == (x.shape[1], (~test).sum(), test.sum())
        tolerance = 0.02 if name == "svm" else 1e-12
        assert actual[name].accuracy == pytest.approx(
            (predicted == y[test]).mean(), abs=tolerance
        )


def test_income_comparison_with_high_cardinality_column(spark, medium_dir, tmp_path):
    lines = pd.read_parquet(f"{medium_dir}/census_csv.parquet")
    unquoted_lines = lines[
        lines.raw_line.str.fullmatch(r'[^"]*,(lower|upper)')
    ].raw_line[:1300]
    for index, line in unquoted_lines.items():
        leading_fields, _, income = line.rsplit(",", 2)
        lines.loc[index, "raw_line"] = (
            f"{leading_fields},made-up country {index},{income}"
        )
    lines.to_parquet(tmp_path / "census_csv.parquet")
    actual = census.census_income_comparison(spark, str(tmp_path)).toPandas()
    assert (actual.n_features > 1100).all() and (actual.accuracy > 0.7).all()


def test_cross_validation_fits_scaler_per_fold(spark, data_dir):
    rows, x, y = prepare_valid_rows(pd.read_parquet(f"{data_dir}/census.parquet"))
    actual = census.census_scaled_cross_validation(spark, data_dir).collect()
    assert len(actual) == 10
    for row in actual:
        test = plain.folds(rows.row_id) == row.fold
        scaled = plain.standardize(x, ~test)
        if row.model == "lda":
            log_odds = np.diff(
                plain.lda_margins(scaled[~test], y[~test], scaled[test])[1]
            ).ravel()
        else:
            log_odds = plain.add_intercept(scaled[test]) @ plain.logistic(
                scaled[~test], y[~test]
            )
        metrics = ((log_odds > 0) == y[test]).mean(), plain.roc_auc(
            log_odds.round(9), y[test]
        )
        assert row[2:] == pytest.approx(((~test).sum(), test.sum(), *metrics))


def test_svm_grid_search_approximates_exact_svm_and_saves_best_model(
    spark, medium_dir, tmp_path
):
    rows, x, y = prepare_valid_rows(pd.read_parquet(f"{medium_dir}/census.parquet"))
    actual = census.census_svm_grid_search(spark, medium_dir, str(tmp_path)).collect()
    test = plain.folds(rows.row_id) == 2
    x = plain.standardize(x, ~test)
    for row in actual:
        gamma = row.gamma_factor / x.shape[1]
        exact_margins = plain.exact_svm_margins(
            x[~test], y[~test], x[test], gamma, row.c
        )
        assert row.fold_scores[2] == pytest.approx(
            plain.roc_auc(exact_margins, y[test]), abs=0.03
        )
    (best,) = [row for row in actual if row.is_best]
    best_pipeline = FittedPipeline.load(str(tmp_path / "model"))
    assert len(actual) == 6 and best.mean_score == max(row.mean_score for row in actual)
    assert best_pipeline.model.gamma == best.gamma_factor / x.shape[1]
    assert_allclose(best_pipeline.model.features.mean[:5], rows[NUMERIC].mean())


def test_model_refresh_selects_model_with_higher_holdout_auc(spark, data_dir, tmp_path):
    existing_rows = prepare_valid_rows(pd.read_parquet(f"{data_dir}/census.parquet"))[0]
    new_rows, new_x, new_y = prepare_valid_rows(
        run_sql(valid_records_sql("census_csv"), data_dir).to_pandas()
    )
    test = plain.is_test(new_rows.line_id, 0, "0.2")
    actual = census.census_model_refresh(spark, data_dir, str(tmp_path)).collect()
    for row, train_rows in zip(
        actual,
        [existing_rows, pd.concat([existing_rows, new_rows[~test]])],
        strict=True,
    ):
        _, x, y = prepare_valid_rows(train_rows)
        holdout_x = new_x[test].reindex(columns=x.columns, fill_value=0)
        scaled = plain.standardize(np.vstack([x, holdout_x]), slice(len(x)))
        scores = plain.scores(scaled[len(x) :], plain.logistic(scaled[: len(x)], y))
        expected = x.shape[1], len(x), test.sum(), plain.roc_auc(scores, new_y[test])
        assert row[1:5] == pytest.approx(expected)
    (selected,) = [row for row in actual if row.is_kept]
    assert selected == max(actual, key=lambda row: row.roc_auc)
    assert (
        FittedPipeline.load(str(tmp_path / "model")).model.features.width
        == selected.n_features
    )


def test_saved_pipeline_scores_new_files(spark, data_dir, tmp_path):
    _, x, y = prepare_valid_rows(pd.read_parquet(f"{data_dir}/census.parquet"))
    new_rows = (
        run_sql(valid_records_sql("census_csv"), data_dir)
        .to_pandas()
        .sort_values("line_id")
    )
    new_x = pd.get_dummies(new_rows[NUMERIC + TEXT]).reindex(
        columns=x.columns, fill_value=False
    )
    scaled = plain.standardize(pd.concat([x, new_x]), slice(len(x)))
    expected_scores = plain.scores(
        scaled[len(x) :], plain.logistic(scaled[: len(x)], y)
    )

    scored_df = census.census_score_new_files(spark, data_dir, str(tmp_path))
    actual = scored_df.toPandas().sort_values("line_id")
    assert actual.line_id.tolist() == new_rows.line_id.tolist()
    assert_allclose(actual.p_upper, expected_scores, atol=1e-9)
    expected_labels = [
        None if np.isnan(p) else "upper" if p > 0.5 else "lower"
        for p in expected_scores
    ]
    assert actual.predicted.tolist() == expected_labels

    lines_df = spark.read.parquet(f"{data_dir}/census_csv.parquet")
    rescored = (
        census.score_lines(lines_df, str(tmp_path / "model"))
        .toPandas()
        .sort_values("line_id")
    )
    assert_allclose(rescored.p_upper, actual.p_upper, rtol=0)


def test_dummies_job_writes_wide_table(spark, data_dir, tmp_path):
    arrays = (
        census.census_dummies(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    wide = (
        spark.read.parquet(str(tmp_path / "wide"))
        .toArrow()
        .to_pandas()
        .sort_values("row_id")
    )
    passthrough_cols = ["row_id", *NUMERIC, "income_code"]
    assert list(wide.columns[:7]) == passthrough_cols
    assert (wide.iloc[:, 7:].to_numpy() == np.stack(arrays.dummies)).all()
    dummy_cols = pd.get_dummies(
        pd.read_parquet(f"{data_dir}/census.parquet")[TEXT]
    ).columns
    assert [
        name.removesuffix("_2").removesuffix("_3") for name in wide.columns[7:]
    ] == list(dummy_cols)
