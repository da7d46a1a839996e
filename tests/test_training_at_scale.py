"""Tests that training optimizations for large, duplicate-heavy or skewed data preserve results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tabwright.models import evaluation, grouped, logistic
from tabwright.models.blocks import Block, serialize_block, deserialize_block
from tabwright.models.descent import run_gradient_descent, split_into_batches
from tabwright.models.discriminant import LinearDiscriminant
from tabwright.models.features import Features
from tabwright.models.grouped import fit_per_group
from tabwright.models.growing import DecisionTree
from tabwright.models.kernel import RbfSvm
from tabwright.models.logistic import LogisticRegression
from tabwright.models.pipeline import ClassifierPipeline
from tabwright.models.selection import cross_val_score
from tabwright.models.training import TrainingSet
from tests import brute_force as plain
from tests.comparing import collect_sorted_rows

NUMERIC = ["a", "b"]
SINGLE = Features(NUMERIC)
DISCRETE = replace(SINGLE, discrete=True)


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    """Generate pairs of ratings from 0 to 5, with a third of the rows set to the same pair."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(0, 6, (6000, 2)).astype(float), columns=NUMERIC)
    pdf.loc[::3, NUMERIC] = [2.0, 3.0]
    pdf["label"] = (rng.random(len(pdf)) < plain.sigmoid(pdf.a - pdf.b)).astype(int)
    pdf["team"] = rng.choice(["x", "y", "z"], len(pdf))
    return pdf.reset_index(names="id")


@pytest.fixture(scope="module")
def rows(spark, sample):
    return spark.createDataFrame(sample)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per pass over a training set."""
    calls, original = [], TrainingSet.total_over_tasks

    def spy_total_over_tasks(training, aggregate_fn):
        calls.append(aggregate_fn)
        return original(training, aggregate_fn)

    monkeypatch.setattr(TrainingSet, "total_over_tasks", spy_total_over_tasks)
    return calls


def test_discrete_features_deduplicate_rows(rows, sample):
    with TrainingSet(rows, DISCRETE) as training:
        n_distinct, n_rows = training.total(
            lambda block: np.array([len(block), block.copies.sum()])
        )
    assert (n_distinct, n_rows) == (
        len(sample.drop_duplicates([*NUMERIC, "label"])),
        len(sample),
    )


@pytest.mark.parametrize(
    "classifier",
    [LogisticRegression(), LinearDiscriminant(), RbfSvm(), DecisionTree(4)],
    ids=lambda classifier: type(classifier).__name__,
)
def test_deduplication_preserves_cross_validation_scores(rows, classifier):
    baseline, deduped = (
        cross_val_score(rows, classifier, f, "id", 2) for f in (SINGLE, DISCRETE)
    )
    assert collect_sorted_rows(deduped) == collect_sorted_rows(baseline)


@pytest.mark.parametrize(
    "rows_per_task", [1000, 10], ids=["in tasks", "in shared passes"]
)
def test_fit_per_group_on_deduplicated_rows_matches_reference(
    rows, sample, rows_per_task
):
    fits = fit_per_group(rows, "team", DISCRETE, rows_per_task=rows_per_task).collect()
    assert {
        fit.team: fit.n_rows for fit in fits
    } == sample.team.value_counts().to_dict()
    for fit in fits:
        group = sample[sample.team == fit.team]
        assert_allclose(
            fit.coefficients, plain.logistic(group[NUMERIC], group.label), atol=1e-9
        )


def test_logistic_fit_takes_at_most_four_passes(rows, passes):
    LogisticRegression().fit(rows, SINGLE)
    assert len(passes) <= 4


def test_logistic_fit_handles_single_class_partitions(spark, sample):
    sorted_df = spark.createDataFrame(sample.sort_values(["label", "a"]))
    model = LogisticRegression().fit(sorted_df, SINGLE)
    assert_allclose(
        model.weights, plain.logistic(sample[NUMERIC], sample.label), atol=1e-9
    )


@pytest.mark.parametrize("features", [SINGLE, DISCRETE], ids=["single", "discrete"])
def test_blocks_are_recomputed_after_unpersist(rows, features):
    with TrainingSet(rows, features) as training:
        expected = training.total(lambda block: block.sums(block.copies))
        training.blocks.unpersist(blocking=True)
        assert_array_equal(
            training.total(lambda block: block.sums(block.copies)), expected
        )


@pytest.mark.parametrize("outlier", [5.0, 1e4, 1e9])
def test_outlier_does_not_slow_gradient_descent(spark, sample, passes, outlier):
    pdf = sample.assign(a=sample.a.where(sample.id != 1, outlier))
    with split_into_batches(spark.createDataFrame(pdf), DISCRETE, "id", 1) as training:
        actual = run_gradient_descent(training, 0.2, 500)
    expected = plain.descent(pdf[NUMERIC], pdf.label, 0.2, 500)
    assert_allclose(
        np.column_stack([actual.squared_errors, actual.weights]), expected, rtol=1e-9
    )
    assert len(passes) <= 25


def test_rbf_svm_handles_heavily_duplicated_points(spark):
    rings_df = spark.range(100_000).selectExpr(
        "pmod(hash(id), 60) AS point",
        "point % 2 AS label",
        "(1 + label) * cos(point) AS a",
        "(1 + label) * sin(point) AS b",
    )
    model = RbfSvm(n_landmarks=32).fit(rings_df, SINGLE)
    assert len(model.landmarks) == 32
    assert model.transform(rings_df).where("predicted != label").count() == 0


def test_rbf_svm_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(8000).selectExpr(
        "id",
        "sin(id) AS a",
        "cos(3 * id * id) AS b",
        "int(a * b + sin(7 * id) / 3 > 0) AS label",
    )
    layouts = [*map(df.repartition, (1, 3, 8)), df.orderBy("b")]
    models = []
    for layout in layouts:
        # A DataFrame without size statistics keeps its input partitioning.
        no_stats_df = spark.createDataFrame(layout.rdd, df.schema)
        models.append(RbfSvm(n_landmarks=64).fit(no_stats_df, SINGLE, scale=True))
    for model in models[1:]:
        assert_allclose(model.landmarks, models[0].landmarks, atol=1e-12)
        actual, expected = (
            collect_sorted_rows(m.transform(df).drop("margin"))
            for m in (model, models[0])
        )
        assert actual == expected


def test_deep_tree_cross_validation_runs_on_large_table(spark):
    df = spark.range(600_000).selectExpr(
        "id", "id % 7 AS a", "0 AS b", "int(a > 2) AS label"
    )
    actual = cross_val_score(df, DecisionTree(19), SINGLE, "id", folds=10).collect()
    assert [(row.n_test, row.accuracy) for row in actual] == [(60_000, 1.0)] * 10


@pytest.mark.parametrize("penalize_intercept", [False, True])
@pytest.mark.parametrize("penalty", ["l2", "l1"])
def test_wide_solver_standardizes_features(
    rows, monkeypatch, penalty, penalize_intercept
):
    classifier = LogisticRegression(0.01, penalty, penalize_intercept)
    newton_fit = ClassifierPipeline(classifier, NUMERIC, ["team"]).fit(rows)
    monkeypatch.setattr(logistic, "NEWTON_MAX_WIDTH", 2)
    wide_fit = ClassifierPipeline(classifier, NUMERIC, ["team"]).fit(rows)
    assert_allclose(wide_fit.model.weights, newton_fit.model.weights, atol=1e-4)


def test_scaler_is_fitted_per_subset(rows, sample):
    with TrainingSet(rows, SINGLE, [rows.id < 10, rows.id >= 10]) as training:
        scaled = training.standardized().scaled
    for features, subset in zip(
        scaled, [sample[NUMERIC][:10], sample[NUMERIC][10:]], strict=True
    ):
        assert_allclose(
            [features.mean, features.divisor], [subset.mean(), subset.std(ddof=0)]
        )


def test_scaled_discriminant_reuses_first_scaler_pass(rows, passes):
    LinearDiscriminant().fit(rows, SINGLE, scale=True)
    assert len(passes) == 3


def test_groups_and_scorers_are_processed_in_batches(spark, rows, sample, monkeypatch):
    monkeypatch.setattr(grouped, "_GROUPS_PER_PASS", 2)
    fits = fit_per_group(rows, "team", SINGLE, rows_per_task=10).collect()
    assert {
        fit.team: fit.n_rows for fit in fits
    } == sample.team.value_counts().to_dict()
    monkeypatch.setattr(evaluation, "_SCORERS_PER_PASS", 2)
    scorers_df = spark.range(5).selectExpr(
        "id", "array(double(id), 1D, -1D) AS weights"
    )
    actual = collect_sorted_rows(
        evaluation.scorer_accuracies(rows, SINGLE, scorers_df).select("id", "n_right")
    )
    assert actual == [
        (n, ((n + sample.a - sample.b > 0) == sample.label).sum()) for n in range(5)
    ]


@pytest.mark.parametrize("kind", [LinearDiscriminant, RbfSvm])
def test_dense_fit_raises_when_max_width_is_exceeded(rows, kind):
    with pytest.raises(ValueError, match="2 terms exceed max_width"):
        kind(max_width=1).fit(rows, SINGLE)


@pytest.mark.parametrize(
    ("value", "size"), [(16.0, 1), (-3.0, 2), (0.5, 4), (0.1, 8), (1e300, 8)]
)
def test_block_serialization_is_compact_and_lossless(value, size):
    block = Block(np.full((1000, 10), value), np.zeros((1000, 0), np.int32), 10)
    serialized = serialize_block(block)
    assert len(serialized) // block.dense.size == size
    assert_array_equal(
        deserialize_block(pa.scalar(serialized)).dense, block.dense, strict=True
    )
