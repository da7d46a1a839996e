"""Test classifiers on synthetic data against brute-force references and optimality conditions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression as MllibLogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from tabwright.models import logistic, training, tree, wide
from tabwright.models.descent import (
    DescentHistory,
    run_gradient_descent,
    split_into_batches,
)
from tabwright.models.discriminant import LinearDiscriminant
from tabwright.models.features import Features
from tabwright.models.grouped import fit_per_group
from tabwright.models.growing import DecisionTree
from tabwright.models.kernel import RbfSvm
from tabwright.models.logistic import LogisticRegression
from tabwright.models.pipeline import ClassifierPipeline, FittedPipeline
from tabwright.models.selection import compare_classifiers, cross_val_score, grid_search
from tabwright.models.training import TrainingSet
from tabwright.operators.splits import train_test_split
from tests import brute_force as plain
from tests.comparing import collect_sorted_rows

NUMERIC = ["a", "b", "c"]
FEATURES = Features(NUMERIC)


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal([0, 5, -2], [1, 2, 0.1], (600, 3)), columns=NUMERIC)
    pdf["kind"] = rng.choice(["x", "y", "z", None], len(pdf))
    margin = pdf.a - 0.4 * (pdf.b - 5) + (pdf.kind == "x")
    pdf["label"] = (rng.random(len(pdf)) < plain.sigmoid(margin)).astype(int)
    return pdf.reset_index(names="id")


@pytest.fixture(scope="module")
def rows(spark, sample):
    return spark.createDataFrame(sample)


def node_dict(model) -> dict:
    nodes = model.node_table().collect()
    return {r.node: (r.feature, r.threshold, r.class_counts) for r in nodes}


@pytest.mark.parametrize("penalize_intercept", [False, True])
@pytest.mark.parametrize(
    ("c", "penalty"), [(1.0, "l2"), (0.01, "l2"), (0.05, "l1"), (1e-4, "l1")]
)
def test_logistic_weights_satisfy_optimality_conditions(
    rows, sample, c, penalty, penalize_intercept
):
    model = LogisticRegression(c, penalty, penalize_intercept).fit(rows, FEATURES)
    weights = np.array(model.weights)
    x = plain.add_intercept(sample[NUMERIC])
    grad = c * x.T @ (sample.label - plain.sigmoid(x @ weights))
    penalized = np.r_[penalize_intercept, np.ones(3)]
    if penalty == "l2":
        assert_allclose(grad, weights * penalized, atol=1e-8)
    else:
        assert_allclose(
            grad[weights != 0], (np.sign(weights) * penalized)[weights != 0], atol=1e-8
        )
        assert (np.abs(grad[weights == 0]) <= 1).all() and (weights == 0).any()


def test_logistic_weights_match_mllib(rows):
    assembled_df = VectorAssembler(inputCols=NUMERIC, outputCol="features").transform(
        rows
    )
    estimator = MllibLogisticRegression(
        regParam=1 / 600, standardization=False, tol=1e-12
    )
    mllib_model = estimator.fit(assembled_df)
    model = LogisticRegression().fit(rows, FEATURES)
    assert_allclose(
        model.weights, [mllib_model.intercept, *mllib_model.coefficients], atol=1e-4
    )


def test_logistic_handles_separable_constant_and_large_magnitude_features(spark):
    df = spark.range(200).selectExpr(
        "id * 1e6 AS a", "3.0D AS b", "id % 2 AS c", "int(id > 99) AS label"
    )
    model = LogisticRegression().fit(df, FEATURES)
    assert model.weights[2] == pytest.approx(0, abs=1e-9)
    assert model.transform(df).where("predicted != label").count() == 0


@pytest.mark.parametrize(
    "settings", [LogisticRegression(), LogisticRegression(0.1, "l2", True)]
)
def test_wide_solver_matches_newton_solver(rows, monkeypatch, settings):
    newton_pipeline = ClassifierPipeline(
        settings, ["a", "b"], ["kind"], scale=False
    ).fit(rows)
    monkeypatch.setattr(logistic, "NEWTON_MAX_WIDTH", 2)
    wide_pipeline = ClassifierPipeline(settings, ["a", "b"], ["kind"], scale=False).fit(
        rows
    )
    assert_allclose(
        wide_pipeline.model.weights, newton_pipeline.model.weights, atol=1e-4
    )


@pytest.mark.parametrize("max_width", [1024, 2], ids=["narrow", "wide"])
def test_solvers_handle_degenerate_input_and_raise_on_nonconvergence(
    rows, monkeypatch, max_width
):
    monkeypatch.setattr(logistic, "NEWTON_MAX_WIDTH", max_width)
    assert LogisticRegression().fit(rows.where("id < 0"), FEATURES).weights == [0.0] * 4
    model = LogisticRegression().fit(rows.where("label = 1"), FEATURES)
    assert (
        np.isfinite(model.weights).all()
        and model.transform(rows).where("score < 0.999").isEmpty()
    )
    monkeypatch.setattr(logistic.newton, "MAX_PASSES", 1)
    monkeypatch.setattr(wide, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="no convergence"):
        LogisticRegression().fit(rows, FEATURES)


def test_tree_aggregation_sums_across_many_partitions(rows, sample, monkeypatch):
    monkeypatch.setattr(training, "MERGE_FAN_IN", 3)
    with TrainingSet(rows.repartition(20), FEATURES) as training_set:
        sums = training_set.total(lambda block: block.sums(np.ones(len(block))))
    assert_allclose(sums, [600, *sample[NUMERIC].sum()])


@pytest.mark.parametrize(
    ("column", "value"), [("a", "double('nan')"), ("label", "2"), ("label", "NULL")]
)
def test_fit_raises_on_invalid_training_rows(rows, column, value):
    bad_df = rows.selectExpr(
        f"* EXCEPT ({column})", f"if(id = 5, {value}, {column}) AS {column}"
    )
    with pytest.raises(PySparkException, match="training (features|labels) must be"):
        LogisticRegression().fit(bad_df, FEATURES)


def test_single_task_and_distributed_group_fits_match(rows):
    single_task = collect_sorted_rows(fit_per_group(rows, "kind", FEATURES))
    limit = sorted(row[1] for row in single_task)[0]
    distributed = collect_sorted_rows(
        fit_per_group(rows, "kind", FEATURES, rows_per_task=limit)
    )
    for expected, actual in zip(single_task, distributed, strict=True):
        assert expected[:3] == actual[:3]
        assert_allclose(
            [*expected[3], *expected[4:]], [*actual[3], *actual[4:]], atol=1e-9
        )
    assert [row[0] for row in single_task] == ["x", "y", "z"]


def test_lda_handles_singular_scatter_and_large_offsets(rows, sample):
    shifted_df = rows.selectExpr(
        "id", "a + 1e7 AS a", "b", "0.1D AS c", "coalesce(kind, 'w') AS kind", "label"
    )
    pipeline = ClassifierPipeline(LinearDiscriminant(), NUMERIC, ["kind"]).fit(
        shifted_df
    )
    x = pd.get_dummies(sample[["a", "b", "kind"]].fillna("w")).to_numpy(float)
    _, margins = plain.lda_margins(x, sample.label, x)
    actual = np.stack(
        pipeline.transform(shifted_df).toPandas().sort_values("id").margins
    )
    assert_allclose(np.diff(actual), np.diff(margins), atol=1e-6)


def test_rbf_svm_separates_concentric_circles(spark):
    circles_df = spark.range(1500).selectExpr(
        "id",
        "int(id % 2) AS label",
        "(1 + label) * cos(id) AS a",
        "(1 + label) * sin(id) AS b",
    )
    classifiers = {"svm": RbfSvm(n_landmarks=64), "logistic": LogisticRegression()}
    split_df = train_test_split(circles_df, "id", 0.2)
    result_df = compare_classifiers(split_df, classifiers, Features(["a", "b"]))
    accuracies = {row.model: row.accuracy for row in result_df.collect()}
    assert accuracies["svm"] > 0.99 and accuracies["logistic"] < 0.7


def descent_on(df, numeric_cols, epochs: int = 1, batches: int = 1) -> DescentHistory:
    with split_into_batches(df, Features(numeric_cols), "id", batches) as training_set:
        return run_gradient_descent(training_set, 0.2, epochs)


def test_first_gradient_descent_step_matches_known_weights(spark):
    df = spark.createDataFrame(
        [(1, 7.0, 3.2, 4.7, 1.4, 1), (2, 6.3, 3.3, 6.0, 2.5, 0)],
        ["id", *"abcd", "label"],
    )
    one_row = descent_on(df.where("id = 1"), list("abcd"))
    assert_allclose(one_row.model.weights, [0.025, 0.175, 0.08, 0.1175, 0.035])
    two_rows = descent_on(df, list("abcd"))
    assert_allclose(
        two_rows.model.weights, [0, 0.00875, -0.00125, -0.01625, -0.01375], atol=1e-15
    )


@pytest.mark.parametrize(
    ("n_rows", "epochs", "batches"),
    [(600, 1500, 1), (600, 30, 7), (20, 5, 20), (3, 4, 5)],
    ids=["full batch", "batches", "row by row", "empty batches"],
)
def test_gradient_descent_matches_reference(rows, sample, n_rows, epochs, batches):
    history = descent_on(rows.where(f"id < {n_rows}"), NUMERIC, epochs, batches)
    expected = plain.descent(
        sample[NUMERIC][:n_rows], sample.label[:n_rows], 0.2, epochs, batches
    )
    assert_allclose(
        np.column_stack([history.squared_errors, history.weights]), expected, rtol=1e-9
    )


def test_leaf_without_majority_class_abstains(spark):
    labels = [0, 0, 0, 1, 0, 0, 1, 2, 3]
    df = spark.createDataFrame(zip([0.0] * 4 + [1.0] * 5, labels), ["a", "label"])
    model = DecisionTree(3).fit(df, Features(["a"]), n_classes=4)
    assert model.transform(df).where("predicted = label").count() == 3
    assert model.transform(df).where("a = 1").first().indicators == [0, 0, 0, 0]
    plurality_model = replace(model, needs_majority=False)
    assert plurality_model.transform(df).where("predicted = label").count() == 5


def test_tree_splits_on_zero_gain(spark):
    x = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    y = np.array([0, 1, 1, 0])
    df = spark.createDataFrame(zip(*x.T.tolist(), y.tolist()), ["a", "b", "label"])
    model = DecisionTree(4).fit(df, Features(["a", "b"]))
    assert node_dict(model) == plain.tree(x, y, 4, 2)


@pytest.mark.parametrize(
    "settings",
    [
        DecisionTree(12, levels_per_shuffle=1),
        DecisionTree(5, rows_per_task=100, levels_per_shuffle=2),
    ],
    ids=["finished in tasks", "large nodes and many values"],
)
def test_tree_is_independent_of_task_limits(rows, sample, settings):
    x = sample[NUMERIC].to_numpy()
    y = sample.label.to_numpy()
    model = settings.fit(rows, FEATURES)
    expected = plain.tree(x, y, settings.max_depth, 2)
    assert node_dict(model) == expected
    counts = plain.leaf_counts(expected, x, settings.max_depth)
    actual = model.transform(rows).toPandas().sort_values("id")
    assert_allclose(actual.top_share, counts.max(axis=1) / counts.sum(axis=1))


@pytest.mark.parametrize(
    ("inline_nodes", "walked_nodes"),
    [(127, 1000), (0, 1000), (0, 9)],
    ids=["sql", "walk", "join"],
)
def test_tree_scoring_strategies_agree(
    spark, sample, monkeypatch, inline_nodes, walked_nodes
):
    monkeypatch.setattr(tree, "INLINE_NODES", inline_nodes)
    monkeypatch.setattr(tree, "WALKED_NODES", walked_nodes)
    x = sample[NUMERIC].to_numpy()
    y = sample.label.to_numpy()
    schema = "id int, x array<double>, label int"
    valid_df = spark.createDataFrame(zip(range(600), x.tolist(), y.tolist()), schema)
    arrays = [
        None,
        [],
        [1.0] * 2,
        [1.0] * 4,
        [1.0, None, 1.0],
        [1.0, 1.0, np.nan],
        [np.inf] * 3,
    ]
    malformed_df = spark.createDataFrame([(600, array, 0) for array in arrays], schema)
    model = DecisionTree(5).fit(valid_df, Features(NUMERIC, matrix="x"))
    actual = model.transform(valid_df.union(malformed_df)).toPandas().sort_values("id")
    counts = plain.leaf_counts(plain.tree(x, y, 5, 2), x, 5)
    assert_allclose(actual.top_share[:600], counts.max(axis=1) / counts.sum(axis=1))
    assert (
        actual[600:][["top_class", "top_share", "predicted", "indicators"]]
        .isna()
        .all(axis=None)
    )


@pytest.mark.parametrize("rows_per_task", [10_000, 100])
def test_tree_cross_validation_scores_match_reference(rows, sample, rows_per_task):
    deep_tree = DecisionTree(6, rows_per_task=rows_per_task, levels_per_shuffle=2)
    trees = {"2": replace(deep_tree, max_depth=2), "6": deep_tree}
    scoring = ["accuracy", "roc_auc"]
    x = sample[NUMERIC].to_numpy()
    y = sample.label.to_numpy()
    for row in cross_val_score(
        rows, trees, FEATURES, "id", 2, scoring=scoring
    ).collect():
        test = plain.folds(sample.id, 2) == row.fold
        depth = int(row.model)
        nodes = plain.tree(x[~test], y[~test], depth, 2)
        counts = plain.leaf_counts(nodes, x[test], depth)
        assert row.accuracy == plain.majority_accuracy(nodes, x[test], y[test], depth)
        assert row.roc_auc == pytest.approx(
            plain.roc_auc(counts[:, 1] / counts.sum(1), y[test])
        )


def test_grid_search_uses_requested_scoring_metric(rows, sample):
    grid = {"c": [0.001, 1], "penalty": ["l1", "l2"]}
    metric = "average_precision"
    search = grid_search(
        rows,
        LogisticRegression(),
        FEATURES,
        "id",
        2,
        scale=True,
        scoring=metric,
        param_grid=grid,
    )
    results = search.results.collect()
    test = plain.folds(sample.id, 2) == 0
    x = plain.standardize(sample[NUMERIC], ~test)
    for row in results:
        scores = plain.scores(
            x, plain.logistic(x[~test], sample.label[~test], row.c, row.penalty)
        )
        expected = plain.average_precision(scores[test], sample.label[test])
        assert row.fold_scores[0] == pytest.approx(expected)
    assert [search.best] == [
        {"c": r.c, "penalty": r.penalty} for r in results if r.is_best
    ]
    with pytest.raises(ValueError, match="cannot score"):
        cross_val_score(rows, LogisticRegression(), FEATURES, "id", scoring="luck")


def test_grid_search_supports_mixed_estimators_and_breaks_ties_by_order(rows):
    candidates = {
        "stump": DecisionTree(0),
        "first": LogisticRegression(),
        "second": LogisticRegression(),
    }
    search = grid_search(rows, candidates, FEATURES, "id", folds=3)
    ranks = search.results.select("candidate", "score_rank", "is_best").collect()
    assert ranks == [("stump", 3, False), ("first", 1, True), ("second", 1, False)]
    assert search.best == "first"
    assert_allclose(
        search.best_model.weights, LogisticRegression().fit(rows, FEATURES).weights
    )


@pytest.mark.parametrize(
    ("classifier", "categories"),
    [
        (LogisticRegression(), ["kind"]),
        (LinearDiscriminant(), ["kind"]),
        (RbfSvm(n_landmarks=32), ["kind"]),
        (DecisionTree(2), []),
    ],
    ids=lambda value: type(value).__name__,
)
def test_pipeline_save_and_load_preserves_predictions(
    spark, rows, tmp_path, classifier, categories
):
    fitted = ClassifierPipeline(
        classifier, NUMERIC, categories, scale=bool(categories)
    ).fit(rows)
    fitted.save(str(tmp_path / "model"))
    loaded = FittedPipeline.load(str(tmp_path / "model"))
    assert collect_sorted_rows(loaded.transform(rows)) == collect_sorted_rows(
        fitted.transform(rows)
    )


def test_classifier_pipeline_works_as_mllib_stage(rows, sample, tmp_path):
    interaction = SQLTransformer(statement="SELECT *, a * b AS ab FROM __THIS__")
    classifier = ClassifierPipeline(LogisticRegression(), ["ab"], scale=False)
    Pipeline(stages=[interaction, classifier]).fit(rows).save(str(tmp_path / "model"))
    actual = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(rows)
        .toPandas()
        .sort_values("id")
    )
    x = sample.a * sample.b
    assert_allclose(actual.score, plain.scores(x, plain.logistic(x, sample.label)))
