"""Jobs that train and evaluate models predicting affairs from marriage survey responses."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.missing import all_finite
from tabwright.models.features import Features
from tabwright.models.linear import LogisticModel, stacked_scores
from tabwright.models.logistic import LogisticRegression
from tabwright.models.pipeline import FittedPipeline
from tabwright.models.selection import fit_classifiers, grid_search, repeated_holdout
from tabwright.operators.areas import trapezoid_area
from tabwright.operators.curves import ScoreRanking, overlay_roc
from tabwright.operators.encoding import Vocabulary, with_class_label
from tabwright.operators.profile import table_info
from tabwright.operators.scaling import standard_scale
from tabwright.operators.splits import (
    Holdout,
    find_holdout,
    find_holdouts,
    split_balance,
    train_test_split,
)
from tabwright.operators.table import features_and_label, union_with_tag
from tabwright.plans.csv_files import ingest_csv_table
from tabwright.session import run_concurrently
from tabwright.sources.tables import create_local_table, read_table
from tabwright.sources.workspace import Outputs

ANSWERS = (
    "marriage_rating",
    "age",
    "years_married",
    "children",
    "religiosity",
    "education_years",
    "occupation_level",
    "spouse_occupation_level",
)
FAMILY = ("age", "children")
FEATURE_SETS = {
    "all": Features(ANSWERS, discrete=True),
    "age_children": Features(FAMILY, discrete=True),
}
PENALTIES = {
    "l1_0.01": LogisticRegression(c=0.01, penalty="l1", penalize_intercept=True),
    "l2_0.01": LogisticRegression(c=0.01, penalty="l2", penalize_intercept=True),
    "l2_1": LogisticRegression(c=1.0, penalty="l2", penalize_intercept=True),
}
METRIC_COLUMNS = (
    "tp",
    "fp",
    "fn",
    "tn",
    "accuracy",
    "precision",
    "average_precision",
    "roc_auc",
)
TEST_SIZE = 0.3
SEEDS = range(10)
# Model comparisons use the first split. The single-model report uses the last.
COMPARISON_SEED, REPORT_SEED = SEEDS[0], SEEDS[-1]


def survey_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each respondent's answers into a feature array, with the last column as label."""
    return features_and_label(read_table(spark, data_dir, "survey"), "row_id")


def survey_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 30% of the respondents to the test set."""
    labels = read_table(spark, data_dir, "survey").selectExpr(
        "row_id", "affair AS label"
    )
    return train_test_split(labels, "row_id", TEST_SIZE, COMPARISON_SEED)


def survey_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, class balance and overlap with the first split for ten seeded splits."""
    respondents = read_table(spark, data_dir, "survey")
    holdouts = find_holdouts(respondents, "row_id", TEST_SIZE, SEEDS)
    return split_balance(respondents, holdouts, "affair")


def survey_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training and test features using training set statistics."""
    respondents = read_table(spark, data_dir, "survey")
    split_df = train_test_split(respondents, "row_id", TEST_SIZE, COMPARISON_SEED)
    scaled_df = standard_scale(split_df, ANSWERS, fit_on=split_df.where("NOT is_test"))
    return scaled_df.select("row_id", "is_test", *ANSWERS)


def survey_numeric_dummies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode age and children, returning an indicator array for each.

    Writes the same values to the ``wide`` table as dummy columns such as ``age_44.5``.
    """
    family_df = read_table(spark, data_dir, "survey").select("row_id", *FAMILY)
    vocabulary = Vocabulary.fit(family_df, FAMILY)
    Outputs(spark, "survey_numeric_dummies", output_dir).write(
        "wide", vocabulary.dummies(family_df)
    )
    one_hot_cols = [
        vocabulary.indicators([name]).alias(f"{name}_dummies") for name in FAMILY
    ]
    return vocabulary.encode(family_df).select("row_id", *one_hot_cols)


def survey_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class probabilities and the predicted label for each test set respondent."""
    scored_df = _score_holdout(*_load_with_holdout(spark, data_dir, COMPARISON_SEED))
    return scored_df.selectExpr(
        "row_id", "label", "1 - score AS p_negative", "score AS p_positive", "predicted"
    )


def survey_repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout validation with ten seeds to show how test accuracy varies across splits."""
    respondents = filter_valid_respondents(read_table(spark, data_dir, "survey"))
    return repeated_holdout(
        respondents,
        LogisticRegression(),
        FEATURE_SETS["all"],
        "row_id",
        SEEDS,
        TEST_SIZE,
    )


def survey_penalized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients for each regularization setting to compare shrinkage and sparsity."""
    models = fit_classifiers(
        filter_valid_respondents(read_table(spark, data_dir, "survey")),
        PENALTIES,
        FEATURE_SETS["all"],
    )
    return union_with_tag(
        {name: model.coefficients(spark) for name, model in models.items()}, "setting"
    )


def survey_penalty_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the three regularization settings by five-fold cross-validation accuracy.

    Saves the best model, refitted on all valid respondents, as ``model``.
    """
    respondents = filter_valid_respondents(read_table(spark, data_dir, "survey"))
    search = grid_search(respondents, PENALTIES, FEATURE_SETS["all"], "row_id")
    outputs = Outputs(spark, "survey_penalty_grid_search", output_dir)
    FittedPipeline(search.best_model).save(outputs.path("model"))
    return search.results.selectExpr(
        "candidate AS setting",
        "mean_score",
        "array_min(fold_scores) AS worst_score",
        "score_rank",
        "is_best",
    )


def survey_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines, fit a logistic regression and return one row of test metrics.

    Writes ``records``, ``profile``, ``roc_curve``, ``pr_curve`` and ``report``.
    """
    outputs = Outputs(spark, "survey_model_report", output_dir)
    records = ingest_csv_table(spark, data_dir, "survey_csv", outputs).records
    respondents = filter_valid_respondents(records)
    holdout = find_holdout(respondents, "line_id", TEST_SIZE, REPORT_SEED)
    ranking = ScoreRanking.of(
        _score_holdout(respondents, holdout), stage=True
    ).sorted_once()
    report = ranking.summary().select(
        lit(holdout.n_train).cast("bigint").alias("n_train"),
        col("n_rows").alias("n_test"),
        *METRIC_COLUMNS,
    )
    output_tables = outputs.write_all(
        profile=profile_records(records),
        roc_curve=ranking.roc_curve(),
        pr_curve=ranking.pr_curve(),
        report=report,
    )
    return output_tables["report"]


def survey_feature_set_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a model using all features with one using age and children, on the same test set.

    Writes ``roc_curves`` and their ``areas``, and integrates each written curve to verify its AUC.
    """
    outputs = Outputs(spark, "survey_feature_set_comparison", output_dir)
    respondents, holdout = _load_with_holdout(spark, data_dir, COMPARISON_SEED)
    train_df = holdout.train(respondents)
    fit_tasks = [
        partial(LogisticRegression().fit, train_df, f) for f in FEATURE_SETS.values()
    ]
    models = dict(zip(FEATURE_SETS, run_concurrently(spark, *fit_tasks)))
    ranking = _rank(holdout.test(respondents), models, "feature_set")
    curves, auc_df = _write_roc_curves(ranking, outputs)
    curve_areas = trapezoid_area(curves, "fpr", "tpr", ["feature_set"])
    names_df = create_local_table(spark, zip(FEATURE_SETS), "feature_set string")
    return names_df.join(
        auc_df.join(curve_areas, "feature_set"), "feature_set", "left"
    ).select(
        "feature_set",
        lit(holdout.n_train).cast("bigint").alias("n_train"),
        lit(holdout.n_test).cast("bigint").alias("n_test"),
        "roc_auc",
        col("area").alias("curve_area"),
    )


def survey_regularization_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare weights and test ROC AUC for the three regularization settings on raw features.

    Writes the three ``roc_curves`` and their ``areas``.
    """
    outputs = Outputs(spark, "survey_regularization_study", output_dir)
    respondents, holdout = _load_with_holdout(spark, data_dir, COMPARISON_SEED)
    models = fit_classifiers(holdout.train(respondents), PENALTIES, FEATURE_SETS["all"])
    _, auc_df = _write_roc_curves(
        _rank(holdout.test(respondents), models, "setting"), outputs
    )
    weight_summary = create_local_table(
        spark,
        [
            (name, model.weights[0], model.weights.count(0.0))
            for name, model in models.items()
        ],
        "setting string, intercept double, zero_weights int",
    )
    return weight_summary.join(auc_df, "setting", "left").selectExpr(
        "setting",
        "coalesce(n_rows, 0) AS n_test",
        "intercept",
        "zero_weights",
        "roc_auc",
    )


def survey_dummy_regularization_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a test ROC curve per regularization setting, with age and children one-hot encoded."""
    test_df, models = fit_family_category_models(
        read_table(spark, data_dir, "survey"), "row_id"
    )
    return _rank(test_df, models, "setting").roc_curve(drop_intermediate=False)


def survey_threshold_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate 99 classification thresholds on the model's test set scores.

    Writes the threshold sweep and the exact ROC curve as ``roc_overlay``, plus ``pr_curve``.
    """
    outputs = Outputs(spark, "survey_threshold_study", output_dir)
    scored_df = _score_holdout(*_load_with_holdout(spark, data_dir, REPORT_SEED))
    ranking = ScoreRanking.of(scored_df, stage=True).sorted_once()
    sweep = ranking.sweep()
    outputs.write_all(
        roc_overlay=overlay_roc(ranking.roc_curve(), sweep), pr_curve=ranking.pr_curve()
    )
    return sweep.select("step", "threshold", "tpr", "fpr")


def filter_valid_respondents(
    df: DataFrame, required_cols: tuple[str, ...] = ANSWERS
) -> DataFrame:
    """Return respondents with a 0/1 ``affair`` label and finite values in ``required_cols``."""
    return with_class_label(df.where(all_finite(df, required_cols)), "affair", (0, 1))


def profile_records(records: DataFrame) -> DataFrame:
    """Return the data type and non-missing count of each field in the ingested records."""
    return table_info(records.drop("line_id", "file_name"))


def fit_family_category_models(
    respondents: DataFrame, key: str
) -> tuple[DataFrame, dict[str, LogisticModel]]:
    """Fit each penalty on one-hot encoded age and children, and return the test set and models."""
    valid_df = filter_valid_respondents(respondents, FAMILY)
    vocabulary = Vocabulary.fit(valid_df, FAMILY)
    encoded_df = vocabulary.encode(valid_df)
    holdout = find_holdout(valid_df, key, TEST_SIZE, COMPARISON_SEED)
    features = Features.of((), vocabulary, discrete=True)
    return holdout.test(encoded_df), fit_classifiers(
        holdout.train(encoded_df), PENALTIES, features
    )


def _load_with_holdout(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[DataFrame, Holdout]:
    respondents = filter_valid_respondents(read_table(spark, data_dir, "survey"))
    return respondents, find_holdout(respondents, "row_id", TEST_SIZE, seed)


def _score_holdout(respondents: DataFrame, holdout: Holdout) -> DataFrame:
    model = LogisticRegression().fit(holdout.train(respondents), FEATURE_SETS["all"])
    return model.transform(holdout.test(respondents))


def _rank(
    test_df: DataFrame, models: Mapping[str, LogisticModel], tag_col: str
) -> ScoreRanking:
    return ScoreRanking.of(
        stacked_scores(test_df, models, tag_col), [tag_col], stage=True
    )


def _write_roc_curves(
    ranking: ScoreRanking, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    auc_df = ranking.roc_summary().select(*ranking.by, "n_rows", "roc_auc")
    output_tables = outputs.write_all(roc_curves=ranking.roc_curve(), areas=auc_df)
    return output_tables["roc_curves"], output_tables["areas"]
