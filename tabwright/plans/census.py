"""Jobs that predict a person's income bracket from census data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, map_from_arrays

from tabwright.functions.columns import array_literal
from tabwright.models.base import Classifier
from tabwright.models.discriminant import LinearDiscriminant
from tabwright.models.features import Features
from tabwright.models.kernel import RbfSvm
from tabwright.models.logistic import LogisticRegression
from tabwright.models.pipeline import ClassifierPipeline, FittedPipeline
from tabwright.models.selection import compare_classifiers, cross_val_score, grid_search
from tabwright.operators.curves import ScoreRanking
from tabwright.operators.encoding import Vocabulary, text_columns, with_class_label
from tabwright.operators.profile import missing_counts
from tabwright.operators.splits import find_holdout, stable_split, train_test_split
from tabwright.operators.table import drop_columns, drop_missing, head, union_with_tag
from tabwright.plans.csv_files import get_csv_schema, ingest_csv_table
from tabwright.session import run_concurrently
from tabwright.sources.csv import valid_records
from tabwright.sources.tables import create_local_table, read_table, spread
from tabwright.sources.workspace import Outputs

NUMERIC = ("age", "education_years", "capital_gain", "capital_loss", "hours_per_week")
TEXT = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "household_role",
    "sex",
    "home_country",
)
INCOMES = ("lower", "upper")
TEST_SIZE = 0.2
LINEAR_MODELS = {"lda": LinearDiscriminant(), "logistic": LogisticRegression()}


def census_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 25 records in source order."""
    return head(read_table(spark, data_dir, "census"), "row_id", 25)


def census_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values, to decide what needs cleaning."""
    return missing_counts(
        drop_columns(read_table(spark, data_dir, "census"), ["row_id"])
    )


def census_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the records, keeping assignments stable as more are loaded."""
    incomes = read_table(spark, data_dir, "census").select("row_id", "income")
    return stable_split(incomes, "row_id", TEST_SIZE)


def census_dummies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode income and one-hot encode every text feature.

    Returns the indicators as the ``dummies`` array and writes them as columns of table ``wide``.
    """
    census = drop_columns(read_table(spark, data_dir, "census"), ["fnlwgt"])
    vocabulary = Vocabulary.fit(census, text_columns(census))
    labelled = vocabulary.encode(census, ["income"], reject_unseen=False).drop("income")
    features = text_columns(labelled)
    outputs = Outputs(spark, "census_dummies", output_dir)
    outputs.write("wide", vocabulary.dummies(spread(labelled, "row_id"), features))
    encoded = vocabulary.encode(labelled, features, reject_unseen=False)
    dummies = vocabulary.indicators(features).alias("dummies")
    return encoded.select("row_id", *NUMERIC, "income_code", dummies)


def census_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in incoming files that do not appear in the existing table."""
    census = read_table(spark, data_dir, "census")
    incoming = valid_records(
        read_table(spark, data_dir, "census_csv"), get_csv_schema("census_csv")
    )
    unseen = Vocabulary.fit(census, text_columns(census)).unseen_values(
        incoming, "line_id"
    )
    return unseen.withColumnRenamed("n_rows", "n_records")


def census_income_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines and compare three scaled classifiers on the same 20% test set.

    Writes the loaded and rejected lines as ``records``.
    """
    outputs = Outputs(spark, "census_income_comparison", output_dir)
    records = _filter_valid_records(
        ingest_csv_table(spark, data_dir, "census_csv", outputs).records
    )
    vocabulary, split = _fit_vocabulary_and_split(records, "line_id")
    features = Features.of(NUMERIC, vocabulary)
    classifiers = {**LINEAR_MODELS, "svm": RbfSvm()}
    return compare_classifiers(
        vocabulary.encode(split), classifiers, features, scale=True
    ).select(
        "model",
        lit(features.width).alias("n_features"),
        "n_train",
        "n_test",
        "accuracy",
    )


def census_scaled_cross_validation(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, Classifier] = LINEAR_MODELS,
    scoring: Sequence[str] = ("accuracy", "roc_auc"),
) -> DataFrame:
    """Cross-validate scaled classifiers on the same five folds, fitting the scaler per fold."""
    records, features, _ = _load_encoded_census(spark, data_dir)
    return cross_val_score(
        records, models, features, "row_id", scale=True, scoring=scoring
    )


def census_svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Sequence[float] = (0.1, 1.0, 10.0),
    gamma_factors: Sequence[float] = (0.1, 1.0),
    scoring: str = "roc_auc",
) -> DataFrame:
    """Tune the scaled kernel SVM by five-fold cross-validation. Ties go to smaller hyperparameters.

    Gamma is the gamma factor divided by the number of features. Writes the best model, refitted on
    all valid records, with its encoder and scaler as ``model``.
    """
    records, features, vocabulary = _load_encoded_census(spark, data_dir)
    # Each row is used in dozens of kernel fits, so aggregating duplicates is worth the shuffle.
    features = replace(features, discrete=True)
    factor_by_gamma = {
        factor / features.width: float(factor) for factor in sorted(gamma_factors)
    }
    grid = {"c": sorted(map(float, costs)), "gamma": list(factor_by_gamma)}
    search = grid_search(
        records,
        RbfSvm(),
        features,
        "row_id",
        scale=True,
        scoring=scoring,
        param_grid=grid,
    )
    outputs = Outputs(spark, "census_svm_grid_search", output_dir)
    FittedPipeline(search.best_model, vocabulary).save(outputs.path("model"))
    factor = map_from_arrays(
        lit(list(factor_by_gamma)), lit(list(factor_by_gamma.values()))
    )[col("gamma")]
    return search.results.withColumn("gamma", factor).withColumnRenamed(
        "gamma", "gamma_factor"
    )


def census_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with incoming records, and keep the new model only if it improves ROC AUC.

    The ``current`` model is trained on the existing table, and the ``refreshed`` model also on 80%
    of the incoming records. Both are evaluated on the remaining 20%. Writes the ingested lines as
    ``records``, and the selected encoder, scaler and classifier as ``model``.
    """
    outputs = Outputs(spark, "census_model_refresh", output_dir)
    existing = _filter_valid_records(read_table(spark, data_dir, "census")).select(
        *NUMERIC, *TEXT, "label"
    )
    incoming = _filter_valid_records(
        ingest_csv_table(spark, data_dir, "census_csv", outputs).records
    )
    holdout = find_holdout(incoming, "line_id", TEST_SIZE)
    n_existing = existing.count()
    combined = existing.union(holdout.train(incoming).select(*existing.columns))
    n_train = {"current": n_existing, "refreshed": n_existing + holdout.n_train}

    fit = ClassifierPipeline(LogisticRegression(), NUMERIC, TEXT).fit
    pipelines = dict(
        zip(
            n_train,
            run_concurrently(spark, partial(fit, existing), partial(fit, combined)),
        )
    )
    scored = {
        name: p.transform(holdout.test(incoming)) for name, p in pipelines.items()
    }
    ranking = ScoreRanking.of(union_with_tag(scored, "model"), ["model"], stage=True)
    auc_by_model = dict(ranking.roc_summary().select("model", "roc_auc").collect())
    best_name = max(pipelines, key=lambda name: auc_by_model.get(name) or 0.0)
    pipelines[best_name].save(outputs.path("model"))
    rows = [
        (
            name,
            pipeline.model.features.width,
            n_train[name],
            holdout.n_test,
            auc_by_model.get(name),
        )
        for name, pipeline in pipelines.items()
    ]
    schema = (
        "model string, n_features int, n_train bigint, n_test bigint, roc_auc double"
    )
    return create_local_table(spark, rows, schema).withColumn(
        "is_kept", col("model") == best_name
    )


def census_lda_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid records with a scaler and linear discriminant fitted on 80% of them."""
    scored = _predict_all(spark, data_dir, LinearDiscriminant())
    return scored.select("row_id", "label", "is_test", "predicted")


def census_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid records with a scaler and logistic model fitted on 80% of them."""
    scored = _predict_all(spark, data_dir, LogisticRegression())
    return scored.select(
        "row_id", "label", "is_test", col("score").alias("p_upper"), "predicted"
    )


def census_rbf_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid records with a scaler and RBF-kernel SVM fitted on 80% of them."""
    scored = _predict_all(spark, data_dir, RbfSvm())
    return scored.select("row_id", "label", "is_test", "margin", "predicted")


def census_score_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic pipeline on the existing table, save it, and use it to score incoming files.

    Writes the encoder, scaler and classifier as ``model``.
    """
    records = _filter_valid_records(read_table(spark, data_dir, "census"))
    path = Outputs(spark, "census_score_new_files", output_dir).path("model")
    ClassifierPipeline(LogisticRegression(), NUMERIC, TEXT).fit(records).save(path)
    return score_lines(read_table(spark, data_dir, "census_csv"), path)


def score_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Score the valid census records in ``lines`` with a saved logistic pipeline."""
    pipeline = FittedPipeline.load(model_path)
    scored = pipeline.transform(valid_records(lines, get_csv_schema("census_csv")))
    income = get(array_literal(INCOMES, "string"), "predicted")
    return scored.select(
        "line_id", col("score").alias("p_upper"), income.alias("predicted")
    )


def _filter_valid_records(census: DataFrame) -> DataFrame:
    """Keep records with a known income and all numeric features. The upper bracket is label 1."""
    return with_class_label(drop_missing(census, NUMERIC), "income", INCOMES)


def _load_encoded_census(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Features, Vocabulary]:
    records = _filter_valid_records(read_table(spark, data_dir, "census"))
    vocabulary = Vocabulary.fit(records, TEXT)
    return vocabulary.encode(records), Features.of(NUMERIC, vocabulary), vocabulary


def _fit_vocabulary_and_split(
    records: DataFrame, key: str
) -> list[Vocabulary | DataFrame]:
    """Return the text feature vocabulary fitted on all records, and the records with ``is_test``."""
    return run_concurrently(
        records.sparkSession,
        lambda: Vocabulary.fit(records, TEXT),
        lambda: train_test_split(records, key, TEST_SIZE),
    )


def _predict_all(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    records = _filter_valid_records(read_table(spark, data_dir, "census"))
    vocabulary, split = _fit_vocabulary_and_split(records, "row_id")
    pipeline = ClassifierPipeline(classifier, NUMERIC, vocabulary)
    return pipeline.fit(split.where("NOT is_test")).transform(split)
