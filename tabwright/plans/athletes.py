"""Jobs that clean the athletes table and predict sex from body size and medal counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tabwright.functions.missing import all_finite, is_missing
from tabwright.models.discriminant import LinearDiscriminant
from tabwright.models.features import Features
from tabwright.models.grouped import fit_per_group
from tabwright.models.growing import DecisionTree
from tabwright.models.logistic import LogisticRegression
from tabwright.models.pipeline import ClassifierPipeline
from tabwright.models.selection import compare_classifiers
from tabwright.operators.curves import ScoreRanking
from tabwright.operators.encoding import Vocabulary, code_column, with_class_label
from tabwright.operators.profile import cleaning_report, distinct_values
from tabwright.operators.splits import find_holdout, train_test_split
from tabwright.operators.table import (
    drop_columns,
    drop_missing,
    missing_rows,
    nan_to_null,
    select_columns,
)
from tabwright.plans.csv_files import ingest_csv_table
from tabwright.sources.tables import read_table
from tabwright.sources.workspace import Outputs

MEASUREMENTS = ("height", "weight")
NUMERIC = (*MEASUREMENTS, "gold", "silver", "bronze")
FEATURES = Features(NUMERIC, discrete=True)
ONE_HOT = ("nationality", "height", "weight", "sport", "gold", "silver", "bronze")
SEXES = ("female", "male")
TEST_SIZE = 0.3


def athlete_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into a typed table, converting missing-value tokens to null.

    Writes ``records``, where invalid lines are quarantined with file, line number and reason.
    """
    outputs = Outputs(spark, "athlete_csv_load", output_dir)
    return ingest_csv_table(spark, data_dir, "athletes_csv", outputs).records.drop(
        "file_name"
    )


def athlete_missing_height_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records with a missing height, for inspection or repair."""
    return nan_to_null(missing_rows(read_table(spark, data_dir, "athletes"), "height"))


def athlete_distinct_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct heights, including missing, in first-seen order."""
    return distinct_values(read_table(spark, data_dir, "athletes"), "height", "row_id")


def athlete_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop athletes with a missing height or weight, and select the columns the models use."""
    cleaned = drop_missing(read_table(spark, data_dir, "athletes"), MEASUREMENTS)
    return select_columns(cleaned, ["row_id", *ONE_HOT, "sex"])


def athlete_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-missing values before and after dropping rows missing height or weight."""
    athletes = drop_columns(read_table(spark, data_dir, "athletes"), ["row_id"])
    return _cleaning_report(athletes).drop("position", "data_type")


def athlete_label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode sex, nationality and sport as indices into their sorted distinct values.

    Writes the mapping as ``vocabulary``, which can be loaded to encode other rows.
    """
    athletes = read_table(spark, data_dir, "athletes")
    vocabulary = Vocabulary.fit(athletes, ["sex", "nationality", "sport"])
    vocabulary.save(
        Outputs(spark, "athlete_label_encode", output_dir).path("vocabulary")
    )
    return vocabulary.encode(athletes).select(
        "row_id", *map(code_column, vocabulary.sizes)
    )


def athlete_one_hot_sparse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode seven columns of the cleaned table, numeric ones included, as a sparse one-hot matrix.

    Writes the column and value for each feature index as ``vocabulary``.
    """
    cleaned = athlete_drop_missing(spark, data_dir)
    vocabulary = Vocabulary.fit(cleaned, ONE_HOT)
    vocabulary.save(
        Outputs(spark, "athlete_one_hot_sparse", output_dir).path("vocabulary")
    )
    return vocabulary.encode(cleaned).select(
        "row_id",
        lit(vocabulary.width).alias("width"),
        vocabulary.hot_positions().alias("hot_positions"),
    )


def athlete_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default logistic model on all valid athletes and return its intercept and weights."""
    athletes = _filter_valid_athletes(read_table(spark, data_dir, "athletes"), NUMERIC)
    return LogisticRegression().fit(athletes, FEATURES).coefficients(spark)


def athlete_per_sport_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per sport, because the effect of body size varies by sport."""
    athletes = _filter_valid_athletes(read_table(spark, data_dir, "athletes"), NUMERIC)
    return fit_per_group(athletes, "sport", FEATURES).withColumnRenamed(
        "n_positive", "n_male"
    )


def athlete_one_hot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on the one-hot matrix of 70% of the athletes, and score both splits."""
    athletes = _filter_valid_athletes(
        read_table(spark, data_dir, "athletes"), MEASUREMENTS
    )
    split = train_test_split(athletes, "row_id", TEST_SIZE)
    pipeline = ClassifierPipeline(LogisticRegression(), categories=ONE_HOT, scale=False)
    scored = pipeline.fit(split.where("NOT is_test")).transform(split)
    return scored.select("row_id", "label", "is_test", col("score").alias("p_male"))


def athlete_sparse_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the one-hot matrix as sparse vectors, and compare three classifiers trained on it.

    Writes ``matrix``, whose ``features`` column works with any MLlib estimator, and
    ``vocabulary``, which holds the column and value for each feature index.
    """
    outputs = Outputs(spark, "athlete_sparse_model_comparison", output_dir)
    athletes = _filter_valid_athletes(
        read_table(spark, data_dir, "athletes"), MEASUREMENTS
    )
    vocabulary = Vocabulary.fit(athletes, ONE_HOT)
    vocabulary.save(outputs.path("vocabulary"))
    vectors = vocabulary.sparse_vectors(train_test_split(athletes, "row_id", TEST_SIZE))
    split_name = expr("if(is_test, 'test', 'train') AS side")
    matrix = outputs.write(
        "matrix", vectors.select("row_id", "label", split_name, "features")
    )

    classifiers = {
        "logistic": LogisticRegression(),
        "lda": LinearDiscriminant(),
        "tree": DecisionTree(max_depth=5, needs_majority=False),
    }
    features = Features.of((), vocabulary, one_hot="features")
    split = matrix.withColumn("is_test", col("side") == "test")
    n_entries = sum(matrix.agg(*map(count, features.codes)).first())
    return compare_classifiers(split, classifiers, features).select(
        "model",
        lit(vocabulary.width).alias("width"),
        lit(n_entries).cast("bigint").alias("n_entries"),
        "n_test",
        "accuracy",
    )


def athlete_sex_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest, profile and clean raw CSV lines, fit a logistic model and report its test ROC AUC.

    Writes ``records``, the ``profile`` before and after cleaning, the ``roc_curve`` and its
    ``area``.
    """
    outputs = Outputs(spark, "athlete_sex_classifier", output_dir)
    records = ingest_csv_table(spark, data_dir, "athletes_csv", outputs).records
    athletes = _filter_valid_athletes(records, NUMERIC)
    holdout = find_holdout(athletes, "line_id", TEST_SIZE)
    model = LogisticRegression().fit(holdout.train(athletes), FEATURES)
    ranking = ScoreRanking.of(model.transform(holdout.test(athletes)), stage=True)
    output_tables = outputs.write_all(
        profile=_cleaning_report(records.drop("line_id", "file_name")),
        roc_curve=ranking.roc_curve(),
        area=ranking.roc_summary().select("n_rows", "roc_auc"),
    )

    counts = {row.column_name: row for row in output_tables["profile"].collect()}
    n_records = counts["height"].rows_before
    metrics = {
        "n_records": n_records,
        **{
            f"missing_{c}": n_records - counts[c].present_before
            for c in (*MEASUREMENTS, "sport")
        },
        "n_measured": counts["height"].rows_after,
        "n_train": holdout.n_train,
    }
    return output_tables["area"].select(
        *(lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        col("n_rows").alias("n_test"),
        "roc_auc",
    )


def _filter_valid_athletes(
    athletes: DataFrame, required_columns: tuple[str, ...]
) -> DataFrame:
    """Keep athletes of known sex with finite values in the required columns, labelled 1 if male."""
    return with_class_label(
        athletes.where(all_finite(athletes, required_columns)), "sex", SEXES
    )


def _cleaning_report(athletes: DataFrame) -> DataFrame:
    has_measurements = ~is_missing(athletes, "height") & ~is_missing(athletes, "weight")
    return cleaning_report(athletes, has_measurements)
