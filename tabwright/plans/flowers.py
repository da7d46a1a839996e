"""Binary classification of two similar flower classes with logistic models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, get, rank, when

from tabwright.functions.missing import all_finite, is_finite_array
from tabwright.functions.scoring import logistic_score, threshold_label
from tabwright.models.descent import run_gradient_descent, split_into_batches
from tabwright.models.evaluation import scorer_accuracies
from tabwright.models.features import Features
from tabwright.models.logistic import LogisticRegression
from tabwright.models.training import TrainingSet
from tabwright.operators.table import exclude_class, matrix_to_table, recode_values
from tabwright.sources.tables import create_local_table, read_table

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FEATURES = Features(MEASURES, discrete=True)
# Coefficients of the agreed reference model: the intercept, then one weight per feature.
FIXED_WEIGHTS = (14.43, 0.39, 0.51, -2.93, -2.41)
LEARNING_RATE = 0.2
EPOCHS = 1000
BATCHES = 10


def flower_two_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the features into columns, drop class 0, and label class 1 as 1 and class 2 as 0."""
    return to_two_class_table(read_table(spark, data_dir, "flowers"))


def flower_fixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flower with the fixed weights. Malformed rows get a null score."""
    scored = with_fixed_score(read_table(spark, data_dir, "flowers"))
    return scored.select("row_id", "target", "score", "predicted")


def flower_descent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full-batch gradient descent and return the error and weights for all 1000 epochs."""
    with _load_training_set(spark, data_dir) as training:
        return run_gradient_descent(training, LEARNING_RATE, EPOCHS).history(spark)


def flower_batched_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent on ten mini-batches in source order, needing a tenth of the epochs."""
    flowers = filter_valid_flowers(read_table(spark, data_dir, "flowers"))
    with split_into_batches(flowers, FEATURES, "row_id", BATCHES) as training:
        return run_gradient_descent(training, LEARNING_RATE, EPOCHS // BATCHES).history(
            spark
        )


def flower_scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic regression, fixed and gradient descent weights and their accuracy."""
    with _load_training_set(spark, data_dir) as training:
        (lr_model,) = LogisticRegression().fit_subsets(training)
        gd_model = run_gradient_descent(training, LEARNING_RATE, EPOCHS).model
    scorers = {
        "fitted": lr_model.weights,
        "given": FIXED_WEIGHTS,
        "descent": gd_model.weights,
    }
    scorers_df = create_local_table(
        spark, scorers.items(), "scorer string, weights array<double>"
    )
    metrics = scorer_accuracies(training.rows, FEATURES, scorers_df)
    weight_exprs = [f"weights[{i}] AS w{i}" for i in range(len(FIXED_WEIGHTS))]
    return metrics.selectExpr("scorer", *weight_exprs, "n_rows", "accuracy")


def coefficient_set_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate coefficient sets by accuracy on the flowers, skipping malformed sets."""
    candidates = read_table(spark, data_dir, "coefficient_sets").select(
        "set_id", "weights"
    )
    valid_sets = candidates.where(is_finite_array(col("weights"), len(FIXED_WEIGHTS)))
    metrics = scorer_accuracies(
        filter_valid_flowers(read_table(spark, data_dir, "flowers")),
        FEATURES,
        valid_sets,
    )
    rank_window = Window.orderBy(desc("n_right"))
    return metrics.drop("weights").withColumn("set_rank", rank().over(rank_window))


def to_two_class_table(flowers: DataFrame) -> DataFrame:
    """Drop class 0 and return one column per feature plus ``label``, with class 2 recoded as 0."""
    table = matrix_to_table(exclude_class(flowers, "target", 0), "features", MEASURES)
    return recode_values(table, "target", {2: 0}).withColumnRenamed("target", "label")


def filter_valid_flowers(flowers: DataFrame) -> DataFrame:
    """Return the :func:`to_two_class_table` rows that have a 0/1 label and finite features."""
    table = to_two_class_table(flowers.where(col("target").isin(1, 2)))
    return table.where(all_finite(table, MEASURES))


def with_fixed_score(flowers: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted``, both null unless a row has exactly four finite features."""
    is_valid = is_finite_array(col("features"), len(MEASURES))
    return (
        flowers.withColumns(
            {name: get("features", i) for i, name in enumerate(MEASURES)}
        )
        .withColumn("score", when(is_valid, logistic_score(MEASURES, FIXED_WEIGHTS)))
        .withColumn("predicted", threshold_label(col("score"), inclusive=False))
        .drop(*MEASURES)
    )


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet(
        filter_valid_flowers(read_table(spark, data_dir, "flowers")), FEATURES
    )
