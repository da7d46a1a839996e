"""Classification of handwritten digits from 8x8 images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
)

from tabwright.functions.columns import one_hot_array
from tabwright.functions.missing import is_finite_array
from tabwright.models.discriminant import LinearDiscriminant
from tabwright.models.features import Features
from tabwright.models.growing import DecisionTree
from tabwright.models.pipeline import FittedPipeline
from tabwright.models.selection import cross_val_score, grid_search
from tabwright.operators.encoding import Vocabulary
from tabwright.operators.metrics import accuracy
from tabwright.operators.scaling import scaler_statistics
from tabwright.operators.splits import find_holdout, kfold_assign, train_test_split
from tabwright.operators.table import matrix_to_table, union_with_tag, tail
from tabwright.sources.tables import read_table
from tabwright.sources.workspace import Outputs

N_DIGITS = 10
PIXELS = tuple(f"pixel_{position}" for position in range(64))
FEATURES = Features(PIXELS, matrix="pixels")
TEST_SIZE = 0.3
TREE = DecisionTree(max_depth=5)
SEARCHED_DEPTHS = range(1, 20)


def digit_pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the pixel array into numbered columns for tools that cannot read arrays."""
    return matrix_to_table(read_table(spark, data_dir, "digits"), "pixels", PIXELS)


def digit_label_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five labels with their positions in source order."""
    return tail(
        read_table(spark, data_dir, "digits").select("row_id", "target"), "row_id"
    )


def digit_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the images to five contiguous folds to keep each writer's images together."""
    return kfold_assign(
        read_table(spark, data_dir, "digits").select("row_id"), "row_id"
    )


def digit_label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the label over the observed classes, for use as a multi-output target."""
    labels = read_table(spark, data_dir, "digits").select("row_id", "target")
    vocabulary = Vocabulary.fit(labels, ["target"])
    indicators = vocabulary.indicators(["target"]).alias("indicators")
    return vocabulary.encode(labels).select("row_id", "target", indicators)


def digit_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's mean and standard deviation, which reveals zero-variance pixels."""
    images = read_table(spark, data_dir, "digits").where(size("pixels") == len(PIXELS))
    return scaler_statistics(images, col("pixels"), len(PIXELS))


def digit_train_test_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the images 70/30 and return the row count and pixel sum per split and digit.

    Writes ``train`` and ``test``, each with ``row_id``, ``pixels`` and ten ``indicators``.
    """
    outputs = Outputs(spark, "digit_train_test_tables", output_dir)
    indicators = one_hot_array(col("target"), N_DIGITS).alias("indicators")
    images = _load_valid_digits(spark, data_dir).select("row_id", "pixels", indicators)
    holdout = find_holdout(images, "row_id", TEST_SIZE)
    splits = outputs.write_all(train=holdout.train(images), test=holdout.test(images))
    return (
        union_with_tag(splits, "side")
        .groupBy("side", expr("int(array_position(indicators, 1)) - 1 AS digit"))
        .agg(
            count("*").alias("n_rows"),
            expr(
                "sum(aggregate(pixels, 0D, (ink, pixel) -> ink + pixel)) AS total_ink"
            ),
        )
    )


def digit_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 decision tree on all valid images and return its nodes."""
    tree = TREE.fit(_load_valid_digits(spark, data_dir), FEATURES, "target", N_DIGITS)
    return tree.node_table().withColumnRenamed("feature", "pixel")


def digit_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ten indicators for the 30% test set with a depth-5 tree and flag exact matches."""
    split = train_test_split(_load_valid_digits(spark, data_dir), "row_id", TEST_SIZE)
    tree = TREE.fit(split.where("NOT is_test"), FEATURES, "target", N_DIGITS)
    all_match = col("indicators") == one_hot_array(col("target"), N_DIGITS)
    return tree.transform(split.where("is_test")).select(
        "row_id",
        "target",
        "top_class",
        "top_share",
        "indicators",
        all_match.alias("all_match"),
    )


def digit_tree_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the depth-5 tree's holdout accuracy for multi-output and single-label prediction.

    The ``indicators`` rule requires all ten indicators to match, so a leaf without a majority class
    is always wrong. The ``top_class`` rule predicts the leaf's most frequent digit.
    """
    rules = {
        "indicators": col("indicators"),
        "top_class": one_hot_array(col("top_class"), N_DIGITS),
    }
    prediction_by_rule = map_from_arrays(lit(list(rules)), array(*rules.values()))
    predictions = digit_tree_predictions(spark, data_dir).select(
        explode(prediction_by_rule).alias("rule", "predicted"),
        one_hot_array(col("target"), N_DIGITS).alias("label"),
    )
    return accuracy(predictions, ["rule"])


def digit_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a depth-5 tree on five folds by exact-match accuracy over ten indicators."""
    images = _load_valid_digits(spark, data_dir)
    return cross_val_score(
        images, TREE, FEATURES, "row_id", label="target", n_classes=N_DIGITS
    )


def digit_lda_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a ten-class LDA model on the same five folds as the tree, for comparison."""
    images = _load_valid_digits(spark, data_dir)
    lda = LinearDiscriminant()
    return cross_val_score(
        images, lda, FEATURES, "row_id", label="target", n_classes=N_DIGITS
    )


def digit_tree_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate and rank tree depths 1 to 19.

    Refits the tree with the best depth on all valid images and saves it as ``model``.
    """
    images = _load_valid_digits(spark, data_dir)
    param_grid = {"max_depth": SEARCHED_DEPTHS}
    search = grid_search(
        images,
        TREE,
        FEATURES,
        "row_id",
        label="target",
        n_classes=N_DIGITS,
        param_grid=param_grid,
    )
    outputs = Outputs(spark, "digit_tree_grid_search", output_dir)
    FittedPipeline(search.best_model).save(outputs.path("model"))
    return search.results


def _load_valid_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the images that have a label from 0 to 9 and exactly 64 finite pixels."""
    labeled = read_table(spark, data_dir, "digits").where(
        col("target").between(0, N_DIGITS - 1)
    )
    return labeled.where(is_finite_array(col("pixels"), len(PIXELS)))
