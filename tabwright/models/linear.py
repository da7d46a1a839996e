"""Fitted linear classifiers that score rows with native Spark column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    struct,
    try_element_at,
)

from tabwright.functions.columns import array_literal, column
from tabwright.functions.scoring import linear_score, sigmoid, threshold_label
from tabwright.models.base import BlockModel
from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.sources.tables import create_local_table


@dataclass(frozen=True)
class LogisticModel(BlockModel):
    """A fitted logistic regression; ``weights`` has one entry per term, intercept first."""

    features: Features
    weights: Sequence[float]

    @property
    def score(self) -> Column:
        """The probability of class 1; null if a numeric feature is null."""
        return sigmoid(_margin(self.features, self.weights))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if the score is strictly above 0.5."""
        scored_df = df.withColumn("score", self.score)
        return scored_df.withColumn(
            "predicted", threshold_label(col("score"), inclusive=False)
        )

    def hits(self, block: Block) -> np.ndarray:
        return (self.margins(block) > 0) == block.label

    def margins(self, block: Block) -> np.ndarray:
        return block.margins(self.features.raw_weights(self.weights))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame of ``position``, ``term`` and ``coefficient``."""
        rows = zip(range(len(self.weights)), self.features.terms, self.weights)
        return create_local_table(
            spark, rows, "position int, term string, coefficient double"
        )


@dataclass(frozen=True)
class DiscriminantModel(BlockModel):
    """Predicts the class with the highest linear score, breaking ties by smallest class label."""

    features: Features
    classes: Sequence[int]
    weights: Sequence[Sequence[float]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the array ``margins``, in the order of ``classes``, and ``predicted``."""
        margins = array(*(_margin(self.features, weights) for weights in self.weights))
        max_position = expr("int(array_position(margins, array_max(margins)))")
        predicted = try_element_at(array_literal(self.classes, "int"), max_position)
        scored_df = df.withColumn("margins", margins.cast("array<double>"))
        return scored_df.withColumn("predicted", predicted)

    def margins(self, block: Block) -> np.ndarray:
        if len(self.classes) < 2:
            return np.zeros(len(block))
        return block.margins(
            self.features.raw_weights(np.subtract(*self.weights[::-1]))
        )

    def hits(self, block: Block) -> np.ndarray:
        if not self.classes:
            return np.zeros(len(block), bool)
        margins = [
            block.margins(self.features.raw_weights(weights))
            for weights in self.weights
        ]
        return np.take(self.classes, np.argmax(margins, axis=0)) == block.label


def stacked_scores(
    df: DataFrame,
    models: Mapping[str, LogisticModel],
    model_col: str,
    label_col: str = "label",
) -> DataFrame:
    """Score every row with every model in one scan, returning model name, ``score`` and label."""
    scores = [
        struct(lit(name).alias(model_col), model.score.alias("score"))
        for name, model in models.items()
    ]
    return df.select(inline(array(*scores)), column(label_col))


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid element-wise without overflow warnings."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700.0)))


def _margin(features: Features, weights: Sequence[float]) -> Column:
    """Build the linear predictor, with scaling folded in and category weights looked up by code."""
    raw_weights = features.raw_weights(weights).tolist()
    offset = len(features.numeric) + 1
    margin = linear_score(features.numbers, raw_weights[:offset])
    for code, (_, cardinality) in zip(features.codes, features.coded):
        category_weights = array_literal(
            raw_weights[offset : offset + cardinality], "double"
        )
        margin += coalesce(get(category_weights, code), lit(0.0))
        offset += cardinality
    return margin
