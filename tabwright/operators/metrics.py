"""Point metrics, each computed in one aggregation per ``by`` group. A zero denominator gives null.

Score metrics use the rows with a finite score and a non-null label. Label 1 is positive and any
other label is negative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from tabwright.functions.columns import column, columns, aliased_exprs
from tabwright.functions.missing import is_finite

_RATES = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision": "try_divide(tp, tp + fp)",
    "tpr": "try_divide(tp, tp + fn)",
    "fpr": "try_divide(fp, fp + tn)",
}


def filter_evaluable_rows(
    df: DataFrame, score: str = "score", label: str = "label"
) -> DataFrame:
    """Return the rows with a finite score and a non-null label."""
    return df.where(is_finite(column(score)) & column(label).isNotNull())


def select_outcomes(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Select the grouping columns, ``score`` and a ``positive`` flag from the evaluable rows."""
    return filter_evaluable_rows(df, score, label).select(
        *columns(by),
        column(score).cast("double").alias("score"),
        (column(label) == 1).alias("positive"),
    )


def class_counts() -> list[Column]:
    """Return aggregates that count ``positives`` and ``negatives`` over :func:`select_outcomes`."""
    return aliased_exprs(
        {"positives": "count_if(positive)", "negatives": "count_if(NOT positive)"}
    )


def confusion_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Compute the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``.

    A score at or above the threshold is a positive prediction. Supports streaming DataFrames.
    """
    predicted_positive = col("score") >= threshold
    actual_positive = col("positive")
    return (
        select_outcomes(df, by, score, label)
        .groupBy(*columns(by))
        .agg(
            count_if(predicted_positive & actual_positive).alias("tp"),
            count_if(predicted_positive & ~actual_positive).alias("fp"),
            count_if(~predicted_positive & actual_positive).alias("fn"),
            count_if(~predicted_positive & ~actual_positive).alias("tn"),
        )
    )


def with_rates(counts_df: DataFrame, *names: str) -> DataFrame:
    """Add the named rates (default: ``accuracy``, ``precision``, ``tpr`` and ``fpr``)."""
    return counts_df.withColumns({name: expr(_RATES[name]) for name in names or _RATES})


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    predicted: str = "predicted",
    label: str = "label",
) -> DataFrame:
    """Compute ``n_rows``, ``n_right`` (predictions that match the label) and ``accuracy``.

    On arrays of indicators this is subset accuracy: every element has to match.
    """
    n_rows = count("*")
    n_correct = count_if(column(predicted) == column(label))
    return df.groupBy(*columns(by)).agg(
        n_rows.alias("n_rows"),
        n_correct.alias("n_right"),
        try_divide(n_correct, n_rows).alias("accuracy"),
    )
