"""Threshold sweeps. A single pass bins rows by the number of thresholds their score reaches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    when,
)

from tabwright.functions.columns import array_literal, columns, bucket_index
from tabwright.functions.exact import to_exact_integer
from tabwright.operators.metrics import class_counts, select_outcomes, with_rates

# Division gives the nearest double to each decimal; repeated addition accumulates rounding error.
PERCENT_STEPS = tuple(step / 100 for step in range(1, 100))
_COUNTS = ("tp", "fp", "fn", "tn")


def threshold_sweep(
    df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = PERCENT_STEPS,
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Compute confusion counts, ``tpr`` and ``fpr`` per group and ``threshold``.

    ``step`` is the 1-based index of the threshold.
    """
    return sweep_from_bins(sweep_bins(df, by, thresholds, score, label), by, thresholds)


def sweep_bins(
    df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = PERCENT_STEPS,
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and number of thresholds ``reached``.

    These counts are sufficient to compute a sweep, so they also serve as the streaming state.
    """
    reached = count_thresholds_reached(thresholds)
    return (
        select_outcomes(df, by, score, label)
        .groupBy(*columns(by), reached)
        .agg(*class_counts())
    )


def sweep_from_bins(
    bins: DataFrame, by: Sequence[str] = (), thresholds: Sequence[float] = PERCENT_STEPS
) -> DataFrame:
    """Compute the sweep from :func:`sweep_bins`. A group has at most ``len(thresholds) + 1`` bins.

    Without ``by``, the result has a row for every threshold, even if no input row was valid.
    """
    if not by:
        empty_bin = bins.sparkSession.sql(
            "SELECT 0 AS reached, 0L AS positives, 0L AS negatives"
        )
        bins = bins.unionByName(empty_bin)
    bin_window = Window.partitionBy(*columns(by)).orderBy("reached")
    following_window = bin_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last_bin = lead("reached").over(bin_window).isNull()
    # Each bin covers the steps after the previous bin; the last also covers those no score reaches.
    steps = (
        bins.withColumns(
            {
                "first_step": lag("reached", 1, 0).over(bin_window) + 1,
                "last_step": when(is_last_bin, len(thresholds)).otherwise(
                    col("reached")
                ),
                "tp": F.sum("positives").over(following_window),
                "fp": F.sum("negatives").over(following_window),
                "all_positives": F.sum("positives").over(group_window),
                "all_negatives": F.sum("negatives").over(group_window),
            }
        )
        .where("first_step <= last_step")
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .withColumns(
            {name: expr(f"if(step <= reached, {name}, 0)") for name in ("tp", "fp")}
        )
    )
    counts = steps.select(
        *columns(by),
        "step",
        element_at(array_literal(thresholds, "double"), col("step")).alias("threshold"),
        "tp",
        "fp",
        expr("all_positives - tp AS fn"),
        expr("all_negatives - fp AS tn"),
    )
    return with_rates(counts, "tpr", "fpr")


def accumulate_sweep_counts(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute cumulative counts by step, so each rate averages the thresholds up to that step."""
    cumulative_window = Window.partitionBy(*columns(by)).orderBy("step")
    cumulative_counts = sweep.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _COUNTS}
    )
    return with_rates(cumulative_counts, "tpr", "fpr")


def best_threshold(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first step maximizing Youden's J (``tpr - fpr``) per group with both classes."""
    tp, fp, fn, tn = (to_exact_integer(col(name)) for name in _COUNTS)
    # Rank by (tpr - fpr) times both class sizes, an integer, so comparisons are exact.
    rank_window = Window.partitionBy(*columns(by)).orderBy(
        (tp * tn - fp * fn).desc(), "step"
    )
    return (
        sweep.where("tpr IS NOT NULL AND fpr IS NOT NULL")
        .withColumn("_place", row_number().over(rank_window))
        .where("_place = 1")
        .drop("_place")
    )


def count_thresholds_reached(thresholds: Sequence[float]) -> Column:
    """Return ``reached``, the number of ascending thresholds at or below a finite ``score``."""
    if list(thresholds) != sorted(set(thresholds)):
        raise ValueError("thresholds must ascend")
    exclusive_bounds = [
        math.nextafter(threshold, -math.inf) for threshold in thresholds
    ]
    return bucket_index("score", exclusive_bounds).alias("reached")
