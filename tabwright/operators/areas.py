"""Area under the curve: trapezoidal integration, approximate ROC AUC and ranking by AUC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lead,
    percentile_approx,
    rank,
    when,
)

from tabwright.functions.columns import array_literal, column, columns
from tabwright.functions.exact import fraction_sort_key
from tabwright.operators.metrics import class_counts, select_outcomes

_POINTS_PER_BUCKET = 100_000


def rank_by_auc(summary_df: DataFrame) -> DataFrame:
    """Add ``auc_rank`` to a ROC summary, dropping models with a null AUC. Ties share a rank.

    The summary has only one row per model, so it is ranked in an unpartitioned window.
    """
    auc_sort_key = fraction_sort_key(col("half_wins"), col("half_pairs"))
    window = Window.orderBy(auc_sort_key.desc())
    return summary_df.where("roc_auc IS NOT NULL").withColumn(
        "auc_rank", rank().over(window)
    )


def trapezoid_area(
    curve_df: DataFrame, x: str, y: str, by: Sequence[str] = (), point: str = "point"
) -> DataFrame:
    """Compute the ``area`` under each group's curve with the trapezoidal rule.

    ``point`` must be a consecutive index, and ``x`` must be monotonic in it. Adjacent points are
    paired within buckets of bounded size. Each bucket's first point is duplicated into the previous
    bucket to cover the segment between them.
    """
    point_idx = column(point)
    bucket = floor(point_idx / _POINTS_PER_BUCKET)
    buckets = when(point_idx % _POINTS_PER_BUCKET == 0, array(bucket - 1, bucket))
    window = Window.partitionBy(*columns(by), "_stretch").orderBy(point_idx)
    width = lead(column(x)).over(window) - column(x)
    height = (lead(column(y)).over(window) + column(y)) / 2
    return (
        curve_df.withColumn("_stretch", explode(buckets.otherwise(array(bucket))))
        .withColumn("_piece", width * height)
        .groupBy(*columns(by))
        .agg(F.abs(F.sum("_piece")).alias("area"))
    )


def estimate_roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    max_error: float = 0.004,
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Return exact ``n_positive`` and ``n_negative``, and an ``auc_estimate`` within ``max_error``.

    One pass builds a quantile sketch of each class's scores, so only sketches are shuffled. Each
    class is then approximated by evenly spaced quantiles. Sketching and discretization each shift
    its CDF by at most a quarter of ``max_error``, regardless of ties or skew in the scores.
    """
    n_quantiles = round(2 / max_error)
    probabilities = array_literal(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "double"
    )
    is_positive = col("positive")

    def quantiles(condition: Column) -> Column:
        return percentile_approx(
            when(condition, col("score")), probabilities, 2 * n_quantiles
        )

    quantiles_df = (
        select_outcomes(df, by, score, label)
        .groupBy(*columns(by))
        .agg(
            *class_counts(),
            quantiles(is_positive).alias("high"),
            quantiles(~is_positive).alias("low"),
        )
    )

    def rank_sum_sql(tie_order: int) -> str:
        """Build SQL for the positive quantiles' rank sum, ranking ties last (1) or first (-1)."""
        merged = f"""sort_array(concat(
            transform(high, q -> struct(q, {tie_order} AS side)),
            transform(low, q -> struct(q, 0 AS side))))"""
        ranks = f"transform({merged}, (entry, place) -> abs(entry.side) * place)"
        return f"aggregate({ranks}, 0L, (total, place) -> total + place)"

    u_statistic = f"({rank_sum_sql(1)} + {rank_sum_sql(-1)}) / 2 - {n_quantiles * (n_quantiles - 1) // 2}"
    return quantiles_df.select(
        *columns(by),
        col("positives").alias("n_positive"),
        col("negatives").alias("n_negative"),
        expr(f"({u_statistic}) / {n_quantiles * n_quantiles} AS auc_estimate"),
    )
