"""Exact search for the split that minimizes row-weighted Gini impurity.

Every midpoint between adjacent feature values is a candidate threshold. Minimizing weighted
impurity is equivalent to maximizing the *purity* ``sum(left**2) / n_left + sum(right**2) / n_right``
of the class counts. Ties are broken by the first feature, then by the lowest threshold.

The search runs on histograms of class counts per feature and value. :func:`best_splits` searches
many nodes in a DataFrame, while :func:`best_split` searches a single node within a task.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions.columns import aliased_exprs
from tabwright.operators.ordered import OrderedRows


class Histogram(NamedTuple):
    """Class counts, where ``counts[label, i, j]`` rows have ``values[i, j]`` in ``features[i]``.

    Observed values are sorted in ascending order along ``j``; all other entries have zero counts.
    """

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray


def count_column_names(n_classes: int) -> list[str]:
    """Return the names of the class count columns in a histogram table."""
    return [f"n{label}" for label in range(n_classes)]


def best_splits(
    partial_df: DataFrame, n_classes: int, edges: Sequence[float]
) -> DataFrame:
    """Merge the per-task partial histograms and find the best split per ``tree`` and ``node``.

    ``edges`` range-partition features with too many values for one task. Returns ``feature``,
    ``threshold`` and the left child's class counts. Nodes with only constant features are omitted.
    """
    count_cols = count_column_names(n_classes)
    histogram_df = partial_df.groupBy("tree", "node", "feature", "value").agg(
        *aliased_exprs({n: f"sum({n})" for n in count_cols})
    )
    left = [f"left_{n}" for n in count_cols]
    right = [f"({name}_total - {name})" for name in left]
    candidates_df = (
        OrderedRows.of(histogram_df, "value", ["tree", "node", "feature"], edges=edges)
        .with_next_key("above")
        .running_sums(dict(zip(left, count_cols)))
        .where("above IS NOT NULL")
    )
    purity = " + ".join(
        f"({' + '.join(f'double({n}) * {n}' for n in side)}) / ({' + '.join(side)})"
        for side in (left, right)
    )
    threshold = "if(value / 2 + above / 2 < above, value / 2 + above / 2, value)"
    split = f"struct(-({purity}) AS rank, feature, {threshold} AS threshold, {', '.join(left)})"
    best_df = candidates_df.groupBy("tree", "node").agg(expr(f"min({split}) AS best"))
    return best_df.select("tree", "node", "best.*").drop("rank")


def best_split(histograms: Iterable[Histogram]) -> tuple[int, float] | None:
    """Return the same feature and threshold as :func:`best_splits`, or None if no split exists."""
    best, best_purity = None, 0.0
    for features, values, counts in histograms:
        left = counts.cumsum(axis=2, dtype=float)
        right = left[:, :, -1:] - left
        with np.errstate(invalid="ignore"):
            purity = (left * left).sum(0) / left.sum(0) + (right * right).sum(
                0
            ) / right.sum(0)
        # Purity is NaN when either side is empty; fmax replaces it with 0.
        i, j = divmod(int(np.fmax(purity, 0.0).argmax()), purity.shape[1])
        if purity[i, j] > best_purity:
            n_empty_bins = counts[:, i, j + 1 :].any(axis=0).argmax()
            lower = values[i, j]
            upper = values[i, j + 1 + n_empty_bins]
            midpoint = lower / 2 + upper / 2
            best = (features[i], midpoint if midpoint < upper else lower)
            best_purity = purity[i, j]
    return best
