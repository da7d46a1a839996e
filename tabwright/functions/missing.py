"""Checks for missing and finite values. A value is missing if it is null or NaN."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, expr, isnan, size
from pyspark.sql.types import DoubleType, FloatType

from tabwright.functions.columns import column, quoted


def is_floating(df: DataFrame, name: str) -> bool:
    """Check whether the column is floating-point and can therefore contain NaN and infinities."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, so that all missing values are null."""
    if is_floating(df, name):
        return expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
    return column(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true where the column is null or NaN."""
    value = column(name)
    return value.isNull() | isnan(value) if is_floating(df, name) else value.isNull()


def is_finite(value: Column) -> Column:
    """Check that a value is finite, propagating nulls. NaN fails as Spark orders it above inf."""
    return (value > float("-inf")) & (value < float("inf"))


def all_finite(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a predicate that all named columns are finite. Supports Parquet predicate pushdown."""
    checks = [
        (
            f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"
            if is_floating(df, name)
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in names
    ]
    return expr(" AND ".join(checks) or "true")


def is_finite_array(values: Column, length: int) -> Column:
    """Return a predicate that matches arrays of exactly ``length`` finite numbers."""
    # array_contains returns null rather than false if an element is null, so a filter drops the row.
    return (
        (size(values) == length)
        & ~array_contains(values, float("-inf"))
        & (array_max(values) < float("inf"))
    )
