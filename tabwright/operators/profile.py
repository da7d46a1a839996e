"""Table profiling. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.functions.missing import present
from tabwright.operators.ordered import OrderedRows, compute_range_boundaries

# 2**14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
_SKETCH_BITS = 14


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def table_info(df: DataFrame) -> DataFrame:
    """Return the schema and non-missing counts, with one row per column.

    The result has ``position``, ``column_name``, ``data_type``, ``n_rows`` and ``n_present``.
    """
    return _aggregate_per_column(df, lambda value: [count(value).alias("n_present")])


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``n_missing``, ``n_rows`` and their ratio, ``missing_share``, for each column."""
    n_missing = col("n_rows") - col("n_present")
    return table_info(df).select(
        "column_name",
        n_missing.alias("n_missing"),
        "n_rows",
        try_divide(n_missing, col("n_rows")).alias("missing_share"),
    )


def cleaning_report(df: DataFrame, condition: Column) -> DataFrame:
    """Count rows and each column's non-missing values before and after applying a filter."""
    counts = _aggregate_per_column(
        df,
        lambda value: [
            count_if(condition).alias("rows_after"),
            count(value).alias("present_before"),
            count(when(condition, value)).alias("present_after"),
        ],
    )
    return counts.withColumnRenamed("n_rows", "rows_before")


def encoding_widths(df: DataFrame) -> DataFrame:
    """Return ``n_present`` and the approximate distinct count, ``width_estimate``, per column."""

    def build_aggregates(value: Column) -> list[Column]:
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return [
            count(value).alias("n_present"),
            least(hll_sketch_estimate(sketch), count(value)).alias("width_estimate"),
        ]

    return _aggregate_per_column(df, build_aggregates).select(
        "column_name", "n_present", "width_estimate"
    )


def distinct_values(df: DataFrame, name: str, key: str) -> DataFrame:
    """Return a column's distinct values, including missing, with ``position`` in first-seen order.

    The minimum key for each value is returned as ``first_<key>``.
    """
    first_key = f"first_{key}"
    values = df.groupBy(present(df, name).alias(name)).agg(
        F.min(column(key)).alias(first_key)
    )
    ordered = OrderedRows.of(values, first_key, edges=compute_range_boundaries(df, key))
    return ordered.numbered("position").select("position", column(name), first_key)


def category_counts(df: DataFrame, names: Sequence[str], key: str) -> DataFrame:
    """Return ``n_rows`` and ``first_<key>`` per ``column_name`` and non-null ``category``.

    Expects string columns. Also supports streaming DataFrames.
    """
    structs = [
        struct(lit(n).alias("column_name"), column(n).alias("category")) for n in names
    ]
    return (
        df.select(column(key), inline(array(*structs)))
        .where(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"), F.min(column(key)).alias(f"first_{key}"))
    )


def _aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[Column], list[Column]]
) -> DataFrame:
    """Return one row per column, applying ``build_aggregates`` to its non-missing values."""
    column_stats = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            expr("count(*) AS n_rows"),
            *build_aggregates(present(df, field.name)),
        )
        for position, field in enumerate(df.schema)
    ]
    return df.agg(array(*column_stats).alias("_columns")).select(inline("_columns"))
