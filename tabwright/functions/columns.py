"""Helpers for column name quoting, aliased SQL expressions, literals and bucketing."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
)

_MAX_NESTED_EDGES = 127
_FAN_OUT = 32
_MAX_LOOKUP_WIDTH = 64


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name, such as ``age_44.5``."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`column` to each name."""
    return [column(name) for name in names]


def aliased_exprs(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of aliases to SQL expressions into aliased columns."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from name-to-SQL mappings. Each step can reference earlier steps.

    SQL strings need far fewer JVM calls than ``Column`` arithmetic to build a wide plan.
    """
    names = df.columns
    for expressions in steps:
        projection = {name: quoted(name) for name in names}
        projection |= {
            name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
        }
        df, names = df.selectExpr(*projection.values()), list(projection)
    return df


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string that Catalyst constant-folds."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_literal(value, data_type: str = "double") -> str:
    """Format a number or string as a typed SQL literal. Doubles keep full precision."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"cast('{escaped}' AS {data_type})"


def bucket_index(value: str, edges: Sequence, element_type: str = "double") -> Column:
    """Count how many of the ascending ``edges`` are less than the SQL expression ``value``.

    Short edge lists compile to nested comparisons. For longer lists, every 32nd edge is searched
    first, then the value is ranked by sorting it with the next 31 edges. This deliberately avoids
    a lambda: Catalyst can miss a column that a lambda captures and copy a predicate on it to the
    wrong side of a join.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        edge = sql_literal(edges[mid], element_type)
        return f"if({value} > {edge}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    if len(edges) <= _MAX_NESTED_EDGES:
        return expr(build_search_sql(0, len(edges)))
    block_start = _FAN_OUT * bucket_index(
        value, edges[_FAN_OUT - 1 :: _FAN_OUT], element_type
    )
    block_edges = F.slice(
        array_literal(edges, element_type), block_start + 1, _FAN_OUT - 1
    )
    merged = sort_array(array_append(block_edges, expr(value)))
    return (
        block_start
        + call_function("array_position", merged, expr(value)).cast("int")
        - 1
    )


def one_hot_array(index: Column, width: int) -> Column:
    """One-hot encode ``index`` as an array of length ``width``. A null index gives all zeros."""
    if width <= _MAX_LOOKUP_WIDTH:
        lookup_table = [
            [int(position == row) for position in range(width)]
            for row in range(width + 1)
        ]
        return get(
            array_literal(lookup_table, "array<int>"), coalesce(index, lit(width))
        )
    padded_one_hot = array_literal([0] * width + [1] + [0] * width, "int")
    return F.slice(padded_one_hot, coalesce(width + 1 - index, lit(1)), width)
