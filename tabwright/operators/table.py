"""Table preparation for modelling: selecting columns, filtering rows, recoding and previewing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, row_number, size, struct, when

from tabwright.functions.columns import column, columns, quoted
from tabwright.functions.missing import is_missing, present


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown name raises ``KeyError``."""
    unknown = sorted(set(names) - set(df.columns))
    if unknown:
        raise KeyError(f"no such columns: {unknown}")
    return df.drop(*names)


def assign_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Append a derived column, or overwrite an existing one at the same position."""
    return df.withColumn(name, value)


def feature_columns(df: DataFrame, key: str, target: str | None = None) -> list[str]:
    """Return all column names except the key and the target, which defaults to the last column."""
    return [name for name in df.columns if name not in (key, target or df.columns[-1])]


def assemble_features(df: DataFrame, names: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles, with null for missing values."""
    return array(*(present(df, name).cast("double") for name in names))


def features_and_label(df: DataFrame, key: str, target: str | None = None) -> DataFrame:
    """Select the key, the feature columns as a ``features`` array, and the target as ``label``."""
    features = assemble_features(df, feature_columns(df, key, target))
    label = column(target or df.columns[-1])
    return df.select(column(key), features.alias("features"), label.alias("label"))


def matrix_to_table(
    df: DataFrame, array_column: str, names: Sequence[str]
) -> DataFrame:
    """Replace an array column with one named column per element, converting NaN to null.

    Rows whose array does not have exactly one element per name are dropped.
    """
    elements = [
        f"nanvl(get({quoted(array_column)}, {position}), NULL) AS {quoted(name)}"
        for position, name in enumerate(names)
    ]
    quoted_columns = [quoted(name) for name in df.columns]
    column_index = df.columns.index(array_column)
    valid_df = df.where(size(column(array_column)) == len(names))
    return valid_df.selectExpr(
        *quoted_columns[:column_index], *elements, *quoted_columns[column_index + 1 :]
    )


def exclude_class(df: DataFrame, name: str, value) -> DataFrame:
    """Keep rows where the column differs from ``value``, including those where it is missing."""
    return df.where(~column(name).eqNullSafe(value))


def recode_values(df: DataFrame, name: str, mapping: Mapping) -> DataFrame:
    """Replace a column's mapped values simultaneously, leaving unmapped values unchanged."""
    value = recoded = column(name)
    for old, new in mapping.items():
        recoded = when(value == old, new).otherwise(recoded)
    return assign_column(df, name, recoded)


def missing_rows(df: DataFrame, name: str) -> DataFrame:
    """Return rows with a missing value in the named column."""
    return df.where(is_missing(df, name))


def drop_missing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the named columns."""
    for name in names:
        df = df.where(~is_missing(df, name))
    return df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Normalize missing values to null in every column."""
    return df.select(*(present(df, name).alias(name) for name in df.columns))


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by key, with their 0-based ``position``."""
    first_rows = df.orderBy(column(key)).limit(n)
    position = row_number().over(Window.orderBy(column(key))) - 1
    return first_rows.select(position.alias("position"), "*")


def tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by key, with their 0-based ``position`` in the full table."""
    key_desc = column(key).desc()
    last_rows = df.orderBy(key_desc).limit(n)
    position = lit(df.count()).cast("bigint") - row_number().over(
        Window.orderBy(key_desc)
    )
    return last_rows.select(position.alias("position"), "*").orderBy("position")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the ``order_by`` columns.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    latest = F.max(struct(*columns([*order_by, *other_columns]))).alias("_latest")
    deduplicated = (
        df.groupBy(*columns(key)).agg(latest).select(*columns(key), "_latest.*")
    )
    return select_columns(deduplicated, df.columns)


def union_with_tag(tables: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union tables with the same columns, recording each table's name in ``tag_column``."""
    result, *others = (
        df.select(lit(name).alias(tag_column), "*") for name, df in tables.items()
    )
    for other in others:
        result = result.unionByName(other)
    return result
