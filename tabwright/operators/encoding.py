"""Categorical encoding: integer codes, 0/1 dummy columns and sparse one-hot vectors.

A :class:`Vocabulary` is fitted once and then applied to any DataFrame. Each column's distinct
values get the codes 0 to k-1 in ascending order, with strings sorted by code point.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    raise_error,
    struct,
    transform,
    try_element_at,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.functions.columns import (
    array_literal,
    column,
    columns,
    one_hot_array,
    quoted,
)
from tabwright.functions.missing import present
from tabwright.operators.joins import join_lookup
from tabwright.operators.ordered import OrderedRows
from tabwright.operators.profile import category_counts
from tabwright.sources.tables import collect_at_most, create_local_table
from tabwright.sources.workspace import materialize

# Vocabularies of up to this many values are collected to the driver. Larger ones stay distributed.
MAX_INLINE_VALUES = 4096
# Map lookups in Spark are linear scans, so columns above this cardinality are encoded with a join.
_MAX_MAPPED_VALUES = 64
CATEGORY_TYPES = (
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
)


def code_column(name: str) -> str:
    """Return the name of the column that holds the category codes for column ``name``."""
    return f"{name}_code"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of categorical columns, indexed consecutively from 0 across columns.

    ``table`` has one row per value, with its ``position``, its ``column_name`` and a struct
    ``value`` in which that column's field is set. ``levels`` holds the same values per column
    if the vocabulary is small enough to collect to the driver.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    levels: Mapping[str, Sequence] | None

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], max_inline: int = MAX_INLINE_VALUES
    ) -> "Vocabulary":
        """Find the distinct values of the named columns in one pass. Missing values get no code."""
        for name in names:
            if df.schema[name].dataType.simpleString() not in CATEGORY_TYPES:
                raise TypeError(f"{name} has a type that cannot be a category")
        values_df = (
            df.select(*(present(df, name).alias(name) for name in names))
            .groupingSets([[col] for col in columns(names)], *columns(names))
            .count()
            .selectExpr(*map(quoted, names))
            .where(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in names))
        )
        rows = collect_at_most(values_df, max_inline)
        if rows is not None:
            return cls._of_rows(df.sparkSession, values_df.schema, rows)
        return cls._of_table(
            materialize(_assign_category_codes(values_df), "vocabulary")
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, max_inline: int = MAX_INLINE_VALUES
    ) -> "Vocabulary":
        """Read a vocabulary written by :meth:`save`."""
        vocab_df = spark.read.parquet(path)
        values_df = vocab_df.select("value.*")
        rows = collect_at_most(values_df, max_inline)
        if rows is not None:
            return cls._of_rows(spark, values_df.schema, rows)
        return cls._of_table(vocab_df)

    def save(self, path: str) -> None:
        """Write :attr:`table` as Parquet to a new path."""
        (self.table if self.levels is None else self.table.coalesce(1)).write.parquet(
            path
        )

    @property
    def width(self) -> int:
        """The total number of categories across all columns."""
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The position of each column's first value."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    def encode(
        self,
        df: DataFrame,
        names: Iterable[str] | None = None,
        reject_unseen: bool = True,
    ) -> DataFrame:
        """Add ``<name>_code`` for the named columns (default: all). Missing values map to null.

        A value not seen during fitting fails the job, or maps to null if ``reject_unseen`` is false.
        """
        for name in self.sizes if names is None else names:
            value = present(df, name)
            code_col = code_column(name)
            df = self._with_code(df, name, code_col)
            if reject_unseen:
                message = concat(
                    lit(f"{name} has an unseen value: "), value.cast("string")
                )
                unseen_error = when(value.isNotNull(), raise_error(message))
                df = df.withColumn(code_col, coalesce(column(code_col), unseen_error))
        return df

    def indicators(self, names: Sequence[str]) -> Column:
        """Return an array with a 0/1 element per category of the named columns, for encoded rows."""
        return concat(
            *(
                one_hot_array(column(code_column(name)), self.sizes[name])
                for name in names
            )
        )

    def hot_positions(self) -> Column:
        """Return the nonzero indices of an encoded row's one-hot vector, in ascending order."""
        positions = (
            column(code_column(name)) + offset for name, offset in self.offsets.items()
        )
        return array_compact(array(*positions))

    def sparse_vectors(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add each row's one-hot encoding as a ``pyspark.ml`` vector. Unseen values map to zeros.

        MLlib estimators accept the vector directly; tabwright's use it via ``Features.one_hot``.
        """
        sizes = {code_column(name): size for name, size in self.sizes.items()}
        return with_one_hot_vector(
            self.encode(df, reject_unseen=False), sizes, output_col
        ).drop(*sizes)

    def dummies(
        self, df: DataFrame, names: Sequence[str] | None = None, prefix: bool = True
    ) -> DataFrame:
        """Replace the named columns (default: all) with a 0/1 column ``<name>_<value>`` per value.

        Passthrough columns come first. Missing and unseen values map to zeros. Spark column names
        are case-insensitive, so colliding names get a suffix: ``sex_Male``, then ``sex_male_2``.
        """
        names = list(self.sizes if names is None else names)
        passthrough_cols = [name for name in df.columns if name not in names]
        used_names = {name.lower() for name in passthrough_cols}
        dummy_exprs = []
        for i, name in enumerate(names):
            df = self._with_code(df, name, f"_code_{i}")
            for code, value in enumerate(self._values_of(name)):
                dummy_col = _make_unique_name(
                    f"{name}_{value}" if prefix else str(value), used_names
                )
                dummy_exprs.append(f"int(_code_{i} <=> {code}) AS {quoted(dummy_col)}")
        return df.selectExpr(*map(quoted, passthrough_cols), *dummy_exprs)

    def unseen_values(self, df: DataFrame, key: str) -> DataFrame:
        """Return :func:`category_counts` for the string values in ``df`` not seen during fitting."""
        known_df = self.table.select(
            "column_name",
            coalesce(*(F.col("value")[name] for name in self.sizes)).alias("category"),
        )
        observed_df = category_counts(df, list(self.sizes), key)
        return observed_df.join(known_df, ["column_name", "category"], "left_anti")

    def _values_of(self, name: str) -> Sequence:
        """Return a column's categories in code order, for a small map or dummy column names."""
        if self.levels is not None:
            return self.levels[name]
        rows = self.table.where(F.col("column_name") == name).collect()
        return [row.value[name] for row in sorted(rows, key=lambda row: row.position)]

    def _with_code(self, df: DataFrame, name: str, code_col: str) -> DataFrame:
        if self.sizes[name] <= _MAX_MAPPED_VALUES:
            return df.withColumn(code_col, self._mapped_code(name))
        return self._with_joined_code(df, name, code_col)

    def _mapped_code(self, name: str) -> Column:
        value_type = self.table.schema["value"].dataType[name].dataType.simpleString()
        categories = array_literal(self._values_of(name), value_type)
        code_map = map_from_arrays(
            categories, array_literal(range(self.sizes[name]), "int")
        )
        return try_element_at(code_map, column(name))

    def _with_joined_code(self, df: DataFrame, name: str, code_col: str) -> DataFrame:
        lookup_df = self.table.where(F.col("column_name") == name).select(
            F.col("value")[name].alias("_value"),
            (F.col("position") - self.offsets[name]).cast("int").alias(code_col),
        )
        keyed_df = df.withColumn("_value", column(name))
        if self.levels is not None:
            return keyed_df.join(broadcast(lookup_df), "_value", "left").drop("_value")
        # Wrap the join key in a struct so that frequent nulls are salted like any other hot key.
        keyed_df, lookup_df = (
            side.withColumn("_value", struct("_value"))
            for side in (keyed_df, lookup_df)
        )
        return join_lookup(keyed_df, lookup_df, "_value").drop("_value")

    @classmethod
    def _of_rows(
        cls, spark: SparkSession, value_schema: StructType, rows: list
    ) -> "Vocabulary":
        levels = {
            name: sorted(row[i] for row in rows if row[i] is not None)
            for i, name in enumerate(value_schema.names)
        }
        entries = [
            (name, {name: value}) for name, values in levels.items() for value in values
        ]
        value_type = StructType(
            [StructField(field.name, field.dataType) for field in value_schema]
        )
        schema = StructType().add("position", "long").add("column_name", "string")
        indexed_entries = [(position, *entry) for position, entry in enumerate(entries)]
        vocab_df = create_local_table(
            spark, indexed_entries, schema.add("value", value_type)
        )
        return cls(
            vocab_df, {name: len(values) for name, values in levels.items()}, levels
        )

    @classmethod
    def _of_table(cls, vocab_df: DataFrame) -> "Vocabulary":
        counts = dict(vocab_df.groupBy("column_name").count().collect())
        names = vocab_df.schema["value"].dataType.names
        return cls(vocab_df, {name: counts.get(name, 0) for name in names}, None)


def get_dummies(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Fit and apply :meth:`Vocabulary.dummies` to the named columns (default: string columns)."""
    names = text_columns(df) if names is None else names
    return Vocabulary.fit(df, names).dummies(df) if names else df


def with_one_hot_vector(
    df: DataFrame, sizes: Mapping[str, int], output_col: str
) -> DataFrame:
    """One-hot encode code columns into a single vector. ``sizes`` maps each to its cardinality."""
    nonzero_sizes = {name: size for name, size in sizes.items() if size}
    # Null codes map to an extra last category, which the encoder drops (dropLast).
    index_cols = {
        f"_level_{i}": coalesce(column(name), lit(size)).alias(
            f"_level_{i}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
        )
        for i, (name, size) in enumerate(nonzero_sizes.items())
    }
    encoded_df = df.select("*", *index_cols.values())
    vector_cols = [f"{col}_hot" for col in index_cols]
    if index_cols:
        encoded_df = (
            OneHotEncoder(inputCols=list(index_cols), outputCols=vector_cols)
            .fit(encoded_df)
            .transform(encoded_df)
        )
    return (
        VectorAssembler(inputCols=vector_cols, outputCol=output_col)
        .transform(encoded_df)
        .drop(*index_cols, *vector_cols)
    )


def decode_one_hot_vector(vector_col: str, sizes: Sequence[int]) -> list[Column]:
    """Recover the category codes from a vector column built by :func:`with_one_hot_vector`."""
    vector_struct = unwrap_udt(column(vector_col))
    # Spark stores a short vector densely, without indices.
    dense_indices = transform(
        vector_struct["values"], lambda value, i: when(value != 0, i)
    )
    indices = coalesce(vector_struct["indices"], dense_indices)

    def extract_code(offset: int, size: int) -> Column:
        return (
            get(F.filter(indices, lambda i: i.between(offset, offset + size - 1)), 0)
            - offset
        )

    return list(map(extract_code, accumulate(sizes, initial=0), sizes))


def with_class_label(df: DataFrame, name: str, classes: Sequence) -> DataFrame:
    """Filter to rows whose value is in ``classes``, and add its class index as ``label``."""
    label = coalesce(
        *(when(column(name) == value, code) for code, value in enumerate(classes))
    )
    return df.where(column(name).isin(*classes)).withColumn("label", label)


def _assign_category_codes(values_df: DataFrame) -> DataFrame:
    """Index a large table with one non-null column per row, ordered by column and then by value."""
    names = values_df.columns
    sorted_df = values_df.orderBy(*(col.asc_nulls_last() for col in columns(names)))
    # The sort's sampled partition boundaries vary between runs, so materialize for stable row IDs.
    ranked_df = materialize(
        sorted_df.withColumn("_rank", monotonically_increasing_id()), "sorted-values"
    )
    source_column = coalesce(*(when(column(name).isNotNull(), name) for name in names))
    indexed_df = OrderedRows.of(ranked_df, "_rank").numbered("_position")
    return indexed_df.select(
        F.col("_position").alias("position"),
        source_column.alias("column_name"),
        struct(*columns(names)).alias("value"),
    )


def _make_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
