"""Apply NumPy functions to a text column in slices to bound per-task memory usage."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.columns import column
from tabwright.llm.arrays import from_bytes, row_slices
from tabwright.session import shuffle_width

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12
WEIGHTS_SCHEMA = "place int, units long"
_WEIGHT_UNIT = 2.0**-24

Columns = Mapping[str, np.ndarray | pa.Array]


def clean_text_column(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``SLICE_ROWS`` texts and ``max_bytes`` bytes.

    Texts are never split, so a single oversized text can exceed the byte limit.
    """
    _, offsets = from_bytes(texts)
    return row_slices(
        offsets + np.arange(len(offsets)) * (max_bytes // SLICE_ROWS), max_bytes
    )


def with_computed_columns(
    docs: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of texts.

    Only the text column leaves the JVM, and no shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, slice_bytes):
                yield _to_record_batch(
                    compute(texts[rows]), arrow_schema
                ).to_struct_array()

    result = arrow_udf(process_batches, spark_schema)(clean_text_column(text))
    return docs.withColumns({name: result[name] for name in spark_schema.names})


def map_slices(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of ``docs`` to zero or more rows. The ``text`` column must be non-null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _to_record_batch(compute(batch[rows]), arrow_schema)

    return docs.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to zero or more rows. Each group must fit in a task's memory."""
    # Groups are compute-heavy for their size, so repartition explicitly to prevent coalescing.
    partitioned_df = df.repartition(shuffle_width(df.sparkSession), *keys)
    return _apply_per_group(partitioned_df.groupBy(*keys), compute, schema)


def map_shards(
    df: DataFrame,
    n_shards: int,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, grouping by a ``shard`` column of consecutive integers.

    Shards are assigned round-robin. Hash partitioning would give some tasks several shards and
    leave others idle.
    """
    return _apply_per_group(_group_by_shard(df, n_shards), compute, schema)


def map_paired_shards(
    left: DataFrame,
    right: DataFrame,
    n_shards: int,
    compute: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_shards`, cogrouping two DataFrames that have the same shards."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    compute(
                        _to_single_batch(left_group), _to_single_batch(right_group)
                    ),
                    arrow_schema,
                )
            ]
        )

    cogrouped = _group_by_shard(left, n_shards).cogroup(
        _group_by_shard(right, n_shards)
    )
    return cogrouped.applyInArrow(process_cogroup, schema)


def encode_weights(indices: np.ndarray, weights: np.ndarray) -> Columns:
    """Encode a shard's weights as ``WEIGHTS_SCHEMA``. Fixed point keeps sums order-independent."""
    return {"place": indices, "units": np.rint(weights / _WEIGHT_UNIT)}


def average_weights(weights_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and their mean weights from rows produced by :func:`encode_weights`."""
    mean = (F.sum("units") / count("*") * _WEIGHT_UNIT).cast("float")
    indices, means = weights_df.groupBy("place").agg(mean).toArrow().columns
    return indices.to_numpy(), means.to_numpy()


def exact_sum(name: str) -> Column:
    """Sum a double column to 12 decimal places, with a result independent of row order."""
    return F.sum(col(name).cast("decimal(28, 12)")).cast("double").alias(name)


def _group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    n_tasks = min(n_shards, shuffle_width(df.sparkSession))
    partitioned_df = df.withColumn("shard", col("shard").cast("int")).repartitionById(
        n_tasks, "shard"
    )
    return partitioned_df.groupBy("shard")


def _apply_per_group(
    groups: GroupedData, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(compute(_to_single_batch(group)), arrow_schema)]
        )

    return groups.applyInArrow(process_group, schema)


def _to_single_batch(group: pa.Table) -> pa.RecordBatch:
    (batch,) = group.combine_chunks().to_batches()
    return batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema.names).cast(
        schema
    )
