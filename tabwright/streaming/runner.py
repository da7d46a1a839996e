"""Run streaming queries over the available input files with exactly-once table writes."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_from_arrays,
    raise_error,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabwright.functions.columns import array_literal, quoted
from tabwright.session import fallback_settings
from tabwright.sources.workspace import Outputs
from tabwright.streaming.stored import AppendTable, IncrementalTable, UpsertTable

# Aggregation state grows with the number of groups, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_stream(
    stream: DataFrame, outputs: Outputs, table_name: str, partition_by: str
) -> DataFrame:
    """Append the stream to the Parquet table ``table_name`` and return that table."""
    path = outputs.path(table_name)
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
    )
    _run_query(stream, writer, outputs)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_stream(
    stream: DataFrame,
    outputs: Outputs,
    table_name: str,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest row per key by ``order_cols`` into ``table_name`` and return that table."""
    table = UpsertTable(
        stream.sparkSession,
        outputs.path(table_name),
        stream.schema,
        key_cols,
        order_cols,
    )
    for_each_batch(
        stream,
        outputs,
        lambda batch_df, batch_id: _write_batch(table, batch_df, batch_id),
    )
    return table.read()


def upsert_aggregates(
    agg_df: DataFrame, outputs: Outputs, table_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into ``table_name``, writing only the updated groups."""
    schema = StructType(list(agg_df.schema)).add("delivery", "long")
    table = UpsertTable(
        agg_df.sparkSession, outputs.path(table_name), schema, key_cols, ["delivery"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(
            table, batch_df.withColumn("delivery", lit(batch_id).cast("long")), batch_id
        )

    for_each_batch(agg_df, outputs, upsert_batch, "update")
    return table.read().drop("delivery")


def count_distinct_rows(
    stream: DataFrame,
    outputs: Outputs,
    table_name: str,
    count_fn: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    id_col: str,
    date_col: str,
) -> DataFrame:
    """Maintain the result of ``count_fn`` over the deduplicated stream in ``table_name``.

    ``count_fn`` must return additive counts grouped by ``key_cols``. Duplicates must have the same
    ``id_col`` and ``date_col`` values. Rows already counted are stored in the ``seen`` table,
    partitioned by date, and each micro-batch reads only the IDs for its own dates. No state is
    tied to the first run's partitioning, and old date partitions can be archived.
    """
    spark = stream.sparkSession
    schema = count_fn(stream).withColumn("delivery", expr("0L")).schema
    seen_table = AppendTable(
        spark, outputs.path("seen"), stream.schema, f"string({quoted(date_col)})"
    )
    totals_table = UpsertTable(
        spark, outputs.path(table_name), schema, key_cols, ["delivery"]
    )
    sum_exprs = [
        F.sum(count_col).alias(count_col)
        for count_col in schema.names[:-1]
        if count_col not in key_cols
    ]

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if batch_id:
            new_df = new_df.join(
                seen_table.read(range(batch_id), seen_table.slices_of(batch_df)),
                id_col,
                "left_anti",
            )
        seen_table.apply(new_df, batch_id)
        counts_df = count_fn(seen_table.read([batch_id]))
        if batch_id:
            existing_df = totals_table.read().drop("delivery")
            matched_df = existing_df.join(
                counts_df,
                [existing_df[c].eqNullSafe(counts_df[c]) for c in key_cols],
                "left_semi",
            )
            counts_df = (
                matched_df.unionByName(counts_df).groupBy(*key_cols).agg(*sum_exprs)
            )
        totals_table.apply(
            counts_df.withColumn("delivery", lit(batch_id).cast("long")), batch_id
        )

    for_each_batch(stream, outputs, update_counts)
    return totals_table.read().drop("delivery")


def for_each_batch(
    stream: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last."""
    _run_query(
        stream,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        outputs,
    )


def for_each_file_batch(
    stream: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int, int], None],
) -> None:
    """Run :func:`for_each_batch` on a plain file stream, tagging rows with their source file.

    ``process_batch`` also receives the number of files, including empty ones. The ``file`` column
    holds the zero-based index of each row's source file within the batch, in arrival order.
    """

    def process_with_file_index(batch_df: DataFrame, batch_id: int) -> None:
        paths = _get_batch_paths(outputs, batch_id)
        indices = array_literal(range(len(paths)), "int")
        file_index = map_from_arrays(array_literal(paths, "string"), indices)[
            col("file")
        ]
        unknown_file_error = raise_error(
            concat("file", lit(" is not in the progress log"))
        )
        process_batch(
            batch_df.withColumn("file", coalesce(file_index, unknown_file_error)),
            batch_id,
            len(paths),
        )

    path = expr("replace(_metadata.file_path, ':///', ':/')")
    for_each_batch(stream.withColumn("file", path), outputs, process_with_file_index)


def _get_batch_paths(outputs: Outputs, batch_id: int) -> list[str]:
    """Read a batch's ordered file paths from the checkpoint, since empty files produce no rows."""
    log_path = outputs.path(f"progress/sources/0/{{{batch_id},{batch_id}.compact}}")
    _version, *lines = (
        outputs.spark.read.text(log_path, wholetext=True).first().value.splitlines()
    )
    entries = (
        entry for entry in map(json.loads, lines) if entry["batchId"] == batch_id
    )
    return [entry["path"].replace(":///", ":/") for entry in entries]


def _write_batch(table: IncrementalTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write a batch idempotently. Replayed batches are still evaluated to commit stream state."""
    if not table.apply(batch_df, batch_id):
        batch_df.write.format("noop").mode("append").save()


def _run_query(stream: DataFrame, writer: DataStreamWriter, outputs: Outputs) -> None:
    writer = writer.option("checkpointLocation", outputs.path("progress"))
    with fallback_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
