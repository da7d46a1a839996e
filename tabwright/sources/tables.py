"""Helpers for Parquet tables, each stored as a file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.columns import columns
from tabwright.session import core_count
from tabwright.sources.workspace import is_folder, join_path, new_scratch_path

DELIVERY_BYTES_PER_CORE = 1 << 30
# Spark does not use a file split size below 4 MB.
_SMALL_BYTES_PER_CORE = 2 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` as a batch DataFrame."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in bounded micro-batches.

    By default, micro-batches are sized to keep all cores busy. Jobs whose results depend on batch
    boundaries must set ``files_per_delivery``, which is independent of cluster size.
    """
    path = join_path(data_dir, f"{table}.parquet")
    if not is_folder(spark, path):
        # File streams require a directory or glob pattern, so match a single file with a glob.
        path = join_path(data_dir, f"{{{table}}}.parquet")
    byte_limit = {"maxBytesPerTrigger": DELIVERY_BYTES_PER_CORE * core_count(spark)}
    return (
        spark.readStream.schema(read_table(spark, data_dir, table).schema)
        .options(
            **(
                {"maxFilesPerTrigger": files_per_delivery}
                if files_per_delivery
                else byte_limit
            )
        )
        # By default, Spark skips files more than a week older than the newest one seen.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local relation, e.g. of weights or fold scores, that needs no job to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def map_pages(
    df: DataFrame,
    page_size: int,
    func: Callable[[Sequence[Row]], Iterable[Sequence]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each page of rows (e.g. models to fit) and return the combined results.

    The driver holds one page in memory at a time. If there are multiple pages, their results are
    appended to a scratch table as they are computed.
    """
    spark = df.sparkSession
    rows = collect_at_most(df, page_size)
    if rows is not None:
        return create_local_table(spark, func(rows) if rows else [], schema)
    path = new_scratch_path(spark, "pages")
    for page in batched(df.toLocalIterator(), page_size):
        create_local_table(spark, func(page), schema).coalesce(1).write.mode(
            "append"
        ).parquet(path)
    return spark.read.schema(schema).parquet(path)


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are so small that scanning them leaves most cores idle.

    Uses query plan statistics, because counting partitions would run every shuffle in the plan.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return n_bytes < _SMALL_BYTES_PER_CORE * core_count(df.sparkSession)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition small inputs to one partition per core before expensive per-row work.

    Large inputs are returned unchanged. Pass a unique ``key`` if available, because round-robin
    repartitioning makes Spark sort the rows first.
    """
    return (
        df.repartition(core_count(df.sparkSession), *columns(key))
        if is_small(df)
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk until the block exits. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
