"""Job storage locations: the shared checkpoint directory, staging tables and outputs.

Within the checkpoint directory, intermediate tables go under ``tabwright/scratch`` and job outputs
go under ``tabwright/results``, so each can have its own retention policy. Every run writes to new
paths, so a failed run cannot corrupt the output of an earlier one.
"""

import logging
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.session import fallback_settings, is_local, run_concurrently

logger = logging.getLogger(__name__)

LOCAL_FOLDER_VARIABLE = "TABWRIGHT_LOCAL_DIR"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]


def join_path(base_path: str, *parts: str) -> str:
    """Join the parts of a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave it unset. It then uses the folder in ``TABWRIGHT_LOCAL_DIR``, or
    else its warehouse.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for intermediate data."""
    return _make_unique_path(spark, "scratch", purpose)


def new_result_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for job output."""
    return _make_unique_path(spark, "results", purpose)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a shared scratch path and read it back, truncating its lineage."""
    return write_table(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` for tables that are only read within the block.

    The tables share a new staging directory, which is deleted on exit. Each table's shuffle files
    are cleaned up as soon as it is written.
    """
    staging_dir = new_scratch_path(spark, purpose)
    try:
        with fallback_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda df: write_table(df, join_path(staging_dir, uuid.uuid4().hex))
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


class Outputs:
    """Output directory for a job's tables and models. Defaults to a new, unique path."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_result_path(spark, job)
        logger.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.folder, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output table and read it back."""
        return write_table(df, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple output tables concurrently and read them back, keyed by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. Supports any Hadoop-compatible file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def _make_unique_path(spark: SparkSession, prefix: str, purpose: str) -> str:
    return join_path(
        get_checkpoint_dir(spark), "tabwright", prefix, f"{purpose}-{uuid.uuid4().hex}"
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
