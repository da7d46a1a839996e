"""Incremental Parquet tables with idempotent batch writes that tolerate restarts and replays.

Each attempt to write a batch uses its own directory, which is committed once Spark adds the
``_SUCCESS`` marker. Partial writes are therefore invisible to readers, and replays are detected by
batch ID. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tabwright.functions.columns import columns
from tabwright.operators.table import latest_per_key
from tabwright.sources.tables import create_local_table
from tabwright.sources.workspace import join_path, glob_paths

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _TablePart(NamedTuple):
    sequence: int
    delivery: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as a directory of batches, each committed exactly once."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliveries(self) -> list[int]:
        """Return the committed batch IDs in commit order."""
        return [part.delivery for part in self._parts()]

    def apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Commit a batch. Return False without evaluating ``batch_df`` if already committed."""
        parts = self._parts()
        if any(part.delivery == batch_id for part in parts):
            return False
        output_df, is_snapshot = self._content(
            batch_df.select(*columns(self.schema.names)), parts
        )
        part_type = "snapshot" if is_snapshot else "changes"
        sequence = parts[-1].sequence + 1 if parts else 0
        batch_dir = join_path(
            self.path, f"{sequence:010d}_{batch_id}_{part_type}_{uuid.uuid4().hex}"
        )
        self._writer(output_df).option(_MARK_SUCCESS, True).parquet(batch_dir)
        return True

    def _content(
        self, df: DataFrame, parts: list[_TablePart]
    ) -> tuple[DataFrame, bool]:
        """Return the rows to write and whether they form a snapshot superseding earlier parts."""
        return df, False

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _parts(self) -> list[_TablePart]:
        parts = []
        for marker in glob_paths(self.spark, join_path(self.path, "*", "_SUCCESS")):
            batch_dir = marker.rpartition("/")[0]
            sequence, batch_id, part_type, _ = batch_dir.rpartition("/")[2].split("_")
            parts.append(
                _TablePart(
                    int(sequence), int(batch_id), part_type == "snapshot", batch_dir
                )
            )
        return parts

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class AppendTable(IncrementalTable):
    """An append-only table that retains the rows of every batch.

    ``slice_by`` is an optional SQL expression yielding a path-safe partition value, such as a date.
    When set, rows are stored in one directory per value so that reads can prune partitions.
    """

    slice_by: str | None = None

    def read(
        self,
        batch_ids: Collection[int] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to the given batches and partitions."""
        batch_dirs = {
            p.path
            for p in self._parts()
            if batch_ids is None or p.delivery in batch_ids
        }
        if partitions is None:
            return self._scan(sorted(batch_dirs))
        existing_paths = glob_paths(self.spark, join_path(self.path, "*", "slice=*"))
        requested_paths = {
            join_path(batch_dir, f"slice={name}")
            for batch_dir in batch_dirs
            for name in partitions
        }
        return self._scan(sorted(requested_paths.intersection(existing_paths)))

    def slices_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return {name for (name,) in df.selectExpr(self.slice_by).distinct().collect()}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.slice_by is None:
            return df.write
        partitioned_df = df.withColumn("slice", expr(self.slice_by)).hint(
            "rebalance", "slice"
        )
        return partitioned_df.write.partitionBy("slice")


@dataclass(frozen=True)
class UpsertTable(IncrementalTable):
    """A merge-on-read table that keeps the row with the highest ``order`` value per ``key``.

    Each batch writes only its own latest rows, so write cost is independent of table size. Reads
    merge them with earlier rows. Once there are ``compact_after`` active parts, the next batch
    compacts them into a full snapshot, which bounds read amplification.
    """

    key: Sequence[str]
    order: Sequence[str]
    compact_after: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_parts = self._live(self._parts())
        df = self._scan([part.path for part in active_parts])
        return latest_per_key(df, self.key, self.order) if len(active_parts) > 1 else df

    def _content(
        self, df: DataFrame, parts: list[_TablePart]
    ) -> tuple[DataFrame, bool]:
        active_parts = self._live(parts)
        is_snapshot = len(active_parts) >= self.compact_after
        if is_snapshot:
            df = df.unionByName(self._scan([part.path for part in active_parts]))
        return latest_per_key(df, self.key, self.order), is_snapshot

    @staticmethod
    def _live(parts: list[_TablePart]) -> list[_TablePart]:
        snapshot_sequence = max(
            (part.sequence for part in parts if part.is_snapshot), default=0
        )
        return [part for part in parts if part.sequence >= snapshot_sequence]
