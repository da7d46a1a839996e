"""Cached training data and distributed aggregations over it."""

import math
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import replace
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tabwright.functions.columns import column, columns
from tabwright.models.blocks import (
    PACKED_SCHEMA,
    Block,
    serialize_block,
    to_packed_batch,
    iter_blocks,
)
from tabwright.models.features import Features
from tabwright.session import core_count
from tabwright.sources.tables import is_small, spread

BlockAggregator = Callable[[Block], np.ndarray]
PartitionAggregator = Callable[[Iterator[Block]], Iterator[np.ndarray]]

# Maximum partial sums merged by one process. Above this, executors tree-aggregate them first.
MERGE_FAN_IN = 64
# A standard deviation below this fraction of the mean is rounding error in a constant feature.
_ROUNDING = 1e-12
_FILTERED_BLOCKS_JOINED = 8


class TrainingSet:
    """Labelled rows, packed into NumPy blocks and cached for the duration of a ``with`` block.

    Labels are class indices from 0 to ``n_classes - 1`` and numeric features must be finite. Each
    predicate in ``subsets`` selects the training rows of one fit; the remaining rows are held out.
    ``scaled`` holds the features with each fit's scaling. A lost partition is recomputed from
    ``df``, so ``df`` must be deterministic.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        subsets: Sequence[Column] | None = None,
        label: str = "label",
        n_classes: int = 2,
    ):
        self.rows = df
        self.features = features
        self.subsets = [lit(True)] if subsets is None else list(subsets)
        self.scaled = [features] * len(self.subsets)
        self.label = label
        self.n_classes = n_classes

    def __enter__(self) -> "TrainingSet":
        features = self.features
        n_classes = self.n_classes

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield to_packed_batch(
                    serialize_block(
                        build_labelled_block(features, n_classes, *batch.columns)
                    )
                )

        input_df = self._distinct_rows() if features.discrete else self._single_rows()
        self.blocks = input_df.mapInArrow(pack_batches, PACKED_SCHEMA).persist()
        self._partitions = self.blocks.rdd.getNumPartitions()
        return self

    def __exit__(self, *exc_info) -> None:
        self.blocks.unpersist()

    def total(self, aggregator: BlockAggregator) -> np.ndarray:
        """Sum the results of ``aggregator`` over all blocks in one pass."""
        return self.total_over_tasks(lambda blocks: map(aggregator, blocks))

    def total_over_tasks(self, aggregator: PartitionAggregator) -> np.ndarray:
        """Sum the arrays that ``aggregator`` yields for each partition, in one pass."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_to_batches(aggregator(iter_blocks(batches)))

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _sum_to_batches(
                array for batch in batches for array in _unpack_arrays(batch)
            )

        partial_sums = self.blocks.mapInArrow(aggregate_partition, PACKED_SCHEMA)
        n_partitions = self._partitions
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
                merge_sums, PACKED_SCHEMA
            )
        # Aggregating an empty block gives the result's shape, and its value for an empty table.
        (zero_value,) = aggregator(iter([self._empty_block()]))
        return sum(
            _unpack_arrays(partial_sums.toArrow()), np.ravel(zero_value) + 0.0
        ).reshape(zero_value.shape)

    @cached_property
    def term_sums(self) -> np.ndarray:
        """Per-subset sums of the unscaled terms. The first is the intercept, so it counts rows."""
        return self.total(
            lambda block: np.array([*map(block.sums, block.member.T.astype(float))])
        )

    def standardized(self) -> "TrainingSet":
        """Return a view of the cached data that standardizes each fit by its own training rows.

        Uses the mean and population standard deviation, with a divisor of 1 for constant features.
        """
        n_rows = np.maximum(self.term_sums[:, :1], 1)
        n_dense = len(self.features.numeric) + 1
        means = self.term_sums / n_rows

        def sum_squared_deviations(block: Block) -> np.ndarray:
            by_subset = zip(block.member.T, means[:, :n_dense])
            return np.array(
                [weights @ (block.dense - mean) ** 2 for weights, mean in by_subset]
            )

        freqs = means[:, n_dense:]
        stds = np.sqrt(
            np.hstack(
                [self.total(sum_squared_deviations) / n_rows, freqs * (1 - freqs)]
            )
        )
        divisors = np.where(stds > _ROUNDING * np.abs(means), stds, 1.0)
        view = copy(self)
        view.scaled = [
            replace(self.features, mean=mean[1:].tolist(), divisor=divisor[1:].tolist())
            for mean, divisor in zip(means, divisors)
        ]
        return view

    def coalesced(self) -> "TrainingSet":
        """Return a view with at most one partition per core, for passes with large partial sums."""
        view = copy(self)
        view._partitions = max(
            1, min(self._partitions, core_count(self.rows.sparkSession))
        )
        view.blocks = self.blocks.coalesce(view._partitions)
        return view

    def filtered(self, predicate: BlockAggregator) -> "TrainingSet":
        """Return an uncached view of the rows matching ``predicate``, with scaling unchanged."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filtered_blocks = (
                block.where(predicate(block)) for block in iter_blocks(batches)
            )
            for blocks in batched(filtered_blocks, _FILTERED_BLOCKS_JOINED):
                yield to_packed_batch(serialize_block(Block.joined(blocks)))

        view = copy(self)
        view.blocks = self.blocks.mapInArrow(filter_batches, PACKED_SCHEMA)
        return view

    def _single_rows(self) -> DataFrame:
        membership = [when(subset, 1).otherwise(0) for subset in self.subsets]
        return spread(self.rows).select(*self._block_columns(lit(1), membership))

    def _distinct_rows(self) -> DataFrame:
        # Evaluating many subset predicates can cost more than the scan, so repartition small inputs.
        df = spread(self.rows) if len(self.subsets) > 1 else self.rows
        counts = {
            f"_member_{i}": count_if(subset) for i, subset in enumerate(self.subsets)
        }
        counts_df = df.groupBy(*columns([*self.features.columns, self.label])).agg(
            F.count("*").alias("_copies"),
            *(count.alias(name) for name, count in counts.items()),
        )
        distinct_df = counts_df.select(
            *self._block_columns(col("_copies"), columns(counts))
        )
        # Spark does not coalesce the partitions of a cached shuffle, however small they are.
        return (
            distinct_df.coalesce(core_count(df.sparkSession))
            if is_small(self.rows)
            else distinct_df
        )

    def _block_columns(self, copies: Column, member: Sequence[Column]) -> list[Column]:
        """Return the input columns for :func:`build_labelled_block`."""
        return [
            *self.features.inputs,
            column(self.label).cast("int").alias("label"),
            copies.alias("copies"),
            *(count.alias(f"member_{subset}") for subset, count in enumerate(member)),
        ]

    def _empty_block(self) -> Block:
        types = [pa.list_(pa.float64()), pa.list_(pa.int32()), pa.int32(), pa.int64()]
        arrays = [
            pa.array([], dtype) for dtype in types + [pa.int64()] * len(self.subsets)
        ]
        return build_labelled_block(self.features, self.n_classes, *arrays)


def build_labelled_block(
    features: Features,
    n_classes: int,
    numeric: pa.ListArray,
    hot: pa.ListArray,
    label: pa.Array,
    copies: pa.Array,
    *member: pa.Array,
) -> Block:
    """Build and validate a block of training rows, given one ``member`` array per subset."""
    counts = np.column_stack([subset.to_numpy() for subset in member])
    block = replace(
        features.block(numeric, hot),
        label=label.fill_null(-1).to_numpy(),
        copies=copies.to_numpy().astype(float),
        member=counts.astype(np.min_scalar_type(counts.max(initial=0))),
    )
    if not np.isfinite(block.dense).all():
        raise ValueError("training features must be finite")
    if ((block.label < 0) | (block.label >= n_classes)).any():
        raise ValueError(f"training labels must be 0 to {n_classes - 1}")
    return block


def _sum_to_batches(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(arrays, None)
    if first is not None:
        yield to_packed_batch(sum(arrays, np.asarray(first, dtype=float)).tobytes())


def _unpack_arrays(sums: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(packed.as_buffer()) for packed in sums["packed"])
