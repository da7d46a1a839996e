"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the input reduces to a histogram with at most
``capacity`` entries, regardless of corpus size. The Martello-Toth reduction ("Lower bounds and
reduction procedures for the bin packing problem", 1990) fixes sets of up to three pieces that some
optimal packing is known to contain, and best-fit decreasing packs the rest. Spark then numbers the
pieces of each length and joins them to their slots. Packing is global, not per partition.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tabwright.functions.columns import column, columns
from tabwright.sources.tables import create_local_table
from tabwright.sources.workspace import materialize

_SLOTS_SCHEMA = (
    "length long, first long, n_places long, repeats long, sequence long, offset long"
)


class PackingPattern(NamedTuple):
    """A layout of piece lengths, in descending order, used by ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


def pack(
    pieces: DataFrame,
    capacity: int,
    keys: tuple[str, ...] = ("doc_id", "piece"),
    length: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Every row is assigned a slot, including duplicates. ``keys`` determine the assignment among
    pieces of equal length, so the result does not depend on partitioning. Raises ``ValueError`` if
    a length is null or outside 1 to ``capacity``. The input is materialized to avoid recomputation.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    keyed_df = pieces.select(
        column(length).cast("long").alias("length"),
        struct(*columns(keys)).alias("key"),
        struct("*").alias("piece"),
    )
    counts = _length_histogram(keyed_df, capacity)
    # Safe to broadcast: both table sizes are bounded by the capacity (see plan_packing).
    counts_df = create_local_table(
        spark, enumerate(counts.tolist()), "length long, n_pieces long"
    )
    slots_df = create_local_table(
        spark, _iter_slot_ranges(plan_packing(counts)), _SLOTS_SCHEMA
    )

    slot_index = col("number") - col("first")
    numbered_df = _number_pieces_by_length(
        keyed_df.join(broadcast(counts_df), "length")
    )
    joined_df = numbered_df.join(broadcast(slots_df), "length")
    return joined_df.where((slot_index >= 0) & (slot_index < col("n_places"))).select(
        "piece.*",
        expr("sequence + (number - first) DIV repeats").alias("sequence_id"),
        (col("offset") + slot_index % col("repeats") * col("length")).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame, ids: str = "ids") -> DataFrame:
    """Return one row per sequence: sequence_id, concatenated binary ``ids`` and piece offsets.

    The number of pieces collected per sequence is bounded by its capacity.
    """
    pieces = sort_array(collect_list(struct("offset", column(ids).alias("ids"))))
    token_ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed_df.groupBy("sequence_id").agg(
        token_ids.alias(ids), pieces["offset"].alias("offsets")
    )


def plan_packing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[n]`` pieces of each length ``n`` into sequences of size ``len(counts) - 1``.

    Each length produces only a few patterns, regardless of the counts.
    """
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return the patterns that can be fixed without losing optimality, and the remaining counts."""
    counts, fixed_patterns, n_fixed = counts.copy(), [], -1
    while n_fixed < len(fixed_patterns):
        n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominant_set(counts, length)):
                # Removing pieces only eliminates alternatives, so the set stays dominant.
                n_sequences = int(
                    min(counts[n] // repeats for n, repeats in Counter(lengths).items())
                )
                np.subtract.at(counts, list(lengths), n_sequences)
                fixed_patterns.append(
                    PackingPattern(tuple(sorted(lengths, reverse=True)), n_sequences)
                )
    return fixed_patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can fit it.

    Identical sequences and pieces of equal length are processed in bulk.
    """
    capacity = len(counts) - 1
    bins = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, lengths, n_sequences = bins.pop(bisect_left(bins, (length,)))
            # A sequence that just received a piece stays the best fit while it has space.
            repeats = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // repeats)
            insort(
                bins,
                (
                    free_space - repeats * length,
                    lengths + (length,) * repeats,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins, (free_space, lengths, n_sequences - n_filled))
            n_remaining -= repeats * n_filled
    return [
        PackingPattern(lengths, n_sequences)
        for _, lengths, n_sequences in bins
        if lengths
    ]


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a dominant feasible set containing a piece of ``length``, or None if none is found.

    Set A dominates set B if B's pieces can be grouped so that each group is no longer than a
    distinct piece of A. Swapping them then keeps any packing feasible.
    """
    free_space = len(counts) - 1 - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return (length,)
    longest = int(candidates[-1])
    if longest == free_space:
        return length, longest
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    best_fit_idx = np.searchsorted(candidates, free_space - candidates, "right") - 1
    shorter_idx = np.flatnonzero(best_fit_idx > np.arange(len(candidates)))
    if (
        candidates[shorter_idx] + candidates[best_fit_idx[shorter_idx]] <= longest
    ).all():
        return length, longest
    third_length = int(candidates[shorter_idx[-1]])
    return (
        (length, longest, third_length)
        if longest + third_length <= free_space
        else None
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in df.groupBy(length_or_zero).count().collect():
        counts[length] = n_pieces
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    return counts


def _iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield the range of piece numbers assigned to each length in each pattern."""
    n_assigned, sequence_id = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, run in groupby(lengths):
            repeats = len(list(run))
            yield length, n_assigned[
                length
            ], repeats * n_sequences, repeats, sequence_id, offset
            n_assigned[length] += repeats * n_sequences
            offset += repeats * length
        sequence_id += n_sequences


def _number_pieces_by_length(df: DataFrame) -> DataFrame:
    """Number the pieces of each length consecutively from 0.

    The n pieces of each length are hashed into sqrt(n) buckets, which limits the partitions of both
    windows to about sqrt(n) rows.
    """
    df = df.withColumn("bucket", pmod(xxhash64("key"), ceil(sqrt("n_pieces"))))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    buckets_df = df.groupBy("length", "bucket").count().withColumn("end", running_total)
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("key")
    )
    return df.join(buckets_df, ["length", "bucket"]).withColumn(
        "number", col("end") - row_number
    )
