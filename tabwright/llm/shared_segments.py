"""Find segments shared between sketches without exploding to one row per segment.

A corpus has about a third as many segments as words, and most occur once, so they are shuffled as
packed arrays. Segments are counted per shard, the partial counts are merged by key range, and the
totals are sent back to the shards. Each shard emits a segment only once, regardless of frequency.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tabwright.llm import arrays, tasks
from tabwright.session import core_count

_KEYS_PER_SHARD = 1 << 19
_TOTALS = "shard int, source int, counts binary, firsts binary"


def select_rarest_anchors(sketches: DataFrame, n_keys: int) -> DataFrame:
    """Return the anchors of each sketch's shared segments, skipping the ``spare`` most frequent.

    ``sketches`` has a unique number ``sketch``, the text's ``id`` and ``version``, ``spare`` and
    packed ``keys``. ``n_keys`` is the total key count. A segment's ``anchor`` is the minimum id
    among the texts that contain it.
    """
    n_shards = max(
        core_count(sketches.sparkSession), math.ceil(n_keys / _KEYS_PER_SHARD)
    )
    sharded_df = sketches.withColumn("shard", pmod(xxhash64("sketch"), lit(n_shards)))
    count_keys = partial(_count_shard_keys, n_ranges=n_shards)
    counts_df = tasks.map_shards(
        sharded_df, n_shards, count_keys, f"{_TOTALS}, keys binary"
    )
    totals_df = tasks.map_shards(counts_df, n_shards, _merge_key_counts, _TOTALS)
    schema = "id long, version long, anchor long"
    return tasks.map_paired_shards(
        sharded_df, totals_df, n_shards, _select_shard_anchors, schema
    )


def _count_shard_keys(sketches: pa.RecordBatch, n_ranges: int) -> tasks.Columns:
    """Return a shard's sorted distinct keys with counts and minimum ids, split by key range."""
    keys, offsets = arrays.from_binary(sketches["keys"], np.uint64)
    ids = sketches["id"].to_numpy().repeat(np.diff(offsets))
    keys, key_idx, counts = np.unique(keys, return_inverse=True, return_counts=True)
    range_ids, lengths = np.unique((keys >> 32) * n_ranges >> 32, return_counts=True)
    range_offsets = arrays.lengths_to_offsets(lengths)
    return {
        "shard": range_ids,
        "source": np.full(len(range_ids), sketches["shard"][0].as_py()),
        "counts": arrays.to_binary(counts, range_offsets),
        "firsts": arrays.to_binary(_min_id_per_group(key_idx, ids), range_offsets),
        "keys": arrays.to_binary(keys, range_offsets),
    }


def _merge_key_counts(tallies: pa.RecordBatch) -> tasks.Columns:
    """Merge one key range's partial counts and return global totals for each shard's keys."""
    keys, offsets = arrays.from_binary(tallies["keys"], np.uint64)
    counts, min_ids = _unpack_counts_and_firsts(tallies)
    _, key_idx = np.unique(keys, return_inverse=True)
    counts = np.bincount(key_idx, counts).astype(np.int64)[key_idx]
    # Keys that occur once need no anchor, so zero their ids to improve compression.
    min_ids = _min_id_per_group(key_idx, min_ids)[key_idx] * (counts > 1)
    return {
        "shard": tallies["source"],
        "source": tallies["shard"],
        "counts": arrays.to_binary(counts, offsets),
        "firsts": arrays.to_binary(min_ids, offsets),
    }


def _select_shard_anchors(
    sketches: pa.RecordBatch, totals: pa.RecordBatch
) -> tasks.Columns:
    keys, offsets = arrays.from_binary(sketches["keys"], np.uint64)
    counts, min_ids = _unpack_counts_and_firsts(totals.sort_by("source"))
    _, key_idx = np.unique(keys, return_inverse=True)
    is_shared = counts[key_idx] > 1
    key_idx, row_idx = (
        key_idx[is_shared],
        arrays.offsets_to_row_indices(offsets)[is_shared],
    )
    # Sort by descending frequency, then by key, so the order is consistent across shards.
    key_idx = key_idx[np.lexsort((key_idx, -counts[key_idx], row_idx))]
    is_needed = (
        arrays.concat_ranges(0, np.bincount(row_idx))
        >= sketches["spare"].to_numpy()[row_idx]
    )
    pairs = pa.table(
        {"owner": row_idx[is_needed], "anchor": min_ids[key_idx[is_needed]]}
    )
    row_idx, anchors = (
        c.to_numpy() for c in pairs.group_by(pairs.column_names).aggregate([])
    )
    id_columns = {name: sketches[name].take(row_idx) for name in ("id", "version")}
    return {**id_columns, "anchor": anchors}


def _unpack_counts_and_firsts(tallies: pa.RecordBatch) -> list[np.ndarray]:
    return [
        arrays.from_binary(tallies[name], np.int64)[0] for name in ("counts", "firsts")
    ]


def _min_id_per_group(group_idx: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(group_idx.max() + 1, ids.max())
    np.minimum.at(min_ids, group_idx, ids)
    return min_ids
