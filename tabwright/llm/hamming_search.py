"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Each code is split into ``m`` 16-bit segments, with one hash table per segment. Once segments
``0 .. s`` have been probed to radius ``r`` and the others to ``r - 1``, any unseen code differs in
more than ``m * r + s`` bits. A query increases its radii until that bound reaches its k-th verified
distance (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing",
2014).

Codes are hash-partitioned into shards and queries into blocks, and each task searches one (shard,
block) pair. Shards are searched in rounds of increasing size. A query's current k-th distance is
its upper bound in the next round, which limits both the radii and the number of rows to merge.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm import arrays
from tabwright.llm.tasks import Columns, map_groups
from tabwright.session import shuffle_width
from tabwright.sources.workspace import materialize, staging

_SEGMENT_BITS = 16
_ROUND_GROWTH = 16
_CANDIDATES_PER_BATCH = 1 << 19


def sign_codes(vector_col: str) -> Column:
    """Encode an array column as a binary code with one bit per element, set if it is positive.

    The code is null if the array is null or empty, or contains a null or NaN.
    """

    def encode(lists: pa.Array) -> pa.Array:
        values, offsets = arrays.from_lists(lists)
        lengths = np.diff(offsets)
        byte_offsets = arrays.lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[arrays.concat_ranges(8 * byte_offsets[:-1], lengths)] = values > 0
        is_valid = (lengths > 0) & (arrays.row_sums(np.isnan(values), offsets) == 0)
        return pc.if_else(
            is_valid, arrays.to_binary(np.packbits(bits), byte_offsets), None
        )

    return arrow_udf(encode, "binary")(column(vector_col))


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    exclude_self: bool = True,
    codes_per_task: int = 1 << 20,
    queries_per_task: int = 1 << 16,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows as query_id, rank, neighbor_id and distance.

    Both inputs need an integer ``key`` and a binary ``code`` column. Neighbours are ranked from 1
    by Hamming distance, with ties broken by the smaller key. With ``exclude_self``, a query never
    matches its own key. Only codes of equal length are compared, so a query may have fewer than
    ``k`` neighbours. Rows with a null key or a null or empty code are ignored. Rows are
    deduplicated by key, keeping the smallest code.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = corpus.sparkSession
    search_k = k + exclude_self
    with staging(spark, "hamming-search") as stage:
        # Only the first search_k rows per code can be neighbours. Spark limits them pre-shuffle.
        corpus_codes = stage(
            _top_n_per_group(
                _prepare_codes(corpus, key, code), search_k, "code", "id"
            ).drop("rank")
        )
        query_codes = stage(_prepare_codes(queries, key, code))
        probes = query_codes.select("code").distinct()
        min_splits = math.ceil(math.sqrt(shuffle_width(spark)))
        n_shards = max(math.ceil(corpus_codes.count() / codes_per_task), min_splits)
        n_blocks = max(math.ceil(query_codes.count() / queries_per_task), min_splits)
        corpus_codes = corpus_codes.withColumn(
            "shard", pmod(xxhash64("id"), lit(n_shards))
        )

        top_k = spark.createDataFrame(
            [], "code binary, neighbor_id long, distance int"
        ).limit(0)
        shards = range(min(_ROUND_GROWTH, n_shards))
        while shards:
            kth = _top_n_per_group(top_k, search_k, "code", "distance").where(
                col("rank") == search_k
            )
            bounded_probes = probes.join(
                kth.selectExpr("code", "distance AS bound"), "code", "left"
            )
            candidates = top_k.unionByName(
                _search_shards(bounded_probes, corpus_codes, shards, n_blocks, search_k)
            )
            top_k = stage(
                _top_n_per_group(
                    candidates, search_k, "code", "distance", "neighbor_id"
                ).drop("rank")
            )
            shards = range(shards.stop, min(shards.stop * _ROUND_GROWTH, n_shards))

        neighbors = query_codes.withColumnRenamed("id", "query_id").join(top_k, "code")
        if exclude_self:
            neighbors = neighbors.where("query_id <> neighbor_id")
        ranked = _top_n_per_group(neighbors, k, "query_id", "distance", "neighbor_id")
        return materialize(
            ranked.select("query_id", "rank", "neighbor_id", "distance"), "neighbours"
        )


class MultiIndex:
    """Per-segment hash tables for one shard. Each code is a row of 16-bit segments."""

    def __init__(self, codes: np.ndarray):
        self.n_codes, self.n_segments = codes.shape
        self._segments = np.ascontiguousarray(codes.T)
        self._members = np.argsort(self._segments, axis=1, kind="stable")
        self._bucket_offsets = [
            arrays.lengths_to_offsets(
                np.bincount(segment, minlength=1 << _SEGMENT_BITS)
            )
            for segment in self._segments
        ]
        self.n_verified = 0

    def search(
        self, queries: np.ndarray, k: int, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query, row, distance) arrays for the ``k`` nearest codes within each query's bound."""
        all_masks = np.arange(1 << _SEGMENT_BITS)
        popcounts = np.bitwise_count(all_masks)
        # Neighbours are packed as distance * n_codes + row. The query's limit marks an empty slot.
        limits = (bounds + 1) * self.n_codes
        top_k = np.repeat(limits[:, None], k, axis=1)
        active = np.arange(len(queries))
        searched_distance = -1
        while len(active):
            searched_distance += 1
            radius, segment = divmod(searched_distance, self.n_segments)
            masks = all_masks[popcounts == radius]
            n_batches = 1 + len(active) * len(masks) // _CANDIDATES_PER_BATCH
            for batch in np.array_split(active, n_batches):
                buckets = queries[batch, segment, None] ^ masks
                for query, row in self._contents(
                    segment, np.repeat(batch, len(masks)), buckets
                ):
                    _merge_top_k(
                        top_k,
                        query,
                        self._verify(queries, query, row) * self.n_codes + row,
                    )
            kth_distance = np.minimum(top_k[active, -1] // self.n_codes, bounds[active])
            active = active[kth_distance > searched_distance]
        query, slot = np.nonzero(top_k < limits[:, None])
        distance, row = np.divmod(top_k[query, slot], self.n_codes)
        return query, row, distance

    def _contents(self, segment: int, query: np.ndarray, buckets: np.ndarray):
        """Yield (query, row) candidate pairs from the probed buckets, in batches of bounded size."""
        offsets = self._bucket_offsets[segment]
        buckets = buckets.ravel()
        non_empty = np.flatnonzero(offsets[buckets + 1] > offsets[buckets])
        query = query[non_empty]
        starts = offsets[buckets[non_empty]]
        sizes = offsets[buckets[non_empty] + 1] - starts
        for batch in arrays.row_slices(
            arrays.lengths_to_offsets(sizes), _CANDIDATES_PER_BATCH
        ):
            rows = self._members[segment][
                arrays.concat_ranges(starts[batch], sizes[batch])
            ]
            yield np.repeat(query[batch], sizes[batch]), rows

    def _verify(
        self, queries: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        self.n_verified += len(row)
        distance = np.zeros(len(row), np.int64)
        for query_segment, corpus_segment in zip(queries.T, self._segments):
            distance += np.bitwise_count(query_segment[query] ^ corpus_segment[row])
        return distance


def _merge_top_k(top_k: np.ndarray, query: np.ndarray, candidates: np.ndarray) -> None:
    """Merge ``candidates`` into the sorted rows of ``top_k`` in place, skipping existing entries."""
    closer = np.flatnonzero(candidates < top_k[query, -1])
    to_insert = closer[(top_k[query[closer]] != candidates[closer, None]).all(axis=1)]
    changed = np.unique(query[to_insert])
    k = top_k.shape[1]
    query_indices = np.concatenate([np.repeat(changed, k), query[to_insert]])
    values = np.concatenate([top_k[changed].ravel(), candidates[to_insert]])
    order = np.lexsort((values, query_indices))
    top_k[changed] = values[order][
        np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
    ]


def _prepare_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    rows = df.select(column(key).cast("long").alias("id"), column(code).alias("code"))
    min_code = F.min(when(length("code") > 0, col("code"))).alias("code")
    return rows.groupBy("id").agg(min_code).dropna()


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_cols: str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def _search_shards(
    probes: DataFrame, corpus_codes: DataFrame, shards: range, n_blocks: int, k: int
) -> DataFrame:
    """Return the ``k`` nearest rows in each of ``shards`` for each query code."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    corpus_rows = corpus_codes.where(col("shard").between(shards[0], shards[-1]))
    query_rows = probes.withColumn("block", pmod(xxhash64("code"), lit(n_blocks)))
    tiles = corpus_rows.withColumn("block", explode_range(range(n_blocks))).unionByName(
        query_rows.withColumn("shard", explode_range(shards)), allowMissingColumns=True
    )
    return map_groups(
        tiles.withColumn("n_bytes", length("code")),
        ["shard", "block", "n_bytes"],
        partial(_search_tile, k=k),
        "code binary, neighbor_id long, distance int",
    )


def _search_tile(tile: pa.RecordBatch, k: int) -> Columns:
    query_rows = tile.filter(tile["id"].is_null())
    corpus_rows = tile.filter(tile["id"].is_valid()).sort_by("id")
    if not len(query_rows) or not len(corpus_rows):
        return {"code": [], "neighbor_id": [], "distance": []}
    n_bytes = tile["n_bytes"][0].as_py()

    def to_segments(rows: pa.RecordBatch) -> np.ndarray:
        matrix = arrays.from_bytes(rows["code"])[0].reshape(-1, n_bytes)
        return np.pad(matrix, ((0, 0), (0, n_bytes % 2))).view(np.uint16)

    bounds = query_rows["bound"].fill_null(8 * n_bytes).to_numpy().astype(np.int64)
    query, row, distance = MultiIndex(to_segments(corpus_rows)).search(
        to_segments(query_rows), k, bounds
    )
    return {
        "code": query_rows["code"].take(query),
        "neighbor_id": corpus_rows["id"].take(row),
        "distance": distance,
    }
