"""Detect exact and near-duplicate copies of benchmark items in documents.

An item matches a passage if their word-level edit distance (insertions, deletions, substitutions)
is within a fraction of the item's length. Case and punctuation are ignored. For each document:

1. Prefilter: skip windows that share too few word n-grams with the benchmark to be near a match.
   This is lossless, since one edit changes at most n of them.
2. Candidate generation: embed each remaining item-sized window by random walks and hash sampled
   coordinates (see :mod:`tabwright.llm.cgk`). A window and item sharing a key are a candidate pair.
3. Verification: compute the exact edit distance, so there are no false positives and no verbatim
   copy is missed.

The benchmark is sent to the executors in pages of bounded size, so documents are not shuffled.
"""

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm import arrays, tasks
from tabwright.llm.cgk import PAD_TOKEN, WalkHashes, find_closest_passage
from tabwright.llm.words import Alphabet, LocatedWords, ngram_hashes
from tabwright.sources.tables import spread
from tabwright.sources.workspace import materialize

# Each item is indexed under the largest window length that does not exceed its word count.
_WINDOW_LENGTHS = np.array([1, 2, 3, 4, 5, 7, 10, 13, 17, 22, 29, 38, 50])
_MAX_PART_LENGTH = 64
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Decontamination:
    """Finds benchmark items in documents, allowing ``max_edit_rate`` edits per item word.

    Each hash key samples ``coordinates_per_key`` words. The number of keys is chosen to reach
    ``target_recall`` on copies with the maximum number of edits at random positions. Recall is
    higher for closer copies. Each page of about ``page_bytes`` of items takes one pass over the
    documents. Items and documents that are null or have no words never match.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    coordinates_per_key: int = 4
    page_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.max_edit_rate < 1:
            raise ValueError(
                f"max_edit_rate must be in [0, 1), not {self.max_edit_rate}"
            )

    def matches(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``key``, item_id, edits, start and end for each item found in each row of ``docs``.

        ``benchmark`` needs ``item_id`` and ``text`` columns and is deduplicated on them. ``start``
        and ``end`` are the zero-based character offsets of the closest passage.
        """
        items = benchmark.select(
            "item_id", tasks.clean_text_column("text").alias("text")
        ).distinct()
        n_bytes = benchmark.agg(F.sum(octet_length("text"))).first()[0] or 1
        n_pages = math.ceil(n_bytes / self.page_bytes)
        texts = docs.select(
            column(key).alias("key"), tasks.clean_text_column(text).alias("text")
        )
        texts = spread(texts, "key")
        key_type = texts.dtypes[0][1]
        item_type = items.dtypes[0][1]
        schema = (
            f"key {key_type}, item_id {item_type}, edits long, start long, end long"
        )
        all_matches = None
        for page in range(n_pages):
            page_items = items.where(
                pmod(xxhash64("item_id", "text"), lit(n_pages)) == page
            )
            index = ItemIndex(self, page_items.toArrow())
            page_matches = materialize(
                tasks.map_slices(texts, index.search, schema), "benchmark-matches"
            )
            all_matches = (
                page_matches if all_matches is None else all_matches.union(page_matches)
            )
        return all_matches.withColumnRenamed("key", key)

    def verdicts(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``key``, a contaminated flag and sorted matches (or null) for each row of ``docs``.

        Each row is evaluated on its own text, even if its key is null or duplicated.
        """
        rows = docs.select(*_identity_and_text_columns(key, text))
        sorted_matches = sort_array(
            collect_set(struct("start", "end", "edits", "item_id"))
        )
        doc_matches = self.matches(rows, benchmark, "identity").groupBy("identity")
        # Materialize first: AQE can split a skewed join against a table, but not an aggregate.
        doc_matches = materialize(
            doc_matches.agg(sorted_matches.alias("matches")), "contaminated-rows"
        )
        return rows.join(doc_matches, "identity", "left").select(
            col("identity.key").alias(key),
            isnotnull("matches").alias("contaminated"),
            "matches",
        )

    def remove(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Drop the rows of ``docs`` whose text contains an item. Keys may be null or duplicated."""
        rows = docs.select(
            *_identity_and_text_columns(key, text), struct("*").alias("document")
        )
        contaminated = self.matches(rows, benchmark, "identity").select("identity")
        return rows.join(contaminated, "identity", "left_anti").select("document.*")

    def max_edits(self, n_words):
        """Return the maximum number of edits allowed for a passage of ``n_words`` words."""
        return np.floor(n_words * self.max_edit_rate + 1e-9).astype(np.int64)


class ItemIndex:
    """A search index over one page of benchmark items.

    Long items are indexed in parts. Any copy within the edit rate has a part within that rate.
    """

    def __init__(self, settings: Decontamination, items: pa.Table):
        self._settings = settings
        self._alphabet = Alphabet()
        self._ids = items["item_id"].combine_chunks()
        words = self._alphabet.words(items["text"].combine_chunks())
        self._words = words.hashes
        self._offsets = words.offsets

        n_words = np.diff(words.offsets)
        n_parts = -(-n_words // _MAX_PART_LENGTH)
        item = np.repeat(np.arange(len(n_parts)), n_parts)
        part = arrays.concat_ranges(0, n_parts)
        starts, ends = (
            words.offsets[item] + n_words[item] * [part, part + 1] // n_parts[item]
        )
        window_lengths = _WINDOW_LENGTHS[
            np.searchsorted(_WINDOW_LENGTHS, ends - starts, "right") - 1
        ]
        self._tables = [
            _WindowTable(settings, words, length, item[mask], starts[mask], ends[mask])
            for length in np.unique(window_lengths).tolist()
            for mask in [window_lengths == length]
        ]
        ngram_sizes = {table.gram_words for table in self._tables}
        self._grams = {
            n: pd.Index(np.unique(ngram_hashes(words.hashes, n))) for n in ngram_sizes
        }

    def search(self, batch: pa.RecordBatch) -> tasks.Columns:
        """Return the verified matches in a batch of documents."""
        words = self._alphabet.words(batch["text"])
        ngram_hits = {
            n: np.flatnonzero(ngrams.get_indexer(ngram_hashes(words.hashes, n)) >= 0)
            for n, ngrams in self._grams.items()
        }
        candidates = set()
        for table in self._tables:
            candidates.update(table.collisions(words, ngram_hits[table.gram_words]))
        matches = [
            (row, item, *match)
            for (row, item), hits in groupby(sorted(candidates), lambda hit: hit[:2])
            if (
                match := self._verify(
                    words, row, item, [position for *_, position in hits]
                )
            )
        ]
        rows, items, edits, starts, ends = np.array(matches, np.int64).reshape(-1, 5).T
        id_columns = {"key": batch["key"].take(rows), "item_id": self._ids.take(items)}
        return {**id_columns, "edits": edits, "start": starts, "end": ends}

    def _verify(self, words: LocatedWords, row: int, item: int, positions: list[int]):
        """Return the edit distance and offsets of the best match near ``positions``, or None."""
        item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
        max_edits = self._settings.max_edits(len(item_words))
        radius = len(item_words) + 2 * max_edits
        positions = np.array(positions)
        best = (max_edits + 1,)
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 3 * radius) + 1
        ):
            first = max(cluster[0] - radius, words.offsets[row])
            stop = min(cluster[-1] + 2 * radius, words.offsets[row + 1])
            edits, start, end = find_closest_passage(
                item_words, words.hashes[first:stop]
            )
            best = min(best, (edits, first + start, first + end - 1))
        if best[0] > max_edits:
            return None
        (edits, first, last), origin = best, words.origins[row]
        return edits, words.starts[first] - origin, words.ends[last] - origin


class _WindowTable:
    """A hash table of the item parts indexed under one window length."""

    def __init__(
        self,
        settings: Decontamination,
        words: LocatedWords,
        length,
        items,
        starts,
        ends,
    ):
        sizes = ends - starts
        max_edits = settings.max_edits(sizes)
        self._slack = int(max_edits.max())
        self._span = int((sizes + max_edits).max())
        min_shared_ngrams = {
            n: int((sizes - n + 1 - n * max_edits).min()) for n in (1, 2, 3)
        }
        self.gram_words = max(n for n in min_shared_ngrams if min_shared_ngrams[n] > 0)
        self._min_grams = min_shared_ngrams[self.gram_words]

        self._hashes = WalkHashes.for_recall(
            length,
            self._slack,
            settings.coordinates_per_key,
            settings.target_recall,
            settings.seed,
        )
        keys = np.concatenate(
            [keys for _, keys in self._keys(words, items, starts)], axis=1
        )
        entries = pd.DataFrame({"key": keys.ravel(), "item": np.tile(items, len(keys))})
        entries = entries.drop_duplicates().sort_values("key")
        bucket_starts = np.flatnonzero(arrays.run_starts(entries["key"].to_numpy()))
        self._buckets = pd.Index(entries["key"].to_numpy()[bucket_starts])
        self._bucket_offsets = np.append(bucket_starts, len(entries)).astype(np.int32)
        self._items = entries["item"].to_numpy(np.int32)

    def collisions(self, words: LocatedWords, ngram_hits: np.ndarray):
        """Yield (row, item, window start) per hash collision, given the shared n-gram positions."""
        rows, starts = self._windows(words, ngram_hits)
        for batch, keys in self._keys(words, rows, starts):
            buckets = self._buckets.get_indexer(keys.ravel())
            hits = np.flatnonzero(buckets >= 0)
            bucket_starts = self._bucket_offsets[buckets[hits]]
            sizes = self._bucket_offsets[buckets[hits] + 1] - bucket_starts
            windows = batch.start + np.repeat(hits % keys.shape[1], sizes)
            items = self._items[arrays.concat_ranges(bucket_starts, sizes)]
            windows, items = np.divmod(np.unique(windows << 32 | items), 1 << 32)
            yield from zip(
                rows[windows].tolist(), items.tolist(), starts[windows].tolist()
            )

    def _windows(
        self, words: LocatedWords, ngram_hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and start of each window near a passage with enough shared n-grams."""
        last_hits = ngram_hits[self._min_grams - 1 :]
        first_hits = ngram_hits[: len(last_hits)]
        rows = np.searchsorted(words.offsets, first_hits, "right") - 1
        ends = last_hits + self.gram_words
        is_dense = (ends - first_hits <= self._span) & (ends <= words.offsets[rows + 1])
        rows = rows[is_dense]
        first_hits = first_hits[is_dense]
        ends = ends[is_dense]
        min_starts = np.maximum(
            first_hits - self.gram_words * self._slack, ends - self._span
        )
        min_starts = np.maximum(min_starts, words.offsets[rows])
        packed = arrays.concat_ranges(
            rows << 32 | min_starts, first_hits - min_starts + 2 * self._slack + 1
        )
        rows, starts = np.divmod(np.unique(packed), 1 << 32)
        return rows, starts - self._slack

    def _keys(self, words: LocatedWords, rows: np.ndarray, starts: np.ndarray):
        """Yield window hash keys in batches. Positions outside a window's own text are padded."""
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            positions = starts[batch, None] + np.arange(self._hashes.length)
            row = rows[batch, None]
            in_bounds = (positions >= words.offsets[row]) & (
                positions < words.offsets[row + 1]
            )
            symbols = words.hashes.take(positions, mode="clip").astype(np.uint32) | 1
            yield batch, self._hashes.keys(np.where(in_bounds, symbols, PAD_TOKEN))


def _identity_and_text_columns(key: str, text: str) -> tuple[Column, Column]:
    """Return the ``identity`` (key plus text hash, as keys may repeat) and ``text`` columns."""
    identity = struct(column(key).alias("key"), xxhash64(column(text)).alias("version"))
    return identity.alias("identity"), column(text).alias("text")
