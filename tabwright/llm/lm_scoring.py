"""Score documents by their log-probability under a recurrent language model trained on the corpus.

Documents are tokenized into words, with A to Z lowercased, followed by one end token. The network
(see :mod:`tabwright.llm.gru`) predicts the most frequent words plus a single token for all rare
words. That token's probability is distributed in proportion to the rare words' smoothed counts, so
every word has a probability.

No sampling is used. All training words are counted into a table. Only a bounded number of the most
frequent (the *head*) are sent to tasks; the rest (the *tail*) are looked up with a join. Training runs
for one epoch: documents are hash-partitioned into shards, each task trains on one shard, and Spark
averages the weights after each round of shards.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm import arrays, gru, tasks
from tabwright.llm.storage import read_parameters, write_parameters
from tabwright.llm.words import split_on_whitespace
from tabwright.sources.tables import spread
from tabwright.sources.workspace import join_path, materialize, staging

_SMOOTHING = 0.5
_END_HASH = 0
_RARE_TOKEN_ID = 1
_ROUND_GROWTH = 8
_SCORES_SCHEMA = "key long, n_tokens long, n_known long, count_gain double, tail array<long>, fit double"


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent training tokens, with their counts and network token ids."""

    hashes: pd.Index
    counts: np.ndarray
    ids: np.ndarray

    def read(self, texts: pa.Array) -> tasks.Columns:
        """Encode each text as token ids, with its head token statistics and tail token hashes."""
        hashes, offsets = _tokenize(texts)
        indices = self.hashes.get_indexer(hashes)
        # Tokens outside the head get index -1, which selects the appended default.
        ids = np.append(self.ids, np.uint16(_RARE_TOKEN_ID)).take(indices)
        gains = np.append(np.log10(1 + self.counts / _SMOOTHING), 0).take(indices)
        n_known = arrays.row_sums(indices >= 0, offsets)
        return {
            "ids": arrays.to_binary(ids, offsets),
            "n_tokens": np.diff(offsets),
            "n_known": n_known,
            "count_gain": arrays.row_sums(gains, offsets),
            "tail": arrays.to_lists(
                hashes[indices < 0], offsets - arrays.lengths_to_offsets(n_known)
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """Training token counts and a fitted network. ``masses`` holds each token id's smoothed count."""

    counts: DataFrame
    head: FrequentTokens
    masses: np.ndarray
    network: gru.Network
    train_tokens: int
    distinct_tokens: int

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the integer ``key``, n_tokens, n_known, base_score and score for every row.

        n_known counts the tokens seen in training. score is the text's log10 probability under the
        model, and base_score is its log10 probability under a unigram model of the same counts with
        add-0.5 smoothing. A null or empty text is scored as just the end token. Keys may be null or
        duplicated.
        """
        score_batches = partial(
            _score_batches, head=self.head, masses=self.masses, network=self.network
        )
        scored = spread(_select_key_and_text(docs, key, text), "key").mapInArrow(
            score_batches, _SCORES_SCHEMA
        )
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scored-heads"
        )
        tail_counts = scored.select("row", explode("tail").alias("token")).join(
            self.counts, "token"
        )
        tail_stats = tail_counts.groupBy("row").agg(
            count("*").alias("tail_known"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("tail_gain"),
        )
        log_counts = expr("count_gain + coalesce(tail_gain, 0)")
        log_counts += col("n_tokens") * math.log10(_SMOOTHING)
        log_total = math.log10(
            self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        )
        return scored.join(tail_stats, "row", "left").select(
            col("key").alias(key),
            "n_tokens",
            expr("n_known + coalesce(tail_known, 0)").alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("fit")).alias("score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one, with counts as Parquet."""
        self.counts.write.parquet(join_path(path, "counts"))
        write_parameters(
            spark,
            path,
            type(self),
            head_hashes=self.head.hashes.to_numpy(),
            head_counts=self.head.counts,
            head_ids=self.head.ids,
            masses=self.masses,
            class_offsets=self.network.class_offsets,
            width=self.network.width,
            weights=self.network.vector,
            train_tokens=self.train_tokens,
            distinct_tokens=self.distinct_tokens,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        params = read_parameters(spark, path, cls)
        return cls(
            spark.read.parquet(join_path(path, "counts")),
            FrequentTokens(
                pd.Index(params["head_hashes"]),
                params["head_counts"],
                params["head_ids"],
            ),
            params["masses"],
            gru.Network(
                params["class_offsets"], params["width"].item(), params["weights"]
            ),
            params["train_tokens"].item(),
            params["distinct_tokens"].item(),
        )


@dataclass(frozen=True)
class RecurrentLm:
    """Fits a :class:`LanguageModel`.

    The network has ``width`` hidden units and a vocabulary of up to ``vocabulary_size`` words that
    occur at least ``min_count`` times. Backpropagation is truncated to ``window`` tokens.
    ``head_size`` limits the number of token counts sent to tasks and does not affect the result.
    """

    width: int = 16
    vocabulary_size: int = 2046
    min_count: int = 3
    window: int = 16
    rate: float = 0.03
    tokens_per_shard: int = 2_000_000
    updates_per_shard: int = 256
    head_size: int = 1 << 18
    seed: int = 0

    def fit(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> LanguageModel:
        """Fit a model on all of ``docs``, including duplicates. Training is skipped for empty input."""
        if not self.vocabulary_size + 2 <= min(self.head_size, 1 << 16):
            raise ValueError(
                "the vocabulary and two more tokens must fit the head, and 16 bits"
            )
        texts = spread(_select_key_and_text(docs, key, text), "key")
        partial_counts = texts.select("text").mapInArrow(
            _count_token_frequencies, "token long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        n_tokens, n_distinct = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        head = self._head(counts)

        masses = np.full(head.ids.max(initial=_RARE_TOKEN_ID) + 1, _SMOOTHING)
        masses[head.ids] = head.counts + _SMOOTHING
        vocab_masses = head.counts[head.ids != _RARE_TOKEN_ID] + _SMOOTHING
        masses[_RARE_TOKEN_ID] = (
            n_tokens + _SMOOTHING * (n_distinct + 1) - vocab_masses.sum()
        )
        network = gru.Network.from_frequencies(masses, self.width, self.seed)
        if n_tokens:
            network = self._train(
                network, texts, head, math.ceil(n_tokens / self.tokens_per_shard)
            )
        return LanguageModel(counts, head, masses, network, n_tokens, n_distinct)

    def _head(self, counts: DataFrame) -> FrequentTokens:
        # Find the count cutoff first to avoid merging every partition's top-k in a single task.
        # The histogram is small: N tokens have fewer than sqrt(2N) distinct counts.
        histogram = counts.groupBy("count").agg(count("*").alias("n")).toArrow()
        values, bin_sizes = (
            c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
        )
        cutoff = int(values[bin_sizes.cumsum() >= self.head_size].max(initial=0))
        is_word = col("token") != _END_HASH
        candidates = counts.where((col("count") >= cutoff) | ~is_word)
        top_tokens = (
            candidates.orderBy(is_word, desc("count"), "token")
            .limit(self.head_size)
            .toArrow()
        )
        hashes, frequencies = (values.to_numpy() for values in top_tokens.columns)
        ids = np.arange(len(top_tokens)) + 1
        ids[(ids > self.vocabulary_size + 1) | (frequencies < self.min_count)] = (
            _RARE_TOKEN_ID
        )
        ids[:1] = gru.END
        return FrequentTokens(pd.Index(hashes), frequencies, ids.astype(np.uint16))

    def _train(
        self,
        network: gru.Network,
        texts: DataFrame,
        head: FrequentTokens,
        n_shards: int,
    ):
        """Train in rounds that grow from one shard, so the averaged weights share a starting point."""
        row_hash = xxhash64("key", "text", lit(self.seed)).alias("draw")
        encoded = tasks.with_computed_columns(
            texts.select(row_hash, "text"), "text", head.read, "ids binary"
        )
        with staging(texts.sparkSession, "token-ids") as stage:
            shard_id = pmod("draw", lit(n_shards)).alias("shard")
            shards = stage(encoded.select(shard_id, "draw", "ids"))
            round_shards = range(1)
            while round_shards:
                rows = shards.where(
                    col("shard").between(round_shards[0], round_shards[-1])
                )
                train_shard = partial(self._train_shard, network=network)
                weights = tasks.map_shards(
                    rows, len(round_shards), train_shard, tasks.WEIGHTS_SCHEMA
                )
                indices, means = tasks.average_weights(weights)
                network = network.with_vector(network.vector.copy())
                network.vector[indices] = means
                round_shards = range(
                    round_shards.stop, min(round_shards.stop * _ROUND_GROWTH, n_shards)
                )
        return network

    def _train_shard(
        self, shard: pa.RecordBatch, network: gru.Network
    ) -> tasks.Columns:
        tokens, _ = arrays.from_binary(shard.sort_by("draw")["ids"], np.uint16)
        weights = gru.train(
            network, tokens, self.window, self.updates_per_shard, self.rate
        ).vector
        return tasks.encode_weights(np.arange(len(weights)), weights)


def _select_key_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(
        column(key).cast("long").alias("key"),
        tasks.clean_text_column(text).alias("text"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    hashes = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_HASH)
    return hashes, words.offsets + np.arange(len(words.offsets))


def _count_token_frequencies(batches):
    for batch in batches:
        texts = batch["text"]
        hashes = np.concatenate(
            [_tokenize(texts[rows])[0] for rows in tasks.text_slices(texts)]
        )
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["token", "count"]
        )


def _score_batches(
    batches, head: FrequentTokens, masses: np.ndarray, network: gru.Network
):
    """Score each batch. ``fit`` is log10(network probability of the ids / product of their masses)."""
    for batch in batches:
        texts = batch["text"]
        slices = [
            pa.record_batch(head.read(texts[rows])) for rows in tasks.text_slices(texts)
        ]
        encoded = [arrays.from_binary(part["ids"], np.uint16) for part in slices]
        log_masses = [
            arrays.row_sums(np.log10(masses)[ids], offsets) for ids, offsets in encoded
        ]
        combined = pa.concat_batches(slices)
        log_likelihoods = network.log_likelihoods(
            *arrays.from_binary(combined["ids"], np.uint16)
        )
        log_ratios = pa.array(
            log_likelihoods / math.log(10) - np.concatenate(log_masses)
        )
        yield combined.set_column(0, "key", batch["key"]).append_column(
            "fit", log_ratios
        )
