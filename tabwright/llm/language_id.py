"""Language identification using sparse multinomial logistic regression on character n-grams.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Weights are
learned by follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., "Ad Click
Prediction: a View from the Trenches", 2013): each task trains on one shard of the examples, and Spark
averages the accumulators. Probabilities are calibrated by temperature scaling on held-out examples.
"""

from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, min_by, pmod

from tabwright.functions.columns import column
from tabwright.llm import arrays, tasks
from tabwright.llm.sampling import Sample
from tabwright.llm.storage import read_parameters, write_parameters
from tabwright.llm.words import Alphabet
from tabwright.sources.tables import spread
from tabwright.sources.workspace import staging

UNDETERMINED = "und"
LETTER = r"\pL"
# A feature id and its row index within a slice (in the high bits) fit in 32 bits together.
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_BATCH_ROWS = 8
_CALIBRATION_SHARE = 8


@dataclass(frozen=True)
class NgramVectorizer:
    """Hashes character n-grams of length 1 to ``max_order`` and weights them by ``idf``."""

    max_order: int
    idf: np.ndarray | None = None
    alphabet: Alphabet = field(default_factory=Alphabet)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's distinct features, their term frequencies, and the row offsets."""
        characters, offsets = self.alphabet.fold(texts)
        row_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
        rows = np.repeat(row_keys[:-1], np.diff(offsets))
        ngram_hashes = np.zeros(len(characters) + 1, np.uint32)
        keys = []
        for shift in range(self.max_order):
            ngram_hashes = ((ngram_hashes[:-1] >> 7) + characters[shift:]) * 0x9E3779B1
            packed_keys = rows[shift:] | ngram_hashes >> (32 - _FEATURE_BITS)
            keys.append(packed_keys[rows[shift:] == rows[: len(ngram_hashes)]])
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(arrays.run_starts(keys))
        unique_keys = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        return (
            unique_keys & (_N_FEATURES - 1),
            counts,
            np.searchsorted(unique_keys, row_keys),
        )

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return L2-normalized TF-IDF vectors in the same sparse layout as :meth:`counts`."""
        features, counts, offsets = self.counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        norms = np.sqrt(arrays.row_sums(values * values, offsets))
        return features, values / np.repeat(norms, np.diff(offsets)), offsets

    def fit(self, examples: DataFrame) -> "NgramVectorizer":
        """Learn the smoothed inverse document frequencies from all rows of ``examples``."""

        def count_doc_freqs(batches):
            # The extra last element holds the total number of texts.
            doc_freqs = np.zeros(_N_FEATURES + 1, np.int64)
            for batch in batches:
                doc_freqs[-1] += len(batch)
                for rows in tasks.text_slices(batch["text"]):
                    np.add.at(doc_freqs, self.counts(batch["text"][rows])[0], 1)
            nonzero = np.flatnonzero(doc_freqs)
            yield pa.record_batch({"feature": nonzero, "n_texts": doc_freqs[nonzero]})

        partial_counts = examples.select("text").mapInArrow(
            count_doc_freqs, "feature long, n_texts long"
        )
        features, totals = (
            partial_counts.groupBy("feature").sum("n_texts").toArrow().columns
        )
        doc_freqs = np.zeros(_N_FEATURES + 1)
        doc_freqs[features.to_numpy()] = totals.to_numpy()
        idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
        return replace(self, idf=idf.astype(np.float32))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Per weight, ``z`` sums adjusted gradients and ``n`` squared gradients."""

    rate: float = 0.5
    smoothing: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularised loss so far, exactly 0 where ``|z| <= l1``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def update(self, z: np.ndarray, n: np.ndarray, x: np.ndarray, labels: np.ndarray):
        """Return ``z`` and ``n`` after one step on the softmax loss of the mini-batch ``x``."""
        weights = self.weights(z, n)
        errors = np.exp(_log_softmax(x @ weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = x.T @ errors
        new_n = n + gradient * gradient
        return z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights, new_n


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted classifier. ``weights`` has one row for each of the ``features`` with a nonzero weight."""

    vectorizer: NgramVectorizer
    languages: list[str]
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely language, and ``score``, its calibrated probability.

        Ties go to the language that sorts first. Texts that are null or contain no letters get
        ``und`` and a score of 0, as do all texts if the model has no languages.
        """
        return tasks.with_computed_columns(
            docs, text, self._predict, "lang_pred string, score double"
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        features, values, offsets = self.vectorizer.vectors(texts)
        margins = np.zeros((len(texts), len(self.languages)))
        dense_weights = np.zeros(_N_FEATURES)
        for language_id, weights in enumerate(self.weights.T):
            dense_weights[self.features] = weights
            margins[:, language_id] = arrays.row_sums(
                values * dense_weights.take(features), offsets
            )
        return margins

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        write_parameters(
            spark,
            path,
            type(self),
            max_order=self.vectorizer.max_order,
            idf=self.vectorizer.idf,
            languages=self.languages,
            features=self.features,
            weights=self.weights,
            temperature=self.temperature,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdModel":
        """Load a model written by :meth:`save`."""
        params = read_parameters(spark, path, cls)
        return cls(
            NgramVectorizer(params["max_order"].item(), params["idf"]),
            params["languages"].tolist(),
            params["features"],
            params["weights"],
            params["temperature"].item(),
        )

    def _predict(self, texts: pa.Array) -> tasks.Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        probabilities = np.exp(_log_softmax(self.margins(texts) / self.temperature))
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, LETTER)
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        }


@dataclass(frozen=True)
class LanguageId:
    """Fits a :class:`LanguageIdModel`.

    Document frequencies are computed from all labelled rows. The weights and temperature are fitted
    on a sample capped at roughly ``rows_per_language`` distinct texts per language.
    """

    max_order: int = 3
    optimizer: Ftrl = Ftrl()
    epochs: int = 4
    rows_per_language: int = 4000

    def fit(
        self, docs: DataFrame, text: str = "text", lang: str = "lang"
    ) -> LanguageIdModel:
        """Fit a model on the rows where ``lang`` is not null."""
        labelled = docs.where(column(lang).isNotNull())
        label = column(lang).cast("string").alias("label")
        examples = labelled.select(tasks.clean_text_column(text).alias("text"), label)
        vectorizer = NgramVectorizer(self.max_order).fit(spread(examples))
        with staging(docs.sparkSession, "language-examples") as stage:
            sample = Sample.draw(examples, self.rows_per_language, stage)
            is_calibration = pmod("draw", lit(_CALIBRATION_SHARE)) == 0
            languages = sorted(sample.bytes_by_label)
            model = self._train(
                sample.sharded().where(~is_calibration), vectorizer, languages
            )
            return replace(
                model,
                temperature=_fit_temperature(model, sample.rows.where(is_calibration)),
            )

    def _train(
        self, examples: DataFrame, vectorizer: NgramVectorizer, languages: list[str]
    ):
        train_shard = partial(
            self._follow_leader, vectorizer=vectorizer, languages=languages
        )
        states = tasks.map_groups(
            examples, ["shard"], train_shard, "cell long, z double, n double"
        )
        sums = states.groupBy("cell").agg(
            tasks.exact_sum("z"), tasks.exact_sum("n"), count("*")
        )
        flat_indices, z, n, n_shards = (
            values.to_numpy() for values in sums.toArrow().columns
        )
        # Every text contains a space, so every shard emits that feature: the max is the shard count.
        n_shards = n_shards.max(initial=1)
        values = self.optimizer.weights(z / n_shards, n / n_shards)
        feature_ids, language_ids = np.divmod(
            flat_indices[values != 0], max(len(languages), 1)
        )
        features, row_indices = np.unique(feature_ids, return_inverse=True)
        weights = np.zeros((len(features), len(languages)), np.float32)
        weights[row_indices, language_ids] = values[values != 0]
        return LanguageIdModel(vectorizer, languages, features, weights)

    def _follow_leader(
        self, shard: pa.RecordBatch, vectorizer: NgramVectorizer, languages: list[str]
    ) -> tasks.Columns:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        labels = pc.index_in(shard["label"], pa.array(languages)).to_numpy()
        batches = [
            slice(start, start + _BATCH_ROWS)
            for start in range(0, len(shard), _BATCH_ROWS)
        ]
        vectors = [vectorizer.vectors(shard["text"][rows]) for rows in batches]
        shard_features = np.unique(
            np.concatenate([features for features, _, _ in vectors])
        )
        index_maps = [
            np.unique(np.searchsorted(shard_features, v[0]), return_inverse=True)
            for v in vectors
        ]
        z, n = np.zeros((2, len(shard_features), len(languages)))
        for _ in range(self.epochs):
            for rows, (_, values, offsets), (active, col_indices) in zip(
                batches, vectors, index_maps
            ):
                x = np.zeros((len(offsets) - 1, len(active)))
                x[arrays.offsets_to_row_indices(offsets), col_indices] = values
                z[active], n[active] = self.optimizer.update(
                    z[active], n[active], x, labels[rows]
                )
        flat_indices = shard_features[:, None].astype(np.int64) * len(
            languages
        ) + np.arange(len(languages))
        return {"cell": flat_indices.ravel(), "z": z.ravel(), "n": n.ravel()}


def _fit_temperature(model: LanguageIdModel, examples: DataFrame) -> float:
    """Grid-search 81 temperatures from 1/32 to 32 for the lowest log loss on ``examples``.

    As in Platt scaling, the labels are smoothed by the equivalent of one example, so a model that
    makes no errors on the calibration set does not become infinitely confident.
    """
    temperatures = 2 ** np.linspace(-5, 5, 81)

    def compute_losses(batch: pa.RecordBatch) -> tasks.Columns:
        margins = model.margins(batch["text"])
        label_indices = np.arange(len(batch)), pc.index_in(
            batch["label"], pa.array(model.languages)
        )
        log_probs = (
            _log_softmax(margins / temperature) for temperature in temperatures
        )
        nll, uniform_loss = zip(
            *((-lp[label_indices].sum(), -lp.mean(axis=1).sum()) for lp in log_probs)
        )
        n_rows = np.full(len(temperatures), len(batch))
        return {
            "temperature": temperatures,
            "sharp": nll,
            "flat": uniform_loss,
            "n": n_rows,
        }

    losses = tasks.map_slices(
        examples,
        compute_losses,
        "temperature double, sharp double, flat double, n long",
    )
    sums = losses.groupBy("temperature").agg(
        *map(tasks.exact_sum, ("sharp", "flat", "n"))
    )
    return sums.agg(min_by("temperature", expr("sharp + flat / n"))).first()[0] or 1.0


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    shifted = margins - margins.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
