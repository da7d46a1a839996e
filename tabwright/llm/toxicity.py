"""Score documents for toxicity and report the character offsets of toxic words.

A conditional random field (see :mod:`tabwright.llm.crf`) predicts the probability that each word is
toxic. Consecutive words above 0.5 form the toxic spans. The squared probabilities are summed into a
soft count of toxic words, which a logistic calibration curve maps to the document score.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, size, when

from tabwright.functions.columns import column
from tabwright.llm import arrays, tasks
from tabwright.llm.crf import SPANS_TYPE, Crf, SpanTagger, mask_to_spans
from tabwright.llm.sampling import Sample
from tabwright.llm.storage import read_parameters, write_parameters
from tabwright.llm.toxic_cues import with_cue_spans
from tabwright.llm.words import Alphabet, LocatedWords
from tabwright.sources.tables import spread
from tabwright.sources.workspace import staging

# Unseen words get a small nonzero probability. Ignore it so it can't accumulate in very long texts.
_NOISE_FLOOR = 0.05
# Coefficients for the intercept, log(1 + toxic words) and log(1 + words). The prior curve
# crosses 0.5 at one toxic word, regardless of document length.
_CALIBRATION_PRIOR = np.array([-5.0, 7.2, 0.0])
_PRIOR_STRENGTH = np.array([0.3, 0.3, 10.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic word tagger and the calibration curve that maps its marginals to a document score."""

    tagger: SpanTagger
    curve: np.ndarray
    alphabet: Alphabet = field(default_factory=Alphabet)

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (the probability that the text is toxic) and ``toxic_spans`` columns.

        Spans are zero-based character offsets, with ``start`` inclusive and ``end`` exclusive. A
        text that is null or has no words gets no spans and the intercept-only score.
        """
        return tasks.with_computed_columns(
            docs, text, self._judge, f"score double, toxic_spans {SPANS_TYPE}"
        )

    def calibrated(self, examples: DataFrame) -> "ToxicityModel":
        """Return a copy with the calibration curve fitted to ``label`` on a bounded sample."""

        def compute_features(texts: pa.Array) -> tasks.Columns:
            words = self.alphabet.words(texts)
            features = _calibration_features(words, self.tagger.marginals(words))
            return {"toxic": features[:, 1], "length": features[:, 2]}

        features_df = tasks.with_computed_columns(
            examples, "text", compute_features, "toxic double, length double"
        )
        table = features_df.select(
            lit(1), "toxic", "length", "label", "weight", "draw"
        ).toArrow()
        values = np.column_stack(
            [col.to_numpy() for col in table.sort_by("draw").columns]
        )
        return replace(
            self,
            curve=_fit_calibration_curve(values[:, :3], values[:, 3], values[:, 4]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        write_parameters(
            spark, folder, type(self), weights=self.tagger.weights, curve=self.curve
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        params = read_parameters(spark, folder, cls)
        return cls(SpanTagger(params["weights"]), params["curve"])

    def _judge(self, texts: pa.Array) -> tasks.Columns:
        words = self.alphabet.words(texts)
        marginals = self.tagger.marginals(words)
        score = _sigmoid(_calibration_features(words, marginals) @ self.curve)
        return {"score": score, "toxic_spans": mask_to_spans(words, marginals > 0.5)}


@dataclass(frozen=True)
class Toxicity:
    """Estimator that fits a :class:`ToxicityModel`.

    Trains on a sample of up to roughly ``rows_per_label`` distinct texts per class. When word labels
    must be derived from document labels, ``max_cues`` limits the number of candidate cues.
    """

    crf: Crf = Crf()
    rows_per_label: int = 8000
    max_cues: int = 100_000

    def fit(
        self, docs: DataFrame, text: str = "text", label: str = "toxic"
    ) -> ToxicityModel:
        """Fit on documents labelled 1 (toxic) or 0 (clean), ignoring all other rows.

        Word labels are derived by :mod:`tabwright.llm.toxic_cues`.
        """
        examples = docs.select(
            tasks.clean_text_column(text).alias("text"), _binary_label(label)
        ).dropna()
        with staging(docs.sparkSession, "toxicity-examples") as stage:
            sample = Sample.draw(examples, self.rows_per_label, stage)
            return self._fit(sample, with_cue_spans(sample, self.max_cues, stage))

    def fit_labels(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Like :meth:`fit`, but read labels from a separate table without joining all texts.

        Null keys are treated as unlabelled. A key with both labels is an example of both classes.
        """
        texts_df = docs.select(
            column(key).alias("key"), tasks.clean_text_column(text).alias("text")
        )
        labels_df = labels.select(
            column(key).alias("key"), _binary_label(label)
        ).dropna()
        with staging(docs.sparkSession, "toxicity-examples") as stage:
            sample = Sample.draw_by_key(texts_df, labels_df, self.rows_per_label, stage)
            return self._fit(sample, with_cue_spans(sample, self.max_cues, stage))

    def fit_spans(
        self, docs: DataFrame, text: str = "text", spans: str = "spans"
    ) -> ToxicityModel:
        """Fit on texts annotated with toxic ``spans``, ignoring rows where ``spans`` is null."""
        examples = docs.where(column(spans).isNotNull()).select(
            tasks.clean_text_column(text).alias("text"),
            column(spans).cast(SPANS_TYPE).alias("spans"),
            (size(column(spans)) > 0).cast("int").alias("label"),
        )
        with staging(docs.sparkSession, "toxicity-examples") as stage:
            sample = Sample.draw(examples, self.rows_per_label, stage)
            return self._fit(sample, sample.rows)

    def _fit(self, sample: Sample, spans_df: DataFrame) -> ToxicityModel:
        tagger = self.crf.fit(replace(sample, rows=spans_df).sharded())
        return ToxicityModel(tagger, _CALIBRATION_PRIOR).calibrated(
            spread(sample.rows, "draw")
        )


def _binary_label(col_name: str) -> Column:
    """Convert a column to a 0/1 ``label``, mapping any other value to null."""
    value = column(col_name).try_cast("double")
    return when(value == 1, 1).when(value == 0, 0).alias("label")


def _calibration_features(words: LocatedWords, marginals: np.ndarray) -> np.ndarray:
    n_toxic = arrays.row_sums(marginals**2 * (marginals > _NOISE_FLOOR), words.offsets)
    n_words = np.diff(words.offsets)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(n_toxic), np.log1p(n_words)]
    )


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by damped Newton steps, regularized towards the prior."""
    coefs = _CALIBRATION_PRIOR
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + _PRIOR_STRENGTH * (
            coefs - _CALIBRATION_PRIOR
        )
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
            _PRIOR_STRENGTH
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / np.abs(features @ step).max(initial=1)
    return coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
