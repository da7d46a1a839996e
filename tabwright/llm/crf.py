"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, a tag sequence's score is the sum of the feature weights of its inside words, plus a
transition weight for each adjacent pair of inside words. Each task fits one shard of the labelled
texts by stochastic gradient ascent on the log-likelihood, and Spark averages the weights (McDonald,
Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.llm import arrays, tasks
from tabwright.llm.words import SPACE, Alphabet, LocatedWords

SPANS_TYPE = "array<struct<start: long, end: long>>"
PREFIX_LENGTHS = range(3, 9)
_FEATURE_BITS = 21
# Indices of the bias and transition weights, stored after the hashed feature weights.
_BIAS = 1 << _FEATURE_BITS
_COUPLING = (1 << _FEATURE_BITS) + 1
_BATCH_BYTES = 1 << 15
_MAX_LOG_ODDS = 50


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF model."""

    weights: np.ndarray

    def marginals(self, words: LocatedWords) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        log_odds = (
            sum(map(self.weights.take, _extract_features(words))) + self.weights[_BIAS]
        )
        return forward_backward(log_odds, self.weights[_COUPLING], _has_next(words))[0]


@dataclass(frozen=True)
class Crf:
    """Fits a :class:`SpanTagger` with AdaGrad. ``l2`` regularizes a weight only when it is updated."""

    epochs: int = 6
    rate: float = 0.7
    l2: float = 1e-3

    def fit(self, shards: DataFrame) -> SpanTagger:
        """Train on a sharded sample with ``text`` and character-offset ``spans`` columns."""
        shard_weights = tasks.map_groups(
            shards, ["shard"], self._fit_shard, tasks.WEIGHTS_SCHEMA
        )
        feature_ids, mean_weights = tasks.average_weights(shard_weights)
        weights = np.zeros(_COUPLING + 1, np.float32)
        weights[_BIAS] = -_MAX_LOG_ODDS
        # Each weight is averaged only over the shards that saw its feature.
        weights[feature_ids] = mean_weights
        return SpanTagger(weights)

    def _fit_shard(self, shard: pa.RecordBatch) -> tasks.Columns:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        alphabet, batches = Alphabet(), []
        for rows in tasks.text_slices(shard["text"], _BATCH_BYTES):
            words = alphabet.words(shard["text"][rows])
            features = np.stack(_extract_features(words))
            codes, feature_ids = pd.factorize(features.ravel())
            codes = codes.astype(np.int32).reshape(features.shape)
            batches.append(
                (
                    feature_ids,
                    codes,
                    _has_next(words),
                    _spans_to_mask(words, shard["spans"][rows]),
                )
            )

        weights, grad_sq_sums = np.zeros((2, _COUPLING + 1), np.float32)
        positive_rate = np.concatenate(
            [[True, False], *(tags for *_, tags in batches)]
        ).mean()
        weights[_BIAS] = np.log(positive_rate / (1 - positive_rate))
        for feature_ids, codes, has_next, tags in batches * self.epochs:
            batch_weights = weights[feature_ids]
            log_odds = batch_weights.take(codes).sum(axis=0) + weights[_BIAS]
            marginals, pair_marginals = forward_backward(
                log_odds, weights[_COUPLING], has_next
            )
            errors = tags - marginals
            n_pairs = (tags[:-1] & tags[1:] & has_next[:-1]).sum()
            gradient = (
                sum(np.bincount(row, errors, len(feature_ids)) for row in codes)
                - self.l2 * batch_weights
            )
            gradient = np.append(
                gradient, [errors.sum(), n_pairs - pair_marginals.sum()]
            )
            update_ids = np.append(feature_ids, [_BIAS, _COUPLING])
            grad_sq_sums[update_ids] += gradient * gradient
            weights[update_ids] += (
                self.rate * gradient / np.sqrt(grad_sq_sums[update_ids] + 0.1)
            )
        seen_ids = np.union1d(np.flatnonzero(grad_sq_sums), [_BIAS])
        return tasks.encode_weights(seen_ids, weights[seen_ids])


def forward_backward(
    log_odds: np.ndarray, coupling: float, has_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(word is inside) and P(word and next word are inside) for concatenated sequences."""
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=np.float64)
    pair_potential = np.exp(np.float64(coupling))
    forward = _forward_pass(odds, pair_potential, has_next)
    backward = _forward_pass(
        odds[::-1].copy(), pair_potential, np.roll(has_next, 1)[::-1].copy()
    )[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    next_odds = pair_potential * np.roll(backward, -1)
    return marginals, marginals * has_next * next_odds / (1 + next_odds)


def prefix_hashes(words: LocatedWords) -> list[np.ndarray]:
    """Hash each word's prefix at each of ``PREFIX_LENGTHS``, padding short words with spaces."""
    rolling_hash = np.zeros(len(words.hashes), np.uint64)
    hashes = []
    for offset in range(PREFIX_LENGTHS[-1]):
        positions = words.starts + offset
        character = np.where(
            positions < words.ends, words.characters.take(positions, mode="clip"), SPACE
        )
        rolling_hash = (
            (rolling_hash >> 21) + rolling_hash + character
        ) * arrays.GOLDEN_GAMMA
        if offset + 1 in PREFIX_LENGTHS:
            hashes.append(rolling_hash)
    return hashes


def mask_to_spans(words: LocatedWords, mask: np.ndarray) -> pa.Array:
    """Return each text's character spans, one per run of consecutive words set in ``mask``."""
    continues = mask & np.roll(mask, -1) & _has_next(words)
    first_words = np.flatnonzero(mask & ~np.roll(continues, 1))
    last_words = np.flatnonzero(mask & ~continues)
    offsets = np.searchsorted(first_words, words.offsets)
    origins = np.repeat(words.origins, np.diff(offsets))
    spans = arrays.to_structs(
        start=words.starts[first_words] - origins, end=words.ends[last_words] - origins
    )
    return arrays.to_lists(spans, offsets)


def _forward_pass(
    odds: np.ndarray, pair_potential: float, has_next: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, returning each word's odds given the words up to it.

    All words send their messages in parallel and resend whenever their belief changes. A word's
    influence decays geometrically, so this converges in a few iterations for any text length.
    """
    beliefs = odds.copy()
    senders = np.flatnonzero(has_next)
    while len(senders):
        sender_beliefs = beliefs.take(senders)
        receivers = senders + 1
        updated = (
            odds.take(receivers)
            * (1 + pair_potential * sender_beliefs)
            / (1 + sender_beliefs)
        )
        has_changed = np.abs(updated - beliefs.take(receivers)) > 1e-9 * updated
        beliefs[receivers] = updated
        senders = receivers[has_changed & has_next.take(receivers)]
    return beliefs


def _extract_features(words: LocatedWords) -> list[np.ndarray]:
    """Return hashed feature indices for each word, its prefixes, and the previous and next words."""
    has_next = _has_next(words)
    prev_hashes = np.roll(words.hashes * has_next, 1) + 1
    next_hashes = np.roll(words.hashes, -1) * has_next + 2
    hashes = [
        words.hashes,
        *prefix_hashes(words),
        prev_hashes * arrays.GOLDEN_GAMMA,
        next_hashes * arrays.GOLDEN_GAMMA,
    ]
    return [(values >> (64 - _FEATURE_BITS)).view(np.int64) for values in hashes]


def _has_next(words: LocatedWords) -> np.ndarray:
    has_next = np.ones(len(words.hashes), bool)
    has_next[words.offsets[words.offsets > 0] - 1] = False
    return has_next


def _spans_to_mask(words: LocatedWords, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that overlap a span."""
    origins = np.repeat(words.origins, spans.value_lengths().fill_null(0))
    limits = np.repeat(words.offsets[1:], spans.value_lengths().fill_null(0))
    starts, ends = (
        origins + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    first = np.searchsorted(words.ends, starts, "right")
    stop = np.minimum(np.searchsorted(words.starts, ends), limits)
    mask = np.zeros(len(words.hashes), bool)
    mask[arrays.concat_ranges(first, np.maximum(stop - first, 0))] = True
    return mask
