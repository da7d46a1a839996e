"""Locality-sensitive hashing of word sequences under edit distance.

The embedding of Chakraborty, Goldenberg and Koucký ("Streaming algorithms for embedding and
computing edit distance in the low distance regime", 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit determined by the step and the word decides whether to
advance. Walks misaligned by an edit quickly resynchronize, so a small edit distance gives a small
Hamming distance. Each hash key combines a few sampled coordinates of the embedding.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tabwright.llm.arrays import mix64

PAD_TOKEN = 0
_KEYS_PER_WALK = 8
_MAX_WALKS = 256
_N_TRIALS = 500


@dataclass(frozen=True)
class WalkHashes:
    """Hash functions for windows of ``length`` words.

    ``coins`` holds an odd multiplier for each step of each walk. ``samples`` holds the step indices
    that make up each key, with shape (walk, key, coordinate).
    """

    length: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def for_recall(
        cls, length: int, n_edits: int, n_coordinates: int, recall: float, seed: int
    ) -> "WalkHashes":
        """Build hashes with enough walks to reach ``recall`` under ``n_edits`` random edits.

        Recall is estimated on simulated passages, using the windows that start near each passage.
        """
        rng = np.random.default_rng([seed, length])
        multipliers = (
            rng.integers(1 << 32, size=(_MAX_WALKS, 2 * length), dtype=np.uint32) | 1
        )
        # Stratify each key's steps over the range in which a walk is rarely past the last word.
        strata_offsets = rng.random(
            (_MAX_WALKS, _KEYS_PER_WALK, n_coordinates)
        ) + range(n_coordinates)
        samples = (
            strata_offsets / n_coordinates * (2 * length - math.sqrt(2 * length))
        ).astype(int)
        originals, windows = _simulate_edited_passages(rng, length, n_edits)
        for n_walks in range(1, _MAX_WALKS + 1):
            walk = cls(
                length,
                multipliers[n_walks - 1 : n_walks],
                samples[n_walks - 1 : n_walks],
            )
            keys = walk.keys(windows.reshape(-1, length)).reshape(
                -1, *windows.shape[:2]
            )
            is_missed = (keys != walk.keys(originals)[:, :, None]).all(axis=(0, 2))
            originals = originals[is_missed]
            windows = windows[is_missed]
            if len(originals) <= (1 - recall) * _N_TRIALS:
                return replace(
                    walk, coins=multipliers[:n_walks], samples=samples[:n_walks]
                )
        raise ValueError(
            f"{_MAX_WALKS} walks miss a recall of {recall}; sample fewer coordinates"
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of each row of ``windows``, with shape (step, walk, window)."""
        n_walks, n_steps = self.coins.shape
        # The pad token always hashes to bit 0, so a walk stops advancing at the end of its window.
        words = np.pad(windows, ((0, 0), (0, 1)), constant_values=PAD_TOKEN).ravel()
        positions = np.tile(np.arange(len(windows)) * (self.length + 1), (n_walks, 1))
        embeddings = np.empty((n_steps, *positions.shape), np.uint32)
        for multipliers, current_words in zip(self.coins.T, embeddings):
            words.take(positions, out=current_words, mode="clip")
            positions += current_words * multipliers[:, None] >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return all hash keys for each row of ``windows``, with shape (key, window)."""
        embeddings = self.embed(windows)
        walk_ids = np.arange(len(self.coins))[:, None]
        key_ids = np.arange(len(walk_ids) * _KEYS_PER_WALK, dtype=np.uint64)
        keys = mix64(key_ids).reshape(len(walk_ids), _KEYS_PER_WALK, 1)
        for steps in self.samples.transpose(2, 0, 1):
            keys = (keys + embeddings[steps, walk_ids]) * 0xD1342543DE82EF95
        return keys.reshape(-1, len(windows))


def find_closest_passage(query: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Find the span of ``text`` with the smallest exact edit distance to ``query``.

    Returns ``(distance, start, end)``. Ties are broken by the earliest span.
    """
    # Each cell encodes distance * scale + start to track the start position of its alignment.
    scale = len(text) + 1
    costs = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for word in query:
        next_costs = costs + scale
        np.minimum(
            next_costs[1:], costs[:-1] + (text != word) * scale, out=next_costs[1:]
        )
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    return *divmod(int(costs[end]), scale), end


def _simulate_edited_passages(rng: np.random.Generator, length: int, n_edits: int):
    """Return random passages and windows around their edited copies, shaped (trial, shift, word)."""
    n_words = length + 3 * n_edits
    texts, new_words = rng.integers(
        1, 1 << 32, size=(2, _N_TRIALS, n_words), dtype=np.uint32
    )
    originals = texts[:, n_edits : n_edits + length].copy()
    trial_ids = np.arange(_N_TRIALS)[:, None]
    edit_positions = (
        n_edits + rng.random((_N_TRIALS, length)).argsort(axis=1)[:, :n_edits]
    )
    edit_ops = np.full(texts.shape, "kept", "U8")
    edit_ops[trial_ids, edit_positions] = rng.choice(
        ["replaced", "inserted", "deleted"], edit_positions.shape
    )
    # Each position has two candidates, new word then original; the edit selects which to emit.
    candidates = np.stack([new_words, texts], axis=2).reshape(_N_TRIALS, -1)
    emit_new, emit_original = (
        np.isin(edit_ops, [op, "inserted"]) for op in ("replaced", "kept")
    )
    is_emitted = np.stack([emit_new, emit_original], axis=2).reshape(_N_TRIALS, -1)
    edited_texts = candidates[trial_ids, np.argsort(~is_emitted, axis=1, kind="stable")]
    return (
        originals,
        edited_texts[:, np.arange(2 * n_edits + 1)[:, None] + np.arange(length)],
    )
