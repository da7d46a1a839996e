"""Word shingling, parity sketches, and exact Jaccard comparison within a bounded block of sets.

A sketch is an array of 64-bit segments. Each shingle XORs a bit pattern into the segment selected
by its hash, so shingles common to two sets cancel out, and the Hamming distance between two
sketches never exceeds the size of the sets' symmetric difference. There are two kinds of sketch:

* In the *join* sketch the pattern is the full shingle hash, and distance is measured in segments.
  Unrelated sets almost never share a non-empty segment, so segments serve as join keys.
* In the *filter* sketch the pattern is a single bit, and distance is measured in bits. It is
  compact and prunes most candidate pairs before the exact comparison.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from tabwright.llm import arrays
from tabwright.llm.tasks import Columns
from tabwright.llm.words import ngram_hashes, split_on_whitespace

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with offsets."""
        words = split_on_whitespace(texts)
        width = self.shingle_words
        n_words = np.diff(words.offsets)
        # Pad with zeros so that a non-empty text with too few words still yields one shingle.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
        starts = words.offsets[:-1] + (width - 1) * np.arange(len(n_words))
        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = ngram_hashes(padded, width)[arrays.concat_ranges(starts, counts)]
        offsets = arrays.lengths_to_offsets(counts)
        for row in np.split(hashes, offsets[1:-1]):
            row.sort()
        is_first = arrays.run_starts(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], arrays.lengths_to_offsets(
            arrays.row_sums(is_first, offsets)
        )

    def sketches(self, texts: pa.Array) -> Columns:
        """Return each text's shingle set size, 128-bit fingerprint, and join keys for two bands.

        A pair is joined in the size band of its smaller set, so a set that could match one in the
        next lower band is also sketched for that band.
        """
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        hash_sums = [
            arrays.row_sums(values, offsets)
            for values in (shingles, arrays.mix64(shingles))
        ]
        fingerprints = arrays.to_binary(
            np.ravel(hash_sums, "F"), 2 * np.arange(len(offsets))
        )
        bounds = self._band_tops(sizes.max())
        min_sizes = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        own_band = bounds[np.searchsorted(bounds, sizes)]
        lower_band = bounds[np.searchsorted(bounds, min_sizes)]
        needs_lower_band = lower_band < own_band
        lower_shingles = shingles[np.repeat(needs_lower_band, sizes)]
        return {
            "size": sizes,
            "fingerprint": fingerprints,
            "own_band": self._join_keys(shingles, sizes, own_band),
            "lower_band": self._join_keys(
                lower_shingles, sizes * needs_lower_band, lower_band
            ),
        }

    def links(self, shingles: np.ndarray, offsets: np.ndarray, candidates: np.ndarray):
        """Filter ``candidates``, a square mask of set pairs, to pairs that meet the threshold."""
        sizes = np.diff(offsets)
        set_ids = arrays.offsets_to_row_indices(offsets)
        n_segments = int(sizes.max()) // 16 + 1
        sketches = np.zeros((len(sizes), n_segments), np.uint64)
        indices = set_ids * n_segments + _segment_index(shingles, n_segments)
        np.bitwise_xor.at(sketches.ravel(), indices, np.uint64(1) << (shingles & 63))

        size_sums = sizes[:, None] + sizes
        passes_filter = np.zeros_like(candidates)
        for row in np.flatnonzero(candidates.any(axis=1)):
            cols = np.flatnonzero(candidates[row])
            distance = np.bitwise_count(sketches[cols] ^ sketches[row]).sum(
                axis=1, dtype=int
            )
            totals = size_sums[row, cols]
            passes_filter[row, cols] = self._reaches((totals - distance) // 2, totals)
        is_needed = (passes_filter.any(axis=0) | passes_filter.any(axis=1))[set_ids]
        shared = pairwise_intersection_sizes(
            shingles[is_needed], set_ids[is_needed], len(sizes)
        )
        return passes_filter & self._reaches(shared, size_sums)

    def _reaches(self, shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return self.threshold.denominator * shared >= self.threshold.numerator * (
            size_sums - shared
        )

    def _max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any match."""
        ratio = 1 / self.threshold - 1
        return sizes * ratio.numerator // ratio.denominator

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return each size band's upper bound. Matching sets are in the same or adjacent bands."""
        bounds = [16]
        while bounds[-1] < max_size:
            bounds.append(
                math.ceil(bounds[-1] * max(Fraction(3, 2), 1 / self.threshold))
            )
        return np.array(bounds)

    def _join_keys(
        self, shingles: np.ndarray, sizes: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Return each set's segment join keys and ``spare``, the number that can be pruned.

        This is prefix filtering: sketches that differ in at most d segments share one of their
        first d + 1 segments under any global ordering. Empty segments sort last.
        """
        n_segments = np.where(sizes > 0, self._max_difference(bounds) * 9 // 8 + 6, 0)
        offsets = arrays.lengths_to_offsets(n_segments)
        indices = offsets[:-1].repeat(sizes) + _segment_index(
            shingles, n_segments.repeat(sizes)
        )
        segments = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(segments, indices, shingles)
        salts = arrays.mix64(
            arrays.concat_ranges(bounds << 32, n_segments).view(np.uint64)
        )

        prefix_lengths = self._max_difference(np.minimum(sizes, bounds)) + 1
        n_prunable = arrays.row_sums(segments != 0, offsets) - prefix_lengths
        is_used = (segments != 0) | np.repeat(n_prunable < 0, n_segments)
        keys = (segments ^ salts)[is_used].view(np.int64)
        key_lists = arrays.to_lists(
            keys, arrays.lengths_to_offsets(arrays.row_sums(is_used, offsets))
        )
        return arrays.to_structs(spare=np.maximum(n_prunable, 0), keys=key_lists)


def pairwise_intersection_sizes(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    codes, _ = pd.factorize(elements)
    is_shared = np.bincount(codes)[codes] > 1
    (codes, uniques), set_ids = pd.factorize(codes[is_shared]), set_ids[is_shared]
    intersections = np.zeros((n_sets, n_sets), np.int64)
    width = _MATRIX_CELLS // n_sets
    for start in range(0, len(uniques), width):
        in_block = codes // width == start // width
        membership = np.zeros((n_sets, min(width, len(uniques) - start)), np.float32)
        membership[set_ids[in_block], codes[in_block] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections


def _segment_index(shingles: np.ndarray, n_segments) -> np.ndarray:
    return (shingles >> 33).view(np.int64) * n_segments >> 31
