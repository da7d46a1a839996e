"""Vectorized word tokenization and hashing for batches of texts.

Words are compared by a 64-bit hash of their characters.
"""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = 0x20
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Kana and common CJK ideographs, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


@dataclass(frozen=True)
class Words:
    """Word hashes in reading order. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LocatedWords(Words):
    """Words with their offsets into ``characters``, where text ``i`` begins at ``origins[i]``."""

    characters: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = from_bytes(_pad_with_spaces(pc.ascii_lower(texts)))
    in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return Words(_hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


class Alphabet:
    """Tokenizer that ignores case and punctuation, using a lazily built character lookup table."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def __reduce__(self):
        return type(self), ()

    def fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and offsets, padding each text with a space at both ends.

        Letters are lowercased, digits and marks are kept, and all other characters become spaces.
        """
        padded = _pad_with_spaces(texts)
        concatenated = str(from_bytes(padded)[0].data, "utf-8")
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        characters = self._folded.take(code_points)
        if not characters.all():
            for code_point in np.unique(code_points[characters == 0]).tolist():
                is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_word_char else SPACE
                )
            characters = self._folded.take(code_points)
        return characters, lengths_to_offsets(pc.utf8_length(padded).to_numpy())

    def words(self, texts: pa.Array) -> LocatedWords:
        """Split texts into runs of letters, digits and marks. Each kana or ideograph is one word."""
        characters, offsets = self.fold(texts)
        in_word = characters != SPACE
        in_non_cjk_word = in_word & (
            (characters < _CJK_CODE_POINTS.start)
            | (characters >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(in_non_cjk_word[1:] & in_non_cjk_word[:-1])
        starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1
        hashes = _hash_spans(characters.view(np.uint8), 4 * starts, 4 * ends)
        word_offsets = np.searchsorted(starts, offsets)
        return LocatedWords(
            hashes, word_offsets, characters, offsets[:-1] + 1, starts, ends
        )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete window of ``n`` consecutive words."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, n):
        ngrams = mix64(ngrams * GOLDEN_GAMMA + hashes[shift : shift + count])
    return ngrams


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte block hashes, each salted with the remaining length."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = block_view[positions] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes
