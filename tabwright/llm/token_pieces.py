"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer
from tiktoken import Encoding
from tokenizers import Tokenizer

from tabwright.functions.columns import column
from tabwright.llm import arrays
from tabwright.llm.tasks import Columns, text_slices, with_computed_columns
from tabwright.llm.transducer import byte_level_alphabet
from tabwright.sources.tables import spread

_BYTES_PER_BATCH = 4 << 20
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
_TAG = r"<[\w|/]+>"
_SPACES, _STOPS = " \t\r\n", ".,;:!?"
_BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` into one row per piece: ``key``, piece (0-based), start, length and ids.

    Each document is encoded without adding special tokens, then ``end_id`` is appended, so a null
    or empty text yields one token. Only documents longer than ``max_length`` are split, and every
    piece after the first is full-length. ``start`` is the piece's token offset in the document, and
    ``ids`` holds little-endian uint32 values. Each row is a separate document, regardless of key.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that is read only on the driver.
    """
    encoder = WordEncoder(Path(tokenizer_file).read_text("utf-8"))
    tokenize = partial(
        _tokenize_and_split, encoder=encoder, max_length=max_length, end_id=end_id
    )
    texts = spread(
        docs.select(column(key).alias("key"), column(text).alias("text")), "key"
    )
    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    pieces = with_computed_columns(texts, "text", tokenize, schema, _BYTES_PER_BATCH)
    # A non-outer explode would add a filter on the array, tokenizing every text twice.
    return pieces.select(col("key").alias(key), inline_outer("pieces"))


class WordEncoder:
    """Produces the same ids as the ``tokenizers`` library, encoding each distinct word only once.

    The byte-level pre-tokenizer always splits before whitespace that follows a visible character,
    and between a letter and punctuation, so these are safe split points. A word of plain letters
    needs no further splitting, and ``tiktoken`` applies the same merges to it several times faster.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        config = json.loads(tokenizer_json)
        if _is_plain_byte_bpe(config):
            char_to_byte = {
                ord(char): byte for byte, char in enumerate(byte_level_alphabet())
            }
            vocab = config["model"]["vocab"]
            n_tokens = 256 + len(config["model"]["merges"])
            tokens = sorted(vocab, key=vocab.get)[:n_tokens]
            ranks = {
                token.translate(char_to_byte).encode("latin-1"): vocab[token]
                for token in tokens
            }
            self._merger = Encoding(
                "lines", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.array([len(token) for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        if self._merger is None:
            return arrays.from_binary(self._split_and_merge(texts), np.uint32)
        data, offsets = arrays.from_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary(data, boundaries).view(pa.string()).dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD).to_numpy(
            False
        )
        plain_words = words.dictionary.filter(is_plain)
        other_words = words.dictionary.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._merge(plain_words), self._split_and_merge(other_words)]
        )
        positions = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        ids, word_offsets = arrays.from_binary(
            encoded.take(positions[words.indices]), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _merge(self, words: pa.Array) -> pa.Array:
        ids = self._merger.encode_to_numpy("\n".join(_to_string_list(words)))
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary(
            ids, np.searchsorted(token_offsets, arrays.from_bytes(words)[1])
        )

    def _split_and_merge(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for batch in (_to_string_list(texts[rows]) for rows in text_slices(texts)):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded.append(arrays.to_binary(np.array(encoding.ids, np.uint32), offsets))
        return pa.concat_arrays(encoded)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of the bytes before which UTF-8 text can safely be split."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space, is_punctuation = (
        reduce(np.logical_or, (data[2:] == byte for byte in characters.encode()))
        for characters in (_SPACES, _STOPS)
    )
    starts_line = is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_visible[1:-1] & is_space | is_letter[1:-1] & is_punctuation | starts_line


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether texts can be pre-split into words and token ids follow the merge order."""
    model = config["model"]
    merged_tokens = ("".join(pair).replace(" ", "") for pair in model.get("merges", []))
    return (
        config["normalizer"] is None
        and _BYTE_LEVEL_SPLIT.items() <= (config["pre_tokenizer"] or {}).items()
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            model["vocab"].get(token) == token_id
            for token_id, token in enumerate(merged_tokens, 256)
        )
        and all(
            re.fullmatch(_TAG, token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _tokenize_and_split(
    texts: pa.Array, encoder: WordEncoder, max_length: int, end_id: int
) -> Columns:
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    piece_idx = arrays.concat_ranges(0, n_pieces)
    ends = (
        np.repeat(doc_lengths - (n_pieces - 1) * max_length, n_pieces)
        + piece_idx * max_length
    )
    lengths = np.minimum(ends, max_length)
    packed = arrays.to_binary(
        ids.astype("<u4", copy=False), arrays.lengths_to_offsets(lengths)
    )
    pieces = arrays.to_structs(
        piece=piece_idx, start=ends - lengths, length=lengths, ids=packed
    )
    return {"pieces": arrays.to_lists(pieces, arrays.lengths_to_offsets(n_pieces))}
