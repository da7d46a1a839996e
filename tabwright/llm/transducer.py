"""Compile a BPE tokenizer with end-of-word suffixes into a deterministic token-counting transducer.

The transducer reads UTF-8 bytes, and each transition stores the number of tokens it emits. It
composes two state machines: a scanner that lowercases text and marks word ends, and a determinized
automaton over valid BPE token sequences. The product has too many states to enumerate, so
transitions are compiled lazily and cached in a fixed-size hash table.
"""

import codecs
import json
import re
import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer, normalizers

START_STATE = 0
_WORD_END = 256
# This byte never occurs in valid UTF-8, so it is a safe sentinel for special tokens.
_SPECIAL = b"\xff"

# The normalization and pre-tokenization that the scanner implements, in tokenizer JSON format.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Scanner:
    """Splits a byte stream into lowercased words, each followed by an end-of-word marker.

    A state holds the pending bytes of an incomplete character and a mode. The mode is empty between
    words, and otherwise the character class that would continue the word or a contraction prefix.
    Lowercasing and classification are delegated to ``tokenizers`` to match its Unicode version.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._states = [(b"", "")]
        self._numbers = {(b"", ""): START_STATE}
        self._moves = {}

    def step(self, state: int, byte: int) -> tuple[int, list[int]]:
        """Consume one byte and return the next state and the emitted symbols."""
        if (state, byte) not in self._moves:
            pending_bytes, mode = self._states[state]
            pending_bytes += bytes([byte])
            character, n_bytes = codecs.utf_8_decode(pending_bytes)
            mode, symbols = self._scan(mode, self._normalizer.normalize_str(character))
            next_state = pending_bytes[n_bytes:], mode
            if self._numbers.setdefault(next_state, len(self._states)) == len(
                self._states
            ):
                self._states.append(next_state)
            self._moves[state, byte] = self._numbers[next_state], symbols
        return self._moves[state, byte]

    def _scan(self, mode: str, text: str) -> tuple[str, list[int]]:
        symbols = []
        for character in text:
            mode, emitted = self._read(mode, character)
            symbols += emitted
        return mode, symbols

    def _read(self, mode: str, character: str) -> tuple[str, list[int]]:
        if mode.startswith("'"):
            candidate = mode + character
            if candidate in _CONTRACTIONS:
                return "", [*candidate.encode(), _WORD_END]
            if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
                return candidate, []
            mode, symbols = self._scan("symbol", candidate[1:])
            return mode, [*b"'", *symbols]
        char_class = self._kind(character)
        if char_class == mode:
            return mode, [*character.encode()]
        end_marker = [_WORD_END] if mode else []
        if character == "'":
            return character, end_marker
        if char_class == "space":
            return "", end_marker
        if char_class == "digit":
            return "", [*end_marker, *character.encode(), _WORD_END]
        return char_class, [*end_marker, *character.encode()]

    def _kind(self, character: str) -> str:
        """Classify a character by how the pre-tokenizer splits two copies of it after a letter."""
        spans = [
            span for _, span in self._splitter.pre_tokenize_str("a" + 2 * character)
        ]
        return (
            "space"
            if spans == [(0, 1)]
            else ("letter", "symbol", "digit")[len(spans) - 1]
        )


class MergeAutomaton:
    """Tracks all candidate tokenizations of the current word prefix.

    A token sequence is a word's BPE encoding if and only if every adjacent pair is unchanged when
    encoded on its own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each path
    therefore only stores its last token, its node in the token trie, and the number of tokens it
    has not yet emitted.
    """

    NO_TOKEN = -1
    AT_WORD_START = [(NO_TOKEN, 0, 0)]

    def __init__(self, merges: list[list[str]], suffix: str):
        # Token IDs follow creation order: bytes, end-of-word bytes, then merges.
        base_tokens = [
            char + ending for ending in ("", suffix) for char in byte_level_alphabet()
        ]
        token_symbols = [
            (byte, *ending) for ending in ((), (_WORD_END,)) for byte in range(256)
        ]
        vocab = {token: token_id for token_id, token in enumerate(base_tokens)}
        self._halves = [None] * len(base_tokens)
        self._merged = {}
        is_reachable = [True] * len(base_tokens)
        for left, right in merges:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            a, b = pair = vocab[left], vocab[right]
            is_reachable.append(
                is_reachable[a] and is_reachable[b] and self._stay_apart(a, b)
            )
            vocab[left + right] = self._merged[pair] = len(token_symbols)
            token_symbols.append(token_symbols[a] + token_symbols[b])
            self._halves.append(pair)

        self._children, self._token_at = {}, {}
        for token_id in np.flatnonzero(is_reachable).tolist():
            node = 0
            for symbol in token_symbols[token_id]:
                node = self._children.setdefault(
                    node << 9 | symbol, len(self._children) + 1
                )
            self._token_at[node] = token_id

    def step(self, paths: list[tuple], symbol: int) -> tuple[list[tuple], int]:
        """Consume a symbol and return the new paths and the token count common to all of them."""
        next_paths, completed_path = [], None
        for prev_token_id, node, n_tokens in paths:
            if child := self._children.get(node << 9 | symbol):
                next_paths.append((prev_token_id, child, n_tokens))
                if (
                    completed_path is None
                    and (token_id := self._token_at.get(child)) is not None
                ):
                    if prev_token_id == self.NO_TOKEN or self._stay_apart(
                        prev_token_id, token_id
                    ):
                        completed_path = token_id, 0, n_tokens + 1
        if symbol == _WORD_END:
            return self.AT_WORD_START, completed_path[2]
        next_paths.append(completed_path)
        if n_emitted := min([n_tokens for _, _, n_tokens in next_paths]):
            next_paths = [
                (prev_token_id, node, n_tokens - n_emitted)
                for prev_token_id, node, n_tokens in next_paths
            ]
        return next_paths, n_emitted

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the token boundary, undoing merges latest first."""
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class CountingTransducer:
    """The composed scanner and merge automaton, caching up to ``2 ** table_bits`` transitions.

    Each entry packs the source state and byte (32 bits), next state (22) and emitted count (10).
    """

    def __init__(self, tokenizer_json: str, table_bits: int = 22):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._scanner = Scanner(Tokenizer.from_str(tokenizer_json))
        self._automaton = MergeAutomaton(merges, model["end_of_word_suffix"])
        self.table_bits = table_bits
        self._table = None
        self.n_transitions = 0
        self._states = [_pack_state(START_STATE, MergeAutomaton.AT_WORD_START)]

    def tape(self, text: str) -> bytes:
        """Encode text as transducer input: one byte per special token, the rest NFC-normalized."""
        normalize_nfc = normalizers.NFC().normalize_str
        parts = (
            part if unicodedata.is_normalized("NFC", part) else normalize_nfc(part)
            for part in self._special.split(text)
        )
        return _SPECIAL.join(part.encode().lower() for part in parts)

    def make_room(self, state: int) -> int:
        """Reset the table if needed to keep half of it free, and return ``state``'s current ID."""
        if self._table is not None and self.n_transitions < len(self._table) // 2:
            return state
        start = self._states[START_STATE]
        current = self._states[state]
        self._table, self.n_transitions = np.full(1 << self.table_bits, -1), 0
        self._states, self._numbers = [start], {start: START_STATE}
        return self._number(current)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        table, keys = self._table, states << 8 | symbols
        slots = (keys * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - self.table_bits)
        entries = table.take(slots)
        unresolved = np.flatnonzero(entries >> 32 != keys)
        while len(unresolved):
            misses = unresolved[entries[unresolved] < 0]
            free_slots, first_indices = np.unique(slots[misses], return_index=True)
            table[free_slots] = [
                self._compile(key) for key in keys[misses[first_indices]].tolist()
            ]
            is_collision = table[slots[unresolved]] >> 32 != keys[unresolved]
            slots[unresolved] = (slots[unresolved] + is_collision) % len(table)
            entries[unresolved] = table[slots[unresolved]]
            unresolved = unresolved[entries[unresolved] >> 32 != keys[unresolved]]
        return entries >> 10 & 0x3FFFFF, entries & 0x3FF

    def _compile(self, key: int) -> int:
        scanner_state, *flat_paths = array("i", self._states[key >> 8])
        paths = list(zip(flat_paths[0::3], flat_paths[1::3], flat_paths[2::3]))
        n_emitted = int(key & 0xFF == _SPECIAL[0])
        scanner_state, symbols = self._scanner.step(
            scanner_state, ord(" ") if n_emitted else key & 0xFF
        )
        for symbol in symbols:
            paths, n_tokens = self._automaton.step(paths, symbol)
            n_emitted += n_tokens
        self.n_transitions += 1
        return (
            key << 32
            | self._number(_pack_state(scanner_state, paths)) << 10
            | n_emitted
        )

    def _number(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id


def byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a placeholder."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]


def _pack_state(scanner_state: int, paths: list[tuple]) -> bytes:
    return array("i", sum(paths, (scanner_state,))).tobytes()


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("normalized", "single_word", "lstrip", "rstrip")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _SPLITTERS
        or not model.get("end_of_word_suffix")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with word ends can be compiled"
        )
