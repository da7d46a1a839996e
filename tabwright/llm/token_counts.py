"""Compute exact token counts without materializing the tokens.

The tokenizer is compiled into a transducer (see :mod:`tabwright.llm.transducer`). Each task splits
its texts into fixed-size chunks, ignoring word and character boundaries, and processes the chunks
in lockstep. Each chunk yields a transition map from its possible entry states to an exit state and
a token count. A parallel prefix scan composes the maps to get the actual state and cumulative count
at every chunk boundary.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from tabwright.llm import arrays
from tabwright.llm.tasks import Columns, with_computed_columns
from tabwright.llm.transducer import START_STATE, CountingTransducer

CHUNK_BYTES = 128
_LOOKBACK_BYTES = 24


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of ids the ``tokenizers`` library produces for the full text.

    No special tokens are added, and one that appears literally in a text counts as one token. Null
    and empty texts have 0 tokens. ``tokenizer_file`` is read only on the driver and must define a
    lowercasing byte-level BPE with an end-of-word suffix.
    """
    transducer = CountingTransducer(Path(tokenizer_file).read_text("utf-8"))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(transducer)}
    )
    return with_computed_columns(
        docs, text, partial(_compute_token_counts, shared=broadcast), "n_tokens long"
    )


def count_tokens(transducer: CountingTransducer, texts: list[str]) -> np.ndarray:
    """Return the number of tokens in each text."""
    tapes = map(transducer.tape, texts)
    # Pad with spaces to terminate each text's last word and fill its last chunk.
    tapes = [tape + b" " * (CHUNK_BYTES - len(tape) % CHUNK_BYTES) for tape in tapes]
    chunks = np.frombuffer(b"".join(tapes), np.uint8).reshape(-1, CHUNK_BYTES)
    chunks_per_block = (1 << transducer.table_bits) // (8 * CHUNK_BYTES)
    state = START_STATE
    totals = np.zeros(len(chunks) + 1, np.int64)
    for start in range(0, len(chunks), chunks_per_block):
        block = chunks[start : start + chunks_per_block]
        state, prefix_sums = _count_block(
            transducer, block, transducer.make_room(state)
        )
        totals[start : start + len(prefix_sums)] = totals[start] + prefix_sums
    return np.diff(
        totals[arrays.lengths_to_offsets([len(tape) for tape in tapes]) // CHUNK_BYTES]
    )


def compose_maps(
    successor: np.ndarray, emitted: np.ndarray, first: int, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active map entry and the cumulative token count at each chunk boundary.

    Entry ``e`` of a chunk's map emits ``emitted[e]`` tokens and leads to entry ``successor[e]`` of
    the next. Each step composes the maps pairwise (pointer jumping), doubling the chunks they span.
    """
    path = np.array([first])
    prefix_sums = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        prefix_sums = np.concatenate([prefix_sums, prefix_sums + emitted[path]])
        path = np.concatenate([path, successor[path]])
        successor, emitted = successor[successor], emitted + emitted[successor]
    return path[: n_chunks + 1], prefix_sums[: n_chunks + 1]


def _compute_token_counts(texts: pa.Array, shared: Broadcast) -> Columns:
    # Workers cache broadcast values across tasks, so the compiled transitions are reused too.
    if "machine" not in shared.value:
        shared.value["machine"] = cloudpickle.loads(shared.value["pickled"])
    return {"n_tokens": count_tokens(shared.value["machine"], texts.to_pylist())}


def _count_block(
    transducer: CountingTransducer, chunks: np.ndarray, state: int
) -> tuple[int, np.ndarray]:
    """Run ``chunks`` from ``state``; return the final state and cumulative count per boundary."""
    entries, exits, emitted = _build_chunk_maps(transducer, chunks, state)
    order = np.argsort(entries)
    successor = np.searchsorted(entries[order], exits[order])
    path, prefix_sums = compose_maps(successor, emitted[order], 0, len(chunks))
    return int(entries[order][path[-1]] & 0xFFFFFFFF), prefix_sums


def _build_chunk_maps(
    transducer: CountingTransducer, chunks: np.ndarray, state: int
) -> list[np.ndarray]:
    """Return the entries, exits and token counts of every chunk's transition map.

    Entries and exits are encoded as ``boundary << 32 | state``. Each map is seeded with its
    predicted entry, then extended until it covers every exit of the previous map. The exits of the
    last map are self-loops.
    """
    n_chunks = len(chunks)
    predicted_states = np.concatenate(
        [[state], _predict_exit_states(transducer, chunks[:-1])]
    )
    # In a run of identical chunks, an entry missing from one will soon be needed by the next.
    run_ends = np.append(
        np.flatnonzero((chunks[1:] != chunks[:-1]).any(axis=1)) + 1, n_chunks
    )
    pending, visited, maps = np.arange(n_chunks) << 32 | predicted_states, set(), []
    while len(pending):
        visited.update(pending.tolist())
        inner = pending[pending >> 32 < n_chunks]
        final = pending[pending >> 32 == n_chunks]
        states, emitted = _run_transducer(
            transducer, chunks[inner >> 32], inner & 0xFFFFFFFF
        )
        exits = (inner >> 32) + 1 << 32 | states
        maps += [(inner, exits, emitted), (final, final, np.zeros_like(final))]
        missing = _set_difference(exits, visited)
        boundary = missing >> 32
        span = (
            run_ends.take(np.searchsorted(run_ends, boundary, "right"), mode="clip")
            - boundary
        )
        span = np.maximum(span, 1)
        pending = _set_difference(
            np.repeat(missing, span) + (arrays.concat_ranges(0, span) << 32), visited
        )
    return [np.concatenate(parts) for parts in zip(*maps)]


def _predict_exit_states(
    transducer: CountingTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Predict each chunk's exit state from the bytes after its last space.

    The prediction is exact if that space falls within the lookback window.
    """
    tails = chunks[:, -_LOOKBACK_BYTES:]
    precedes_space = np.logical_or.accumulate(tails[:, ::-1] == ord(" "), axis=1)[
        :, ::-1
    ]
    is_continuation = np.logical_and.accumulate(tails & 0xC0 == 0x80, axis=1)
    tails = np.where(precedes_space | is_continuation, np.uint8(ord(" ")), tails)
    return _run_transducer(transducer, tails, np.full(len(tails), START_STATE))[0]


def _run_transducer(
    transducer: CountingTransducer, chunks: np.ndarray, states: np.ndarray
):
    """Run all chunks in lockstep from ``states`` and return their final states and token counts."""
    totals = np.zeros(len(chunks), np.int64)
    for symbols in np.ascontiguousarray(chunks.T) if len(chunks) else ():
        states, emitted = transducer.step(states, symbols)
        totals += emitted
    return states, totals


def _set_difference(values: np.ndarray, excluded: set[int]) -> np.ndarray:
    return np.fromiter(set(values.tolist()) - excluded, np.int64)
