"""Blocks: the NumPy form in which tasks hold rows, and their storage in a binary column."""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "packed binary"


@dataclass(frozen=True)
class Block:
    """The unscaled terms X of some rows.

    ``dense`` holds the constant 1 and the numeric features. ``hot`` holds, per category column,
    the term that the row sets, or ``n_terms`` if it sets none.

    Training rows also have a ``label`` and a number of ``copies``, the table rows that they stand
    for. ``member`` has one column per training subset, with the copies that belong to it.
    """

    dense: np.ndarray
    hot: np.ndarray
    n_terms: int
    label: np.ndarray | None = None
    copies: np.ndarray | None = None
    member: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.dense)

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """The rows of several training blocks as one."""
        parts = [(b.dense, b.hot, b.label, b.copies, b.member) for b in blocks]
        dense, hot, *labelling = map(np.concatenate, zip(*parts))
        return cls(dense, hot, blocks[0].n_terms, *labelling)

    def where(self, is_kept: np.ndarray) -> "Block":
        """The marked rows of a training block, still as members of their subsets."""
        return replace(self._rows(is_kept, self.copies), member=self.member[is_kept])

    def training(self, subset: int) -> "Block":
        """The rows that belong to a training subset."""
        return self._with_copies(self.member[:, subset].astype(float))

    def held_out(self, subset: int) -> "Block":
        """The rows that a training subset leaves out."""
        return self._with_copies(self.copies - self.member[:, subset])

    def slices(self, length: int) -> Iterator["Block"]:
        """The block in pieces of at most ``length`` rows. An empty block gives one empty piece."""
        for start in range(0, max(len(self), 1), length):
            yield self._rows(slice(start, start + length), self.copies)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """``X w``."""
        margins = self.dense @ weights[: self.dense.shape[1]]
        with_blank = np.append(weights, 0.0)
        for terms in self.hot.T:
            margins += with_blank[terms]
        return margins

    def sums(self, row_weights: np.ndarray) -> np.ndarray:
        """``X' r``."""
        sums = np.zeros(self.n_terms + 1)
        sums[: self.dense.shape[1]] = row_weights @ self.dense
        for terms in self.hot.T:
            sums += np.bincount(terms, row_weights, len(sums))
        return sums[:-1]

    def gram(self, row_weights: np.ndarray) -> np.ndarray:
        """``X' diag(r) X``, at a cost per row that does not depend on the number of categories."""
        n_dense = self.dense.shape[1]
        size = self.n_terms + 1
        weighted = np.multiply(self.dense.T, row_weights, order="C")
        if not self.hot.shape[1]:
            return weighted @ self.dense
        hot = self.hot.T.astype(np.intp, order="C")
        left, right = np.triu_indices(len(hot), 1)
        pairs = (hot[left] * size + hot[right]).ravel()
        upper = np.bincount(pairs, np.tile(row_weights, len(left)), size * size)
        upper = upper.astype(float, copy=False).reshape(size, size)
        for terms in hot:
            upper[:n_dense] += [np.bincount(terms, values, size) for values in weighted]
        gram = (upper + upper.T)[:-1, :-1]
        np.fill_diagonal(gram, upper[0, :-1])
        gram[:n_dense, :n_dense] = weighted @ self.dense
        return gram

    def matrix(self) -> np.ndarray:
        """X with its indicators written out."""
        matrix = np.zeros((len(self), self.n_terms + 1))
        matrix[:, : self.dense.shape[1]] = self.dense
        np.put_along_axis(matrix, self.hot, 1.0, axis=1)
        return matrix[:, :-1]

    def _with_copies(self, copies: np.ndarray) -> "Block":
        return self._rows(
            slice(None) if copies.all() else np.flatnonzero(copies), copies
        )

    def _rows(self, chosen: slice | np.ndarray, copies: np.ndarray | None) -> "Block":
        labelling = () if self.label is None else (self.label[chosen], copies[chosen])
        return Block(self.dense[chosen], self.hot[chosen], self.n_terms, *labelling)


def serialize_block(block) -> bytes:
    """A dataclass of arrays as one binary cell, each array in the smallest type that holds it."""
    arrays = [np.asarray(field) for field in vars(block).values() if field is not None]
    return pickle.dumps(
        [(_downcast(array), array.dtype) for array in arrays], protocol=5
    )


def deserialize_block(cell: pa.BinaryScalar, kind: type = Block):
    """The dataclass in a binary cell."""
    arrays = pickle.loads(cell.as_buffer())
    return kind(*(array.astype(dtype, copy=False) for array, dtype in arrays))


def iter_blocks(batches: Iterator[pa.RecordBatch], kind: type = Block) -> Iterator:
    """The blocks in a task's share of a table with the schema ``PACKED``."""
    return (
        deserialize_block(cell, kind) for batch in batches for cell in batch["packed"]
    )


def to_packed_batch(cell: bytes) -> pa.RecordBatch:
    """A one-row batch of the schema ``PACKED``."""
    return pa.record_batch({"packed": pa.array([cell], pa.binary())})


def _downcast(array: np.ndarray) -> np.ndarray:
    for dtype in (np.uint8, np.int16, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            narrow = array.astype(dtype, copy=False)
        if (narrow == array).all():
            return narrow
    return array
