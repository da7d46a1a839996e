"""Rank-encoded blocks of decision tree training rows, and executor-side operations on them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabwright.models.blocks import Block
from tabwright.models.gini import Histogram, best_split
from tabwright.models.tree import LEAF, TreeStructure, Frontier, Nodes

# Features are batched to keep each histogram and its intermediate arrays within this many cells.
_CELLS_PER_HISTOGRAM = 1 << 18
_LOW_CARDINALITY_THRESHOLD = 32


class OpenNode(NamedTuple):
    """A node to split, with its total row count (``size``) and block-local indices (``rows``)."""

    tree: int
    node: int
    size: int
    rows: np.ndarray


@dataclass(frozen=True)
class RankedBlock:
    """Labelled rows with each feature encoded as an index into the sorted distinct ``values``.

    Low-cardinality data, such as pixels, takes one byte per feature. ``member`` has one column per
    tree with each row's training count, followed by one column per tree with its held-out count.
    """

    values: np.ndarray
    ranks: np.ndarray
    label: np.ndarray
    member: np.ndarray

    def __len__(self) -> int:
        return len(self.label)

    @classmethod
    def of(cls, block: Block) -> "RankedBlock":
        """Rank-encode the features of a training block."""
        matrix = (block.matrix() if block.hot.size else block.dense)[:, 1:]
        membership = np.hstack([block.member, block.copies[:, None] - block.member])
        membership = membership.astype(np.min_scalar_type(int(membership.max())))
        values = np.unique(matrix)
        return cls(values, _value_ranks(matrix, values), block.label, membership)

    @classmethod
    def joined(cls, blocks: Sequence["RankedBlock"]) -> "RankedBlock":
        """Concatenate blocks, re-encoding their ranks against the combined distinct values."""
        values = np.unique(np.concatenate([block.values for block in blocks]))
        parts = [
            (block._ranks_among(values), block.label, block.member) for block in blocks
        ]
        return cls(values, *map(np.concatenate, zip(*parts)))

    def part(self, rows: np.ndarray, tree: int) -> "RankedBlock":
        """Select ``rows``, zeroing their membership counts for everything except ``tree``."""
        values, ranks = self.values, self.ranks[rows]
        if len(values) > ranks.size:
            used_ranks = np.unique(ranks)
            values = values[used_ranks]
            ranks = _value_ranks(ranks, used_ranks)
        membership = self.member[rows] * (np.arange(self.member.shape[1]) == tree)
        return RankedBlock(values, ranks, self.label[rows], membership)

    def open_nodes(self, frontiers: Sequence[Frontier]) -> Iterator[OpenNode]:
        """Yield the open nodes this block's rows reach, given a frontier per ``member`` column."""
        for tree in np.flatnonzero(self.member[:, : len(frontiers)].any(axis=0)):
            structure, depth, open_sizes = frontiers[tree]
            node_idx = structure.locate(self.ranks, depth, self.values)
            rows = np.flatnonzero(
                (open_sizes[node_idx] > 0) & (self.member[:, tree] > 0)
            )
            open_idx = node_idx[rows]
            for i in np.unique(open_idx):
                yield OpenNode(
                    tree, structure.node[i], open_sizes[i], rows[open_idx == i]
                )

    def visits(
        self, structure: TreeStructure, member_idx: int, n_classes: int
    ) -> np.ndarray:
        """Return each node's class counts, weighting rows by one ``member`` column."""
        class_counts = (
            np.eye(n_classes, dtype=np.int64)[self.label] * self.member[:, [member_idx]]
        )
        return structure.visits(self.ranks, self.values, class_counts)

    def histograms(
        self, rows: np.ndarray, tree: int, classes: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield class histograms for a tree's ``rows``. Labels must be in sorted ``classes``."""
        n_bins = min(len(self.values), max(len(rows), _LOW_CARDINALITY_THRESHOLD))
        width = max(1, _CELLS_PER_HISTOGRAM // (len(classes) * n_bins))
        # Compacted bin indices are only comparable among rows that were compacted together.
        batch_size = _CELLS_PER_HISTOGRAM // min(width, max(self.ranks.shape[1], 1))
        batch_size = batch_size if n_bins == len(self.values) else len(rows)
        for offset in range(0, self.ranks.shape[1], width):
            counts = 0
            for start in range(0, len(rows), batch_size):
                batch = rows[start : start + batch_size]
                bins, values = self._compact(
                    self.ranks[batch, offset : offset + width], n_bins
                )
                features = np.arange(bins.shape[1])
                row_counts = self.member[batch, tree]
                class_idx = np.searchsorted(classes, self.label[batch])
                cell_idx = (class_idx * values.size)[:, None] + features * n_bins
                cell_idx += bins
                weights = (
                    row_counts.repeat(len(features)) if row_counts.max() > 1 else None
                )
                counts = counts + np.bincount(
                    cell_idx.ravel(), weights, len(classes) * values.size
                )
            yield Histogram(
                offset + features, values, counts.reshape(-1, *values.shape)
            )

    def grow(self, tree: int, root: int, max_depth: int, n_classes: int) -> Nodes:
        """Grow the subtree at ``root`` locally. This block must contain all of that node's rows."""
        nodes, stack = [], [(root, np.arange(len(self)))]
        while stack:
            node, rows = stack.pop()
            counts = np.bincount(self.label[rows], self.member[rows, tree], n_classes)
            classes, split = counts.nonzero()[0], None
            if len(classes) > 1 and node < 2**max_depth:
                split = best_split(self.histograms(rows, tree, classes))
            feature, threshold = split or (LEAF, np.nan)
            nodes.append((node, feature, threshold, counts.astype(np.int64)))
            if split:
                left_mask = self.values[self.ranks[rows, feature]] <= threshold
                stack += [(2 * node, rows[left_mask]), (2 * node + 1, rows[~left_mask])]
        return Nodes(*map(np.array, zip(*sorted(nodes))))

    def _ranks_among(self, values: np.ndarray) -> np.ndarray:
        has_same_values = len(values) == len(self.values)
        return (
            self.ranks
            if has_same_values
            else _value_ranks(self.values, values)[self.ranks]
        )

    def _compact(self, ranks: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return order-preserving bin indices below ``n_bins`` and the bin values, per feature."""
        bin_values = np.zeros((ranks.shape[1], n_bins))
        if n_bins == len(self.values):
            return ranks, bin_values + self.values
        bins = np.empty(ranks.shape, np.intp)
        for feature, feature_ranks in enumerate(ranks.T):
            used_ranks, bins[:, feature] = np.unique(feature_ranks, return_inverse=True)
            bin_values[feature, : len(used_ranks)] = self.values[used_ranks]
        return bins, bin_values


def coalesce_blocks(
    blocks: Iterator[RankedBlock], min_rows: int
) -> Iterator[RankedBlock]:
    """Merge small blocks into blocks of at least ``min_rows`` rows. The last may be smaller."""
    buffer, n_buffered_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered_rows += len(block)
        if n_buffered_rows >= min_rows:
            yield RankedBlock.joined(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield RankedBlock.joined(buffer)


def _value_ranks(data: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, data).astype(
        np.min_scalar_type(len(sorted_values))
    )
