"""Distributed training of exact, unpruned Gini trees, based on PLANET (Panda et al., 2009).

All trees in a study are trained together, one level per pass. Every few levels, rows are
repartitioned by their current node. Each small node's subtree is then built by a single task.
Large nodes stay distributed, but each task now aggregates only a few nodes, so partial histograms
remain small regardless of tree width.

Only the upper levels of each tree, down to those small nodes, are held in memory. Subtrees are
written directly to a table. Held-out rows are shuffled along with the training rows, so the table
also has held-out class counts for every node and the tree can be evaluated at any depth.

MLlib's decision tree is not equivalent: it only evaluates sampled thresholds, and it merges sibling
leaves that predict the same class, which changes which leaves have a majority.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr

from tabwright.models.base import Classifier
from tabwright.models.blocks import (
    PACKED_SCHEMA,
    serialize_block,
    to_packed_batch,
    deserialize_block,
    iter_blocks,
)
from tabwright.models.gini import best_splits, count_column_names
from tabwright.models.ranked import RankedBlock, coalesce_blocks
from tabwright.models.training import TrainingSet
from tabwright.models.tree import (
    LEAF,
    TreeStructure,
    Frontier,
    Nodes,
    Splits,
    TreeModel,
)
from tabwright.operators.ordered import compute_range_boundaries
from tabwright.session import core_count, fallback_settings
from tabwright.sources.tables import cached
from tabwright.sources.workspace import Stage, materialize, staging

MAX_DEPTH = 30
_NODE_BLOCKS = "tree long, node long, piece long, packed binary"
# Node sizes are skewed, so use more partitions than cores to balance the load.
_PARTITIONS_PER_CORE = 3
_ROWS_PER_PARTITION = 10_000_000
_ROWS_PER_BLOCK = 100_000
# Each row is a serialized block, so a default-sized Arrow batch would hold much of a partition.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass(frozen=True)
class DecisionTree(Classifier):
    """A decision tree classifier that grows until ``max_depth`` or until no node can be split.

    See :class:`TreeModel` for ``needs_majority``. The other settings limit per-task memory and do
    not affect the fitted tree. Trees are scale-invariant, so features are left unscaled.
    """

    max_depth: int
    needs_majority: bool = True
    rows_per_task: int = 400_000
    levels_per_shuffle: int = 5

    def fit_subsets(self, training: TrainingSet) -> list[TreeModel]:
        return self.fit_grid([self], training)[0]

    @classmethod
    def fit_grid(
        cls, candidates: Sequence["DecisionTree"], training: TrainingSet
    ) -> list[list[TreeModel]]:
        """Fit the deepest candidate and truncate it for the rest; splits ignore the depth limit."""
        deepest = max(candidates, key=lambda candidate: candidate.max_depth)
        if not 0 <= deepest.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be 0 to {MAX_DEPTH}, not {deepest.max_depth}"
            )
        ranked = training.blocks.mapInArrow(_rank, PACKED_SCHEMA)
        with (
            fallback_settings(ranked.sparkSession, _SMALL_BATCHES),
            cached(ranked) as blocks,
            staging(ranked.sparkSession, "tree-rows") as stage,
        ):
            nodes = materialize(
                _grow_trees(training, blocks, deepest, stage), "tree-nodes"
            )
        trees = [
            nodes.where(col("tree") == tree) for tree in range(len(training.subsets))
        ]
        features = training.features
        n_classes = training.n_classes
        return [
            [
                TreeModel(features, tree, n_classes, c.max_depth, c.needs_majority)
                for tree in trees
            ]
            for c in candidates
        ]


def _grow_trees(
    training: TrainingSet, blocks: DataFrame, settings: DecisionTree, stage: Stage
) -> DataFrame:
    """Grow one tree per subset and return all nodes, with the subset index in ``tree``."""
    n_classes = training.n_classes
    max_rows = settings.rows_per_task
    all_blocks = blocks
    one_hot = np.eye(n_classes)
    class_counts = training.total(lambda block: block.member.T @ one_hot[block.label])
    top_nodes, subtrees = [Nodes.leaves([1], [counts]) for counts in class_counts], []
    boundaries = _value_edges(blocks, max_rows)
    for depth in range(settings.max_depth):
        frontiers = [nodes.frontier(depth) for nodes in top_nodes]
        sizes = np.concatenate([f.open_sizes[f.open_sizes > 0] for f in frontiers])
        if not len(sizes):
            break
        # Switch to local training early if all nodes are small and none would be a straggler.
        can_finish = sizes.max() <= min(
            max_rows, sizes.sum() / (settings.max_depth - depth + 1)
        )
        if depth and (can_finish or depth % settings.levels_per_shuffle == 0):
            if sizes.min() <= max_rows:
                small_df = _repartition_by_node(
                    blocks, frontiers, max_rows, large=False
                )
                subtrees.append(
                    _grow_local_subtrees(
                        small_df, len(top_nodes), n_classes, settings.max_depth
                    )
                )
            if sizes.max() <= max_rows:
                break
            large_df = _repartition_by_node(blocks, frontiers, max_rows, large=True)
            blocks = stage(large_df.mapInArrow(_merge_node_blocks, PACKED_SCHEMA))
        splits = best_splits(
            _compute_histograms(blocks, frontiers, n_classes), n_classes, boundaries
        )
        tree_splits = _collect_splits_by_tree(splits, len(top_nodes))
        top_nodes = [
            nodes.split(Splits(*arrays))
            for nodes, arrays in zip(top_nodes, tree_splits)
        ]
    parts = [_top_node_counts(all_blocks, top_nodes), *subtrees]
    return _merged(reduce(DataFrame.unionByName, parts), n_classes)


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank-encode training blocks and coalesce them, since each block emits its own histogram."""
    for block in coalesce_blocks(
        map(RankedBlock.of, iter_blocks(batches)), _ROWS_PER_BLOCK
    ):
        yield to_packed_batch(serialize_block(block))


def _value_edges(blocks: DataFrame, values_per_task: int) -> list[float]:
    """Return range boundaries for the split search; empty if all distinct values fit one task."""

    def extract_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, RankedBlock):
            yield pa.record_batch({"value": block.values})

    values = blocks.mapInArrow(extract_values, "value double")
    ((n_values,),) = values.agg(approx_count_distinct("value", 0.2)).collect()
    return (
        [] if n_values <= values_per_task else compute_range_boundaries(values, "value")
    )


def _compute_histograms(
    blocks: DataFrame, frontiers: list[Frontier], n_classes: int
) -> DataFrame:
    """Compute each block's class counts by tree, open node, feature and value."""
    classes = np.arange(n_classes)

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, RankedBlock):
            for tree, node, _, rows in block.open_nodes(frontiers):
                for features, values, counts in block.histograms(rows, tree, classes):
                    i, j = counts.any(axis=0).nonzero()
                    nodes = np.full(len(i), node)
                    yield _node_batch(
                        tree, nodes, features[i], values[i, j], counts[:, i, j].T
                    )

    return blocks.mapInArrow(count_classes, _node_schema(n_classes))


def _repartition_by_node(
    blocks: DataFrame, frontiers: list[Frontier], rows_per_task: int, large: bool
) -> DataFrame:
    """Repartition the rows of the large or small open nodes into blocks by ``tree`` and ``node``.

    A small node goes to a single task, while a large one is salted across several. Held-out rows
    are co-partitioned in separate blocks, with ``tree`` set to their column index in ``member``.
    """

    def split_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block in iter_blocks(batches, RankedBlock):
            for tree, node, size, rows in block.open_nodes(2 * frontiers):
                n_salts = math.ceil(size / rows_per_task)
                if (n_salts > 1) == large:
                    yield _block_batch(
                        tree, node, partition_id % n_salts, block.part(rows, tree)
                    )

    n_rows = sum(frontier.open_sizes.sum() for frontier in frontiers)
    n_cores = core_count(blocks.sparkSession)
    n_partitions = max(
        _PARTITIONS_PER_CORE * n_cores, math.ceil(n_rows / _ROWS_PER_PARTITION)
    )
    tree_key = col("tree") % len(frontiers)
    return (
        blocks.mapInArrow(split_by_node, _NODE_BLOCKS)
        .repartition(n_partitions, tree_key, "node", "piece")
        .sortWithinPartitions(tree_key, "node", "tree")
    )


def _merge_node_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce the shuffled blocks of each tree and node."""
    for _, entries in groupby(_iter_node_blocks(batches), key=lambda entry: entry[:2]):
        for block in coalesce_blocks((entry[2] for entry in entries), _ROWS_PER_BLOCK):
            yield to_packed_batch(serialize_block(block))


def _grow_local_subtrees(
    small_df: DataFrame, n_trees: int, n_classes: int, max_depth: int
) -> DataFrame:
    """Grow each small node's subtree in the task that holds its training and held-out rows."""

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_node = groupby(
            _iter_node_blocks(batches), lambda entry: (entry[0] % n_trees, entry[1])
        )
        for (tree, root), entries in by_node:
            groups = (
                map(itemgetter(2), group)
                for _, group in groupby(entries, itemgetter(0))
            )
            nodes = RankedBlock.joined(list(next(groups))).grow(
                tree, root, max_depth, n_classes
            )
            held_out_blocks = coalesce_blocks(next(groups, ()), _ROWS_PER_BLOCK)
            counts = (
                block.visits(nodes, n_trees + tree, n_classes)
                for block in held_out_blocks
            )
            # The subtree root is already counted as a leaf of the tree's upper levels.
            non_root = (nodes.node != root)[:, None]
            held_out = sum(counts, 0 * nodes.counts)
            yield _node_counts_batch(
                tree, nodes, nodes.counts * non_root, held_out * non_root
            )

    return small_df.mapInArrow(grow_subtrees, _node_schema(2 * n_classes))


def _top_node_counts(blocks: DataFrame, top_nodes: list[Nodes]) -> DataFrame:
    """Return the training and held-out class counts of the in-memory nodes as separate rows."""
    n_classes = top_nodes[0].counts.shape[1]
    structures = [nodes.branches for nodes in top_nodes]

    def count_held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, RankedBlock):
            for tree, structure in enumerate(structures):
                counts = block.visits(structure, len(structures) + tree, n_classes)
                yield _node_counts_batch(tree, structure, 0 * counts, counts).filter(
                    counts.any(axis=1)
                )

    train_batches = [
        _node_counts_batch(tree, n, n.counts, 0 * n.counts)
        for tree, n in enumerate(top_nodes)
    ]
    held_out_df = blocks.mapInArrow(count_held_out, _node_schema(2 * n_classes))
    return held_out_df.unionByName(
        blocks.sparkSession.createDataFrame(pa.Table.from_batches(train_batches))
    )


def _merged(parts: DataFrame, n_classes: int) -> DataFrame:
    """Aggregate partial counts into a node table with ``held_out_counts``, one row per node."""
    count_cols = count_column_names(2 * n_classes)
    train_cols = count_cols[:n_classes]
    held_out_cols = count_cols[n_classes:]
    nodes = parts.groupBy("tree", "node").agg(
        expr(f"max(if(feature = {LEAF}, NULL, struct(feature, value))) AS split"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return nodes.selectExpr(
        "tree",
        "int(node) AS node",
        "length(bin(node)) - 1 AS depth",
        "int(split.feature) AS feature",
        "split.value AS threshold",
        f"{' + '.join(train_cols)} AS n_rows",
        f"array({', '.join(train_cols)}) AS class_counts",
        f"array({', '.join(held_out_cols)}) AS held_out_counts",
    )


def _node_counts_batch(
    tree: int,
    nodes: TreeStructure,
    train_counts: np.ndarray,
    held_out_counts: np.ndarray,
) -> pa.RecordBatch:
    counts = np.hstack([train_counts, held_out_counts])
    return _node_batch(tree, nodes.node, nodes.feature, nodes.threshold, counts)


def _block_batch(
    tree: int, node: int, piece: int, block: RankedBlock
) -> pa.RecordBatch:
    """Serialize a block into a single-row batch with the ``_NODE_BLOCKS`` schema."""
    row = {"tree": tree, "node": node, "piece": piece, "packed": serialize_block(block)}
    return pa.RecordBatch.from_pylist([row])


def _iter_node_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, RankedBlock]]:
    for batch in batches:
        for tree, node, packed in zip(batch["tree"], batch["node"], batch["packed"]):
            yield tree.as_py(), node.as_py(), deserialize_block(packed, RankedBlock)


def _node_schema(n_classes: int) -> str:
    """Return the schema for node class counts. ``value`` is a feature value or split threshold."""
    count_fields = ", ".join(f"{name} long" for name in count_column_names(n_classes))
    return f"tree long, node long, feature long, value double, {count_fields}"


def _node_batch(
    tree: int,
    node: np.ndarray,
    feature: np.ndarray,
    value: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    columns = {
        "tree": np.full(len(node), tree),
        "node": node,
        "feature": feature,
        "value": value,
    }
    counts_by_class = zip(
        count_column_names(counts.shape[1]), counts.T.astype(np.int64)
    )
    return pa.record_batch(columns | dict(counts_by_class))


def _collect_splits_by_tree(
    df: DataFrame, n_trees: int
) -> list[tuple[np.ndarray, ...]]:
    """Collect one level's splits as node, feature, threshold and count arrays for each tree."""
    tree, node, feature, threshold, *counts = (
        values.to_numpy() for values in df.toArrow().columns
    )
    arrays = node, feature, threshold, np.column_stack(counts)
    return [tuple(array[tree == index] for array in arrays) for index in range(n_trees)]
