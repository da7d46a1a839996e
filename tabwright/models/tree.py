"""Node structures and scoring for fitted decision trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    struct,
    when,
)

from tabwright.functions.columns import one_hot_array, with_sql_columns
from tabwright.models.base import Model
from tabwright.models.features import Features

LEAF = -1
# These thresholds affect scoring performance, never results. Trees up to INLINE_NODES compile to a
# nested SQL expression, and trees up to WALKED_NODES are traversed in an Arrow UDF. For larger
# trees, the UDF covers the top levels and each remaining level is a join with the node table.
INLINE_NODES = 127
WALKED_NODES = (1 << 18) - 1

# A node's prediction: its most frequent class (lowest on ties) and that class's fraction of rows.
PREDICTION = {
    "top_class": "int(array_position(class_counts, array_max(class_counts))) - 1",
    "top_share": "array_max(class_counts) / greatest(n_rows, 1)",
}


class Splits(NamedTuple):
    """Splits for a set of nodes, with the class counts of each left child."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_counts: np.ndarray


@dataclass(frozen=True)
class TreeStructure:
    """The minimal structure that a task needs to route rows through a tree.

    Fields are parallel arrays sorted by ``node``. Node k routes values at or below its threshold to
    node 2k, and all others to node 2k + 1.
    """

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @cached_property
    def depth(self) -> np.ndarray:
        """Each node's distance from the root (node 1)."""
        return np.frexp(self.node)[1] - 1

    @cached_property
    def left(self) -> np.ndarray:
        """The index of each internal node's left child. The right child is at the next index."""
        return np.searchsorted(self.node, 2 * self.node)

    def locate(
        self, cells: np.ndarray, max_depth: int, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index of the last node each row reaches, stopping at ``max_depth``.

        ``cells`` holds the feature values, or their indices into ``values`` if that is given.
        """
        *_, (_, node_idx) = self._descend(cells, max_depth, values)
        return node_idx

    def visits(
        self, cells: np.ndarray, values: np.ndarray, class_counts: np.ndarray
    ) -> np.ndarray:
        """Sum ``class_counts`` over the rows that pass through each node."""
        totals = np.zeros((len(self.node), class_counts.shape[1]), np.int64)
        rows, labels = np.nonzero(class_counts)
        for has_moved, node_idx in self._descend(cells[rows], self.depth[-1], values):
            np.add.at(
                totals, (node_idx, labels), class_counts[rows, labels] * has_moved
            )
        return totals

    def _descend(self, cells: np.ndarray, max_depth: int, values: np.ndarray | None):
        """For each level, yield a mask of rows that reached a new node and each row's node index."""
        rows = np.arange(len(cells))
        node_idx = np.zeros(len(cells), np.int64)
        yield True, node_idx
        for _ in range(min(max_depth, self.depth[-1])):
            feature = self.feature[node_idx]
            feature_value = (
                cells[rows, feature] if values is None else values[cells[rows, feature]]
            )
            child_idx = self.left[node_idx] + ~(
                feature_value <= self.threshold[node_idx]
            )
            node_idx = np.where(feature == LEAF, node_idx, child_idx)
            yield feature != LEAF, node_idx


class Frontier(NamedTuple):
    """A partial tree, with the row count of each impure leaf at ``depth`` and 0 for other nodes."""

    branches: TreeStructure
    depth: int
    open_sizes: np.ndarray


@dataclass(frozen=True)
class Nodes(TreeStructure):
    """A tree structure with the class ``counts`` of each node's training rows."""

    counts: np.ndarray

    @classmethod
    def leaves(cls, node: Sequence[int], counts: np.ndarray) -> "Nodes":
        """Create leaf nodes with the given class counts."""
        node = np.asarray(node, np.int64)
        counts = np.asarray(counts, np.int64)
        return cls(node, np.full(len(node), LEAF), np.full(len(node), np.nan), counts)

    @cached_property
    def branches(self) -> TreeStructure:
        """The tree structure without the class counts, which take up most of the memory."""
        return TreeStructure(self.node, self.feature, self.threshold)

    def frontier(self, depth: int) -> Frontier:
        """Return the frontier of nodes to split at ``depth``."""
        sizes = self.counts.sum(axis=1)
        is_open = (
            (self.depth == depth)
            & (self.feature == LEAF)
            & (self.counts.max(axis=1) < sizes)
        )
        return Frontier(self.branches, depth, sizes * is_open)

    def merged(self, *updates: "Nodes") -> "Nodes":
        """Return a copy with ``updates`` upserted by node ID."""
        parts = [*updates, self]
        ids, first_idx = np.unique(
            np.concatenate([part.node for part in parts]), return_index=True
        )
        fields = zip(*((part.feature, part.threshold, part.counts) for part in parts))
        return Nodes(ids, *(np.concatenate(arrays)[first_idx] for arrays in fields))

    def split(self, splits: Splits) -> "Nodes":
        """Return a copy of the tree with ``splits`` applied to its leaves."""
        counts = self.counts[np.searchsorted(self.node, splits.node)]
        return self.merged(
            Nodes(splits.node, splits.feature, splits.threshold, counts),
            Nodes.leaves(2 * splits.node, splits.left_counts),
            Nodes.leaves(2 * splits.node + 1, counts - splits.left_counts),
        )


@dataclass(frozen=True)
class TreeModel(Model):
    """A decision tree stored in the ``nodes`` DataFrame, truncated at ``max_depth``.

    Tree size grows with the training data, so the nodes stay in a DataFrame; see :meth:`node_table`
    for the schema. With ``needs_majority``, the tree predicts one indicator per class and sets it
    only if that class has more than half of the leaf's rows. Predictions from a leaf without a
    majority then always count as incorrect.
    """

    features: Features
    nodes: DataFrame
    n_classes: int
    max_depth: int
    needs_majority: bool

    @property
    def needed_share(self) -> float:
        """The fraction of a leaf's rows that its top class must exceed to be predicted."""
        return 0.5 if self.needs_majority else 0.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the leaf's ``top_class`` and ``top_share``, ``predicted`` and its ``indicators``.

        ``predicted`` is null where the tree abstains. All four columns are null for rows with
        missing or non-finite numeric features.
        """
        top_class = col("top_class")
        share = col("top_share")
        indicators = when(
            share.isNotNull(), one_hot_array(col("predicted"), self.n_classes)
        )
        return (
            self._with_leaf(df)
            .withColumns({name: col("_leaf")[name] for name in PREDICTION})
            .drop("_leaf")
            .withColumn("predicted", when(share > self.needed_share, top_class))
            .withColumn("indicators", indicators)
        )

    def node_table(self) -> DataFrame:
        """Return the nodes up to ``max_depth``.

        Columns are ``node``, ``depth``, ``feature``, ``threshold``, ``n_rows`` and
        ``class_counts``. ``feature`` is a zero-based index; it and ``threshold`` are null in leaves.
        """
        is_internal = col("depth") < self.max_depth
        split_cols = [
            when(is_internal, col(c)).alias(c) for c in ("feature", "threshold")
        ]
        pruned_df = self.nodes.where(col("depth") <= self.max_depth)
        return pruned_df.select("node", "depth", *split_cols, "n_rows", "class_counts")

    def _with_leaf(self, df: DataFrame) -> DataFrame:
        """Add a ``_leaf`` struct column with each row's ``node`` and its prediction."""
        nodes_df = with_sql_columns(self.node_table(), PREDICTION).drop(
            "n_rows", "class_counts"
        )
        top_nodes = nodes_df.orderBy("node").limit(WALKED_NODES + 1).toArrow()
        if len(top_nodes) <= WALKED_NODES:
            return df.withColumn("_leaf", self._walk(top_nodes, self.max_depth))

        traversed_depth = top_nodes["depth"][-1].as_py() - 1
        routed_df = df.withColumn(
            "_node", self._walk(top_nodes, traversed_depth)["node"]
        )
        lookup_df = nodes_df.select(
            col("node").alias("_node"), struct("*").alias("_leaf")
        )
        numeric, one_hot = self.features.inputs
        feature = col("_leaf.feature")
        value = coalesce(
            get(numeric, feature), array_contains(one_hot, feature + 1).cast("int")
        )
        child = 2 * col("_node").cast("long") + (value > col("_leaf.threshold")).cast(
            "int"
        )
        for _ in range(traversed_depth, nodes_df.agg(F.max("depth")).first()[0]):
            routed_df = routed_df.join(lookup_df, "_node", "left")
            routed_df = routed_df.withColumn("_node", coalesce(child, "_node")).drop(
                "_leaf"
            )
        return routed_df.join(lookup_df, "_node", "left").drop("_node")

    def _walk(self, top_nodes: pa.Table, max_depth: int) -> Column:
        """Traverse ``top_nodes`` down to ``max_depth``, returning each row's node and prediction."""
        features = self.features
        predictions = top_nodes.select(["node", *PREDICTION])
        arrays = (
            top_nodes["node"].cast("int64"),
            top_nodes["feature"].fill_null(LEAF),
            top_nodes["threshold"],
        )
        tree = TreeStructure(*(values.to_numpy() for values in arrays))

        def to_sql(index: int) -> str:
            if tree.feature[index] == LEAF or tree.depth[index] == max_depth:
                node, top_class, share = (
                    values[index] for values in predictions.columns
                )
                return f"struct({node} AS node, {top_class} AS top_class, {share}D AS top_share)"
            condition = (
                f"{features.numbers[tree.feature[index]]} <= {tree.threshold[index]}D"
            )
            return f"if({condition}, {to_sql(tree.left[index])}, {to_sql(tree.left[index] + 1)})"

        @arrow_udf("node int, top_class int, top_share double")
        def traverse_tree(numeric: pa.Array, one_hot: pa.Array) -> pa.Array:
            node_idx = tree.locate(
                features.block(numeric, one_hot).matrix()[:, 1:], max_depth
            )
            return predictions.take(node_idx).to_struct_array().combine_chunks()

        can_inline = len(top_nodes) <= INLINE_NODES and not features.coded
        leaf = expr(to_sql(0)) if can_inline else traverse_tree(*features.inputs)
        return when(features.is_complete, leaf)
