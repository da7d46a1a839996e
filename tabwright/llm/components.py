"""Connected components of a graph given as a table of edges.

Each iteration first contracts blocks of edges within tasks, then runs a large-star and a
small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
count never grows, and even a long chain converges in a logarithmic number of iterations. Every step
is staged in the shared directory, so losing an executor only recomputes part of one step.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.sources.workspace import Stage, materialize, staging


def connected_components(df: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the smallest reachable node.

    ``df`` is an edge list with two columns of the same orderable type. Edge direction, duplicates,
    self-loops and edges with a null endpoint are ignored. The smallest node of each component has
    no row in the result.
    """
    edges_df = df.toDF("a", "b").where("a <> b")
    contract = partial(_contract_edges, edges_per_task=edges_per_task)
    with staging(df.sparkSession, "component-rounds") as stage:
        edges_df = stage(
            edges_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        )
        while n_edges := edges_df.count():
            coalesced_df = edges_df.coalesce(math.ceil(n_edges / edges_per_task))
            edges_df = stage(coalesced_df.mapInArrow(contract, edges_df.schema))
            if _is_star_forest(edges_df):
                break
            edges_df = _small_star(_large_star(edges_df, stage), stage)
        return materialize(edges_df.toDF("node", "component"), "components")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the component of each node ``0 .. n_nodes - 1`` for an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= edges_per_task:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each component in the batch as a star rooted at its smallest node."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    endpoint_indices = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = local_connected_components(len(nodes), *endpoint_indices)
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    n_roles = (F.sum("as_child") + F.max("as_parent")).alias("n_roles")
    return roles_df.groupBy("node").agg(n_roles).where("n_roles > 1").isEmpty()


def _min_parents(edges_df: DataFrame, stage: Stage) -> DataFrame:
    # Stage the result: AQE splits skewed partitions when joining a table, but not an aggregate.
    return stage(edges_df.groupBy("node").agg(F.min("parent").alias("smallest")))


def _large_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents_df = _min_parents(edges_df, stage).withColumnRenamed("node", "parent")
    joined_df = edges_df.join(grandparents_df, "parent", "left")
    return stage(joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent"))


def _small_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Keep only each node's smallest parent and attach the node's other parents to that parent."""
    joined_df = edges_df.join(_min_parents(edges_df, stage), "node")
    reparented_df = joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return stage(reparented_df.distinct())
