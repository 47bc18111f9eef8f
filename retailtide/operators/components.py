"""Distributed connected components for graphs with string or numeric node IDs.

Edges are stored as ``(node, parent)``, where the parent is the smaller node. Components are found
by alternating large-star and small-star steps (Kiveris et al., 2014), which shorten every path by
a constant factor per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import drop_materialized, materialize, materialize_steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, which gets no row of its own.

    ``edges`` has two columns: the larger node, then the smaller. The result keeps their
    names.
    """
    column_names = edges.columns
    edges = edges.toDF("node", "parent")
    # Contract each bounded-size partition in memory first, which saves most of the iterations.
    edges = materialize(
        edges.hint("rebalance", "node").mapInArrow(
            _contract_partition_edges, edges.schema
        )
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize_steps(
            lambda: _small_star(materialize(_large_star(previous_edges)))
        )
        drop_materialized(previous_edges)
    return edges.toDF(*column_names)


def build_star_edges(
    nodes: pa.Array | pa.ChunkedArray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Return an edge from each non-root node to its root, the smallest node in its component.

    ``nodes`` must be sorted ascending. ``src`` and ``dst`` hold edge endpoints as indices into it.
    """
    indices = np.arange(len(nodes))
    root = indices.copy()
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "parent": nodes.take(root)}).filter(root != indices)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left", "node")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    parent = col("parent")
    min_parent = col("smallest")
    child = when(parent == min_parent, col("node")).otherwise(parent)
    joined = lookup_join(edges, _get_min_parents(edges), ["node"], "inner", "parent")
    return joined.select(child.alias("node"), min_parent.alias("parent")).distinct()


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
            .unique()
            .sort()
        )
        endpoint_indices = (
            pc.index_in(column, nodes).to_numpy() for column in edges.columns
        )
        yield from build_star_edges(nodes, *endpoint_indices).to_batches()
