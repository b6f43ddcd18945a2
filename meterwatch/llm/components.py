"""Connected components: a distributed implementation, and a local one for small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.scratch import ScratchTable, join_aggregate
from meterwatch.storage.workspace import materialize


def connected_components(input_edges: DataFrame) -> ScratchTable:
    """Given edges between ``node`` and ``root``, link each node directly to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain, which takes a logarithmic
    number of iterations. Minima are aggregated before the shuffle, so no task collects all of a node's neighbours.
    """
    oriented_edges = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = ScratchTable(oriented_edges.where("node <> root").distinct(), "links")
    while not _has_converged(edges.rows):
        previous_edges = edges
        edges = ScratchTable(_small_star(_large_star(edges.rows)), "links")
        previous_edges.discard()
    return edges


def with_roots(nodes: DataFrame, components: ScratchTable) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    return nodes.join(components.rows, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "is_leaf"
        )
    )
    node_flags = endpoints.groupBy("end").agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("is_between")
    )
    return node_flags.where("is_between").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    new_edges = join_aggregate(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )
    return materialize(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, given edges between ``left`` and ``right`` indices."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
