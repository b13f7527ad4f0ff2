"""Local and distributed connected components, with each component labelled by its smallest node."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.llm.groups import with_group_aggregates
from skyledger.runtime import materialize


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes `0 .. num_nodes - 1` with the smallest node in their component, given edges `(left[i], right[i])`."""
    parents = np.arange(num_nodes)
    while not np.array_equal(
        left_roots := parents[left], right_roots := parents[right]
    ):
        np.minimum.at(
            parents,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` from (`node`, `other`) edges, omitting each component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star centred on
    its smallest node. Neither step increases the edge count, and a path converges in a logarithmic number of steps.
    """
    oriented_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], ["other"], lowest=F.min("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return edges_to_larger.selectExpr("other AS node", "least(node, lowest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()
