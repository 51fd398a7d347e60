"""Connected components of a graph stored as a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.session import materialize


def contract_local_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's edges to one edge per non-root node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of the same type. Large-star and small-star steps alternate until the graph
    is a set of stars (Kiveris et al., "Connected Components in MapReduce and Beyond"), which takes
    about log n iterations even for a chain. No step increases the edge count or collects a node's
    adjacency list, and each iteration ends with a reliable checkpoint.
    """
    edges_df = edges_df.toDF("one", "other").where("one != other")
    edges_df = materialize(
        edges_df.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if edges_df.where("moved").isEmpty():
            return edges_df.select("node", "root")


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = edges_df.join(
        materialize(_min_neighbours(edges_df, "root")), "root", "left"
    )
    return joined_df.selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    edges_df = materialize(edges_df)
    joined_df = edges_df.join(materialize(_min_neighbours(edges_df, "node")), "node")
    linked_df = joined_df.selectExpr(
        "IF(root = least, node, root) AS node",
        "least AS root",
        "moved OR root != least AS moved",
    )
    return linked_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
