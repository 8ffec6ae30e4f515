"""Connected components of a graph with integer nodes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from tallyloom.operators.joins import lookup
from tallyloom.workspace import materialize


def compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's root, the smallest node."""
    endpoints, nodes = pd.factorize(
        edges.ravel(), sort=True
    )  # Sorts only the distinct nodes, unlike np.unique.
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component.

    Input edges (node, root) must satisfy ``node > root``.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). The edge count never grows, and paths shrink geometrically. A node's edges are only
    aggregated and joined, never collected into a list, so nodes can have any degree. Each iteration is materialized to
    the shared directory.
    """
    edges = materialize(edges.distinct(), "links")
    while True:
        stars = (
            _small_star(_large_star(edges))
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        stars = materialize(stars, "links")
        edges = stars.drop("moved")
        if stars.where("moved").isEmpty():
            return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the minimum neighbour of each of its smaller neighbours."""
    joined = lookup(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_root = col("root") == col("least")
    return lookup(edges, _min_root_per_node(edges), ["node"]).select(
        when(is_min_root, col("node")).otherwise(col("root")).alias("node"),
        col("least").alias("root"),
        (col("moved") | ~is_min_root).alias("moved"),
    )
