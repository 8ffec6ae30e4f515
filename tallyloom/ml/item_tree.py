"""A tree index over item factors for exact maximum inner product search by branch and bound.

Items with similar factors share a node. A node's scores are bounded by both its bounding box and its bounding ball,
``dot(taste, centre) + |taste| * radius``. The search descends one level per join and prunes nodes that cannot reach
the user's score threshold, so the tree stays distributed and is never collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
)

from tallyloom.ml.factorisation import dot
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.joins import lookup
from tallyloom.workspace import map_concurrently, materialize

FAN_OUT = 3
# Relative tolerance added to upper bounds so that rounding errors never prune a tie.
_MARGIN = 1e-6


@dataclass(frozen=True)
class ItemTree:
    """An item index in which ``shelves`` maps each ``item`` to its factors (``traits``) and leaf ID (``shelf``).

    Each entry in ``levels`` lists the ``children`` of every ``node`` with their bounds. To keep the bounds tight, they
    are computed in a basis that whitens the user factors and aligns with the principal axes of the item factors.
    """

    shelves: DataFrame
    levels: list[DataFrame]
    taste_basis: np.ndarray

    @classmethod
    def build(
        cls, items: DataFrame, users: DataFrame, rank: int, shelf_size: int
    ) -> ItemTree:
        """Split each node evenly along its highest-variance axis until no leaf has more than ``shelf_size`` items."""
        user_basis, item_basis = _compute_bases(users, items, rank)
        item_nodes = items.withColumns(
            {
                "point": _project_onto_basis("traits", item_basis),
                "node": lit(0).cast("bigint"),
            }
        )
        max_size, fan_outs = items.count(), []
        while max_size > shelf_size:
            fan_outs.append(min(FAN_OUT, math.ceil(max_size / shelf_size)))
            item_nodes, max_size = _split_nodes(
                item_nodes, rank, fan_outs[-1]
            ), math.ceil(max_size / fan_outs[-1])

        def build_level(depth: int) -> DataFrame:
            ancestors = item_nodes.withColumn(
                "node", expr(f"node div {math.prod(fan_outs[depth + 1 :])}")
            )
            parent = expr(f"node div {fan_outs[depth]}").alias("node")
            bounds = _compute_node_bounds(ancestors, rank).select(
                parent, struct("*").alias("child")
            )
            return materialize(
                summarize(bounds, ["node"], {"children": collect_list("child")}),
                "item-tree",
            )

        levels = map_concurrently(items.sparkSession, build_level, range(len(fan_outs)))
        return cls(
            item_nodes.select("item", "traits", col("node").alias("shelf")),
            levels,
            user_basis,
        )

    def visits(self, users: DataFrame) -> DataFrame:
        """Pair each ``user`` and ``taste`` with every leaf (``shelf``) whose upper bound reaches ``to_beat``.

        A null ``to_beat`` threshold matches all leaves.
        """
        rank = len(self.taste_basis)
        point = col("point")
        child = col("child")
        low, high = child["low"], child["high"]
        box_bound = sum(
            greatest(point[axis] * low[axis], point[axis] * high[axis])
            for axis in range(rank)
        )
        ball_bound = dot(point, child["centre"], rank) + col("length") * child["radius"]
        margin = (
            _MARGIN
            * col("length")
            * (sqrt(dot(child["centre"], child["centre"], rank)) + child["radius"])
        )
        is_candidate = col("to_beat").isNull() | (
            least(box_bound, ball_bound) + margin >= col("to_beat")
        )

        queries = users.withColumns(
            {
                "point": _project_onto_basis("taste", self.taste_basis),
                "node": lit(0).cast("bigint"),
            }
        )
        queries = materialize(
            queries.withColumn("length", sqrt(dot(point, point, rank))), "seekers"
        )
        for level in self.levels:
            children_df = lookup(queries, level, ["node"], "inner").withColumn(
                "child", explode("children")
            )
            queries = (
                children_df.filter(is_candidate)
                .withColumn("node", child["node"])
                .drop("child", "children")
            )
        return queries.select("user", "taste", col("node").alias("shelf"))


def _build_axis_array(template: str, rank: int) -> Column:
    return expr(f"array({', '.join(template.format(axis) for axis in range(rank))})")


def _project_onto_basis(vector: str, basis: np.ndarray) -> Column:
    sums = (
        " + ".join(f"{vector}[{axis}] * {weight!r}D" for axis, weight in enumerate(row))
        for row in basis.tolist()
    )
    return expr(f"array({', '.join(sums)})")


def _compute_bases(
    users: DataFrame, items: DataFrame, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute change-of-basis matrices for the user and item factors that preserve user-item dot products."""

    def compute_moments(df: DataFrame, vector: str) -> tuple[np.ndarray, np.ndarray]:
        long_df = df.select(vector, posexplode(vector).alias("axis", "value"))
        rows = (
            long_df.groupBy("axis")
            .agg(avg("value"), _build_axis_array(f"avg(value * {vector}[{{}}])", rank))
            .collect()
        )
        _, means, second_moments = zip(*sorted(rows))
        return np.array(means), np.array(second_moments)

    (_, user_moments), (item_mean, item_moments) = compute_moments(
        users, "taste"
    ), compute_moments(items, "traits")
    cholesky = np.linalg.cholesky(
        user_moments + (1e-6 * np.trace(user_moments) or 1) * np.eye(rank)
    )
    _, eigenvectors = np.linalg.eigh(
        cholesky.T @ (item_moments - np.outer(item_mean, item_mean)) @ cholesky
    )
    return eigenvectors.T @ np.linalg.inv(cholesky), eigenvectors.T @ cholesky.T


def _split_nodes(item_nodes: DataFrame, rank: int, fan_out: int) -> DataFrame:
    variances = _build_axis_array("var_pop(point[{}])", rank)
    split_axes = summarize(
        item_nodes,
        ["node"],
        {"axis": array_position(variances, array_max(variances)).cast("int") - 1},
    )
    projected_df = lookup(item_nodes, split_axes, ["node"]).withColumn(
        "along", col("point")[col("axis")]
    )
    ranked_df = with_group_aggregates(
        projected_df, ["node"], {"size": count("*")}, order=["along", "item"]
    )
    child = expr(f"node * {fan_out} + (position - 1) * {fan_out} div size AS node")
    return materialize(ranked_df.select("item", "traits", "point", child), "item-nodes")


def _compute_node_bounds(item_nodes: DataFrame, rank: int) -> DataFrame:
    """Compute each node's bounding box (``low``, ``high``) and bounding ball (``centre``, ``radius``)."""
    aggs = {
        "low": "min(point[{}])",
        "high": "max(point[{}])",
        "centre": "avg(point[{}])",
    }
    boxes = summarize(
        item_nodes,
        ["node"],
        {name: _build_axis_array(template, rank) for name, template in aggs.items()},
    )
    boxes = materialize(boxes, "item-boxes")
    offsets = lookup(item_nodes, boxes, ["node"]).withColumn(
        "gap", _build_axis_array("point[{0}] - centre[{0}]", rank)
    )
    radii = summarize(
        offsets, ["node"], {"radius": sqrt(F.max(dot(col("gap"), col("gap"), rank)))}
    )
    return boxes.join(radii, "node")
