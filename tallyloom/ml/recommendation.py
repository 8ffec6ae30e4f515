"""Exact top-n recommendations from a matrix factorisation model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyloom.functions.values import array_literal
from tallyloom.ml.factorisation import FactorisationModel, MatrixFactoriser, dot
from tallyloom.ml.item_tree import ItemTree
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.joins import lookup, anti_join
from tallyloom.operators.ordering import top_k, top_k_per_group
from tallyloom.operators.skew import repartition_for_compute
from tallyloom.workspace import materialize

TOP_NORM_ITEM_COUNT = 2048
ITEMS_PER_LEAF = 128
USERS_PER_TILE = 2048


def recommend_for_all_users(
    model: FactorisationModel,
    ratings: DataFrame,
    n: int,
    top_norm_count: int = TOP_NORM_ITEM_COUNT,
    shelf_size: int = ITEMS_PER_LEAF,
) -> DataFrame:
    """Return each user's top ``n`` items not in their ``ratings``, as ``user``, ``item``, ``score`` and ``place``.

    The items with the largest factor norms are scored first to set a score threshold per user. The rest are indexed
    in an :class:`ItemTree`, and only leaves that could reach the threshold are scored. The result matches brute-force
    scoring for any ``top_norm_count`` and ``shelf_size``.
    """
    top_norm_items = top_k(
        model.items,
        [dot(col("traits"), col("traits"), model.rank).desc(), "item"],
        top_norm_count,
    )
    initial_leaf = materialize(
        top_norm_items.select("item", "traits", lit(0).alias("shelf")), "showcase"
    )
    candidates = _top_items_per_leaf(
        model.users.withColumn("shelf", lit(0)), initial_leaf, ratings, n
    )
    remaining_items = anti_join(model.items, initial_leaf, ["item"])
    if not remaining_items.isEmpty():
        candidates = materialize(candidates, "suggestions")
        thresholds = summarize(
            candidates, ["user"], {"to_beat": when(count("*") == n, F.min("score"))}
        )
        tree = ItemTree.build(
            materialize(remaining_items, "items"), model.users, model.rank, shelf_size
        )
        user_leaves = materialize(
            tree.visits(
                repartition_for_compute(
                    lookup(model.users, thresholds, ["user"]), "user"
                )
            ),
            "visits",
        )
        candidates = candidates.union(
            _top_items_per_leaf(user_leaves, tree.shelves, ratings, n)
        )
    return top_k_per_group(candidates, ["user"], [desc("score"), "item"], n)


def recommend_for_user(
    factoriser: MatrixFactoriser, model: FactorisationModel, ratings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unrated items for one new or existing user, given their ``item`` and ``rating`` rows.

    The model is not retrained: the user's factors are solved against the fixed item factors (fold-in).
    """
    user_row = factoriser.solve(
        ratings.withColumn("user", lit(0)), "user", model.items
    ).first()
    if user_row is None:
        raise ValueError("none of the rated items is known to the model")
    score = dot(array_literal(user_row.taste, "double"), col("traits"), model.rank)
    scored_df = anti_join(model.items, ratings, ["item"]).select(
        "item", score.alias("score")
    )
    return top_k(scored_df, [desc("score"), "item"], n)


def _top_items_per_leaf(
    user_leaves: DataFrame, item_leaves: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unrated items for each user-leaf pair.

    A leaf's users are hashed into salt buckets and its items are replicated to each, so one matrix product covers
    about ``USERS_PER_TILE`` users. Rated items are collected per user and leaf, which also bounds the array sizes.
    """
    rated_df = lookup(
        ratings.select("user", "item"),
        item_leaves.select("item", "shelf"),
        ["item"],
        "inner",
    )
    rated_by_leaf = summarize(
        rated_df, ["user", "shelf"], {"seen": collect_set("item")}
    )
    salt_counts = materialize(
        summarize(user_leaves, ["shelf"], {"lanes": ceil(count("*") / USERS_PER_TILE)}),
        "lanes",
    )
    salted_users = lookup(user_leaves, salt_counts, ["shelf"]).withColumn(
        "lane", pmod(xxhash64("user"), "lanes")
    )
    candidates = repartition_for_compute(
        lookup(item_leaves, salt_counts, ["shelf"], "inner"), "item"
    )
    replicated_items = candidates.select(
        "shelf", explode(sequence(lit(0), col("lanes") - 1)), "item", "traits"
    )

    def score_tile(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty:
            return pd.DataFrame()
        items = items.sort_values("item")
        item_ids = items["item"].to_numpy()
        scores = np.stack(users["taste"]) @ np.stack(items["traits"].to_numpy()).T
        for row, rated_ids in enumerate(users["seen"]):
            if rated_ids is not None:
                scores[row, np.searchsorted(item_ids, rated_ids)] = -np.inf
        rows, frames = np.arange(len(users)), []
        for _ in range(n):
            best = scores.argmax(axis=1)
            frames.append(
                pd.DataFrame(
                    {
                        "user": users["user"],
                        "item": item_ids[best],
                        "score": scores[rows, best],
                    }
                )
            )
            scores[rows, best] = -np.inf
        top_items = pd.concat(frames)
        return top_items[np.isfinite(top_items["score"])]

    user_groups = repartition_for_compute(
        lookup(salted_users, rated_by_leaf, ["user", "shelf"]), "shelf", "lane"
    ).groupBy("shelf", "lane")
    item_groups = replicated_items.toDF(
        "on_shelf", "in_lane", "item", "traits"
    ).groupBy("on_shelf", "in_lane")
    return user_groups.cogroup(item_groups).applyInPandas(
        score_tile, "user bigint, item bigint, score double"
    )
