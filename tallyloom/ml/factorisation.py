"""Matrix factorisation of explicit ratings by alternating least squares.

Ratings are DataFrames with non-null ``user``, ``item`` and ``rating`` columns. IDs are 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, spark_partition_id, when

from tallyloom.functions.draws import DEFAULT_SEED, normal
from tallyloom.operators.joins import lookup
from tallyloom.operators.skew import find_hot_keys, fingerprint
from tallyloom.workspace import map_concurrently, materialize

SIDES = ("user", "item")
FACTOR_COLUMN_BY_SIDE = {"user": "taste", "item": "traits"}

# User factors start nearly identical, so the first iteration learns item averages and later ones user preferences.
INIT_SCALE = 0.1


def dot(left: Column, right: Column, rank: int) -> Column:
    """Return the dot product of two arrays of length ``rank``."""
    return sum(
        (left[axis] * right[axis] for axis in range(1, rank)), left[0] * right[0]
    )


@dataclass(frozen=True)
class FactorisationModel:
    """Latent factors of length ``rank`` for ``users`` (``user``, ``taste``) and ``items`` (``item``, ``traits``)."""

    users: DataFrame
    items: DataFrame
    rank: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction`` for each ``user`` and ``item``; null if either was unseen in training."""
        joined = lookup(lookup(pairs, self.users, ["user"]), self.items, ["item"])
        return joined.withColumn(
            "prediction", dot(col("taste"), col("traits"), self.rank)
        ).drop("taste", "traits")


@dataclass(frozen=True)
class MatrixFactoriser:
    """An ALS estimator. ``regularisation`` is scaled by each user's or item's number of ratings.

    Spark ML's ``ALS`` solves the same equations, but only supports 32-bit IDs, holds all ratings for an ID in one task
    and initialises factors per block. Here each initial vector depends only on its ID and the seed, so results are
    reproducible across clusters and partitionings, up to floating-point rounding.
    """

    rank: int = 10
    iterations: int = 5
    regularisation: float = 0.01
    seed: int = DEFAULT_SEED

    def fit(self, ratings: DataFrame) -> FactorisationModel:
        """Fit user and item factors, materialising them to shared storage after each half-iteration."""
        if self.iterations < 1:
            raise ValueError("a factorisation needs at least one round")
        hot_users, hot_items = map_concurrently(
            ratings.sparkSession, lambda side: _find_hot_ids(ratings, side), SIDES
        )
        init_noise = [
            INIT_SCALE * normal("user", self.seed, f"taste{axis}")
            for axis in range(1, self.rank)
        ]
        with_user_factors = ratings.withColumn("taste", array(lit(1.0), *init_noise))
        for _ in range(self.iterations):
            item_factors = materialize(
                self._regress(with_user_factors, "item", "taste", hot_items), "traits"
            )
            with_item_factors = lookup(ratings, item_factors, ["item"], "inner")
            user_factors = materialize(
                self._regress(with_item_factors, "user", "traits", hot_users), "tastes"
            )
            with_user_factors = lookup(ratings, user_factors, ["user"], "inner")
        return FactorisationModel(user_factors, item_factors, self.rank)

    def solve(
        self, ratings: DataFrame, side: str, fixed_factors: DataFrame
    ) -> DataFrame:
        """Solve for the ``user`` or ``item`` factors, given the ``fixed_factors`` of the other side."""
        [other_side] = set(SIDES) - {side}
        joined = lookup(ratings, fixed_factors, [other_side], "inner")
        return self._regress(
            joined,
            side,
            FACTOR_COLUMN_BY_SIDE[other_side],
            _find_hot_ids(ratings, side),
        )

    def _regress(
        self, ratings: DataFrame, side: str, factor_col: str, hot_ids: list[int] | None
    ) -> DataFrame:
        examples = ratings.select(col(side).cast("bigint"), factor_col, "rating").toDF(
            "id", "inputs", "target"
        )
        return fit_ridge_per_id(examples, self.rank, self.regularisation, hot_ids).toDF(
            side, FACTOR_COLUMN_BY_SIDE[side]
        )


def _find_hot_ids(ratings: DataFrame, side: str) -> list[int] | None:
    return find_hot_keys(ratings, [col(side).cast("bigint")])


def fit_ridge_per_id(
    examples: DataFrame, rank: int, penalty: float, hot_ids: list[int] | None
) -> DataFrame:
    """Fit a ridge regression of ``target`` on ``inputs`` (length ``rank``) per ``id`` and return its ``weights``.

    Normal equations are accumulated batch by batch, so memory use is independent of the number of rows per ID.
    Rows are shuffled instead of their outer products, which are several times larger. The ``hot_ids``, as returned by
    ``find_hot_keys``, are salted by source partition and aggregated in two stages, which gives the same sums.
    """
    # Upper triangle of the normal equations, augmented with the right-hand side as an extra column.
    row_idx, col_idx = np.triu_indices(rank, m=rank + 1)

    def to_record_batch(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        list_array = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * values.shape[1], values.ravel()
        )
        return pa.record_batch([ids, list_array], ["id", "values"])

    def compute_products(values: np.ndarray) -> np.ndarray:
        """Return each row's contribution to the normal equations, plus a 1 for the row count."""
        return np.column_stack(
            [values[:, row_idx] * values[:, col_idx], np.ones(len(values))]
        )

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        equations = np.zeros((len(sums), rank + 1, rank + 1))
        equations[:, row_idx, col_idx] = equations[:, col_idx, row_idx] = (
            sums[:, :-1] / sums[:, -1:]
        )
        return np.linalg.solve(
            equations[:, :-1, :-1] + penalty * np.eye(rank), equations[:, :-1, -1:]
        )[..., 0]

    def sum_by_id(
        df: DataFrame, prepare: Callable = np.asarray, finish: Callable = np.asarray
    ) -> DataFrame:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids = sums = None
            for batch in filter(len, batches):
                next_ids, offsets = np.unique(batch["id"].to_numpy(), return_index=True)
                values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
                next_sums = np.add.reduceat(prepare(values), offsets)
                if ids is not None:
                    if ids[-1] == next_ids[0]:
                        next_sums[0] += sums[-1]
                        ids, sums = ids[:-1], sums[:-1]
                    yield to_record_batch(ids, finish(sums))
                ids, sums = next_ids, next_sums
            if ids is not None:
                yield to_record_batch(ids, finish(sums))

        sorted_df = df.select("id", "values").sortWithinPartitions("id")
        return sorted_df.mapInArrow(
            aggregate_partition, "id bigint, values array<double>"
        )

    values_df = examples.select(
        "id", concat("inputs", array(col("target").cast("double"))).alias("values")
    )
    if hot_ids == []:
        return sum_by_id(
            values_df.repartition("id"), compute_products, solve_ridge
        ).toDF("id", "weights")
    is_hot = lit(True) if hot_ids is None else fingerprint(["id"]).isin(hot_ids)
    salted_df = values_df.withColumn(
        "lane", when(is_hot, spark_partition_id())
    ).repartition("id", "lane")
    return sum_by_id(
        sum_by_id(salted_df, prepare=compute_products).repartition("id"),
        finish=solve_ridge,
    ).toDF("id", "weights")
