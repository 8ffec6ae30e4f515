"""Predict diners' ratings and recommend meals."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trim

from tallyloom.ml.evaluation import compute_regression_metrics
from tallyloom.ml.factorisation import MatrixFactoriser
from tallyloom.ml.recommendation import recommend_for_all_users, recommend_for_user
from tallyloom.ml.sampling import HELD_OUT, get_training_rows, with_holdout_flag
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.joins import lookup
from tallyloom.operators.missing import filter_complete_rows
from tallyloom.sources.datasets import load
from tallyloom.sources.files import read_csv
from tallyloom.workspace import materialize

log = logging.getLogger(__name__)

RATINGS_EXPORT_SCHEMA = (
    "rating_id bigint, diner_id bigint, meal_id bigint, rating double"
)

_TO_MODEL_COLUMNS = {"diner_id": "user", "meal_id": "item"}
_FROM_MODEL_COLUMNS = {"user": "diner_id", "item": "meal_id"}


class RatingEvaluation(NamedTuple):
    """All ratings with their predictions, and the RMSE over held-out ratings with a non-null prediction."""

    predictions: DataFrame
    held_out_rmse: float | None


def _prepare_ratings(ratings: DataFrame) -> DataFrame:
    return filter_complete_rows(ratings, ["rating"], ["meal_id"]).withColumnsRenamed(
        _TO_MODEL_COLUMNS
    )


def evaluate_rating_model(
    spark: SparkSession,
    csv_path: str,
    factoriser: MatrixFactoriser = MatrixFactoriser(),
) -> RatingEvaluation:
    """Fit a matrix factorisation on 80% of a ratings CSV, predict all ratings, and rank each diner's held-out meals."""
    ratings = _prepare_ratings(read_csv(spark, csv_path, RATINGS_EXPORT_SCHEMA))
    split_df = materialize(
        with_holdout_flag(ratings, "rating_id", share=0.2), "ratings"
    )
    predictions = materialize(
        factoriser.fit(get_training_rows(split_df)).predict(split_df), "predictions"
    )

    is_candidate = col(HELD_OUT) & col("prediction").isNotNull()
    candidates = predictions.filter(is_candidate)
    rmse = compute_regression_metrics(candidates, "rating").rmse
    log.info("held-out RMSE: %s", rmse)
    order_by = [desc("prediction"), "rating_id"]
    ranked_df = with_group_aggregates(
        candidates, ["user"], order=order_by, position="candidate_place"
    )
    combined_df = ranked_df.unionByName(
        predictions.filter(~is_candidate), allowMissingColumns=True
    )
    result_df = combined_df.withColumn(
        "candidate_place", col("candidate_place").cast("int")
    )
    return RatingEvaluation(result_df.withColumnsRenamed(_FROM_MODEL_COLUMNS), rmse)


class MealRecommender:
    """Recommends meals, with their names, using a matrix factorisation fitted on all valid ratings."""

    def __init__(
        self, ratings: DataFrame, factoriser: MatrixFactoriser = MatrixFactoriser()
    ):
        self._ratings = _prepare_ratings(ratings)
        self._factoriser = factoriser
        self._model = factoriser.fit(self._ratings)

    def for_all_diners(self, k: int = 3) -> DataFrame:
        """Recommend the top ``k`` unrated meals for each diner."""
        return self._named(
            recommend_for_all_users(self._model, self._ratings, k), "diner_id"
        )

    def for_one_diner(self, diner_ratings: DataFrame, k: int = 3) -> DataFrame:
        """Recommend the top ``k`` unrated meals from a new or existing diner's ``meal_id`` and ``rating`` rows."""
        return self._named(
            recommend_for_user(
                self._factoriser, self._model, _prepare_ratings(diner_ratings), k
            )
        )

    def _named(self, recommendations: DataFrame, *keys: str) -> DataFrame:
        meal_names = summarize(
            self._ratings, ["item"], {"meal_name": F.min(trim("meal_name"))}
        )
        enriched_df = lookup(recommendations, meal_names, ["item"]).withColumnsRenamed(
            _FROM_MODEL_COLUMNS
        )
        return enriched_df.select(*keys, "place", "meal_id", "meal_name", "score")


def meal_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three unrated meals for each diner."""
    return MealRecommender(load(spark, data_dir, "meal_ratings")).for_all_diners()
