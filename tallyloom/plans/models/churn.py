"""Churn prediction, model evaluation and feature importance."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    unwrap_udt,
    xxhash64,
)

from tallyloom.functions.values import all_of, holds, is_finite
from tallyloom.ml import classification
from tallyloom.ml.encoding import FEATURES, with_feature_vector
from tallyloom.ml.evaluation import compute_accuracies, compute_roc_auc
from tallyloom.ml.regression import LinearModel
from tallyloom.ml.sampling import (
    HELD_OUT,
    held_out_rows,
    get_training_rows,
    with_holdout_flag,
)
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.missing import filter_complete_rows
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.profiling import describe
from tallyloom.sources.datasets import load
from tallyloom.sources.files import read_csv, read_libsvm
from tallyloom.sources.literals import create_literal_df
from tallyloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

CHURN_FEATURES = [
    "age",
    "total_purchase",
    "account_manager",
    "years_active",
    "num_sites",
]
_FEATURE_SCHEMA = "age double, total_purchase double, account_manager int, years_active double, num_sites double"
HISTORY_EXPORT_SCHEMA = f"account_id bigint, {_FEATURE_SCHEMA}, churn int"
NEW_ACCOUNTS_EXPORT_SCHEMA = f"account_id bigint, company string, {_FEATURE_SCHEMA}"
# The fitted intercept is infinite when all accounts share one label. This finite cap gives the same predictions.
MAX_LOG_ODDS = 40.0


class ChurnScores(NamedTuple):
    """The scored new accounts, those too incomplete to score, and the held-out AUC of the validation fit."""

    scored: DataFrame
    unscorable: DataFrame
    held_out_auc: float | None


class LogisticEvaluation(NamedTuple):
    """All rows with their predicted probability, the fitted pipeline that accepts raw rows, and its held-out AUC."""

    predictions: DataFrame
    model: PipelineModel
    held_out_auc: float | None


class ModelComparison(NamedTuple):
    """All rows with one prediction column per model, and each model's held-out accuracy."""

    predictions: DataFrame
    accuracy: dict[str, float | None]


class TrainingSummary(NamedTuple):
    """One row of training metrics (``figures``), per-row predictions, and label and prediction summary statistics."""

    figures: DataFrame
    predictions: DataFrame
    description: DataFrame


def filter_labelled_accounts(
    accounts: DataFrame, numbers: Sequence[str], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Return accounts with a churn label of 0 or 1 and no missing features."""
    labelled = accounts.filter(col("churn").isin(0, 1)).select(
        "account_id", "churn", *numbers, *categorical_cols
    )
    return filter_complete_rows(labelled, numbers, categorical_cols)


def evaluate_logistic(
    history: DataFrame, numbers: Sequence[str], categorical_cols: Sequence[str] = ()
) -> LogisticEvaluation:
    """Fit a logistic regression churn model on 70% of the history and compute its AUC on the held-out rows."""
    split_df = with_holdout_flag(history, "account_id")
    model = classification.fit_logistic(
        get_training_rows(split_df), numbers, "churn", categorical_cols
    )
    predictions = classification.with_probability(model, split_df, "probability")
    auc = compute_roc_auc(held_out_rows(predictions), "probability", "churn")
    log.info("held-out area under the ROC curve: %s", auc)
    return LogisticEvaluation(predictions, model, auc)


def summarize_training(history: DataFrame, numbers: Sequence[str]) -> TrainingSummary:
    """Fit a logistic regression churn model on the full history and compute its training metrics.

    ``figures`` is empty if the history is empty.
    """
    intercept, coefficients = classification.logistic_weights(
        classification.fit_logistic(history, numbers, "churn")
    )
    intercept = (
        min(max(intercept, -MAX_LOG_ODDS), MAX_LOG_ODDS)
        if math.isinf(intercept)
        else intercept
    )
    log_odds = col("log_odds")
    churned = col("churn") == 1
    predicted_churn = col("prediction") == 1
    scored = (
        history.withColumn(
            "log_odds",
            LinearModel(dict(zip(numbers, coefficients)), intercept).prediction(),
        )
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
        .withColumn("prediction", (col("probability") > 0.5).cast("int"))
    )
    log_loss = (
        greatest(log_odds, lit(0))
        + log1p(exp(-F.abs(log_odds)))
        - col("churn") * log_odds
    )
    metrics = {
        "rows_used": count("*"),
        "positives": count_if(churned),
        "intercept": lit(intercept),
        "coefficients": lit(coefficients),
        "log_loss": avg(log_loss),
        "true_positives": count_if(predicted_churn & churned),
        "false_positives": count_if(predicted_churn & ~churned),
        "true_negatives": count_if(~predicted_churn & ~churned),
        "false_negatives": count_if(~predicted_churn & churned),
        "accuracy": avg((predicted_churn == churned).cast("double")),
        "auc": lit(compute_roc_auc(scored, "probability", "churn")).cast("double"),
    }
    predictions = scored.select("account_id", "churn", "probability", "prediction")
    summary_stats = describe(predictions, ["churn", "prediction"])
    return TrainingSummary(
        summarize(scored, [], metrics).filter("rows_used > 0"),
        predictions,
        summary_stats,
    )


def score_new_accounts(
    spark: SparkSession, history_csv: str, new_accounts_csv: str
) -> ChurnScores:
    """Validate the churn model on a split of the history, refit it on all history and score the new accounts."""
    raw_history = read_csv(spark, history_csv, HISTORY_EXPORT_SCHEMA)
    history = materialize(
        filter_labelled_accounts(raw_history, CHURN_FEATURES), "history"
    )
    validation, model = run_concurrently(
        spark,
        lambda: evaluate_logistic(history, CHURN_FEATURES),
        lambda: classification.fit_logistic(history, CHURN_FEATURES, "churn"),
    )

    new_accounts = read_csv(
        spark, new_accounts_csv, NEW_ACCOUNTS_EXPORT_SCHEMA, multiline=True
    )
    is_complete = holds(all_of(map(is_finite, CHURN_FEATURES)))
    unscorable = new_accounts.filter(~is_complete)
    log.info("%d new accounts are too incomplete to score", unscorable.count())
    scored = classification.with_probability(
        model, new_accounts.filter(is_complete), "churn_probability"
    ).select(
        "account_id",
        "company",
        "churn_probability",
        (col("churn_probability") > 0.5).alias("will_churn"),
    )
    return ChurnScores(scored, unscorable, validation.held_out_auc)


def compare_classifiers(
    examples: DataFrame, key: str, label: str, estimators: Mapping[str, Estimator]
) -> ModelComparison:
    """Fit several classifiers on the same 70% training split and compute their held-out accuracy.

    ``examples`` must have a ``features`` vector column.
    """
    split_df = with_holdout_flag(examples, key)
    predictions = classification.fit_classifiers(
        get_training_rows(split_df), label, estimators
    ).predict(split_df)
    accuracies = compute_accuracies(held_out_rows(predictions), label, list(estimators))
    for name, accuracy in accuracies.items():
        log.info(
            "%s: held-out accuracy %s, test error %s",
            name,
            accuracy,
            None if accuracy is None else 1 - accuracy,
        )
    return ModelComparison(predictions, accuracies)


def evaluate_ensembles(
    spark: SparkSession, libsvm_path: str, feature_count: int
) -> DataFrame:
    """Evaluate a random forest and boosted trees on LIBSVM files, returning per-class input and prediction statistics.

    LIBSVM rows have no ID, so they are indexed in hash order to make the train/test split deterministic. The
    feature vectors stay sparse.
    """
    libsvm_df = read_libsvm(spark, libsvm_path, feature_count)
    examples = with_row_index(libsvm_df, [xxhash64("label", FEATURES)], "line_no")
    estimators = {
        "forest": classification.random_forest(20),
        "boosted": classification.boosted_trees(10),
    }
    predictions = compare_classifiers(
        examples, "line_no", "label", estimators
    ).predictions
    is_held_out = col(HELD_OUT)
    feature_values = unwrap_udt(col(FEATURES))["values"]
    return summarize(
        predictions.withColumn("class_label", col("label").cast("int")),
        ["class_label"],
        {
            "row_count": count("*"),
            "entry_count": F.sum(array_size(array_remove(feature_values, 0.0))),
            "value_sum": F.sum(
                aggregate(feature_values, lit(0.0), lambda acc, x: acc + x)
            ),
            "held_out_rows": count_if(is_held_out),
            **{
                f"{name}_correct": count_if(is_held_out & (col(name) == col("label")))
                for name in estimators
            },
        },
    )


def churn_categorical_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's churn probability with a single pipeline that also encodes industry and plan tier."""
    numeric_cols = ["age", "years_active", "num_sites"]
    categorical_cols = ["industry", "plan_tier"]
    history = filter_labelled_accounts(
        load(spark, data_dir, "agency_accounts"), numeric_cols, categorical_cols
    )
    return evaluate_logistic(
        history, numeric_cols, categorical_cols
    ).predictions.select(
        "account_id",
        HELD_OUT,
        "churn",
        "probability",
        (col("probability") > 0.5).cast("int").alias("prediction"),
    )


def churn_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic churn model's weights and its training log loss, confusion matrix, accuracy and AUC."""
    history = filter_labelled_accounts(
        load(spark, data_dir, "agency_accounts"), CHURN_FEATURES
    )
    return summarize_training(history, CHURN_FEATURES).figures


def tree_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn with a decision tree, a random forest and boosted trees using the same train/test split."""
    history = filter_labelled_accounts(
        load(spark, data_dir, "agency_accounts"), CHURN_FEATURES
    )
    estimators = {
        "tree_prediction": classification.decision_tree(),
        "forest_prediction": classification.random_forest(20),
        "boosted_prediction": classification.boosted_trees(20),
    }
    comparison = compare_classifiers(
        with_feature_vector(history, CHURN_FEATURES), "account_id", "churn", estimators
    )
    return comparison.predictions.select("account_id", HELD_OUT, "churn", *estimators)


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account features by their importance in a random forest churn model."""
    feature_cols = ["age", "account_manager", "years_active", "num_sites"]
    history = filter_labelled_accounts(
        load(spark, data_dir, "agency_accounts"), feature_cols
    )
    estimators = {"forest": classification.random_forest(20)}
    models = classification.fit_classifiers(
        with_feature_vector(history, feature_cols), "churn", estimators
    )
    ranked = sorted(
        models.importances("forest", feature_cols).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    ranking = create_literal_df(
        spark, rows, "feature string, importance double, place int"
    )
    return ranking.withColumn("rows_used", history.agg(count("*")).scalar())
