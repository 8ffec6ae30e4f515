"""Linear regression models of account spend."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.statistics import correlation
from tallyloom.ml.encoding import build_category_index
from tallyloom.ml.evaluation import RegressionMetrics, compute_regression_metrics
from tallyloom.ml.regression import LinearModel, fit_linear
from tallyloom.ml.sampling import held_out_rows, get_training_rows, with_holdout_flag
from tallyloom.operators.joins import lookup
from tallyloom.operators.missing import filter_complete_rows
from tallyloom.sources.datasets import load
from tallyloom.sources.files import read_csv
from tallyloom.sources.literals import create_literal_df
from tallyloom.workspace import cached

log = logging.getLogger(__name__)

USAGE_FEATURES = [
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
]
USAGE_EXPORT_SCHEMA = f"account_id bigint, {' double, '.join(USAGE_FEATURES)} double, yearly_amount_spent double"
MODEL_REPORT_SCHEMA = """
    feature string, coefficient double, correlation double, intercept double, held_out_rows bigint, rmse double,
    mse double, r_squared double
"""


class RegressionEvaluation(NamedTuple):
    """Predictions and residuals for all rows, the fitted model, its holdout metrics and feature-label correlations."""

    predictions: DataFrame
    model: LinearModel
    errors: RegressionMetrics
    correlations: dict[str, float | None]


def evaluate_regression(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> RegressionEvaluation:
    """Fit a least squares model on 70% of the complete rows and evaluate it on the rest.

    The correlations are a check for target leakage: a suspiciously good fit usually has a feature nearly equal to the label.
    """
    with cached(
        with_holdout_flag(
            filter_complete_rows(df.select(key, *features, label), [*features, label]),
            key,
        )
    ) as split_df:
        model = fit_linear(get_training_rows(split_df), features, label)
        scored_df = split_df.withColumn("prediction", model.prediction())
        metrics = compute_regression_metrics(held_out_rows(scored_df), label)
        correlations = (
            split_df.agg(*[correlation(name, label).alias(name) for name in features])
            .first()
            .asDict()
        )
    log.info(
        "%s: %s; held out: %s; correlations: %s", label, model, metrics, correlations
    )
    predictions = scored_df.withColumn("residual", col(label) - col("prediction"))
    return RegressionEvaluation(predictions, model, metrics, correlations)


def evaluate_spend_model(spark: SparkSession, csv_path: str) -> RegressionEvaluation:
    """Predict yearly spend from a CSV export of usage, to compare the effects of app and website usage."""
    accounts = read_csv(spark, csv_path, USAGE_EXPORT_SCHEMA)
    return evaluate_regression(
        accounts, "account_id", USAGE_FEATURES, "yearly_amount_spent"
    )


def purchase_regression_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total purchases from age, years active, site count and industry indexed by frequency."""
    numeric_cols = ["age", "years_active", "num_sites"]
    accounts = filter_complete_rows(
        load(spark, data_dir, "agency_accounts"),
        [*numeric_cols, "total_purchase"],
        ["industry"],
    )
    indexed_df = lookup(
        accounts,
        build_category_index(accounts, "industry", "industry_index", by_frequency=True),
        ["industry"],
    )
    evaluation = evaluate_regression(
        indexed_df, "account_id", [*numeric_cols, "industry_index"], "total_purchase"
    )
    return evaluation.predictions.select(
        "account_id", "industry_index", "held_out", "total_purchase", "prediction"
    )


def spend_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each usage feature's coefficient and correlation with yearly spend, plus the model's holdout metrics."""
    accounts = load(spark, data_dir, "agency_accounts")
    _, model, metrics, correlations = evaluate_regression(
        accounts, "account_id", USAGE_FEATURES, "yearly_amount_spent"
    )
    rows = [
        (name, model.coefficients[name], correlations[name], model.intercept, *metrics)
        for name in USAGE_FEATURES
    ]
    return create_literal_df(spark, rows, MODEL_REPORT_SCHEMA)
