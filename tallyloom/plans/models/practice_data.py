"""Synthetic labelled training data, one row per account, for testing a model before real labels exist."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.draws import (
    DEFAULT_SEED,
    choice,
    random_integer,
    random_timestamp,
)
from tallyloom.ml.sampling import downsample
from tallyloom.ml.synthetic import (
    FeatureRange,
    generate_gaussian_classes,
    generate_regression_data,
    with_rescaled_features,
)
from tallyloom.sources.datasets import load
from tallyloom.sources.files import write_csv
from tallyloom.workspace import new_scratch_path

CLASS_CENTRES = ((-6, 0), (0, 6), (6, -3))
CHURN_CENTRES = ((0, 0, 0), (1, 2, 5))
TARGET_WEIGHTS = (40, 15, 70)


def export_class_table(
    accounts: DataFrame,
    csv_path: str,
    centres: Sequence[Sequence[float]] = CLASS_CENTRES,
    spread: float = 2,
    ranges: Mapping[str, FeatureRange] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a classification dataset to CSV and return it, with one class per centre and one feature per dimension."""
    df = with_rescaled_features(
        generate_gaussian_classes(accounts, "account_id", centres, spread, seed),
        ranges or {},
    )
    write_csv(df, csv_path)
    return df


def export_linear_table(
    accounts: DataFrame,
    csv_path: str,
    weights: Sequence[float] = TARGET_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a regression dataset to CSV and return it, with one feature per weight and a noisy weighted sum as target."""
    df = generate_regression_data(accounts, "account_id", weights, seed=seed)
    write_csv(df, csv_path)
    return df


def synthetic_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three balanced Gaussian classes, with a copy of the first feature rescaled to 0-100."""
    accounts = load(spark, data_dir, "agency_accounts")
    return export_class_table(
        accounts,
        new_scratch_path(spark, "class-table"),
        ranges={"x1": FeatureRange(0, 100)},
    )


def synthetic_linear_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three standard normal features and a target that is their weighted sum plus noise."""
    return export_linear_table(
        load(spark, data_dir, "agency_accounts"),
        new_scratch_path(spark, "linear-table"),
    )


def synthetic_churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a realistic, imbalanced churn dataset with three informative features and three noise features."""
    key, seed = "account_id", DEFAULT_SEED
    labelled_df = generate_gaussian_classes(
        load(spark, data_dir, "agency_accounts"), key, CHURN_CENTRES, spread=2
    )
    ranges = {
        "x1": FeatureRange(22, 65, decimals=0),
        "x2": FeatureRange(1, 10),
        "x3": FeatureRange(3, 14, decimals=0),
    }
    flagged_df = downsample(
        with_rescaled_features(labelled_df, ranges), key, col("class_label") == 1, 0.2
    )
    return flagged_df.filter("is_kept").select(
        key,
        col("x1_scaled").alias("age"),
        col("x2_scaled").alias("years_active"),
        col("x3_scaled").alias("num_sites"),
        random_integer(key, seed, "manager", 0, 1).cast("int").alias("account_manager"),
        choice(key, seed, "plan", ["basic", "plus", "premium"]).alias("plan_tier"),
        random_timestamp(
            key, seed, "onboarding", datetime(2015, 1, 1), datetime(2026, 1, 1)
        ).alias("onboarded_at"),
        col("class_label").alias("churn"),
    )
