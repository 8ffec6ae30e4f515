"""Account feature engineering: encoding, scaling, class rebalancing and single-feature evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.ml.encoding import assemble_features, build_category_index, one_hot
from tallyloom.ml.evaluation import compute_roc_auc_by_score
from tallyloom.ml.sampling import downsample
from tallyloom.ml.scaling import fit_scalers
from tallyloom.operators.joins import lookup
from tallyloom.sources.datasets import load
from tallyloom.workspace import map_concurrently

log = logging.getLogger(__name__)


class RebalanceResult(NamedTuple):
    """All labelled accounts with an ``is_kept`` flag, the sampled accounts with all columns, and their class counts."""

    marked: DataFrame
    kept: DataFrame
    positives: int
    negatives: int
    positive_share: float | None


def rebalance(
    accounts: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> RebalanceResult:
    """Downsample churned accounts to exactly ``fraction``, keeping all non-churned accounts."""
    churned = col("churn") == 1
    flagged_df = downsample(
        accounts.filter(col("churn").isin(0, 1)), "account_id", churned, fraction, seed
    )
    sampled_df = flagged_df.filter("is_kept").drop("is_kept")
    class_stats = sampled_df.agg(
        count_if(churned), count_if(~churned), avg("churn")
    ).first()
    log.info("kept %d positives and %d negatives; positive share %s", *class_stats)
    return RebalanceResult(flagged_df, sampled_df, *class_stats)


def scale_features(
    accounts: DataFrame,
    feature_cols: Sequence[str],
    range_min: float = 0,
    range_max: float = 100,
    centre: float = 1000,
    decimals: int | None = None,
) -> DataFrame:
    """Return one row per account and feature with its stddev-scaled, min-max scaled and recentred values."""
    scaled_structs = [
        struct(
            lit(name).alias("feature"),
            scaler.by_deviation().alias("std_scaled"),
            scaler.into_range(range_min, range_max, decimals).alias("range_scaled"),
            scaler.recentred(centre).alias("recentred"),
        )
        for name, scaler in fit_scalers(accounts, feature_cols).items()
    ]
    return accounts.select("account_id", inline(array(*scaled_structs)))


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode industry as an alphabetical index, a frequency index and a one-hot array, and assemble the features."""
    accounts = load(spark, data_dir, "agency_accounts")
    alphabetical_index, frequency_index = map_concurrently(
        spark,
        lambda name: build_category_index(
            accounts, "industry", name, by_frequency=name == "frequency_index"
        ),
        ["sorted_code", "frequency_index"],
    )
    codes = frequency_index.join(alphabetical_index.drop("categories"), "industry")
    encoded_df = lookup(accounts, codes, ["industry"]).withColumn(
        "one_hot", one_hot("frequency_index", "categories")
    )
    return encoded_df.fillna({"sorted_code": -1}).select(
        "account_id",
        "sorted_code",
        "frequency_index",
        "one_hot",
        assemble_features(encoded_df, ["num_sites", "one_hot", "years_active"]).alias(
            "features"
        ),
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three scaling methods to each account's age, purchases and site count."""
    return scale_features(
        load(spark, data_dir, "agency_accounts"), ["age", "total_purchase", "num_sites"]
    )


def class_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the labelled accounts that remain after downsampling churned accounts to 40% of their original count."""
    return rebalance(load(spark, data_dir, "agency_accounts"), 0.4).marked.select(
        "account_id", "churn", "is_kept"
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each account measure as a standalone churn predictor."""
    score_cols = ["age", "total_purchase", "years_active", "num_sites"]
    return compute_roc_auc_by_score(
        load(spark, data_dir, "agency_accounts"), score_cols, "churn"
    )
