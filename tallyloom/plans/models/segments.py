"""Account segmentation by k-means clustering of usage features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tallyloom.ml.clustering import KMeansResult, compare_cluster_counts, fit_kmeans
from tallyloom.ml.scaling import fit_scalers
from tallyloom.operators.aggregates import compute_group_statistics
from tallyloom.operators.missing import filter_complete_rows
from tallyloom.plans.models.spend import USAGE_FEATURES
from tallyloom.sources.datasets import load

log = logging.getLogger(__name__)

SCALED_FEATURES = [f"scaled_{name}" for name in USAGE_FEATURES]


class Segmentation(NamedTuple):
    """Accounts with their usage features and assigned segment, plus the cluster centres and cost."""

    accounts: DataFrame
    clustering: KMeansResult


def _with_scaled_usage(accounts: DataFrame) -> DataFrame:
    """Add usage features scaled by their standard deviation, so that no feature dominates the distances."""
    usage_df = filter_complete_rows(
        accounts.select("account_id", *USAGE_FEATURES), USAGE_FEATURES
    )
    scalers = fit_scalers(usage_df, USAGE_FEATURES)
    return usage_df.withColumns(
        {
            scaled_name: scalers[name].by_deviation()
            for scaled_name, name in zip(SCALED_FEATURES, USAGE_FEATURES)
        }
    )


def choose_segment_count(
    accounts: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit k-means on usage for each of ``k_values`` and flag the one with the most balanced cluster sizes."""
    return compare_cluster_counts(
        accounts.sparkSession,
        fit_kmeans(_with_scaled_usage(accounts), SCALED_FEATURES, k_values),
    )


def assign_segments(accounts: DataFrame, k: int = 3) -> Segmentation:
    """Assign each account with complete usage data to the nearest of ``k`` segments."""
    usage_df = _with_scaled_usage(accounts)
    [clustering] = fit_kmeans(usage_df, SCALED_FEATURES, [k], starts=3)
    log.info("segment centres %s at a cost of %s", clustering.centres, clustering.cost)
    assignments_df = usage_df.withColumn("nearest", clustering.nearest()).select(
        "account_id",
        *USAGE_FEATURES,
        array(*SCALED_FEATURES).alias("scaled"),
        "nearest.segment",
        "nearest.squared_distance",
    )
    return Segmentation(assignments_df, clustering)


def usage_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes and cost for two to eight usage segments, flagging the most balanced option."""
    return choose_segment_count(load(spark, data_dir, "agency_accounts"))


def usage_segments_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's scaled usage features and the nearest of three segments."""
    return assign_segments(load(spark, data_dir, "agency_accounts")).accounts.drop(
        *USAGE_FEATURES
    )


def usage_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean usage of each of three segments, in the original units (minutes and years)."""
    assignments_df = assign_segments(load(spark, data_dir, "agency_accounts")).accounts
    return compute_group_statistics(
        assignments_df, ["segment"], ["mean"], USAGE_FEATURES
    )
