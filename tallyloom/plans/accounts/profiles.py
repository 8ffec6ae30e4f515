"""Data profiling: table sizes, column statistics and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.aggregates import compute_group_statistics
from tallyloom.operators.missing import non_finite_as_null
from tallyloom.operators.profiling import compute_correlations, profile, table_catalog
from tallyloom.operators.views import SqlModel
from tallyloom.sources.datasets import SCHEMAS, get_dataset_path, load

PROFILED_TABLES = ("agency_accounts", "job_details", "daily_prices")

PLAN_MIX = SqlModel(
    "plan_mix",
    """
    WITH tiers AS (
        SELECT industry,
            count_if(plan_tier = 'basic') AS basic_accounts,
            count_if(plan_tier = 'plus') AS plus_accounts,
            count_if(plan_tier = 'premium') AS premium_accounts
        FROM accounts
        GROUP BY industry
    )
    SELECT *, premium_accounts / nullif(basic_accounts, 0) AS premium_per_basic FROM tiers
    """,
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column and row counts of every input table as stored."""
    return table_catalog(
        {name: spark.read.parquet(get_dataset_path(data_dir, name)) for name in SCHEMAS}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of ``PROFILED_TABLES``: position, type, missing and distinct counts, and uniqueness."""
    return profile({name: load(spark, data_dir, name) for name in PROFILED_TABLES})


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between account measures using pairwise complete rows."""
    return compute_correlations(
        load(spark, data_dir, "agency_accounts").drop("account_id")
    )


def industry_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sum, mean, stddev, min and max of purchases and sites by industry and plan, including null keys."""
    keys = ["industry", "plan_tier"]
    accounts = non_finite_as_null(
        load(spark, data_dir, "agency_accounts").select(
            *keys, "total_purchase", "num_sites"
        )
    )
    return compute_group_statistics(
        accounts, keys, ["sum", "mean", "stddev", "min", "max"]
    )


def industry_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SQL model of each industry's account counts per plan and premium-to-basic ratio."""
    load(spark, data_dir, "agency_accounts").createOrReplaceTempView("accounts")
    return PLAN_MIX.publish(spark)
