"""Tests for query plan scalability: shuffle counts, predicate pushdown, column pruning and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tallyloom.ml.sampling import with_holdout_flag
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.duplicates import deduplicate_within_partitions
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.skew import HOT_KEY_ROWS_SETTING
from tallyloom.plans import find_queries
from tallyloom.plans.models import churn
from tallyloom.plans.shop.orders import pivot_product_quantities
from tallyloom.sources.datasets import load
from tests.support import (
    STRESS_SETTINGS,
    assert_rows,
    get_executed_plan,
    sum_plan_metric,
    settings,
)

QUERIES = find_queries()
ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(0, ROW_COUNT, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, collecting all columns to prevent column pruning."""
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("account_recode", 0),
        ("account_filter_rules", 0),
        ("contact_text_cleanup", 0),
        ("onboard_date_parts", 0),
        ("top_accounts_by_value", 0),
        ("employer_group_summary", 1),
        ("price_melt", 1),
        ("price_weekday_pivot", 1),
        ("quarantined_messages", 1),
        ("revenue_pivot_table", 1),
        ("visitor_event_sequence", 1),
    ],
)
def test_queries_have_expected_shuffle_count_and_no_python_udfs(
    spark, data_dir, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(industry,retail)" in get_executed_plan(
            QUERIES["account_view_model"](spark, data_dir)
        )
        assert "GreaterThan(trade_date,2024-03-01)" in get_executed_plan(
            QUERIES["price_range_slice"](spark, data_dir)
        )
        assert "items" not in get_executed_plan(
            QUERIES["revenue_by_trading_month"](spark, data_dir)
        )
        assert "geo:struct<state:string>" in get_executed_plan(
            QUERIES["revenue_pivot_table"](spark, data_dir)
        )


def test_prices_are_filtered_before_shuffle(spark, data_dir):
    post_shuffle, _, pre_shuffle = get_executed_plan(
        QUERIES["price_day_screen"](spark, data_dir)
    ).partition("Exchange ")
    assert "< 500" in pre_shuffle and "< 500" not in post_shuffle


def test_line_item_fields_are_pruned_before_deduplication(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        orders = load(spark, data_dir, "shop_orders")
        users = load(spark, data_dir, "shop_users")
        plan = get_executed_plan(pivot_product_quantities(orders, users))
    assert (
        "items:array<struct<item_id:string,quantity:bigint>>" in plan
        and "item_name" not in plan
    )


def test_wide_libsvm_vectors_are_split_without_becoming_dense(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "wide.txt").write_text(
        "".join(f"{n % 2} {n + 1}:1.5 100000:1\n" for n in range(300))
    )

    def predict_zero(
        examples: DataFrame, key: str, label: str, estimators: dict
    ) -> churn.ModelComparison:
        assert all(isinstance(row.features, SparseVector) for row in examples.collect())
        return churn.ModelComparison(
            with_holdout_flag(examples, key).withColumns(
                dict.fromkeys(estimators, lit(0))
            ),
            {},
        )

    monkeypatch.setattr(churn, "compare_classifiers", predict_zero)
    report = churn.evaluate_ensembles(spark, str(tmp_path), 100_000)
    assert_rows(
        report.select(report.columns[:4]), [(0, 150, 300, 375.0), (1, 150, 300, 375.0)]
    )


@pytest.mark.parametrize("name", ["top_postings_per_employer", "distinct_vacancies"])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, data_dir)),
    )


def test_hot_key_row_numbering_is_distributed_across_tasks(spark, skewed):
    with settings(spark, STRESS_SETTINGS | {HOT_KEY_ROWS_SETTING: 1000}):
        assert (
            largest_task_share(
                with_group_aggregates(
                    skewed, ["key"], {"size": count("*")}, order=["id"]
                )
            )
            < 0.15
        )


def test_hot_key_deduplication_is_distributed_and_does_not_shuffle_duplicates(
    spark, skewed
):
    with settings(spark, STRESS_SETTINGS | {HOT_KEY_ROWS_SETTING: 1000}):
        assert largest_task_share(deduplicate_within_partitions(skewed, ["key"])) < 0.15
        assert (
            sum_plan_metric(
                deduplicate_within_partitions(skewed.select("key"), ["key"]),
                "shuffleRecordsWritten",
            )
            < 0.51 * ROW_COUNT
        )


def test_sorting_tied_rows_is_distributed_across_tasks(spark, skewed):
    with settings(spark, STRESS_SETTINGS):
        assert largest_task_share(with_row_index(skewed, ["key"], "position")) < 0.25


def test_aqe_splits_skewed_partition_in_lookup_join(spark, skewed):
    skew_join_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, STRESS_SETTINGS | skew_join_settings):
        joined_df = lookup(
            skewed, summarize(skewed, ["key"], {"size": count("*")}), ["key"]
        )
        assert "skew=true" in get_executed_plan(joined_df)
        assert largest_task_share(joined_df) < 0.25
