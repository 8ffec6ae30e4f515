"""Filter, sample, rank and sort accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, lower

from tallyloom.functions.dates import parse_clock_time
from tallyloom.functions.strings import money_amount
from tallyloom.functions.values import holds, in_key_range
from tallyloom.operators.missing import nans_as_null
from tallyloom.operators.ordering import sort_key, top_k, with_row_index
from tallyloom.operators.rows import select_rows_by_rules, sample_rows
from tallyloom.operators.views import SqlModel
from tallyloom.sources.datasets import load

RETAIL_ACCOUNTS = SqlModel(
    "retail_accounts", "SELECT * FROM accounts WHERE industry = 'retail'"
)


def top_accounts_by_lifetime_value(accounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by lifetime value, parsed from strings such as ``£120.50``."""
    ltv_df = accounts.select(
        "account_id", "company", money_amount("ltv", "£").alias("ltv_amount")
    )
    top_df = top_k(
        ltv_df.filter(col("ltv_amount").isNotNull()),
        [desc("ltv_amount"), "account_id"],
        k,
    )
    return top_df.select("account_id", "place", "company", "ltv_amount")


def top_accounts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by lifetime value."""
    return top_accounts_by_lifetime_value(load(spark, data_dir, "agency_accounts"))


def account_view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retail accounts SQL model as a view and return its rows."""
    load(spark, data_dir, "agency_accounts").createOrReplaceTempView("accounts")
    return RETAIL_ACCOUNTS.publish(spark).select(
        "account_id", "contact_name", "company", "industry", "total_purchase"
    )


def account_filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that match each of the marketing team's filter rules."""
    industry = col("industry")
    title = lower("contact_title")
    is_large_managed = (col("account_manager") == 1) & (col("total_purchase") > 12_000)
    morning_bounds = [parse_clock_time(lit(time)) for time in ("8:30 AM", "12:00 PM")]
    rules = {
        "big_or_old": is_large_managed | (col("years_active") > 8),
        "not_young": ~holds(col("age") < 40),
        "listed": industry.isin("legal", "media", "travel"),
        "not_dropped": ~holds(industry.isin("retail", "finance")),
        "nameless": col("contact_name").isNull() & col("company").isNotNull(),
        "mid_sites": col("num_sites").between(7, 9),
        "morning": parse_clock_time("last_login_time").between(*morning_bounds),
        "media_title": title.rlike("media|press"),
        "senior": title.startswith("senior"),
        "grade_four": title.endswith("iv"),
        "key_range": in_key_range(
            ["industry", "company"], ("finance", "M"), ("media", "F")
        ),
    }
    accounts = nans_as_null(load(spark, data_dir, "agency_accounts"))
    return select_rows_by_rules(accounts, rules, "rule_name").select(
        "rule_name", "account_id"
    )


def exact_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five accounts."""
    output_cols = ["account_id", "contact_name", "company", "total_purchase"]
    return sample_rows(
        load(spark, data_dir, "agency_accounts"), "account_id", 5
    ).select("draw_no", *output_cols)


def accounts_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's row index when sorted by industry and purchases, by name, and by ID."""
    sort_specs = {
        "sorted_position": {"industry": {}, "total_purchase": {"descending": True}},
        "name_position": {"contact_name": {"descending": True, "nulls_first": True}},
        "id_position": {},
    }
    sort_cols = [column for columns in sort_specs.values() for column in columns]
    accounts = nans_as_null(
        load(spark, data_dir, "agency_accounts").select("account_id", *sort_cols)
    )
    for index_col, columns in sort_specs.items():
        order_by = [sort_key(column, **options) for column, options in columns.items()]
        accounts = with_row_index(accounts, [*order_by, "account_id"], index_col).drop(
            *columns
        )
    return accounts
