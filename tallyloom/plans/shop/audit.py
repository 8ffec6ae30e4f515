"""Data quality and cross-table consistency checks for the shop and agency tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallyloom.functions.strings import strip
from tallyloom.operators import constraints
from tallyloom.operators.ordering import join_by_position, sort_key, with_row_index
from tallyloom.operators.reshape import union_tables
from tallyloom.operators.rows import with_exists_flag
from tallyloom.plans.shop.orders import deduplicate_orders, load_orders
from tallyloom.sources.datasets import load

MAX_EMAIL_LENGTH = 250


class AuditResult(NamedTuple):
    """A report with counts per rule, and every violating row labelled with the rule it violates."""

    report: DataFrame
    violations: DataFrame


def standard_rules(
    accounts: DataFrame, orders: DataFrame, users: DataFrame, events: DataFrame
) -> dict[str, constraints.Rule]:
    """Return the default constraints by name. Callers can add or remove rules before validation."""
    return {
        "account_key": constraints.primary_key(accounts, "account_id"),
        "order_key": constraints.primary_key(orders, "order_id"),
        "email_not_null": constraints.not_null(accounts, "email"),
        "email_unique": constraints.unique(accounts, "email"),
        "email_length": constraints.max_length(accounts, "email", MAX_EMAIL_LENGTH),
        "order_user": constraints.foreign_key(orders, users, "email"),
        "event_user": constraints.foreign_key(events, users, "user_id"),
    }


def audit_tables(rules: Mapping[str, constraints.Rule]) -> AuditResult:
    """Validate tables against named rules, such as those from :func:`standard_rules`."""
    return AuditResult(constraints.check(rules), constraints.violations(rules))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each primary-key, uniqueness, not-null, length and foreign-key constraint."""
    dataset_names = ("agency_accounts", "shop_orders", "shop_users", "web_events")
    return audit_tables(
        standard_rules(*(load(spark, data_dir, name) for name in dataset_names))
    ).report


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose email matches no visitor, flagging those that match after trimming and lowercasing."""
    users = load(spark, data_dir, "shop_users")
    orphans = constraints.foreign_key(
        load(spark, data_dir, "shop_orders"), users, "email"
    ).violations()
    normalized = deduplicate_orders(orphans).select(
        "order_id", "email", lower(strip("email")).alias("tidy_email")
    )
    return with_exists_flag(
        normalized,
        users.withColumnRenamed("email", "tidy_email"),
        ["tidy_email"],
        "is_repairable",
    )


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to web purchase events by row position, since they have no common join key."""
    orders = load_orders(spark, data_dir).select("order_id", "email")
    events = load(spark, data_dir, "web_events")
    purchases = events.filter(col("event_name") == "purchase").select(
        "event_timestamp", "user_id"
    )
    joined = join_by_position(orders, ["order_id"], purchases, purchases.columns)
    return joined.select("row_position", *orders.columns, *purchases.columns)


def activity_ragged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union visitor and order records, keeping duplicates, and add a row index that puts visitors first."""
    sources = {
        "users": load(spark, data_dir, "shop_users").select(
            "user_id", "email", "updated"
        ),
        "orders": load(spark, data_dir, "shop_orders").select(
            "order_id", "email", "transaction_timestamp"
        ),
    }
    activity = union_tables(sources, "source_name")
    order_by = [
        col("source_name") != "users",
        "user_id",
        "updated",
        "order_id",
        sort_key("email"),
    ]
    return with_row_index(activity, order_by, "row_position").select(
        "row_position", *activity.columns
    )
