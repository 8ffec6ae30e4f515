"""Repeat purchase analysis across consecutive weeks and trading years."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, timestamp_micros, unix_micros

from tallyloom.functions.dates import timestamp_literal, utc_date, week_start
from tallyloom.functions.statistics import total
from tallyloom.functions.values import finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.joins import merge, salted_join
from tallyloom.operators.nested import unnest
from tallyloom.plans.shop.orders import deduplicate_orders, load_orders
from tallyloom.sources.datasets import load
from tallyloom.workspace import materialize

log = logging.getLogger(__name__)

SECOND_YEAR_START = datetime(2026, 2, 1)


class Reconciliation(NamedTuple):
    """All buyers with their ``side`` join indicator, the unmatched buyers, and the buyer count per side."""

    buyers: DataFrame
    one_side_only: DataFrame
    counts: dict[str, int]


def reconcile_buyers(orders: DataFrame, cutoff: datetime) -> Reconciliation:
    """Compare buyers before ``cutoff`` (left) with those at or after it (right). Null emails count as one buyer."""
    is_before_cutoff = col("transaction_timestamp") < unix_micros(
        timestamp_literal(cutoff)
    )
    aggregates = {
        "orders": count("*"),
        "revenue": total(finite("purchase_revenue_in_usd")),
    }
    left = summarize(
        deduplicate_orders(orders.filter(is_before_cutoff)), ["email"], aggregates
    )
    right = summarize(
        deduplicate_orders(orders.filter(~is_before_cutoff)), ["email"], aggregates
    )
    joined = merge(
        left, right, ["email"], "full", suffixes=("_left", "_right"), indicator="side"
    )
    buyers = materialize(
        joined.select(
            "email",
            "side",
            "orders_left",
            "orders_right",
            "revenue_left",
            "revenue_right",
        ),
        "buyers",
    )
    counts = dict(buyers.groupBy("side").count().collect())
    log.info("buyers per side: %s", counts)
    return Reconciliation(buyers, buyers.filter(col("side") != "both"), counts)


def buyer_year_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's order count and revenue per trading year, and whether they bought in one year or both."""
    return reconcile_buyers(
        load(spark, data_dir, "shop_orders"), SECOND_YEAR_START
    ).buyers


def repeat_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join order lines to pair purchases of the same product by the same buyer in consecutive weeks."""
    order_week = week_start(utc_date(timestamp_micros("transaction_timestamp")))
    orders = load_orders(spark, data_dir).withColumn("week_start", order_week)
    join_keys = ["email", "item_id", "week_start"]
    all_lines = unnest(orders, "items", "line_no", ["order_id", "email", "week_start"])
    lines = materialize(
        all_lines.select(*join_keys, "order_id", "line_no", "quantity"), "order-lines"
    )
    next_week_lines = lines.withColumn("week_start", date_sub("week_start", 7))
    return salted_join(lines, next_week_lines, join_keys, ("_first", "_second")).select(
        "order_id_first",
        "line_no_first",
        "order_id_second",
        "line_no_second",
        *join_keys,
        "quantity_first",
        "quantity_second",
    )
