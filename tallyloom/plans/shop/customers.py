"""Build the customer table (email, activity and lifetime value per visitor) from the shop's four raw feeds."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, timestamp_micros, xxhash64

from tallyloom.functions.statistics import total
from tallyloom.functions.values import finite
from tallyloom.operators.aggregates import count_table_rows, summarize
from tallyloom.operators.duplicates import first_per_key
from tallyloom.operators.reshape import union_tables
from tallyloom.plans.shop.orders import deduplicate_orders
from tallyloom.plans.shop.visitors import with_visitor
from tallyloom.sources import messages
from tallyloom.sources.datasets import get_dataset_path, read_dataset
from tallyloom.sources.tables import StoredTable
from tallyloom.streaming.events import EVENT_IDENTITY
from tallyloom.workspace import cached, materialize, new_scratch_path, run_concurrently

log = logging.getLogger(__name__)


class ShopFeeds(NamedTuple):
    """The paths of the raw feeds."""

    web_events: str
    event_messages: str
    shop_users: str
    shop_orders: str


def refresh_customers(spark: SparkSession, feeds: ShopFeeds, folder: str) -> DataFrame:
    """Rebuild the ``events``, ``quarantine``, ``visitors``, ``orders`` and ``customers`` tables under ``folder``.

    The customer table is published and returned only if its counts reconcile with the deduplicated events and orders.
    Orders with no matching visitor are aggregated into one row with a null ``user_id``. Every table is fully
    overwritten, so an interrupted refresh is safe to rerun.
    """
    history, envelopes, users, raw_orders = (
        read_dataset(spark, path, name) for name, path in feeds._asdict().items()
    )

    def get_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{folder}/{name}")

    def write_events() -> DataFrame:
        with cached(
            messages.decode_events(messages.deduplicate_messages(envelopes))
        ) as decoded:
            get_table("quarantine").replace(messages.get_malformed_messages(decoded))
            return get_table("events").replace(
                _deduplicate_events(history, messages.get_valid_events(decoded))
            )

    events, visitors, orders = run_concurrently(
        spark,
        write_events,
        lambda: get_table("visitors").replace(_get_latest_visitors(users)),
        lambda: get_table("orders").replace(deduplicate_orders(raw_orders)),
    )
    customers = materialize(
        _aggregate_by_customer(events, visitors, with_visitor(orders, users)),
        "customers",
    )
    actual_counts = list(
        customers.agg(total("event_count"), total("order_count")).first()
    )
    expected_counts = count_table_rows(events, orders)
    if actual_counts != expected_counts:
        raise RuntimeError(
            f"the customers have {actual_counts} events and orders, but the tables hold {expected_counts}"
        )
    log.info("publishing customers with %d events and %d orders", *actual_counts)
    return get_table("customers").replace(customers)


def _deduplicate_events(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate historical and incoming events, using the row hash as a deterministic tie-breaker."""
    events = history.union(incoming.select(history.columns))
    return first_per_key(events, EVENT_IDENTITY, [xxhash64(*events.columns)])


def _get_latest_visitors(users: DataFrame) -> DataFrame:
    tie_breakers = [
        col("feed") == "history",
        desc("email"),
        desc("user_first_touch_timestamp"),
    ]
    order_by = [desc("updated"), *tie_breakers]
    return first_per_key(users, ["user_id"], order_by).drop("feed")


def _aggregate_by_customer(
    events: DataFrame, visitors: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute event and order metrics per customer.

    Both sources share one aggregation, where map-side partial aggregation reduces hot keys before the shuffle.
    """
    sources = {
        "event": events.select("user_id", "event_timestamp"),
        "order": orders.select(
            "user_id",
            "transaction_timestamp",
            finite("purchase_revenue_in_usd").alias("revenue"),
        ),
    }
    aggregates = {
        "event_count": count("event_timestamp"),
        "last_seen": timestamp_micros(F.max("event_timestamp")),
        "order_count": count_if(col("part") == "order"),
        "lifetime_value": total("revenue"),
        "last_ordered": timestamp_micros(F.max("transaction_timestamp")),
    }
    activity = summarize(union_tables(sources, "part"), ["user_id"], aggregates)
    customers = visitors.select("user_id", "email").join(activity, "user_id", "full")
    return customers.fillna(0, ["event_count", "order_count", "lifetime_value"])


def shop_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return each visitor's current email, event and order metrics, and lifetime value."""
    feeds = ShopFeeds(*(get_dataset_path(data_dir, name) for name in ShopFeeds._fields))
    return refresh_customers(spark, feeds, new_scratch_path(spark, "customer-refresh"))
