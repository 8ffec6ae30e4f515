"""Visitor table upserts and order-to-visitor lookups by email address."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.operators.aggregates import summarize
from tallyloom.operators.changes import upsert
from tallyloom.operators.joins import lookup_nullable_key
from tallyloom.operators.rows import lookup_labels
from tallyloom.sources.datasets import load
from tallyloom.sources.tables import StoredTable

log = logging.getLogger(__name__)

VISITOR_SCHEMA = (
    "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp"
)


class VisitorUpsertResult(NamedTuple):
    """All visitors after an upsert, each with its ``outcome``, and the number of visitors per outcome."""

    visitors: DataFrame
    counts: dict[str, int]


def upsert_visitors(updates: DataFrame, table: StoredTable) -> VisitorUpsertResult:
    """Upsert the latest record for each visitor. Stale and duplicate updates are ignored, so reruns are safe.

    The table is written once, with the ``outcome`` of this upsert as the last column.
    """
    existing = table.read().drop("outcome")
    tie_breakers = ["email", "user_first_touch_timestamp"]
    visitors = table.replace(
        upsert(
            existing,
            updates.select(existing.columns),
            ["user_id"],
            "updated",
            tie_breakers,
        )
    )
    counts = {"inserted": 0, "updated": 0, "kept": 0} | dict(
        visitors.groupBy("outcome").count().collect()
    )
    log.info("upserted into %s: %s", table.path, counts)
    return VisitorUpsertResult(visitors, counts)


def with_visitor(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_id`` to orders by joining on ``email``. If visitors share an address, use the lowest ID."""
    return lookup_nullable_key(
        orders, summarize(users, ["email"], {"user_id": F.min("user_id")}), ["email"]
    )


def shop_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the visitor table from the snapshot, upsert the change feed and return the result."""
    users = load(spark, data_dir, "shop_users")
    in_snapshot = col("feed") == "history"
    table = StoredTable.scratch(spark, "visitors", VISITOR_SCHEMA)
    table.create(users.filter(in_snapshot).drop("feed"))
    return upsert_visitors(users.filter(~in_snapshot), table).visitors


def email_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to all visitor records with the same email. Unmatched orders get the user ID 'unknown'."""
    orders = load(spark, data_dir, "shop_orders").select("order_id", "email").distinct()
    users = load(spark, data_dir, "shop_users").select("email", "user_id", "updated")
    joined = lookup_labels(orders, users, ["email"], {"user_id": "unknown"})
    return joined.select("order_id", "email", "is_found", "user_id", "updated")
