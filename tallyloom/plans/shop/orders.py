"""The order table, and the tables derived from its nested line items."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    floor,
    lit,
    timestamp_micros,
)

from tallyloom.functions import dates
from tallyloom.functions.schedules import date_range, timestamp_range
from tallyloom.functions.values import finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.joins import lookup
from tallyloom.operators.nested import pivot_elements, unnest
from tallyloom.operators.ordering import with_average_ranks
from tallyloom.plans.shop.visitors import with_visitor
from tallyloom.sources.datasets import SCHEMAS, load, read_dataset
from tallyloom.sources.files import read_csv
from tallyloom.sources.tables import StoredTable
from tallyloom.workspace import materialize

log = logging.getLogger(__name__)

# Products pivoted into columns in the transactions table.
PRODUCT_IDS = (
    "T_RIDGE_1 T_RIDGE_2 T_DOME_4 T_DOME_6 B_LIGHT_S B_LIGHT_L B_POLAR_S B_POLAR_L K_STOVE K_KETTLE L_HEAD L_CAMP"
).split()
ORDER_SUMMARY_COLUMNS = [
    "transaction_timestamp",
    "total_item_quantity",
    "purchase_revenue_in_usd",
    "unique_items",
]
TIME_SLOT = timedelta(hours=6)


def deduplicate_orders(orders: DataFrame, item_fields: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``order_id``, since export batches can deliver the same order more than once.

    Spark cannot prune nested array fields through deduplication, so pass ``item_fields`` if only some are needed.
    """
    if item_fields:
        orders = orders.withColumn(
            "items",
            arrays_zip(*[col("items")[name].alias(name) for name in item_fields]),
        )
    return orders.dropDuplicates(["order_id"])


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the shop's orders."""
    return deduplicate_orders(load(spark, data_dir, "shop_orders"))


def _read_export(spark: SparkSession, export_path: str, loaded_by: str) -> DataFrame:
    return deduplicate_orders(
        read_dataset(spark, export_path, "shop_orders")
    ).withColumn("loaded_by", lit(loaded_by))


def create_orders(export_path: str, table: StoredTable, replace: bool = False) -> int:
    """Create the order table from historical exports and return the number of rows written."""
    rows_written = table.create(
        _read_export(table.spark, export_path, "history"), replace=replace
    ).count()
    log.info("created %s with %d orders", table.path, rows_written)
    return rows_written


def append_orders(export_path: str, table: StoredTable) -> int:
    """Append exported orders not already in the table and return the number of rows written. Exports may overlap."""
    incoming = _read_export(table.spark, export_path, "update")
    rows_written = table.append(
        incoming.join(table.read().select("order_id"), "order_id", "left_anti")
    ).count()
    log.info("appended %d orders to %s", rows_written, table.path)
    return rows_written


def pivot_product_quantities(
    orders: DataFrame, users: DataFrame, product_ids: Sequence[str] = PRODUCT_IDS
) -> DataFrame:
    """Pivot each order's items into one quantity column per product and add the visitor's ``user_id``."""
    product_columns = {product_id.lower(): product_id for product_id in product_ids}
    header_columns = ["order_id", "email", *ORDER_SUMMARY_COLUMNS]
    item_fields = ["item_id", "quantity"]
    quantities = pivot_elements(
        deduplicate_orders(orders, item_fields),
        header_columns,
        "items",
        *item_fields,
        product_columns,
    )
    return with_visitor(quantities, users).select(
        "order_id", "user_id", *ORDER_SUMMARY_COLUMNS, *product_columns
    )


def build_transactions(
    orders: DataFrame,
    users: DataFrame,
    table: StoredTable,
    product_ids: Sequence[str] = PRODUCT_IDS,
) -> DataFrame:
    """Create or replace the transactions table with the output of :func:`pivot_product_quantities`."""
    return table.replace(pivot_product_quantities(orders, users, product_ids))


def store_catalogue(csv_path: str, table: StoredTable) -> DataFrame:
    """Create or replace the product lookup table from a directory of CSV files."""
    return table.replace(
        read_csv(table.spark, csv_path, SCHEMAS["shop_products"], multiline=True)
    )


def enrich_order_lines(
    orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per order line with its product and visitor. The lookups never drop or duplicate lines."""
    item_fields = ["item_id", "coupon", "quantity", "item_revenue_in_usd"]
    lines = unnest(
        with_visitor(deduplicate_orders(orders, item_fields), users),
        "items",
        "line_no",
        ["order_id", "user_id"],
    )
    enriched = lookup(lines, products, ["item_id"]).withColumnRenamed(
        "price", "list_price"
    )
    return enriched.select(
        "order_id", "line_no", *item_fields, "product_name", "list_price", "user_id"
    )


def order_item_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transactions table: one row per order with its visitor and the quantity of each product."""
    orders = load(spark, data_dir, "shop_orders")
    users = load(spark, data_dir, "shop_users")
    return build_transactions(orders, users, StoredTable.scratch(spark, "transactions"))


def order_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by ascending and descending revenue, assigning ties their average rank."""
    revenues = load_orders(spark, data_dir).select(
        "order_id", finite("purchase_revenue_in_usd").alias("revenue")
    )
    return with_average_ranks(
        revenues, "revenue", "rank_ascending", "rank_descending"
    ).select(
        "order_id",
        "revenue",
        "rank_descending",
        "rank_ascending",
        floor("rank_descending").alias("rank_whole"),
    )


def order_date_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply calendar offsets to each order's timestamp and find the adjacent month, quarter and year boundaries."""
    orders = load_orders(spark, data_dir).withColumn(
        "ordered_at", timestamp_micros("transaction_timestamp")
    )
    return orders.withColumn("day", dates.utc_date("ordered_at")).select(
        "order_id",
        "ordered_at",
        dates.shift_timestamp("ordered_at", days=5).alias("plus_5_days"),
        dates.shift_timestamp("ordered_at", months=3).alias("plus_3_months"),
        dates.shift_timestamp("ordered_at", years=-1).alias("minus_1_year"),
        dates.shift_timestamp(
            "ordered_at", years=1, months=3, days=2, hours=14, minutes=23, seconds=12
        ).alias("plus_mixed"),
        dates.next_end("day", "month").alias("next_month_end"),
        dates.previous_end("day", "month").alias("previous_month_end"),
        dates.next_end("day", "quarter").alias("next_quarter_end"),
        dates.previous_end("day", "quarter").alias("previous_quarter_end"),
        dates.next_start("day", "quarter").alias("next_quarter_start"),
        dates.previous_start("day", "quarter").alias("previous_quarter_start"),
        dates.next_end("day", "year").alias("next_year_end"),
        dates.next_start("day", "year").alias("next_year_start"),
    )


def orders_per_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per six-hour slot from the first order date through the last, filling empty slots with zero."""
    slot_start = dates.floor_timestamp(
        timestamp_micros("transaction_timestamp"), int(TIME_SLOT.total_seconds())
    )
    order_slots = load_orders(spark, data_dir).select(slot_start.alias("slot_start"))
    counts = materialize(
        summarize(order_slots, ["slot_start"], {"order_count": count("*")}),
        "busy-slots",
    )

    day = dates.utc_date("slot_start")
    days = counts.agg(date_range(F.min(day), F.max(day)).alias("days")).select(
        explode("days").alias("day")
    )
    midnight = dates.start_of_day("day")
    slots = timestamp_range(
        midnight, dates.shift_timestamp(midnight, days=1, seconds=-1), TIME_SLOT
    )
    return (
        days.select(explode(slots).alias("slot_start"))
        .join(counts, "slot_start", "left")
        .fillna({"order_count": 0})
    )
