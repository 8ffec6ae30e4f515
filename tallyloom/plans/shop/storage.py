"""Compaction and file statistics for the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_distinct, lit

from tallyloom.functions.statistics import total
from tallyloom.operators.reshape import union_tables
from tallyloom.sources.datasets import SCHEMAS
from tallyloom.sources.maintenance import (
    TARGET_FILE_BYTES,
    compact,
    compute_file_statistics,
    aggregate_partition_statistics,
)
from tallyloom.sources.tables import TableStats, StoredTable

ORDER_STATS_COLUMNS = [
    "order_id",
    "transaction_timestamp",
    "total_item_quantity",
    "unique_items",
]


def _compute_control_totals(events: DataFrame, table_stats: TableStats) -> DataFrame:
    return events.agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("visitors"),
        total(array_size("items")).alias("item_count"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
        lit(table_stats.files).cast("bigint").alias("file_count"),
        lit(table_stats.size_bytes).cast("bigint").alias("total_bytes"),
    )


def compact_event_history(
    history: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the event table and return before and after control totals for verifying that the data is unchanged."""
    before = history.read()
    removed, added = compact(history, target_file_bytes)
    stages = {
        "before": _compute_control_totals(before, removed),
        "after": _compute_control_totals(history.read(), added),
    }
    return union_tables(stages, "stage")


def compute_order_file_stats(orders_path: str, stats_table: StoredTable) -> DataFrame:
    """Write per-file statistics for orders partitioned by ``batch_month`` and return them aggregated by partition."""
    orders = stats_table.spark.read.schema(
        f"{SCHEMAS['shop_orders']}, batch_month string"
    ).parquet(orders_path)
    file_stats = stats_table.replace(
        compute_file_statistics(orders, ORDER_STATS_COLUMNS, ["batch_month"])
    )
    return aggregate_partition_statistics(file_stats, ["batch_month"])
