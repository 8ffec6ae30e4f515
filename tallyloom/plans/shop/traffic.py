"""Web traffic reports on visitor behavior, traffic sources and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    date_format,
    exists,
    floor,
    lit,
    timestamp_micros,
    trunc,
    try_subtract,
    when,
)

from tallyloom.functions.dates import parse_duration, utc_date
from tallyloom.functions.statistics import total
from tallyloom.functions.values import finite, row_sum
from tallyloom.operators.aggregates import estimate_distinct, summarize, value_counts
from tallyloom.operators.duplicates import deduplicate_within_partitions
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.nested import flatten_structs
from tallyloom.operators.ordering import sort_key
from tallyloom.operators.reshape import pivot_table, unstack
from tallyloom.operators.rows import select_rows_between_labels
from tallyloom.sources.datasets import load

FUNNEL_STEPS = {
    "basket_adds": "basket_add",
    "payments": "payment",
    "purchases": "purchase",
}
VISIT_SORT_COLUMNS = ["event_timestamp", "event_name"]
MAIN_DEVICES = ["phone", "desktop", "tablet"]
DEVICES = [*MAIN_DEVICES, "tv", "kiosk"]
QUICK_PURCHASE_INTERVAL = "3 days 12 hours"
VISIT_COLUMNS = ["user_id", "geo", "device", "traffic_source"]
EVENT_TIMESTAMP_COLUMNS = [
    "event_previous_timestamp",
    "event_timestamp",
    "user_first_touch_timestamp",
]
MICROS_PER_DAY = 86_400 * 10**6


def load_event_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user ID, timestamp and name of each event, including duplicates."""
    return load(spark, data_dir, "web_events").select(
        "user_id", "event_timestamp", "event_name"
    )


def flatten_and_deduplicate_events(events: DataFrame) -> DataFrame:
    """Flatten struct columns and remove duplicate events.

    Events in a visit differ mainly in name and timestamp, so partitioning by visitor and day keeps similar rows together.
    """
    # Flattening makes a null struct indistinguishable from a struct of nulls, so flag it to keep the events distinct.
    null_flags = {f"_no_{name}": col(name).isNull() for name in ("geo", "ecommerce")}
    # Keep columns that are constant within a visit adjacent so they compress as a single run.
    other_columns = events.drop(*VISIT_COLUMNS, *EVENT_TIMESTAMP_COLUMNS).columns
    flattened = flatten_structs(
        events.withColumns(null_flags).select(
            *VISIT_COLUMNS, *other_columns, *null_flags, *EVENT_TIMESTAMP_COLUMNS
        )
    )
    day = floor(col("event_timestamp") / MICROS_PER_DAY)
    deduplicated = deduplicate_within_partitions(
        flattened, [day, "user_id"], compare_first=["event_timestamp"]
    ).drop(*null_flags)
    # Duplicates may differ in the sign of zero. Adding 0.0 normalizes -0.0 regardless of which row was kept.
    return deduplicated.withColumn(
        "purchase_revenue_in_usd", col("purchase_revenue_in_usd") + 0.0
    )


def web_events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with a flat, typed schema."""
    return flatten_and_deduplicate_events(load(spark, data_dir, "web_events")).select(
        "user_id",
        timestamp_micros("event_timestamp").alias("event_time"),
        "event_name",
        timestamp_micros("event_previous_timestamp").alias("previous_time"),
        timestamp_micros("user_first_touch_timestamp").alias("first_touch_time"),
        "device",
        "traffic_source",
        "city",
        "state",
        "purchase_revenue_in_usd",
        "total_item_quantity",
        "unique_items",
        array_size("items").alias("item_count"),
    )


def traffic_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel steps, visitors, buyers and revenue by traffic source and device.

    Pre-aggregating by visitor avoids both distinct counts and combines a high-volume visitor's rows before the shuffle.
    """
    event_name = col("event_name")
    group_keys = ["traffic_source", "device"]
    counts = {
        "event_count": count("*"),
        **{label: count_if(event_name == step) for label, step in FUNNEL_STEPS.items()},
    }
    revenue = total(
        when(event_name == "purchase", finite(col("ecommerce.purchase_revenue_in_usd")))
    )
    events = load(spark, data_dir, "web_events").distinct()
    per_visitor = summarize(
        events, [*group_keys, "user_id"], {**counts, "revenue": revenue}
    )
    visitors = count("*")
    buyers = count_if(col("purchases") > 0)
    conversion_metrics = {
        "visitors": visitors,
        "buyers": buyers,
        "conversion": buyers / visitors,
    }
    sums = {label: F.sum(label) for label in counts}
    return summarize(
        per_visitor,
        group_keys,
        {**sums, **conversion_metrics, "revenue": F.sum("revenue")},
    )


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and estimate distinct visitors per month, with a grand total row labeled 'all'."""
    month = trunc(utc_date(timestamp_micros("event_timestamp")), "month")
    return estimate_distinct(
        load_event_steps(spark, data_dir).withColumn("month", month), "month", "user_id"
    ).select(
        when(col("is_total"), "all")
        .otherwise(date_format("month", "yyyy-MM"))
        .alias("period_label"),
        col("row_count").alias("event_count"),
        col("estimate").alias("visitors"),
    )


def event_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies and modes for event name, device, traffic source and city."""
    events = load(spark, data_dir, "web_events").withColumn("city", col("geo.city"))
    return value_counts(
        events, ["event_name", "device", "traffic_source", "city"], "event_timestamp"
    )


def visitor_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each visitor's events and add the visitor's first timestamp, last timestamp and event count."""
    aggregates = {
        "first_timestamp": F.min("event_timestamp"),
        "last_timestamp": F.max("event_timestamp"),
        "event_total": count("*"),
    }
    events = load_event_steps(spark, data_dir)
    order = [sort_key(name) for name in VISIT_SORT_COLUMNS]
    numbered = with_group_aggregates(
        events, ["user_id"], aggregates, order=order, position="event_no"
    )
    return numbered.select(
        "user_id", "event_no", "event_timestamp", "event_name", *aggregates
    )


def events_between_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's events from their first basket add to their first purchase."""
    event_name = col("event_name")
    events = load_event_steps(spark, data_dir)
    journeys = select_rows_between_labels(
        events,
        ["user_id"],
        VISIT_SORT_COLUMNS,
        event_name == "basket_add",
        event_name == "purchase",
    )
    return journeys.select("user_id", "step_no", "event_timestamp", "event_name")


def revenue_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue statistics by state and traffic source, pivoted on device and coupon usage."""
    has_coupon = exists("items", lambda item: item["coupon"].isNotNull())
    sales = load(spark, data_dir, "web_events").select(
        "geo.state",
        "traffic_source",
        "device",
        when(has_coupon, "coupon").otherwise("plain").alias("kind"),
        finite(col("ecommerce.purchase_revenue_in_usd")).alias("revenue"),
    )
    keys = ["state", "traffic_source"]
    pivot_values = {"device": MAIN_DEVICES, "kind": ["coupon", "plain"]}
    pivoted = pivot_table(
        sales, keys, pivot_values, "revenue", ["sum", "mean", "count", "min", "max"]
    )
    return pivoted.withColumn(
        "row_total",
        row_sum(name for name in pivoted.columns if name not in [*keys, "statistic"]),
    )


def daily_purchases_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily purchase counts by device, with columns for other devices, null devices and the daily total."""
    device = col("device")
    labels = [*DEVICES, "other_device", "no_device"]
    label = (
        when(device.isNull(), "no_device")
        .when(device.isin(DEVICES), device)
        .otherwise("other_device")
    )
    purchases = (
        load(spark, data_dir, "web_events")
        .filter(col("event_name") == "purchase")
        .distinct()
    )
    with_date = purchases.withColumns(
        {"event_date": utc_date(timestamp_micros("event_timestamp")), "device": label}
    )
    counts = summarize(with_date, ["event_date", "device"], {"purchases": count("*")})
    return unstack(counts, {"device": labels}, "purchases").withColumn(
        "day_total", row_sum(labels)
    )


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize seconds from first touch to purchase, and count quick purchases, per traffic source."""
    purchases = (
        load(spark, data_dir, "web_events")
        .filter(col("event_name") == "purchase")
        .distinct()
    )
    seconds = try_subtract("event_timestamp", "user_first_touch_timestamp") / 10**6
    metrics = {
        "timed_purchases": count(seconds),
        "prompt_purchases": count_if(
            seconds <= parse_duration(lit(QUICK_PURCHASE_INTERVAL))
        ),
        "shortest_seconds": F.min(seconds),
        "longest_seconds": F.max(seconds),
        "mean_seconds": avg(seconds),
    }
    return summarize(purchases, ["traffic_source"], metrics)
