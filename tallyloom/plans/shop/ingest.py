"""Ingestion of message-broker dumps into the event history."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lit,
    octet_length,
    timestamp_micros,
)

from tallyloom.functions.payloads import repair_utf8
from tallyloom.operators.joins import anti_join
from tallyloom.sources import messages
from tallyloom.sources.datasets import SCHEMAS, load
from tallyloom.sources.files import read_json_lines
from tallyloom.sources.messages import MESSAGE_KEY
from tallyloom.sources.tables import TableStats, StoredTable
from tallyloom.workspace import cached

log = logging.getLogger(__name__)

MERGE_KEY = ["user_id", "event_timestamp"]
HISTORY_SCHEMA = f"{messages.EVENT_SCHEMA}, origin string"


class MergeReport(NamedTuple):
    """Counts of a batch's distinct messages by merge outcome."""

    inserted: int
    already_known: int
    unreadable: int


def ingest_dump(dump_path: str, raw_table: StoredTable) -> TableStats:
    """Create or replace the raw table from a directory of JSON Lines files, dropping only duplicate messages."""
    envelopes = read_json_lines(raw_table.spark, dump_path, SCHEMAS["event_messages"])
    raw_table.replace(messages.deduplicate_messages(messages.to_raw_records(envelopes)))
    table_stats = raw_table.footprint()
    log.info("wrote %s to %s", table_stats, raw_table.path)
    return table_stats


def _decode(envelopes: DataFrame) -> DataFrame:
    return messages.decode_events(messages.deduplicate_messages(envelopes))


def decode_to_tables(
    envelopes: DataFrame, events: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Write valid messages as typed, nested events, quarantine the malformed ones, and return the events."""
    with cached(_decode(envelopes)) as decoded:
        quarantine.replace(messages.get_malformed_messages(decoded))
        return events.replace(messages.get_valid_events(decoded))


def merge_events(envelopes: DataFrame, history: StoredTable) -> MergeReport:
    """Append the first event for each user and timestamp not already in the history, with ``origin`` 'update'.

    The merge is insert-only and idempotent: an interruption loses no data and a rerun inserts no duplicates. Only
    history rows within the incoming events' time range are read.
    """
    event_ts = col("event.event_timestamp")
    with cached(_decode(envelopes)) as decoded:
        batch_stats = decoded.agg(
            count(event_ts), count("problem"), F.min(event_ts), F.max(event_ts)
        )
        valid_count, malformed_count, min_ts, max_ts = batch_stats.first()
        existing = history.read().filter(
            col("event_timestamp").between(lit(min_ts), lit(max_ts))
        )
        new_events = anti_join(
            messages.deduplicate_by_arrival(
                messages.get_valid_events(decoded), MERGE_KEY
            ),
            existing,
            MERGE_KEY,
        )
        inserted_count = history.append(
            new_events.withColumn("origin", lit("update"))
        ).count()
    report = MergeReport(inserted_count, valid_count - inserted_count, malformed_count)
    log.info("merged into %s: %s", history.path, report)
    return report


def event_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into the events and quarantine tables, and return the valid events."""
    tables = StoredTable.scratch(spark, "events"), StoredTable.scratch(
        spark, "quarantine"
    )
    return decode_to_tables(load(spark, data_dir, "event_messages"), *tables).select(
        *MESSAGE_KEY,
        "user_id",
        timestamp_micros("event_timestamp").alias("event_time"),
        "event_name",
        "device",
        "traffic_source",
        "geo.city",
        col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        col("items.item_id").alias("item_ids"),
    )


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed message with its raw value and rejection reason."""
    return messages.get_malformed_messages(
        _decode(load(spark, data_dir, "event_messages"))
    )


def web_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming messages into the event history and return the result."""
    history = StoredTable.scratch(spark, "event-history", HISTORY_SCHEMA)
    history.create(
        load(spark, data_dir, "web_events").withColumn("origin", lit("history"))
    )
    merge_events(load(spark, data_dir, "event_messages"), history)
    return history.read().select(
        *MERGE_KEY,
        "event_name",
        "device",
        "traffic_source",
        array_size("items").alias("item_count"),
        "origin",
    )


def repair_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base64 message's text with invalid UTF-8 bytes removed, and the number of bytes dropped."""
    raw_messages = messages.deduplicate_messages(
        messages.to_raw_records(load(spark, data_dir, "event_messages"))
    )
    repaired = raw_messages.filter(col("value_bytes").isNotNull()).withColumn(
        "clean_text", repair_utf8("value_bytes")
    )
    bytes_dropped = octet_length("value_bytes") - octet_length("clean_text")
    return repaired.select(
        *MESSAGE_KEY, "clean_text", bytes_dropped.alias("bytes_dropped")
    )
