"""Decode message broker envelopes containing shop events as base64 JSON. All functions support batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import base64, col, timestamp_millis, unix_millis, when

from tallyloom.functions.payloads import (
    decode_base64,
    decode_utf8,
    json_string,
    parse_json_object,
)
from tallyloom.functions.strings import replace_text
from tallyloom.functions.values import case_when
from tallyloom.operators.columns import with_column_evaluated_once
from tallyloom.operators.duplicates import first_per_key
from tallyloom.sources.datasets import SCHEMAS

MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]
EVENT_SCHEMA = SCHEMAS["web_events"]
QUARANTINE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, msg_value string, problem string"

_PAYLOAD_SCHEMA = EVENT_SCHEMA.replace("user_id string", "user_id variant")


def kafka_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to envelopes, base64-encoding the binary key and value."""

    def encode_base64(name: str) -> Column:
        # Remove the line breaks Spark inserts into long base64 strings.
        return replace_text(base64(name), "\r\n", "")

    return records.select(
        encode_base64("key").alias("msg_key"),
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        unix_millis("timestamp").alias("msg_timestamp"),
        "topic",
        encode_base64("value").alias("msg_value"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, partition and offset to handle at-least-once delivery."""
    return messages.dropDuplicates(MESSAGE_KEY)


def to_raw_records(messages: DataFrame) -> DataFrame:
    """Convert envelopes to records with an arrival timestamp and binary key and value. Invalid base64 becomes null."""
    return messages.select(
        *MESSAGE_KEY,
        timestamp_millis("msg_timestamp").alias("received_at"),
        decode_base64("msg_key").alias("key_bytes"),
        decode_base64("msg_value").alias("value_bytes"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Return each message's key and timestamp with its parsed ``event``, or its ``problem`` and raw value if invalid."""
    raw_bytes = col("_bytes")
    payload = col("_payload")
    with_bytes = with_column_evaluated_once(
        messages, "_bytes", decode_base64("msg_value")
    ).withColumn("_json", decode_utf8(raw_bytes))
    parsed = with_column_evaluated_once(
        with_bytes, "_payload", parse_json_object("_json", _PAYLOAD_SCHEMA)
    )
    user_id = json_string(payload["user_id"])
    error_reason = case_when(
        [
            (col("msg_value").isNull(), "no value"),
            (raw_bytes.isNull(), "not base64"),
            (col("_json").isNull(), "not UTF-8"),
            (payload.isNull(), "not a JSON object"),
            (user_id.isNull(), "no string user_id"),
            (payload["event_timestamp"].isNull(), "no integer event_timestamp"),
        ]
    )
    is_valid = col("problem").isNull()
    return parsed.withColumn("problem", error_reason).select(
        *MESSAGE_KEY,
        "msg_timestamp",
        when(is_valid, payload.withField("user_id", user_id)).alias("event"),
        "problem",
        when(~is_valid, col("msg_value")).alias("msg_value"),
    )


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the events from valid messages, with their message key and arrival timestamp."""
    return decoded.filter(col("problem").isNull()).select(
        *MESSAGE_KEY, "msg_timestamp", "event.*"
    )


def deduplicate_by_arrival(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate :func:`get_valid_events` output by ``keys``, keeping the event that arrived first."""
    arrival_order = ["msg_timestamp", *MESSAGE_KEY]
    return first_per_key(events, keys, arrival_order).drop(*arrival_order)


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return malformed messages with their raw value and error reason."""
    return decoded.filter(col("problem").isNotNull()).select(
        *MESSAGE_KEY, "msg_value", "problem"
    )
