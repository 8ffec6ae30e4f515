"""Streaming ingestion of shop events from broker messages."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import SECONDS_PER_UNIT, floor_timestamp
from tallyloom.operators.joins import semi_join, anti_join
from tallyloom.sources import messages
from tallyloom.sources.tables import BatchWriter, StoredTable
from tallyloom.streaming import runner
from tallyloom.workspace import cached

EVENT_IDENTITY = ["user_id", "event_timestamp", "event_name"]
# Events arrive up to a day late, and each batch adds a file to every partition it writes to.
HOURS_PER_PARTITION = 6


@dataclass(frozen=True)
class EventIngest:
    """Ingests each event exactly once, despite duplicate or late delivery, and quarantines malformed messages.

    Each batch is deduplicated against the stored events in its time range, so no keys are held between batches.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def events(self) -> StoredTable:
        """The typed, nested event table."""
        schema = f"{messages.EVENT_SCHEMA}, {runner.PERIOD_FOLDER} bigint"
        return StoredTable(
            self.spark, f"{self.folder}/events", schema, (runner.PERIOD_FOLDER,)
        )

    @cached_property
    def quarantine(self) -> StoredTable:
        """The table of malformed messages from each batch, with their raw values and rejection reasons."""
        return StoredTable(
            self.spark, f"{self.folder}/quarantine", messages.QUARANTINE_SCHEMA
        )

    def start(
        self, envelopes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of message envelopes in micro-batches."""
        event_writer = BatchWriter(self.events)
        quarantine_writer = BatchWriter(self.quarantine)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                messages.decode_events(messages.deduplicate_messages(batch_df))
            ) as decoded_df:
                quarantine_writer.append_once(
                    messages.get_malformed_messages(decoded_df), batch_id
                )
                event_writer.append_once(
                    _get_new_events(
                        messages.get_valid_events(decoded_df), event_writer
                    ),
                    batch_id,
                )

        return runner.start_batches(
            envelopes_df, process_batch, self.folder, trigger_interval
        )

    def unreadable_messages(self) -> DataFrame:
        """Return the messages quarantined so far, deduplicated."""
        return messages.deduplicate_messages(self.quarantine.read())

    def hourly_counts(self) -> DataFrame:
        """Count ingested events and distinct visitors per UTC ``hour_start`` and ``event_name``."""
        hour_start = floor_timestamp(
            timestamp_micros("event_timestamp"), SECONDS_PER_UNIT["hour"]
        )
        return (
            self.events.read()
            .groupBy(hour_start.alias("hour_start"), "event_name")
            .agg(
                count("*").alias("event_count"),
                count_distinct("user_id").alias("visitors"),
            )
        )


def _get_new_events(events_df: DataFrame, writer: BatchWriter) -> DataFrame:
    """Return deduplicated events that are not yet stored, rebalanced by period to limit files per partition."""
    period = runner.period_slot(
        timestamp_micros("event_timestamp"), HOURS_PER_PARTITION
    )
    incoming_df = events_df.withColumn(runner.PERIOD_FOLDER, period)
    stored_df = runner.read_same_periods(writer, incoming_df, "event_timestamp")
    # A direct anti join would shuffle entire partitions. Semi joining first lets Spark broadcast a small batch.
    matched_df = semi_join(stored_df, incoming_df, EVENT_IDENTITY, null_safe=True)
    new_events_df = anti_join(
        messages.deduplicate_by_arrival(incoming_df, EVENT_IDENTITY),
        matched_df,
        EVENT_IDENTITY,
        null_safe=True,
    )
    return new_events_df.hint("rebalance", runner.PERIOD_FOLDER)
