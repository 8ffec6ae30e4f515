"""Job entry points for schedulers. Their options are limited to paths and scalar values.

``table``, ``quarantine`` and similar parameters refer to stored tables. Other inputs are Parquet unless the parameter
name indicates another format. Every command that writes data is safe to rerun after a failure.
"""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.trading_calendar import CALENDAR_SCHEMA, MONTH_RULES_SCHEMA
from tallyloom.plans import find_queries
from tallyloom.plans.accounts import raw_zone, untyped_exports
from tallyloom.plans.live.moderation import SpamLabeller
from tallyloom.plans.models import churn, meals, spam
from tallyloom.plans.postings import daily_load, publishing, skills
from tallyloom.plans.prices import summaries
from tallyloom.plans.shop import calendar, customers, ingest, orders, visitors
from tallyloom.sources import commit_log, maintenance
from tallyloom.sources.database import Database
from tallyloom.sources.datasets import read_dataset, stream_dataset
from tallyloom.sources.feed import line_texts, post_texts
from tallyloom.sources.files import load_messy_csv
from tallyloom.sources.messages import kafka_to_envelopes
from tallyloom.sources.migration import migrate_column_names
from tallyloom.sources.services import RateLimit
from tallyloom.sources.tables import CsvExport, StoredTable
from tallyloom.streaming.events import EventIngest
from tallyloom.streaming.runner import run_until_done
from tallyloom.streaming.trends import HashtagChart, KeywordTracker, WordCounter

COMMANDS: list[Callable[..., None]] = []


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


def _write_or_show(df: DataFrame, table: str | None) -> None:
    if table:
        StoredTable(df.sparkSession, table).replace(df)
    else:
        df.show(truncate=40)


def _names(comma_separated: str | None) -> tuple[str, ...]:
    return tuple(comma_separated.split(",")) if comma_separated else ()


@_register_command
def run(
    spark: SparkSession, query: str, data_dir: str, table: str | None = None
) -> None:
    """Run a built-in query on a directory of input tables, and write the result or show its first rows."""
    queries = find_queries()
    if query not in queries:
        raise SystemExit(f"there is no query named {query}; see 'tallyloom list'")
    _write_or_show(queries[query](spark, data_dir), table)


@_register_command
def create_table(
    spark: SparkSession,
    source: str,
    table: str,
    partition_by: str | None = None,
    replace: bool = False,
) -> None:
    """Create a stored table from Parquet files. Pass partition columns as a comma-separated list."""
    StoredTable(spark, table, partition_by=_names(partition_by)).create(
        spark.read.parquet(source), replace=replace
    )


@_register_command
def inspect_table(spark: SparkSession, table: str) -> None:
    """Show a stored table's first rows, size and superseded directories."""
    stored_table = StoredTable(spark, table)
    _write_or_show(stored_table.read(), None)
    print(stored_table.footprint())
    for folder in stored_table.superseded_folders():
        print("superseded:", folder)


@_register_command
def compact_table(
    spark: SparkSession,
    table: str,
    partition_by: str | None = None,
    target_mib: int = 256,
) -> None:
    """Compact a stored table's small files into larger ones. Specify its partition columns, if any."""
    maintenance.compact(
        StoredTable(spark, table, partition_by=_names(partition_by)), target_mib * 2**20
    )


@_register_command
def rename_columns(spark: SparkSession, table: str, renames: str) -> None:
    """Atomically rename a stored table's columns using a mapping such as jobId=job_id,jobTitle=job_title."""
    column_mapping = dict(entry.split("=") for entry in _names(renames))
    migrate_column_names(StoredTable(spark, table), column_mapping).outcomes.show(
        len(column_mapping)
    )


@_register_command
def load_csv(
    spark: SparkSession, source_csv: str, schema: str, table: str, quarantine: str
) -> None:
    """Load an untidy CSV export under a schema such as 'id bigint, name string', and set unreadable records aside."""
    valid_df, malformed_df = load_messy_csv(spark, source_csv, schema)
    StoredTable(spark, quarantine).replace(malformed_df)
    StoredTable(spark, table).replace(valid_df)


@_register_command
def infer_csv(
    spark: SparkSession, source_csv: str, table: str, multiline: bool = False
) -> None:
    """Load CSV exports with headers using schema inference, and show the inferred column types."""
    _write_or_show(
        untyped_exports.load_untyped_csv(
            source_csv, StoredTable(spark, table), multiline=multiline
        ),
        None,
    )


@_register_command
def report_commit_log(
    spark: SparkSession, log_json: str, table: str | None = None
) -> None:
    """Report the files, rows and bytes added and removed per version in a directory of JSON commit logs."""
    _write_or_show(
        commit_log.build_version_history(commit_log.read_commit_log(spark, log_json)),
        table,
    )


@_register_command
def clean_extract(spark: SparkSession, extract: str, table: str) -> None:
    """Load a raw-zone extract: snake-case the column names, drop the GUID and truncate the modified time to a date."""
    raw_zone.clean_extract(extract, StoredTable(spark, table))


@_register_command
def load_postings(
    spark: SparkSession,
    run_date: date,
    pages: str,
    skill_terms: str,
    table: str,
    backups: str,
    details: str | None = None,
    fetcher: str | None = None,
    requests_per_second: float = 10.0,
) -> None:
    """Append new job postings from one day's search pages to the postings table, and back them up.

    Posting details come either from recorded responses or from a fetcher, specified as module:function, that takes a
    job id and returns the service's JSON response.
    """
    if (details is None) == (fetcher is None):
        raise SystemExit("give either --details or --fetcher")
    if fetcher:
        fetch = daily_load.make_service_fetcher(
            pkgutil.resolve_name(fetcher), RateLimit(requests_per_second)
        )
    else:
        fetch = daily_load.make_table_fetcher(
            read_dataset(spark, details, "job_details")
        )
    responses = read_dataset(spark, pages, "job_search_pages")
    tagger = skills.build_skill_tagger(read_dataset(spark, skill_terms, "skill_terms"))
    postings_table = StoredTable(spark, table, daily_load.POSTINGS_SCHEMA)
    daily_load.run_daily_load(
        responses, run_date, fetch, tagger, postings_table, backups
    )


@_register_command
def refresh_skills(
    spark: SparkSession, details: str, skill_terms: str, table: str, export: str
) -> None:
    """Retag all postings after a skill dictionary change, and overwrite the table and its CSV export."""
    postings_df = read_dataset(spark, details, "job_details")
    terms_df = read_dataset(spark, skill_terms, "skill_terms")
    skills.refresh_skills(
        postings_df, terms_df, StoredTable(spark, table), CsvExport(spark, export)
    )


@_register_command
def publish_postings(
    spark: SparkSession,
    details: str,
    url: str,
    database_table: str = "postings",
    properties_json: str | None = None,
) -> None:
    """Overwrite a database table with the postings over JDBC. Supply credentials in a local JSON file."""
    properties = (
        json.loads(Path(properties_json).read_text()) if properties_json else {}
    )
    database = Database(spark, url, properties)
    publishing.sync_to_database(
        read_dataset(spark, details, "job_details"), database, database_table
    )


@_register_command
def ingest_dump(spark: SparkSession, dump_json: str, table: str) -> None:
    """Create or replace the raw message table from a broker dump in JSON Lines format."""
    ingest.ingest_dump(dump_json, StoredTable(spark, table))


@_register_command
def decode_messages(
    spark: SparkSession, messages: str, table: str, quarantine: str
) -> None:
    """Decode messages into a typed, nested event table, and quarantine malformed messages."""
    envelopes = read_dataset(spark, messages, "event_messages")
    ingest.decode_to_tables(
        envelopes, StoredTable(spark, table), StoredTable(spark, quarantine)
    )


@_register_command
def merge_events(spark: SparkSession, messages: str, table: str) -> None:
    """Append events from new messages to the event history, skipping those already present."""
    history_table = StoredTable(spark, table, ingest.HISTORY_SCHEMA)
    ingest.merge_events(read_dataset(spark, messages, "event_messages"), history_table)


@_register_command
def load_orders(spark: SparkSession, export: str, table: str) -> None:
    """Create the order table from an export, or append only new orders if the table exists."""
    orders_table = StoredTable(spark, table)
    load = orders.append_orders if orders_table.exists() else orders.create_orders
    load(export, orders_table)


@_register_command
def upsert_visitors(spark: SparkSession, updates: str, table: str) -> None:
    """Upsert the latest record for each visitor from a change feed into the visitor table."""
    visitors_table = StoredTable(spark, table, visitors.VISITOR_SCHEMA)
    visitors.upsert_visitors(read_dataset(spark, updates, "shop_users"), visitors_table)


@_register_command
def refresh_customers(
    spark: SparkSession,
    events: str,
    messages: str,
    users: str,
    exports: str,
    folder: str,
) -> None:
    """Rebuild the event, visitor and order tables from the shop's raw feeds, and publish the customer table."""
    customers.refresh_customers(
        spark, customers.ShopFeeds(events, messages, users, exports), folder
    )


@_register_command
def add_trading_year(
    spark: SparkSession, label: str, start: date, end: date, table: str, rules: str
) -> None:
    """Append a year, such as '2026 - 27', to the 4-5-4 trading calendar and its month rules table."""
    days_table = StoredTable(spark, table, CALENDAR_SCHEMA)
    rules_table = StoredTable(spark, rules, MONTH_RULES_SCHEMA)
    calendar.add_trading_year(days_table, rules_table, label, start, end)


@_register_command
def report_shares(
    spark: SparkSession, prices_csv: str, table: str | None = None
) -> None:
    """Summarise each share from daily price files."""
    _write_or_show(summaries.report_shares(spark, prices_csv), table)


@_register_command
def score_churn(
    spark: SparkSession, history_csv: str, accounts_csv: str, table: str | None = None
) -> None:
    """Validate a churn model, refit it on the full history and score the new accounts."""
    _write_or_show(
        churn.score_new_accounts(spark, history_csv, accounts_csv).scored, table
    )


@_register_command
def suggest_meals(
    spark: SparkSession, ratings: str, count: int = 3, table: str | None = None
) -> None:
    """Recommend the top meals for each diner, excluding those they have already rated."""
    _write_or_show(
        meals.MealRecommender(
            read_dataset(spark, ratings, "meal_ratings")
        ).for_all_diners(count),
        table,
    )


@_register_command
def train_spam_filter(spark: SparkSession, posts: str, model: str) -> None:
    """Train the spam filter on all reviewed posts, and save the model as a table."""
    spam.train_spam_filter(
        post_texts(read_dataset(spark, posts, "feed_posts")), StoredTable(spark, model)
    )


def _read_post_stream(spark: SparkSession, source: str, plain_lines: bool) -> DataFrame:
    if plain_lines:
        return line_texts(spark.readStream.text(source))
    return post_texts(stream_dataset(spark, source, "feed_posts"))


@_register_command
def track_keywords(
    spark: SparkSession,
    source: str,
    folder: str,
    keywords: str,
    interval: str | None = None,
    plain_lines: bool = False,
) -> None:
    """Stream posts from a directory and output those that match any of the comma-separated keywords.

    With a trigger interval such as '10 seconds', the stream runs until stopped. Otherwise it processes the available
    data and exits.
    """
    tracker = KeywordTracker(spark, folder, _names(keywords))
    run_until_done(
        tracker.start(_read_post_stream(spark, source, plain_lines), interval)
    )


@_register_command
def count_words(
    spark: SparkSession,
    source: str,
    folder: str,
    interval: str | None = None,
    plain_lines: bool = False,
) -> None:
    """Stream posts from a directory and count words in one-second windows."""
    run_until_done(
        WordCounter(spark, folder).start(
            _read_post_stream(spark, source, plain_lines), interval
        )
    )


@_register_command
def chart_hashtags(
    spark: SparkSession,
    source: str,
    folder: str,
    interval: str | None = None,
    plain_lines: bool = False,
) -> None:
    """Stream posts from a directory and publish the ten most frequent hashtags per sliding window."""
    run_until_done(
        HashtagChart(spark, folder).start(
            _read_post_stream(spark, source, plain_lines), interval
        )
    )


@_register_command
def label_spam(
    spark: SparkSession,
    source: str,
    model: str,
    folder: str,
    interval: str | None = None,
) -> None:
    """Stream posts from a directory and label the unreviewed ones using a saved spam model."""
    labeller = SpamLabeller(spark, folder, StoredTable(spark, model))
    run_until_done(
        labeller.start(_read_post_stream(spark, source, plain_lines=False), interval)
    )


@_register_command
def ingest_events(
    spark: SparkSession,
    source: str,
    folder: str,
    interval: str | None = None,
    brokers: str | None = None,
) -> None:
    """Stream messages from a directory, write deduplicated events and quarantine malformed messages.

    If brokers are given, the source is a Kafka topic instead. This requires Spark's Kafka connector.
    """
    if brokers:
        options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": source,
            "startingOffsets": "earliest",
        }
        envelopes = kafka_to_envelopes(
            spark.readStream.format("kafka").options(**options).load()
        )
    else:
        envelopes = stream_dataset(spark, source, "event_messages")
    run_until_done(EventIngest(spark, folder).start(envelopes, interval))
