"""Daily incremental load: append adverts from a day's search results that are not yet in the target table."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyloom.functions.names import snake_case
from tallyloom.functions.payloads import parse_json_object
from tallyloom.operators.aggregates import count_table_rows, summarize
from tallyloom.operators.columns import with_column_evaluated_once, rename_columns
from tallyloom.operators.joins import semi_join
from tallyloom.operators.reshape import union_tables
from tallyloom.operators.tagging import Tagger
from tallyloom.plans.postings.cleaning import clean_postings, load_adverts
from tallyloom.plans.postings.search import load_search_pages, extract_search_hits
from tallyloom.plans.postings.skills import build_skill_tagger, with_skills
from tallyloom.sources import filesystem
from tallyloom.sources.datasets import SCHEMAS, load
from tallyloom.sources.literals import create_literal_df
from tallyloom.sources.services import RateLimit, RecordFetcher, fetch_records
from tallyloom.sources.tables import CsvExport, StoredTable
from tallyloom.workspace import (
    map_concurrently,
    materialize,
    new_scratch_path,
    run_concurrently,
)

log = logging.getLogger(__name__)

RUN_TIME_OF_DAY = time(12)

# The detail service returns the job_details columns with camelCase names.
DETAIL_RESPONSE_SCHEMA = re.sub(
    r"_(\w)", lambda match: match[1].upper(), SCHEMAS["job_details"]
)

POSTINGS_SCHEMA = """
    job_id bigint, employer_id bigint, employer_name string, job_title string, location_name string,
    yearly_minimum_salary double, yearly_maximum_salary double, date_posted string, expiration_date date,
    job_url string, full_time string, contract_type string, job_description string, application_count bigint,
    skills_list string, days_remaining int, loaded_on date
"""

DetailFetcher = Callable[[DataFrame], DataFrame]
"""Takes a DataFrame of distinct ``job_id`` values and returns one row of details per successfully fetched advert."""


class LoadReport(NamedTuple):
    """A run's counts of found, new and appended adverts, the table's row count, and the IDs whose fetch failed."""

    searched: int
    new: int
    appended: int
    total: int
    failed_ids: DataFrame


def make_service_fetcher(
    get_details: RecordFetcher, limit: RateLimit = RateLimit()
) -> DetailFetcher:
    """Create a fetcher for the live service. ``get_details`` makes one request and returns its JSON body or ``None``."""

    def fetch_details(job_ids: DataFrame) -> DataFrame:
        responses = fetch_records(job_ids, "job_id", get_details, limit)
        parsed_df = with_column_evaluated_once(
            responses, "details", parse_json_object("body", DETAIL_RESPONSE_SCHEMA)
        )
        return rename_columns(
            parsed_df.filter(col("details.jobId") == col("job_id")).select("details.*"),
            snake_case,
        )

    return fetch_details


def make_table_fetcher(details: DataFrame) -> DetailFetcher:
    """Create a fetcher that reads captured service responses, for replays and backfills."""
    return lambda job_ids: details.join(job_ids, "job_id", "left_semi")


def run_daily_load(
    pages: DataFrame,
    run_date: date,
    fetch_details: DetailFetcher,
    tagger: Tagger,
    table: StoredTable,
    backup_dir: str,
) -> LoadReport:
    """Fetch, tag, clean, append and back up the new adverts in the search pages for ``run_date``.

    The append is atomic and the backup is read from the table, so an interrupted or completed load is safe to rerun.
    IDs whose fetch fails are not stored and are retried the next time they appear in search results.
    """
    listed_df = _get_listed_adverts(pages.filter(col("run_date") == run_date), table)
    new_ids = listed_df.filter(col("loaded_on").isNull()).select("job_id")
    appended_df = _append_postings(
        with_skills(fetch_details(new_ids), tagger), run_date, table
    )
    stored_df = table.read()
    failed_ids = new_ids.join(appended_df, "job_id", "left_anti")
    counts, _ = run_concurrently(
        table.spark,
        lambda: count_table_rows(listed_df, new_ids, appended_df, stored_df),
        lambda: _write_backup(
            stored_df.filter(col("loaded_on") == run_date),
            failed_ids,
            run_date,
            backup_dir,
        ),
    )
    return _build_load_report(run_date, counts, failed_ids)


def replay_daily_loads(
    pages: DataFrame,
    fetch_details: DetailFetcher,
    tagger: Tagger,
    table: StoredTable,
    backup_dir: str,
) -> dict[date, LoadReport]:
    """Backfill every date with captured pages as :func:`run_daily_load` would, oldest first, with a report per date.

    Each new advert is requested once, so it is either stored on the first date it is listed or fails on all of them.
    Pages are parsed and details fetched only once, then staged by ``run_date`` so each day reads only its own partition.
    """
    listed_df = _get_listed_adverts(pages, table)
    new_listings = listed_df.filter(col("loaded_on").isNull()).drop("loaded_on")
    first_listings = summarize(
        new_listings, ["job_id"], {"run_date": F.min("run_date")}
    )
    details = with_skills(fetch_details(first_listings.select("job_id")), tagger)
    staged_details = _DatePartitionedStaging(
        details.join(first_listings, "job_id"), "fetched"
    )
    staged_failures = _DatePartitionedStaging(
        new_listings.join(staged_details.all_days(), "job_id", "left_anti"),
        "failed-ids",
    )
    # Each backup must contain all rows for its date, including those written by an earlier, interrupted replay.
    existing_df = (
        table.read()
        if table.exists()
        else create_literal_df(table.spark, [], POSTINGS_SCHEMA)
    )
    staged_existing = _DatePartitionedStaging(
        semi_join(
            existing_df.withColumn("run_date", col("loaded_on")), pages, ["run_date"]
        ),
        "resumed",
    )

    sources = {
        "pages": pages,
        "searched": listed_df,
        "fetched": staged_details.all_days(),
        "failed": staged_failures.all_days(),
    }
    run_dates_df = union_tables(
        {name: df.select("run_date") for name, df in sources.items()}, "part"
    )
    # Safe to collect to the driver: there is only one row per day.
    daily_counts = sorted(
        summarize(
            run_dates_df,
            ["run_date"],
            {name: count_if(col("part") == name) for name in sources},
        ).collect()
    )

    reports = {}
    postings_by_date = {}
    total_count = existing_df.count()
    for run_date, _, listed_count, appended_count, failed_count in daily_counts:
        postings_by_date[run_date] = _append_postings(
            staged_details.day(run_date), run_date, table
        ).unionByName(staged_existing.day(run_date))
        total_count += appended_count
        reports[run_date] = _build_load_report(
            run_date,
            [listed_count, appended_count + failed_count, appended_count, total_count],
            staged_failures.day(run_date),
        )
    map_concurrently(
        table.spark,
        lambda day: _write_backup(
            postings_by_date[day], reports[day].failed_ids, day, backup_dir
        ),
        reports,
    )
    return reports


class _DatePartitionedStaging:
    """Staging data written once to shared scratch storage as Parquet, partitioned by ``run_date``."""

    def __init__(self, rows: DataFrame, label: str):
        self._spark = rows.sparkSession
        self._path = new_scratch_path(rows.sparkSession, label)
        self._schema = rows.schema
        self._day_schema = rows.drop("run_date").schema
        rows.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(
            self._path
        )
        self._folders = set(filesystem.list_directory(self._spark, self._path))

    def all_days(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def day(self, run_date: date) -> DataFrame:
        partition_dir = f"run_date={run_date}"
        if partition_dir not in self._folders:
            return create_literal_df(self._spark, [], self._day_schema)
        return self._spark.read.schema(self._day_schema).parquet(
            f"{self._path}/{partition_dir}"
        )


def _get_listed_adverts(pages: DataFrame, table: StoredTable) -> DataFrame:
    """Return the distinct ``run_date`` and ``job_id`` pairs in the pages, with ``loaded_on`` set if already loaded."""
    hits = (
        extract_search_hits(pages, "run_date").select("run_date", "job_id").distinct()
    )
    existing_df = (
        table.read()
        if table.exists()
        else create_literal_df(table.spark, [], POSTINGS_SCHEMA)
    )
    return materialize(
        hits.join(existing_df.select("job_id", "loaded_on"), "job_id", "left"),
        "searched",
    )


def _append_postings(
    tagged_df: DataFrame, run_date: date, table: StoredTable
) -> DataFrame:
    postings = clean_postings(
        tagged_df.drop("skills"), datetime.combine(run_date, RUN_TIME_OF_DAY)
    )
    return table.append(postings.withColumn("loaded_on", lit(run_date)))


def _write_backup(
    new_postings: DataFrame, failed_ids: DataFrame, run_date: date, backup_dir: str
) -> None:
    run_time = datetime.combine(run_date, RUN_TIME_OF_DAY)
    for name, df in {"new_postings": new_postings, "failed_ids": failed_ids}.items():
        CsvExport(
            df.sparkSession, f"{backup_dir}/{name}_{run_time:%Y%m%d_%H%M%S}"
        ).replace(df)


def _build_load_report(
    run_date: date, counts: Sequence[int], failed_ids: DataFrame
) -> LoadReport:
    log.info("%s: %d searched, %d new, %d appended, %d in total", run_date, *counts)
    return LoadReport(*counts, failed_ids)


def postings_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all captured daily loads into an empty table and return the loaded adverts."""
    fetch_details = make_table_fetcher(load_adverts(spark, data_dir))
    tagger = build_skill_tagger(load(spark, data_dir, "skill_terms"))
    table = StoredTable.scratch(spark, "postings", POSTINGS_SCHEMA)
    replay_daily_loads(
        load_search_pages(spark, data_dir),
        fetch_details,
        tagger,
        table,
        f"{table.path}-backups",
    )
    return table.read().select(
        "job_id",
        "loaded_on",
        "job_title",
        "expiration_date",
        "days_remaining",
        "full_time",
        "skills_list",
    )


def unfetched_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts that appear in search results but have no detail record, with their listing counts."""
    aggregations = {"listings": count("*"), "first_request_id": F.min("request_id")}
    listed_df = summarize(
        extract_search_hits(load_search_pages(spark, data_dir)),
        ["job_id"],
        aggregations,
    )
    return listed_df.join(load(spark, data_dir, "job_details"), "job_id", "left_anti")
