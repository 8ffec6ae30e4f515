"""Parse a job board's paginated search responses."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    transform,
    when,
    xxhash64,
)

from tallyloom.functions.dates import parse_date
from tallyloom.functions.payloads import parse_json_object
from tallyloom.functions.strings import any_field_matches
from tallyloom.functions.values import case_when, holds
from tallyloom.operators.columns import with_column_evaluated_once
from tallyloom.operators.duplicates import first_per_key
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import sort_key, top_k
from tallyloom.sources.datasets import load_repartitioned
from tallyloom.sources.services import PageFetcher, RateLimit, fetch_pages
from tallyloom.sources.tables import CsvExport
from tallyloom.workspace import materialize

log = logging.getLogger(__name__)

BOARD_DATE_FORMAT = "d/M/yyyy"
HIT_SCHEMA = "jobId bigint, jobTitle string, locationName string, date string, jobDescription string"

# Regex patterns that indicate an advert offers remote work.
REMOTE_PATTERNS = (
    r"\bremote\b",
    r"work\s*from\s*home",
    r"\bwfh\b",
    r"home[-\s]?based",
    r"home\s*working",
    r"fully\s*remote",
    r"remote[-\s]?first",
)


class SearchScan(NamedTuple):
    """Parsed search results, and the failed pages with their HTTP status."""

    results: DataFrame
    failed_pages: DataFrame


def load_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured search responses, one row per request."""
    return load_repartitioned(spark, data_dir, "job_search_pages", "request_id")


def _with_parsed_results(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``results``, which are null unless the request succeeded and the body is valid."""
    body = when(col("http_status") == 200, col("body"))
    results = parse_json_object(body, f"results array<struct<{HIT_SCHEMA}>>")["results"]
    return with_column_evaluated_once(pages, "results", results).drop("body")


def extract_search_hits(pages: DataFrame, page_key: str = "request_id") -> DataFrame:
    """Explode valid pages into one row per listed advert, with its page position and an ``is_remote`` flag."""
    hits = _with_parsed_results(pages).select(
        page_key, posexplode("results").alias("page_position", "hit")
    )
    text_cols = [
        col("hit.jobTitle"),
        col("hit.locationName"),
        col("hit.jobDescription"),
    ]
    return hits.filter(col("hit.jobId").isNotNull()).select(
        page_key,
        "page_position",
        col("hit.jobId").alias("job_id"),
        col("hit.jobTitle").alias("job_title"),
        col("hit.locationName").alias("location_name"),
        parse_date(col("hit.date"), BOARD_DATE_FORMAT).alias("posted_on"),
        any_field_matches(text_cols, REMOTE_PATTERNS).alias("is_remote"),
    )


def scan_pages(pages: DataFrame) -> SearchScan:
    """Parse pages into result rows with their positions. Each search ends at its first failed or empty page."""
    failure_reason = case_when(
        [
            (col("http_status") != 200, "request failed"),
            (col("results").isNull(), "bad body"),
        ]
    )
    pruned_results = transform("results", lambda hit: hit.dropFields("jobDescription"))
    parsed_df = materialize(
        _with_parsed_results(pages).withColumns(
            {"failure": failure_reason, "results": pruned_results}
        ),
        "pages",
    )

    has_results = holds(array_size("results") > 0)
    end_offsets = (
        parsed_df.filter(~has_results)
        .groupBy("search_id")
        .agg(F.min("results_to_skip").alias("ends_at"))
    )
    pages_in_range = lookup(parsed_df, end_offsets, ["search_id"]).filter(
        ~holds(col("results_to_skip") >= col("ends_at"))
    )
    results = pages_in_range.select(
        "*", posexplode("results").alias("page_position", "hit")
    ).select(
        "request_id",
        "page_position",
        "search_id",
        (col("results_to_skip").cast("bigint") + col("page_position")).alias(
            "result_position"
        ),
        col("hit.jobId").alias("job_id"),
        coalesce("hit.jobTitle", lit("")).alias("job_title"),
        coalesce("hit.locationName", lit("")).alias("location_name"),
        parse_date(col("hit.date"), BOARD_DATE_FORMAT).alias("posted_on"),
    )
    failed_pages = parsed_df.filter(col("failure").isNotNull())
    log.info(
        "failed pages by status: %s",
        dict(failed_pages.groupBy("http_status").count().collect()),
    )
    return SearchScan(
        results,
        failed_pages.select(
            "request_id", "search_id", "results_to_skip", "http_status", "failure"
        ),
    )


def scan_searches(
    searches: DataFrame,
    fetch_page: PageFetcher,
    page_size: int = 100,
    limit: RateLimit = RateLimit(),
) -> SearchScan:
    """Fetch live responses for a DataFrame of ``search_id`` and ``keywords`` and parse them with :func:`scan_pages`."""
    pages = fetch_pages(searches, fetch_page, page_size=page_size, limit=limit)
    return scan_pages(
        pages.withColumn("request_id", xxhash64("search_id", "results_to_skip"))
    )


def export_latest_remote_adverts(
    pages: DataFrame, export: CsvExport, top_n: int = 100
) -> DataFrame:
    """Export and return the latest adverts that mention remote work, deduplicated to the first listing of each."""
    first_listings = first_per_key(
        extract_search_hits(pages).filter("is_remote"),
        ["job_id"],
        ["request_id", "page_position"],
    )
    latest_df = top_k(
        first_listings, [sort_key("posted_on", descending=True), "job_id"], top_n
    )
    output_df = materialize(
        latest_df.select("job_id", "place", "posted_on", "job_title", "location_name"),
        "newest",
    )
    export.replace(output_df)
    return output_df


def search_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all captured searches, each up to its first failed or empty page."""
    return scan_pages(load_search_pages(spark, data_dir)).results


def remote_postings_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest adverts that mention remote work."""
    return export_latest_remote_adverts(
        load_search_pages(spark, data_dir), CsvExport.scratch(spark, "remote-postings")
    )


def failed_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured requests that failed or whose response could not be parsed."""
    return scan_pages(load_search_pages(spark, data_dir)).failed_pages
