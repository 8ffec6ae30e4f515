"""Clean raw advert details and conform them to the target table's schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.dates import days_until, parse_date
from tallyloom.functions.markup import extract_visible_text
from tallyloom.functions.names import snake_case
from tallyloom.functions.payloads import repair_utf8
from tallyloom.functions.values import map_values
from tallyloom.operators.columns import rename_columns
from tallyloom.plans.postings.search import BOARD_DATE_FORMAT
from tallyloom.sources.datasets import load_repartitioned

# Excluded from the target table, which stores only yearly salaries and a single full-time/part-time label.
UNUSED_COLUMNS = (
    "minimum_salary",
    "maximum_salary",
    "currency",
    "salary_type",
    "salary",
    "external_url",
    "part_time",
)
FREE_TEXT_COLUMNS = (
    "job_title",
    "employer_name",
    "location_name",
    "contract_type",
    "job_description",
)
WORKING_TIME_LABELS = {True: "Full time", False: "Part time"}

LATEST_RUN_TIME = datetime(2026, 6, 30, 12)


def load_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the advert details, repartitioned for processing their descriptions."""
    return load_repartitioned(spark, data_dir, "job_details", "job_id")


def clean_postings(
    details: DataFrame, run_time: datetime, drop_cols: Sequence[str] = UNUSED_COLUMNS
) -> DataFrame:
    """Snake-case column names, drop ``drop_cols`` if present, parse the expiry date, label working time and strip HTML.

    ``days_remaining`` counts whole days from ``run_time``, so it is -1 for an advert that expires that day.
    """
    projected_df = rename_columns(details, snake_case).drop(*drop_cols)
    repaired_df = projected_df.withColumns(
        {
            name: repair_utf8(name)
            for name in FREE_TEXT_COLUMNS
            if name in projected_df.columns
        }
    )
    converted_df = repaired_df.withColumns(
        {
            "expiration_date": parse_date("expiration_date", BOARD_DATE_FORMAT),
            "full_time": map_values("full_time", WORKING_TIME_LABELS),
            "job_description": extract_visible_text("job_description"),
        }
    )
    return converted_df.withColumn(
        "days_remaining", days_until("expiration_date", run_time)
    )


def postings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all adverts cleaned for the target table, as of the latest run."""
    return clean_postings(load_adverts(spark, data_dir), LATEST_RUN_TIME)
