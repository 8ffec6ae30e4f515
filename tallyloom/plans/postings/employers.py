"""Reports on employers and their vacancies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from tallyloom.functions.statistics import first_non_null, last_non_null, total
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.duplicates import (
    drop_flagged_duplicates,
    first_per_key,
    flag_duplicates,
)
from tallyloom.operators.missing import filter_complete_rows, non_finite_as_null
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.sources.datasets import load

VACANCY_KEY = ["employer_id", "job_title", "location_name"]


class DuplicateVacancies(NamedTuple):
    """All adverts with their duplicate flags, and the result of each deduplication strategy."""

    flagged: DataFrame
    keeping_first: DataFrame
    keeping_last: DataFrame
    keeping_none: DataFrame


def find_duplicate_vacancies(adverts: DataFrame) -> DuplicateVacancies:
    """Find adverts with the same employer, title and location but different job IDs."""
    flagged_df = flag_duplicates(adverts, VACANCY_KEY, "job_id")
    return DuplicateVacancies(
        flagged_df,
        *(
            drop_flagged_duplicates(flagged_df, keep)
            for keep in ("first", "last", "none")
        ),
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each advert, how often its vacancy was advertised and whether it has an earlier or later duplicate."""
    flagged_df = find_duplicate_vacancies(load(spark, data_dir, "job_details")).flagged
    return flagged_df.select(
        "job_id", "copies", "repeats_earlier", "repeats_later", "is_repeated"
    )


def distinct_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest advert for each vacancy."""
    adverts = load(spark, data_dir, "job_details").select(
        "job_id", *VACANCY_KEY, "contract_type", "application_count"
    )
    return first_per_key(adverts, VACANCY_KEY, [desc("job_id")])


def employer_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate adverts, applications, salaries and first/last non-null title and salary by employer and contract type."""
    return summarize(
        non_finite_as_null(load(spark, data_dir, "job_details")),
        ["employer_id", "contract_type"],
        {
            "postings": count("*"),
            "applications": total("application_count"),
            "lowest_salary": F.min("yearly_minimum_salary"),
            "highest_salary": F.max("yearly_maximum_salary"),
            "mean_salary": avg("yearly_maximum_salary"),
            "first_title": first_non_null("job_title", "job_id"),
            "last_title": last_non_null("job_title", "job_id"),
            "first_salary": first_non_null("yearly_maximum_salary", "job_id"),
            "last_salary": last_non_null("yearly_maximum_salary", "job_id"),
        },
        drop_null_keys=True,
    )


def top_postings_per_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer's top two adverts by maximum yearly salary."""
    complete_df = filter_complete_rows(
        load(spark, data_dir, "job_details"), ["yearly_maximum_salary"], ["employer_id"]
    )
    top_adverts = top_k_per_group(
        complete_df, ["employer_id"], [desc("yearly_maximum_salary"), "job_id"], 2
    )
    return top_adverts.select(
        "employer_id", "place", "job_id", "job_title", "yearly_maximum_salary"
    )
