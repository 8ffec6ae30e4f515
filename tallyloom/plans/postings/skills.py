"""Skill tagging for adverts, with demand and salary reports by skill."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    bool_or,
    col,
    count_distinct,
    desc,
    explode,
)

from tallyloom.functions.markup import extract_visible_text
from tallyloom.functions.values import finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.ordering import top_k
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.tagging import Tagger, compute_tag_frequencies
from tallyloom.plans.postings.cleaning import load_adverts
from tallyloom.plans.postings.search import load_search_pages, extract_search_hits
from tallyloom.sources.datasets import load
from tallyloom.sources.tables import CsvExport, StoredTable
from tallyloom.workspace import materialize

log = logging.getLogger(__name__)


class SkillDemand(NamedTuple):
    """The most in-demand skills, the report's ``scope`` (``remote`` or ``all``) and the number of ``adverts`` in it."""

    skills: DataFrame
    scope: str
    adverts: int


def build_skill_tagger(skill_terms: DataFrame) -> Tagger:
    """Build a tagger from a skill dictionary with ``skill`` and ``term`` columns."""
    return Tagger(skill_terms, "skill", "term")


def with_skills(adverts: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the ``skills`` found in each description's visible text, and ``skills_list``, their comma-separated form."""
    tagged_df = tagger.tag(
        adverts, "job_id", extract_visible_text("job_description", " "), "skills"
    )
    return tagged_df.withColumn("skills_list", array_join("skills", ", "))


def refresh_skills(
    adverts: DataFrame, skill_terms: DataFrame, table: StoredTable, export: CsvExport
) -> DataFrame:
    """Re-tag all adverts and overwrite the table and its export. Required after the skill dictionary changes."""
    stored_df = table.replace(with_skills(adverts, build_skill_tagger(skill_terms)))
    export.replace(stored_df.drop("skills"))
    return stored_df


def report_remote_demand(
    pages: DataFrame,
    details: DataFrame,
    skill_terms: DataFrame,
    export: CsvExport,
    top_n: int = 20,
) -> SkillDemand:
    """Export the remote adverts and rank their skills, falling back to all listed adverts if none is remote."""
    listed_df = materialize(
        summarize(
            extract_search_hits(pages), ["job_id"], {"is_remote": bool_or("is_remote")}
        ),
        "listed",
    )
    remote_df = listed_df.filter("is_remote")
    scope, in_scope_df = (
        ("all", listed_df) if remote_df.isEmpty() else ("remote", remote_df)
    )
    tagged_df = materialize(
        with_skills(
            details.join(in_scope_df, "job_id", "left_semi"),
            build_skill_tagger(skill_terms),
        ),
        "tagged",
    )
    export.replace(tagged_df.drop("skills"))

    ranked_df = top_k(
        compute_tag_frequencies(tagged_df, "skills", "skill"),
        [desc("rows"), "skill"],
        top_n,
    )
    top_skills = ranked_df.select(
        "skill", "place", col("rows").alias("postings"), "percent"
    )
    demand = SkillDemand(top_skills, scope, tagged_df.count())
    log.info("skill demand covers %d adverts in scope %s", demand.adverts, demand.scope)
    return demand


def summarize_pay_by_skill(adverts: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Compute demand, employer count, mean pay and exact median pay per skill. Pay is the yearly range's midpoint."""
    salary_midpoint = (
        finite("yearly_minimum_salary") + finite("yearly_maximum_salary")
    ) / 2
    projected_df = with_skills(adverts, build_skill_tagger(skill_terms)).select(
        "employer_id", salary_midpoint.alias("pay"), "skills"
    )
    tagged_df = materialize(projected_df, "tagged")
    exploded_df = tagged_df.withColumn("skill", explode("skills"))
    metric_dfs = [
        compute_tag_frequencies(tagged_df, "skills", "skill"),
        summarize(
            exploded_df,
            ["skill"],
            {"employers": count_distinct("employer_id"), "mean_pay": avg("pay")},
        ),
        exact_quantiles(exploded_df, ["skill"], "pay", {"median_pay": 0.5}),
    ]
    report = skill_terms.select("skill").distinct()
    for metric_df in metric_dfs:
        report = report.join(metric_df, "skill", "left")
    return report.fillna(0, ["rows", "percent", "employers", "value_count"]).select(
        "skill",
        col("rows").alias("postings"),
        "percent",
        "employers",
        col("value_count").alias("paid_postings"),
        "mean_pay",
        "median_pay",
    )


def postings_skill_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-tag all adverts, overwrite the stored table and return each advert's skills."""
    table = StoredTable.scratch(spark, "postings")
    export = CsvExport.scratch(spark, "postings-export")
    stored_df = refresh_skills(
        load_adverts(spark, data_dir),
        load(spark, data_dir, "skill_terms"),
        table,
        export,
    )
    return stored_df.select(
        "job_id", "skills", "skills_list", array_size("skills").alias("skill_count")
    )


def remote_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most in-demand skills in remote adverts."""
    pages = load_search_pages(spark, data_dir)
    details = load_adverts(spark, data_dir)
    export = CsvExport.scratch(spark, "remote-adverts")
    return report_remote_demand(
        pages, details, load(spark, data_dir, "skill_terms"), export
    ).skills


def skill_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, employer count and pay for each skill in the dictionary."""
    return summarize_pay_by_skill(
        load_adverts(spark, data_dir), load(spark, data_dir, "skill_terms")
    )
