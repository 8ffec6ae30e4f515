"""Audit the skill dictionary for low-quality terms: those that are common as substrings but rare as whole words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    contains,
    count_if,
    inline,
    lit,
    lower,
    pmod,
    regexp_replace,
    struct,
    transform,
)

from tallyloom.functions.markup import extract_visible_text
from tallyloom.functions.strings import count_substring
from tallyloom.functions.values import array_literal
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.columns import with_column_evaluated_once
from tallyloom.operators.joins import lookup
from tallyloom.operators.tagging import Tagger
from tallyloom.plans.postings.cleaning import load_adverts
from tallyloom.sources.datasets import load
from tallyloom.workspace import materialize

# Approximate number of terms inlined as an array literal per scan of the text. Larger dictionaries need several scans.
TERMS_PER_SCAN = 10_000


def _normalise_text(text: Column) -> Column:
    return regexp_replace(lower(text), r"(?U)\s+", " ")


def audit_terms(
    adverts: DataFrame, skill_terms: DataFrame, terms_per_scan: int = TERMS_PER_SCAN
) -> DataFrame:
    """For each dictionary row, count the term's substring ``occurrences`` in the adverts' visible text, the adverts with
    a substring match and the adverts with a whole-word match. Matching is case-insensitive and normalises whitespace.
    """
    dictionary_df = skill_terms.withColumn("needle", _normalise_text(col("term")))
    search_terms = dictionary_df.filter(col("needle") != "").select("needle").distinct()
    text_df = with_column_evaluated_once(
        adverts, "text", _normalise_text(extract_visible_text("job_description", " "))
    ).select("job_id", "text")
    tagged_df = Tagger(search_terms, "needle", "needle").tag(
        text_df, "job_id", col("text"), "as_words"
    )
    num_batches = search_terms.count() // terms_per_scan + 1
    if num_batches > 1:
        tagged_df = materialize(tagged_df, "tagged")

    def find_batch_matches(batch_index: int) -> DataFrame:
        batch_terms = [
            row.needle
            for row in search_terms.filter(
                pmod(F.hash("needle"), lit(num_batches)) == batch_index
            ).collect()
        ]
        matched_terms = F.filter(
            array_literal(batch_terms, "string"), lambda term: contains("text", term)
        )
        return tagged_df.select(inline(transform(matched_terms, build_match_struct)))

    def build_match_struct(term: Column) -> Column:
        count = count_substring("text", term)
        is_whole_word = array_contains("as_words", term)
        return struct(
            term.alias("needle"), count.alias("count"), is_whole_word.alias("is_word")
        )

    aggregations = {
        "occurrences": F.sum("count"),
        "substring_postings": F.count("*"),
        "word_postings": count_if("is_word"),
    }
    match_counts = summarize(
        reduce(DataFrame.union, map(find_batch_matches, range(num_batches))),
        ["needle"],
        aggregations,
    )
    return (
        lookup(dictionary_df, match_counts, ["needle"])
        .fillna(0, list(aggregations))
        .select("skill", "term", *aggregations)
    )


def skill_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each skill dictionary term occurs in adverts, as a substring and as a whole word."""
    return audit_terms(
        load_adverts(spark, data_dir), load(spark, data_dir, "skill_terms")
    )
