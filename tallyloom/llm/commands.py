"""The corpus operators as jobs from Parquet to Parquet, for ``python -m tallyloom.llm``.

Documents have ``doc_id`` and ``text``, and pages have ``page_id`` and ``html``. Every output path must be new.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyloom.cli import add_commands, run_command
from tallyloom.llm import (
    bpe,
    extraction,
    language_id,
    line_quality,
    quality_rules,
    simhash,
    token_counts,
)
from tallyloom.llm.decision_list import DecisionList
from tallyloom.llm.decontamination import WINDOW_WORDS, find_contamination
from tallyloom.llm.licenses import MIN_CONTAINMENT, scan_licenses
from tallyloom.llm.lstm import BiLstm
from tallyloom.llm.model_files import load_model, save_model
from tallyloom.llm.token_store import write_token_store

_OPERATOR_BY_MODEL_TYPE = {
    BiLstm: extraction.extract_main_text,
    DecisionList: quality_rules.apply_quality_rules,
    line_quality.LineQualityModel: line_quality.score_quality,
    language_id.LanguageModel: language_id.identify_languages,
}


def fit_extractor(spark: SparkSession, pages: str, model: str) -> None:
    """Train and save the model that extracts the main content from web pages."""
    save_model(spark, extraction.fit_block_labeller(spark.read.parquet(pages)), model)


def fit_rules(spark: SparkSession, documents: str, labels: str, model: str) -> None:
    """Learn and save interpretable quality rules using labels (doc_id, quality)."""
    rules = quality_rules.learn_quality_rules(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    save_model(spark, rules, model)


def fit_quality(spark: SparkSession, documents: str, labels: str, model: str) -> None:
    """Train and save the line-level quality classifier using labels (doc_id, quality)."""
    save_model(
        spark,
        line_quality.fit_line_quality(
            spark.read.parquet(documents), spark.read.parquet(labels)
        ),
        model,
    )


def fit_languages(spark: SparkSession, documents: str, model: str) -> None:
    """Train and save the language identification model using documents with a lang label."""
    save_model(
        spark, language_id.fit_language_model(spark.read.parquet(documents)), model
    )


def apply_model(spark: SparkSession, model: str, table: str, output: str) -> None:
    """Apply a saved model to each document or page, adding its output columns."""
    fitted_model = load_model(spark, model)
    _OPERATOR_BY_MODEL_TYPE[type(fitted_model)](
        spark.read.parquet(table), fitted_model
    ).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = simhash.MAX_HAMMING_DISTANCE,
) -> None:
    """Remove near-duplicate documents, keeping one per cluster."""
    simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_distance=max_distance
    ).write.parquet(output)


def mark_benchmark_text(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window: int = WINDOW_WORDS,
) -> None:
    """Annotate each document with the matching spans and items from a benchmark (item_id, text)."""
    annotated = find_contamination(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window=window
    )
    annotated.write.parquet(output)


def find_licenses(
    spark: SparkSession,
    documents: str,
    output: str,
    min_containment: float = MIN_CONTAINMENT,
) -> None:
    """List the licenses detected in each document."""
    scan_licenses(
        spark.read.parquet(documents), min_containment=min_containment
    ).write.parquet(output)


def encode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Replace each document's text with its token_ids."""
    bpe.encode(spark.read.parquet(documents), tokenizer).drop("text").write.parquet(
        output
    )


def decode(spark: SparkSession, encoded: str, tokenizer: str, output: str) -> None:
    """Replace each row's token_ids with the decoded text."""
    bpe.decode(spark.read.parquet(encoded), tokenizer).drop("token_ids").write.parquet(
        output
    )


def budget_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    limits: str = "2048,8192",
) -> None:
    """Count the tokens retained after truncating to each of the comma-separated context limits."""
    context_limits = [int(limit) for limit in limits.split(",")]
    histogram = token_counts.length_histogram(spark.read.parquet(documents), tokenizer)
    token_counts.truncated_totals(histogram, context_limits).write.parquet(output)


def store_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write the token ids of all documents as raw shards, with an index for lookup by doc_id."""
    write_token_store(spark.read.parquet(documents), output, tokenizer, end_id=end_id)


COMMANDS = (
    fit_extractor,
    fit_rules,
    fit_quality,
    fit_languages,
    apply_model,
    deduplicate,
    mark_benchmark_text,
    find_licenses,
    encode,
    decode,
    budget_tokens,
    store_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyloom.llm", description="Prepare training data on Spark."
    )
    add_commands(
        parser.add_subparsers(required=True, metavar="COMMAND").add_parser, COMMANDS
    )
    run_command(**vars(parser.parse_args(argv)))
