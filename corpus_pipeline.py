"""Prepare raw documents for training: filter, deduplicate, decontaminate and encode them as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. The four filters return retained rows unchanged and preserve all
columns regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.llm import bpe
from tallyloom.llm.batches import filter_by_annotation
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.language_id import fit_language_model, identify_languages
from tallyloom.llm.line_quality import fit_line_quality, score_quality
from tallyloom.llm.queries import (
    MIN_QUALITY_SCORE,
    WORD_TOKENIZER,
    encoding_digests,
    load_table,
    load_training_labels,
)
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.training import held_out
from tallyloom.session import build_session
from tallyloom.sources.datasets import get_dataset_path, repartition_if_small
from tallyloom.workspace import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose line-quality score is below the threshold, including null texts and texts with no words.

    If no documents are labelled, all that contain a word are kept. Duplicate rows are kept or dropped together.
    """
    model = fit_line_quality(docs, load_training_labels(spark, sf_dir))
    return filter_by_annotation(
        docs,
        lambda texts: score_quality(texts, model),
        col("score") >= MIN_QUALITY_SCORE,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose top language probability is below the threshold, including those with no letters.

    A null ``lang`` does not exclude a document. If every ``lang`` is null, there is no training data and all are kept.
    """
    model = fit_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs
    return filter_by_annotation(
        docs,
        lambda texts: identify_languages(texts, model),
        col("score") >= MIN_LANGUAGE_SCORE,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item. Null and empty texts are kept."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return filter_by_annotation(
        docs, lambda texts: find_contamination(texts, benchmark), ~col("contaminated")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token count, digests and ``token_ids``. Null or empty text yields no tokens."""
    return bpe.round_trip(docs, WORD_TOKENIZER).select(
        "doc_id", *encoding_digests(), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    path = get_dataset_path(sf_dir, "documents")
    docs = repartition_if_small(spark.read.parquet(path), path, "doc_id")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
