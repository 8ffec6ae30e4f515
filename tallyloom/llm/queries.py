"""Queries that apply the corpus operators to the input tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Models are never trained on the 20% of documents selected by ``training.held_out``.
Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lower, lpad, sha2, size

from tallyloom.llm import bpe
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.extraction import extract_main_text, fit_block_labeller
from tallyloom.llm.language_id import fit_language_model, identify_languages
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.line_quality import fit_line_quality, score_quality
from tallyloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallyloom.llm.simhash import near_duplicate_groups
from tallyloom.llm.token_counts import (
    length_histogram,
    quantiles_reached,
    with_suffix_sums,
)
from tallyloom.llm.token_store import write_token_store
from tallyloom.llm.training import held_out
from tallyloom.sources.datasets import get_dataset_path, repartition_if_small
from tallyloom.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
LENGTH_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)
# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The benchmark schema is inferred, since its ids may be numbers or strings."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_dataset_path(data_dir, name))


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table, repartitioning by its first column if it has too few row groups to use all cores."""
    table = load_table(spark, data_dir, name)
    return repartition_if_small(
        table, get_dataset_path(data_dir, name), table.columns[0]
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return load_table(spark, data_dir, "labels").filter(~held_out())


def encoding_digests() -> list[Column]:
    """Return the token count and SHA-256 digest columns that identify the output of ``bpe.round_trip``."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with totals, quantiles and the amount retained at that context limit."""
    histogram = length_histogram(load_repartitioned(spark, data_dir), BYTE_TOKENIZER)
    return with_suffix_sums(histogram).withColumn(
        "quantiles", quantiles_reached(LENGTH_QUANTILES)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, base filter and learned rule results, and the matching rule."""
    rules = learn_quality_rules(
        load_table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    statistic_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = apply_quality_rules(load_repartitioned(spark, data_dir), rules)
    return classified.select(
        "doc_id", *statistic_columns, "base_failed", "kept", "rule"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and other boilerplate."""
    labeller = fit_block_labeller(load_table(spark, data_dir, "pages"))
    extracted = extract_main_text(
        load_repartitioned(spark, data_dir, "pages"), labeller
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(load_repartitioned(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(load_repartitioned(spark, data_dir), WORD_TOKENIZER).select(
        "doc_id", *encoding_digests()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap with the benchmark, and which items they match."""
    contamination = find_contamination(
        load_repartitioned(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, based on line labels from a random field model."""
    model = fit_line_quality(
        load_table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(load_repartitioned(spark, data_dir), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "good_share"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its calibrated probability."""
    model = fit_language_model(
        load_table(spark, data_dir, "documents").filter(~held_out())
    )
    predictions = identify_languages(load_repartitioned(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and report its offset, length and checksum.

    Each row reports its own token ids, even if its ``doc_id`` is null or duplicated.
    """
    docs = load_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        new_scratch_path(spark, "token-store"),
        BYTE_TOKENIZER,
        end_id=END_OF_DOCUMENT_ID,
    )
    fetched = store.fetch_all(packed=True)
    return fetched.select(
        col("key").alias("doc_id"),
        "start",
        "n_tokens",
        crc32("token_ids").alias("ids_crc32"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license, if any, and all licenses whose text it contains."""
    scanned = scan_licenses(load_repartitioned(spark, data_dir))
    match_columns = [
        size("matches").alias("n_licenses"),
        concat_ws(",", "matches.license").alias("licenses"),
    ]
    return scanned.select("doc_id", "license", "containment", *match_columns)
