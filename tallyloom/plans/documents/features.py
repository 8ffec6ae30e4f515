"""Extract tokens, n-grams and TF-IDF vectors from documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_distinct, array_size, col, get, lit

from tallyloom.functions import tokens
from tallyloom.ml.text import Vocabulary, compute_hashed_tf_idf
from tallyloom.sources.datasets import load_repartitioned

# A short list of English stop words.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with".split()
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioned for text processing."""
    return load_repartitioned(spark, data_dir, "documents", "doc_id")


def load_document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each document's lower-cased ``terms``."""
    return load_documents(spark, data_dir).select(
        "doc_id", tokens.terms("text").alias("terms")
    )


def tokenize(documents: DataFrame) -> DataFrame:
    """Split each document on whitespace (``plain_tokens``) and on non-word characters (``word_tokens``)."""
    return documents.select(
        "doc_id",
        tokens.plain_tokens("text").alias("plain_tokens"),
        tokens.pattern_tokens("text", r"\W+", gaps=True).alias("word_tokens"),
    )


def extract_content_ngrams(
    documents: DataFrame,
    n: int = 2,
    stop_words: Sequence[str] | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Remove stop words and return each document's remaining term count and ``ngrams``.

    Defaults to English stop words. Terms are lower-cased unless ``case_sensitive`` is set.
    """
    raw_stop_words = tokens.english_stop_words() if stop_words is None else stop_words
    # Lower-casing the whole text once is cheaper than a case-insensitive comparison for each term.
    stop_list = (
        raw_stop_words if case_sensitive else [word.lower() for word in raw_stop_words]
    )
    terms = tokens.terms("text", keep_case=case_sensitive)
    filtered_df = documents.withColumn(
        "kept", tokens.without_stop_words(terms, stop_list, case_sensitive=True)
    )
    return filtered_df.select(
        "doc_id",
        array_size("kept").alias("kept_count"),
        tokens.ngrams("kept", n).alias("ngrams"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with both tokenisers, along with occurrences of the word 'the'."""
    tokenized_df = tokenize(load_documents(spark, data_dir))
    counts_df = tokenized_df.select(
        "doc_id",
        array_size("plain_tokens").alias("plain_count"),
        array_size("word_tokens").alias("word_count"),
        array_size(array_distinct("word_tokens")).alias("distinct_words"),
        get("word_tokens", 0).alias("first_word"),
        tokens.count_token("plain_tokens", "the").alias("target_count"),
    )
    return counts_df.withColumn("has_target", col("target_count") > 0)


def stopword_free_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigrams after stop word removal."""
    return extract_content_ngrams(
        load_documents(spark, data_dir), 2, STOP_WORDS
    ).withColumnRenamed("ngrams", "bigrams")


def vocabulary_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's term counts and TF-IDF weights, with a minimum document frequency of two."""
    documents = load_document_terms(spark, data_dir)
    return Vocabulary.fit(documents, "terms", min_doc_frequency=2).weigh(
        documents, "doc_id", "terms"
    )


def hashed_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's terms into 20 buckets and return the counts and TF-IDF weights."""
    hashed_df = compute_hashed_tf_idf(
        load_document_terms(spark, data_dir), "doc_id", "terms", 20
    )
    term_total = aggregate(
        "bucket_counts", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return hashed_df.select(
        "doc_id", term_total.alias("term_total"), "bucket_counts", "weights"
    )
