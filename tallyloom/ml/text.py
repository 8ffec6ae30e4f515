"""Term counts and TF-IDF weights, using a fitted vocabulary or feature hashing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    inline_outer,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyloom.functions.names import as_column, as_columns
from tallyloom.functions.values import array_literal
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.columns import with_column_evaluated_once
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import top_k
from tallyloom.workspace import materialize

DEFAULT_VOCABULARY_SIZE = 2**18


def inverse_document_frequency(doc_frequency: Column, num_docs: Column | int) -> Column:
    """Return the smoothed IDF, ``ln((num_docs + 1) / (doc_frequency + 1))``."""
    return log((num_docs + 1) / (doc_frequency + 1))


def compute_term_statistics(
    docs: DataFrame, terms_col: str, subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute each ``term``'s ``doc_frequency``, total ``occurrences`` and occurrences in each named subset of rows.

    Each document's distinct terms are concatenated with its full term list, so a single shuffle of partial counts
    yields both metrics.
    """
    subsets = dict(subsets or {})
    terms_df = with_column_evaluated_once(
        docs, "_terms", as_column(terms_col)
    ).withColumn("_distinct", array_distinct("_terms"))
    exploded_df = terms_df.select(
        array_size("_distinct").alias("_distinct_count"),
        concat("_distinct", "_terms").alias("_entries"),
        *[condition.alias(name) for name, condition in subsets.items()],
    ).select(
        "_distinct_count",
        *subsets,
        posexplode_outer("_entries").alias("_index", "term"),
    )
    is_occurrence = col("_index") >= col("_distinct_count")
    counts = {
        "doc_frequency": count_if(~is_occurrence),
        "occurrences": count_if(is_occurrence),
        **{name: count_if(is_occurrence & col(name)) for name in subsets},
    }
    return summarize(exploded_df, ["term"], counts, drop_null_keys=True)


def compute_term_counts(
    docs: DataFrame,
    terms_col: str,
    keep_cols: Sequence[str],
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per document and ``term`` with its ``term_count``.

    Terms are counted within each row, without a shuffle. With ``keep_empty``, a document with no terms yields one
    row with a null term and count.
    """
    sorted_terms = col("_ordered")
    run_ends = col("_run_ends")
    run_end_markers = transform(
        sorted_terms,
        lambda term, index: when(~term.eqNullSafe(get(sorted_terms, index + 1)), index),
    )
    runs_df = with_column_evaluated_once(
        with_column_evaluated_once(docs, "_ordered", sort_array(as_column(terms_col))),
        "_run_ends",
        array_compact(run_end_markers),
    )

    def encode_run(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            sorted_terms[end_index].alias("term"),
            run_length.cast("bigint").alias("term_count"),
        )

    inline_fn = inline_outer if keep_empty else inline
    return runs_df.select(
        *as_columns(keep_cols), inline_fn(transform(run_ends, encode_run))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``term``, ``term_index``, ``doc_frequency`` and ``idf``. Save the table to reuse the vocabulary."""

    table: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        terms_col: str,
        size: int = DEFAULT_VOCABULARY_SIZE,
        min_doc_frequency: int = 1,
    ) -> Vocabulary:
        """Fit a vocabulary of the ``size`` most frequent terms, indexed from 0 with ties in code point order."""
        frequent_terms_df = compute_term_statistics(docs, terms_col).filter(
            col("doc_frequency") >= min_doc_frequency
        )
        vocabulary_df = top_k(
            frequent_terms_df, [desc("occurrences"), "term"], size
        ).select(
            "term",
            (col("place") - 1).alias("term_index"),
            "doc_frequency",
            inverse_document_frequency(col("doc_frequency"), docs.count()).alias("idf"),
        )
        return cls(materialize(vocabulary_df, "vocabulary"))

    def weigh(self, docs: DataFrame, key: str, terms_col: str) -> DataFrame:
        """Return one row per document and in-vocabulary term, with its ``term_count`` and TF-IDF ``weight``."""
        matched_df = lookup(
            compute_term_counts(docs, terms_col, [key]), self.table, ["term"], "inner"
        )
        weight = col("term_count") * col("idf")
        return matched_df.select(
            as_column(key),
            "term",
            "term_index",
            "term_count",
            "doc_frequency",
            weight.alias("weight"),
        )


def compute_hashed_tf_idf(
    docs: DataFrame, key: str, terms_col: str, num_buckets: int
) -> DataFrame:
    """Compute dense arrays of hashed term counts (``bucket_counts``) and TF-IDF ``weights`` for each document.

    The documents are scanned once and no terms are shuffled.
    """
    hashed_df = HashingTF(
        inputCol=terms_col, outputCol="_hashed", numFeatures=num_buckets
    ).transform(docs)
    counts = vector_to_array(col("_hashed")).cast("array<bigint>")
    counts_df = materialize(
        hashed_df.select(as_column(key), counts.alias("bucket_counts")), "bucket-counts"
    )

    exploded_df = counts_df.select(posexplode("bucket_counts").alias("bucket", "count"))
    idf_expr = inverse_document_frequency(count_if(col("count") > 0), count("*"))
    idf = [
        weight
        for _, weight in sorted(
            summarize(exploded_df, ["bucket"], {"idf": idf_expr}).collect()
        )
    ]
    return counts_df.withColumn(
        "weights",
        zip_with("bucket_counts", array_literal(idf, "double"), lambda n, w: n * w),
    )
