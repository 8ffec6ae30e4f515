"""Token budgets computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and the token count after
truncation to any context limit are derived from suffix sums over the histogram, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, explode, greatest, lit

from tallyloom.functions.values import array_literal
from tallyloom.llm.batches import text_column, with_arrow_columns
from tallyloom.llm.tokenizer import (
    ENCODING_CHUNK_BYTES,
    HuggingFaceEncoder,
    read_tokenizer,
    worker_encoder,
)
from tallyloom.operators.ordering import with_running_totals
from tallyloom.sources.literals import create_literal_df
from tallyloom.workspace import materialize


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the untruncated token count of each text. Null and empty texts count as 0."""
    definition = read_tokenizer(tokenizer_file)
    return with_arrow_columns(
        docs,
        [text_column(text)],
        lambda texts: [worker_encoder(HuggingFaceEncoder, definition).count(texts)],
        "n_tokens bigint",
        ENCODING_CHUNK_BYTES,
    )


def length_histogram(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Count documents (``n_docs``) per observed length (``n_tokens``) and materialize the result in the shared folder.

    All rows are counted, including duplicates, and only ``text`` is read. Empty input returns no rows.
    """
    lengths = with_token_counts(
        docs.select(text_column(text).alias("text")), tokenizer_file
    )
    return materialize(
        lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")), "length-histogram"
    )


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics, treating each row's length as the context limit.

    ``longer_docs`` and ``longer_tokens`` count the documents over the limit and their tokens. ``truncated_tokens`` is
    the corpus token count after truncation; ``total_docs`` and ``total_tokens`` are the untruncated totals. Up to the
    next length, each extra token of context retains ``longer_docs`` more tokens, so any limit can be interpolated.
    """
    weighted = histogram.select(
        "n_tokens", "n_docs", (col("n_tokens") * col("n_docs")).alias("tokens")
    )
    running_totals = with_running_totals(
        weighted, [], [desc("n_tokens")], ["n_docs", "tokens"]
    )
    dropped_tokens = col("tokens_before") - col("n_tokens") * col("n_docs_before")
    return running_totals.select(
        "n_tokens",
        "n_docs",
        col("n_docs_before").alias("longer_docs"),
        col("tokens_before").alias("longer_tokens"),
        (col("tokens_total") - dropped_tokens).alias("truncated_tokens"),
        col("n_docs_total").alias("total_docs"),
        col("tokens_total").alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the truncated document count, retained token count and totals for each distinct ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limits_df = create_literal_df(
        histogram.sparkSession,
        [(limit, 0) for limit in limits],
        "n_tokens bigint, n_docs bigint",
    )
    padded = (
        histogram.unionByName(limits_df)
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    totals = with_suffix_sums(padded).join(limits_df, "n_tokens", "left_semi")
    return totals.drop("n_docs", "longer_tokens").withColumnRenamed(
        "n_tokens", "context_limit"
    )


def quantiles_reached(probabilities: Sequence[float]) -> Column:
    """Return an array of the ``probabilities`` whose quantile equals the length in a :func:`with_suffix_sums` row.

    The quantile for ``p`` is the smallest length that covers at least a fraction ``p`` of the documents, and at least
    one document (the nearest-rank method).
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("shares lie between 0 and 1")
    cumulative_docs = col("total_docs") - col("longer_docs")

    def matches_quantile(probability: Column) -> Column:
        rank = greatest(
            ceil(probability.cast("decimal(13, 12)") * col("total_docs")), lit(1)
        )
        return rank.between(cumulative_docs - col("n_docs") + 1, cumulative_docs)

    return F.filter(
        array_literal([float(probability) for probability in probabilities], "double"),
        matches_quantile,
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact quantile (``n_tokens``) for each probability (``share``). An empty corpus returns no rows."""
    return with_suffix_sums(histogram).select(
        explode(quantiles_reached(probabilities)).alias("share"), "n_tokens"
    )
