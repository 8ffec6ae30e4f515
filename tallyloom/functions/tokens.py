"""Tokenization, stop word removal and n-grams as array column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    when,
    zip_with,
)

from tallyloom.functions.names import ColumnLike, as_column


def plain_tokens(text: ColumnLike) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    As in Spark ML's ``Tokenizer``, only trailing empty tokens are dropped, and an empty string yields one empty token.
    """
    column = as_column(text)
    tokens = split(rtrim(lower(column), lit(" \t\n\v\f\r")), r"\s")
    return when(column.rlike(r"\A\s++\z"), array()).otherwise(tokens)


def pattern_tokens(
    text: ColumnLike,
    pattern: str = r"\w+",
    *,
    gaps: bool = False,
    keep_case: bool = False,
) -> Column:
    """Return the matches of ``pattern`` or, with ``gaps``, the non-empty tokens between them.

    The text is lowercased first unless ``keep_case`` is set.
    """
    normalized = as_column(text) if keep_case else lower(as_column(text))
    if gaps:
        return array_remove(split(normalized, pattern), "")
    return regexp_extract_all(normalized, lit(pattern), 0)


def terms(text: ColumnLike, *, keep_case: bool = False) -> Column:
    """Split on ASCII whitespace into non-empty tokens, lowercased by default. Null text yields an empty array."""
    return pattern_tokens(
        coalesce(as_column(text), lit("")), r"\s+", gaps=True, keep_case=keep_case
    )


def count_token(tokens: ColumnLike, token: str) -> Column:
    """Count the occurrences of ``token`` in the array."""
    return array_size(as_column(tokens)) - array_size(
        array_remove(as_column(tokens), token)
    )


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def without_stop_words(
    tokens: ColumnLike,
    stop_words: Iterable[str] | None = None,
    *,
    case_sensitive: bool = False,
) -> Column:
    """Remove stop words (English by default), preserving token order and duplicates."""
    words = english_stop_words() if stop_words is None else list(stop_words)
    if case_sensitive:
        return F.filter(as_column(tokens), lambda token: ~token.isin(words))
    return F.filter(
        as_column(tokens),
        lambda token: ~lower(token).isin([word.lower() for word in words]),
    )


def ngrams(tokens: ColumnLike, n: int = 2) -> Column:
    """Return all n-grams as space-separated strings. Pass a precomputed token column."""
    if n < 1:
        raise ValueError("n must be at least 1")
    column = as_column(tokens)
    count = greatest(array_size(column) - (n - 1), lit(0))
    grams = F.slice(column, 1, count)
    for start in range(2, n + 1):
        grams = zip_with(
            grams,
            F.slice(column, start, count),
            lambda gram, token: concat(gram, lit(" "), token),
        )
    return grams
