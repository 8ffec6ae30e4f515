"""A quality filter based on interpretable threshold rules learned from labelled documents.

Exact text statistics are computed first, and a fixed base filter rejects very short or highly repetitive texts. The
rest are classified by a decision list over ratios of these statistics, as a single Spark ``CASE WHEN`` expression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tallyloom.llm.batches import text_column, with_arrow_columns
from tallyloom.llm.decision_list import DecisionList, learn_decision_list
from tallyloom.llm.line_counts import count_lines
from tallyloom.llm.ragged import row_sums
from tallyloom.llm.training import SampleLimit, collect_sample, sample_labelled_docs

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maps each output column to the per-line count that it sums.
STATISTICS = {
    "n_words": "words",
    "word_chars": "word_chars",
    "n_symbols": "symbols",
    "n_dup_lines": "dup_lines",
    "n_repeat_words": "repeat_words",
    "n_stutters": "stutters",
    "n_upper": "upper",
    "n_digits": "digits",
    "n_stops": "stops",
    "n_exclamations": "exclamations",
    "n_other_marks": "other_marks",
}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the :data:`STATISTICS` columns and ``n_lines``, as defined by ``line_counts.count_lines``.

    A null or empty text counts as one line, with all other statistics 0.
    """

    def compute_statistics(texts: pa.Array) -> list[np.ndarray]:
        lines = count_lines(texts)
        sums = [
            row_sums(lines.counts[name], lines.per_text) for name in STATISTICS.values()
        ]
        return [*sums, np.diff(lines.per_text)]

    schema = ", ".join(f"{name} bigint" for name in [*STATISTICS, "n_lines"])
    return with_arrow_columns(docs, [text_column(text)], compute_statistics, schema)


def rule_features() -> dict[str, Column]:
    """Return the features available to the rules: ratios of the statistics, comparable across text lengths."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / greatest(denominator, lit(1))

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "other_marks_per_word": ratio("n_other_marks", "n_words"),
        "upper_case_share": ratio("n_upper", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "stutter_share": ratio("n_stutters", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
) -> DecisionList:
    """Learn a decision list from a sample of documents labelled 1 (keep) or 0 (drop), capped by ``sample_limit``.

    Nulls and other label values are ignored. With no labelled rows, the list is empty and keeps every document.
    """
    features = rule_features()
    sample = with_statistics(
        sample_labelled_docs(
            docs, labels, sample_limit, key=key, text=text, label=label
        )
    )
    targets, *values = (
        col.to_numpy()
        for col in collect_sample(sample.withColumns(features), "label", *features)
    )
    return learn_decision_list(dict(zip(features, values)), targets == 1)


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add or replace the statistics, ``base_failed``, ``kept`` and the matching learned ``rule``, if any.

    The base filter rejects texts with fewer than :data:`MIN_WORDS` words (including null and empty texts) or more
    than :data:`MAX_REPEAT_PERCENT` percent of their words in repeated windows, overriding the learned rules. No rows
    are dropped, and each is evaluated independently on its full text.
    """
    features = rule_features()
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return with_statistics(docs, text).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & rules.verdict(features),
            "rule": rules.deciding_rule(features),
        }
    )
