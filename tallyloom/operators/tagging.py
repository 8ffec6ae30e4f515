"""Dictionary-based text tagging with literal terms.

Matching is case-insensitive, and a match must not be adjacent to a letter, digit or underscore. A space in a term
matches any run of whitespace. A text can only match if it contains the term's longest word, called the anchor, so
each text is tokenized once and a term's regex is evaluated only on texts that contain its anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
)

from tallyloom.functions.names import as_column
from tallyloom.functions.strings import NON_WORD_RUN, WORD_CHARACTER
from tallyloom.functions.values import array_literal, map_values
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.columns import with_column_evaluated_once
from tallyloom.operators.joins import lookup, salted_join
from tallyloom.workspace import materialize

# Dictionaries up to this size are inlined in the query plan to avoid a shuffle. Larger ones are joined on the anchor.
MAX_INLINE_TERMS = 1000


class Tagger:
    """Tags text using a dictionary with a ``label`` and a ``term`` column. A term may map to multiple labels."""

    def __init__(
        self,
        dictionary: DataFrame,
        label: str,
        term: str,
        max_inline_terms: int = MAX_INLINE_TERMS,
    ):
        entries_df = dictionary.select(
            as_column(label).alias("label"), lower(as_column(term)).alias("term")
        )
        self._terms = _with_patterns(
            entries_df.filter(col("label").isNotNull() & (trim("term") != ""))
        )
        term_rows = self._terms.limit(max_inline_terms + 1).collect()
        self._inline = (
            _inline_labels(term_rows) if len(term_rows) <= max_inline_terms else None
        )

    def tag(self, df: DataFrame, key: str, text: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with each text's sorted, distinct labels (empty for null text). ``key`` must be unique."""
        lowercased_df = with_column_evaluated_once(df, "_text", lower(text))
        if self._inline is None:
            return self._tag_by_join(
                materialize(lowercased_df, "texts"), key, output_col
            )
        return lowercased_df.withColumn(output_col, self._inline).drop("_text")

    def _tag_by_join(
        self, lowercased_df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        tokens_df = lowercased_df.select(
            as_column(key),
            explode(array_distinct(_words(col("_text")))).alias("anchor"),
        )
        anchor_matches_df = salted_join(tokens_df, self._terms, ["anchor"])
        candidates_df = summarize(
            anchor_matches_df,
            [key],
            {"_entries": collect_list(struct(*self._terms.columns))},
        )

        def matches_text(entry: Column) -> Column:
            return (entry["term"] == entry["anchor"]) | regexp_like(
                "_text", entry["pattern"]
            )

        tagged_df = lookup(lowercased_df, candidates_df, [key]).withColumn(
            output_col, _distinct_labels(F.filter("_entries", matches_text))
        )
        return tagged_df.drop("_text", "_entries")


def _words(text: Column) -> Column:
    """Tokenize text into words plus an empty token, the anchor for terms without word characters such as ``++``."""
    return split(concat(text, lit(" ")), NON_WORD_RUN)


def _with_patterns(terms_df: DataFrame) -> DataFrame:
    words_with_length = transform(
        _words(col("term")), lambda word: struct(length(word), word.alias("word"))
    )
    escaped = regexp_replace("term", r"\p{Punct}", r"\\$0")
    prefix = regexp_extract(escaped, "^[^ ]*", 0)
    suffix = regexp_replace(regexp_replace(escaped, "^[^ ]*", ""), " +", r"\\s+")
    # A literal prefix lets the regex engine skip ahead, so the left-boundary lookbehind is placed after it.
    pattern = concat(
        lit("(?U)"),
        prefix,
        lit(f"(?<!{WORD_CHARACTER}"),
        prefix,
        lit(")"),
        suffix,
        lit(f"(?!{WORD_CHARACTER})"),
    )
    return terms_df.select(
        "label",
        "term",
        array_max(words_with_length)["word"].alias("anchor"),
        pattern.alias("pattern"),
    )


def _distinct_labels(entries: Column) -> Column:
    return coalesce(sort_array(array_distinct(entries["label"])), array())


def _inline_labels(entries: Sequence[Row]) -> Column:
    """Build an expression that returns the labels matching ``_text``, with the dictionary inlined as a literal.

    Each regex is a separate literal, so Spark compiles it once. Terms equal to their anchor need no regex.
    """
    patterns = sorted(
        {entry.pattern for entry in entries if entry.term != entry.anchor}
    )
    entries_by_anchor = defaultdict(list)
    for entry in entries:
        pattern_no = (
            None if entry.term == entry.anchor else patterns.index(entry.pattern)
        )
        entries_by_anchor[entry.anchor].append(
            {"label": entry.label, "pattern_no": pattern_no}
        )

    def matches_text(entry: Column) -> Column:
        match_exprs = {
            index: col("_text").rlike(pattern) for index, pattern in enumerate(patterns)
        }
        return map_values(entry["pattern_no"], {None: True} | match_exprs)

    anchors = array_literal(entries_by_anchor, "string")
    entry_lists = array_literal(
        entries_by_anchor.values(), "array<struct<label: string, pattern_no: int>>"
    )
    anchor_map = map_from_arrays(anchors, entry_lists)
    candidates = flatten(
        transform(
            array_intersect(_words(col("_text")), anchors),
            lambda word: anchor_map[word],
        )
    )
    return _distinct_labels(F.filter(candidates, matches_text))


def compute_tag_frequencies(
    tagged_df: DataFrame, tags_col: str, label: str
) -> DataFrame:
    """Return each label's row count (``rows``) and its ``percent`` of all rows, including untagged ones."""
    counts_df = summarize(
        tagged_df.select(explode(as_column(tags_col)).alias(label)),
        [label],
        {"rows": count("*")},
    )
    return counts_df.withColumn(
        "percent", 100.0 * col("rows") / tagged_df.agg(count("*")).scalar()
    )
