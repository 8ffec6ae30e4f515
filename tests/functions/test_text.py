"""Tests for string, column name, tokenization and HTML functions."""

from __future__ import annotations

import html
import random
import re
import time

import pytest
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql.functions import length

from tallyloom.functions import tokens
from tallyloom.functions.markup import (
    MARKUP_PATTERN,
    decode_entities,
    has_rare_references,
    extract_visible_text,
)
from tallyloom.functions.names import require_distinct_names, snake_case
from tallyloom.sources.literals import create_literal_df
from tests.support import evaluate, rows

TEXTS = [
    "",
    " ",
    "\t o'neil SMITH-jones\xa0",
    "b2b  ÉMILE_zola ",
    "🎉a",
    " The cat, THE hat\n\n",
    "a.b.c",
    "aaa",
]


def test_snake_case_splits_only_at_capitals_and_digits():
    names = [
        "AddressLine1",
        "AccountID",
        "rowguid",
        "jobId",
        "HTMLPage",
        "Line12B",
        "job_id",
    ]
    expected = [
        "address_line_1",
        "account_id",
        "rowguid",
        "job_id",
        "htmlpage",
        "line_12_b",
        "job_id",
    ]
    assert list(map(snake_case, names)) == expected
    with pytest.raises(ValueError, match="collide: id"):
        require_distinct_names(["ID", "id", "name"])


@pytest.mark.parametrize(
    ("transformer", "ours"),
    [
        (Tokenizer, tokens.plain_tokens),
        (RegexTokenizer, tokens.terms),
        (
            lambda: RegexTokenizer(pattern=r"\W"),
            lambda text: tokens.pattern_tokens(text, r"\W", gaps=True),
        ),
        (lambda: RegexTokenizer(pattern=r"\w+", gaps=False), tokens.pattern_tokens),
    ],
)
def test_tokenizers_match_spark_ml(spark, transformer, ours):
    df = create_literal_df(spark, zip(TEXTS), "text string")
    comparison_df = (
        transformer()
        .setInputCol("text")
        .setOutputCol("theirs")
        .transform(df)
        .select("theirs", ours("text"))
    )
    assert all(expected == actual for expected, actual in rows(comparison_df))


@pytest.mark.parametrize(
    ("transformer", "ours"),
    [
        (StopWordsRemover, tokens.without_stop_words),
        (
            lambda: StopWordsRemover(stopWords=["The"], caseSensitive=True),
            lambda words: tokens.without_stop_words(
                words, ["The"], case_sensitive=True
            ),
        ),
        (lambda: NGram(n=1), lambda words: tokens.ngrams(words, 1)),
        (lambda: NGram(n=3), lambda words: tokens.ngrams(words, 3)),
    ],
)
def test_stop_word_removal_and_ngrams_match_spark_ml(spark, transformer, ours):
    df = create_literal_df(spark, zip(map(str.split, TEXTS)), "words array<string>")
    comparison_df = (
        transformer()
        .setInputCol("words")
        .setOutputCol("theirs")
        .transform(df)
        .select("theirs", ours("words"))
    )
    assert all(expected == actual for expected, actual in rows(comparison_df))


def test_extract_visible_text_strips_markup_and_decodes_entities_once(spark):
    expected_by_html = {
        "<P class='a'>x</p><!-- <b>hidden</b> -->y": "xy",
        "<SCRIPT>if (a<b) write('</p>')</Script >z<style>p {}</style>": "z",
        "<scripted>kept</scripted>": "kept",
        "1 < 2 <3 and <b never closed": "1 < 2 <3 and <b never closed",
        "&lt;b&gt; &amp;lt; &#233;&#x1F389;&hellip;&nbsp;&unknown; R&D": "<b> &lt; é🎉…\xa0&unknown; R&D",
        None: None,
    }
    assert evaluate(spark, extract_visible_text("x"), expected_by_html) == list(
        expected_by_html.values()
    )
    assert evaluate(spark, extract_visible_text("x", " "), ["<li>a</li><li>b"]) == [
        " a  b"
    ]


def test_extract_visible_text_matches_reference_implementation_on_random_markup(spark):
    fragments = """<!-- --> <!- <script> </script> <STYLE </style > < <b> - & ; # &amp; &lt &eac ute; &e &#65; &#0;
        &#x1F389; &#150; &#xD800; &#13; &#9 &#x &notit; cript a é""".split() + [
        " "
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    assert evaluate(spark, extract_visible_text("x"), texts) == [
        html.unescape(re.sub(MARKUP_PATTERN, "", text)) for text in texts
    ]


def test_numeric_reference_decoding_matches_html_unescape(spark):
    code_points = [*range(0x400), *range(0x400, 0x20100, 13)]
    references = [
        template.format(code_point)
        for code_point in code_points
        for template in ("&#{};", "&#x{:X};", "&#X0{:x};")
    ]
    assert evaluate(spark, decode_entities("x"), references) == list(
        map(html.unescape, references)
    )


def test_decodes_very_long_numeric_references(spark):
    assert evaluate(
        spark, extract_visible_text("x"), [f"a&#{'9' * 5000};b&#{'0' * 5000}65;"]
    ) == ["a\ufffdbA"]


def test_only_rare_references_require_python_fallback(spark):
    texts = ["R&D &amp; &pound;5 &#233; &#x1F389; & more", "&Alpha;", "&amp", "&#150;"]
    assert evaluate(spark, has_rare_references("x"), texts) == [False, True, True, True]


@pytest.mark.parametrize("piece", ["<a", "<!-- >", "<script>", "<style >", "&", "&#1"])
def test_processes_one_megabyte_of_unclosed_markup_within_time_limit(spark, piece):
    evaluate(spark, extract_visible_text("x"), ["warm up"])
    start_time = time.perf_counter()
    evaluate(spark, length(extract_visible_text("x")), [piece * (2**20 // len(piece))])
    assert time.perf_counter() - start_time < 10
