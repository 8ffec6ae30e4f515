"""Tests for tagging, using a brute-force regex search as the reference."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from tallyloom.operators.tagging import Tagger, compute_tag_frequencies
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows

DICTIONARY = [
    *[
        ("SQL", "sql"),
        ("SQL", "mssql"),
        ("Server", "mssql"),
        ("Server", "sql server"),
        ("R", "r"),
        ("Plus", "++"),
    ],
    *[
        ("Power BI", "power bi"),
        ("Tests", "a/b test"),
        (".NET", ".net"),
        ("Café", "CAFÉ"),
        ("Odd", "(a|b)* \\E$"),
    ],
]
FRAGMENTS = [
    "SQL",
    "ms",
    "server",
    "R",
    "Power",
    "bi",
    "A/B",
    "test",
    ".net",
    "café",
    "++",
    "(a|b)* \\e$",
    "é",
    "_",
    "7",
]


def expected_labels(text: str | None) -> list[str]:
    def build_pattern(term: str) -> str:
        return r"(?<!\w)" + r"\s+".join(map(re.escape, term.split())) + r"(?!\w)"

    return sorted(
        {
            label
            for label, term in DICTIONARY
            if re.search(build_pattern(term), text or "", re.IGNORECASE)
        }
    )


@pytest.mark.parametrize("max_inline_terms", [1000, 2], ids=["inline", "joined"])
def test_terms_match_on_word_boundaries(spark, max_inline_terms):
    rng = random.Random(0)
    separators = ["", " ", " ", "\xa0\n", "-"]
    texts = [
        None,
        "",
        *(
            "".join(rng.choice(FRAGMENTS) + rng.choice(separators) for _ in range(9))
            for _ in range(600)
        ),
    ]
    terms_df = create_literal_df(
        spark, [*DICTIONARY, ("Blank", " "), (None, "sql")], "label string, term string"
    )
    tagger = Tagger(terms_df, "label", "term", max_inline_terms)
    tagged_df = tagger.tag(
        create_literal_df(spark, enumerate(texts), "id int, text string"),
        "id",
        col("text"),
        "labels",
    )
    assert_rows(
        tagged_df, [(i, text, expected_labels(text)) for i, text in enumerate(texts)]
    )


def test_tag_frequency_is_percentage_of_all_rows(spark):
    tagged_df = create_literal_df(
        spark, zip([["a", "b"], ["a"], [], []]), "tags array<string>"
    )
    assert_rows(
        compute_tag_frequencies(tagged_df, "tags", "tag"),
        [("a", 2, 50.0), ("b", 1, 25.0)],
    )
