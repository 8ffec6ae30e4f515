"""Synthetic texts and tables for the corpus tests."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.sources.literals import to_struct_type
from tests.support import rows

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Syllables for two synthetic languages.
SYLLABLES = {"xa": "ka lo mi nu pa ri so".split(), "yb": "ød bé züg frä wek þy".split()}

CLASHING_NAMES = """
    score n_tokens n_words fingerprint component_id token_ids decoded spans item_ids contaminated kept lang_pred key
    label place row id copy task shard words start band license template hashes _0 _computed_score a.b
""".split()


def generate_prose(seed: int, n_words: int = 120, language: str = "xa") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    text = ""
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        text += word.capitalize() if not text or text[-2] == "." else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
    return text.rstrip(" ,.\n") + "."


def generate_junk_text(seed: int) -> str:
    """Generate low-quality text with symbol noise, uppercase exclamations or repeated words, chosen by seed."""
    words = generate_prose(seed, 60).split()
    return " ".join(
        [f"{word}###", f"{word.upper()}!!", f"{word} {word} {word}"][seed % 3]
        for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "One",
    "two  Words\n",
    "line\nline\n\n\n \n \nline\r\nLine\nline",
    "a b c d e f g h a b c d e f g h i j",
    "x " * 50,
    "İstanbul ΟΔΟΣ it's e\u0301 \u0301x ǅ 🎉🎉 中文 한글 ﬁ 1234 №5, end.",
    "no\xa0break \u2003 em \u3000wide \x85next \x1c\x00 nul\vtab\f",
    "a<|endoftext|> b\n\n<|endoftext|>\n<|ENDOFTEXT|>  <|startoftext|>.",
    "#*$%&|<> 100% !!! ... 42",
    "a" * 30_001,
    generate_prose(1, 220_000),
]


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the four input tables as Parquet and return the folder path. Rows may omit trailing columns."""
    for name, ddl in TABLES.items():
        schema = to_struct_type(ddl)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_in_row_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by ``row_no``."""
    return [
        row[1:]
        for row in sorted(rows(df.select("row_no", *columns)), key=lambda row: row[0])
    ]


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
