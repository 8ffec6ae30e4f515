"""Tests comparing the Aho-Corasick automaton and benchmark contamination scan with brute-force matching."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.automaton import AhoCorasickAutomaton
from tallyloom.llm.decontamination import BenchmarkIndex, find_contamination
from tallyloom.llm.ragged import RaggedArray, lengths_to_offsets
from tallyloom.plans import get_equivalent_sql
from tallyloom.sources.literals import create_literal_df
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_in_row_order,
    measure_peak_memory,
    generate_prose,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows

# Synthetic benchmark items: short, nested, duplicate and empty items, plus a suffix of the longest text.
BENCHMARK_ITEMS = [
    (10, "A, b; c d e f g h a B c!"),
    (9, "c d"),
    (9, "c d"),
    (2, "c d"),
    (3, "中文 한글"),
    (4, "x x x x x x x x x x x x"),
    (5, "One two"),
    (6, EDGE_CASE_TEXTS[-1][-400:]),
    (None, "another TEXT"),
    (7, "?!"),
    (8, None),
]


def summarize_matches(result_df) -> list[tuple]:
    records = collect_in_row_order(result_df, "n_words", "n_hit", "item_ids", "spans")
    return [(*fields, [span[:2] for span in spans]) for *fields, spans in records]


@pytest.mark.parametrize("seed", range(8))
def test_automaton_finds_all_occurrences(seed):
    rng = np.random.default_rng(seed)
    patterns = [rng.integers(1, 4, size).tolist() for size in rng.integers(1, 8, 40)]
    text = rng.integers(0 if seed % 2 else 1, 4, 96 * seed + seed % 3).tolist()
    automaton = AhoCorasickAutomaton(
        RaggedArray(
            np.concatenate(patterns),
            lengths_to_offsets([len(pattern) for pattern in patterns]),
        ),
        4,
    )
    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, automaton.accepting)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    ends, longest_match_states = automaton.find(np.array(text, np.int32))
    assert sorted(zip(*automaton.with_suffixes(ends, longest_match_states))) == sorted(
        expected
    )
    assert ends.tolist() == sorted({end for end, _ in expected})


def scan_with_memory_limit(
    limit_bytes: int, items: list[str], texts: list[str]
) -> list[list[str]]:
    """Return the matching item IDs for each text, asserting that peak scan memory stays below ``limit_bytes``."""
    index = BenchmarkIndex(
        pa.array(map(str, range(len(items)))), pa.array(items), window=10
    )
    empty_spans = pa.array(
        [[]] * len(texts),
        pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})),
    )
    columns = []
    assert (
        measure_peak_memory(
            lambda: columns.extend(index.scan(pa.array(texts), empty_spans))
        )
        < limit_bytes
    )
    return columns[-1].to_pylist()


def test_nested_items_do_not_inflate_memory_on_repetitive_text():
    n_words = 300_000
    item_ids = scan_with_memory_limit(
        150 * n_words, ["a " * size for size in range(1, 11)], ["a " * n_words]
    )
    assert item_ids == [list(map(str, range(10)))]


def test_shared_instruction_prefix_does_not_inflate_memory():
    instruction = generate_prose(5, 110)
    item_ids = scan_with_memory_limit(
        40 * 2**20,
        [f"{instruction} {item_id}" for item_id in range(500)],
        [instruction] * 100,
    )
    assert item_ids == [list(map(str, range(500)))] * 100


@pytest.mark.parametrize("automaton_bytes", [2**20, 200])
def test_edge_cases_match_reference_with_single_or_multiple_automata(
    spark, odd_docs, odd_rows, automaton_bytes
):
    benchmark_df = create_literal_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )
    result_df = find_contamination(
        odd_docs, benchmark_df, max_automaton_text_bytes=automaton_bytes
    )
    assert summarize_matches(result_df) == plain.contamination(
        [text for *_, text in odd_rows], BENCHMARK_ITEMS
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "Ünïcode 🎉: WHAT is   two-plus-two? Well... It is\nfour."
    docs_df = create_literal_df(spark, [(0, text)], "row_no int, body string")
    benchmark_df = create_literal_df(
        spark,
        [("sum", "What is two plus two", "it is four")],
        "name string, q string, a string",
    )
    result_df = find_contamination(
        docs_df, benchmark_df, text="body", item_id="name", item_texts=["q", "a"]
    )
    [(*_, item_ids, spans)] = summarize_matches(result_df)
    assert item_ids == ["sum"] and [text[start:end] for start, end in spans] == [
        "WHAT is   two-plus-two",
        "It is\nfour",
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = create_literal_df(
        spark,
        [(0, "alpha beta"), (1, "gamma"), (2, "beta gamma")],
        "row_no int, text string",
    )
    result_df = find_contamination(
        docs_df.coalesce(1),
        create_literal_df(spark, [(1, "beta gamma")], "item_id int, text string"),
    )
    assert collect_in_row_order(result_df, "contaminated") == [
        (False,),
        (False,),
        (True,),
    ]


def test_handles_empty_inputs(spark, odd_docs):
    benchmark_df = create_literal_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )
    assert find_contamination(odd_docs.limit(0), benchmark_df).isEmpty()
    assert set(
        collect_in_row_order(
            find_contamination(odd_docs, benchmark_df.limit(0)), "contaminated"
        )
    ) == {(False,)}


def test_query_counts_hits_and_hashes_item_ids(spark, data_dir, documents):
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").itertuples(index=False)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids, _) in zip(
            documents.index.tolist(), plain.contamination(documents.text, items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_query_matches_equivalent_sql(spark, data_dir, tmp_path):
    query = queries.benchmark_contamination
    for folder in (
        data_dir,
        write_corpus(
            tmp_path,
            documents=list(enumerate(EDGE_CASE_TEXTS[:-1])),
            benchmark=BENCHMARK_ITEMS,
        ),
    ):
        assert_matches_sql(query(spark, folder), get_equivalent_sql(query), folder)
