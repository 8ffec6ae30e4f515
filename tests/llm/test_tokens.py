"""Test token encoding, decoding and counting against the Hugging Face tokenizers library."""

from __future__ import annotations

import functools
import hashlib
import json
import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyloom.llm import bpe, queries, token_counts
from tallyloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyloom.llm.tokenizer import HuggingFaceEncoder, read_tokenizer
from tallyloom.sources.literals import create_literal_df
from tests.llm.samples import collect_in_row_order
from tests.support import assert_rows, get_executed_plan, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\u3000",
    ".",
    ",",
    "'s",
    "'",
    "the",
    "É",
    "\u0301",
    "İ",
    "Σ",
    "7",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<"]) | st.text(max_size=4),
    max_size=12,
).map("".join)


@functools.cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(file))


@functools.cache
def encoder(kind: type, file: str):
    return kind(read_tokenizer(file))


def expected_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("kind", [bpe.TrieCodec, HuggingFaceEncoder])
@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=250, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_for_arbitrary_text(kind, file, texts):
    assert encoder(kind, file).encode(
        pa.array(texts)
    ).to_lists().to_pylist() == expected_ids(library(file), texts)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_reference_for_low_code_points_inside_words(file):
    texts = [
        "x {0} a{0}\n{0}{0}b. a{0}!? a{0}'s".format(chr(code_point))
        for code_point in range(0x600)
    ]
    encoded = encoder(bpe.TrieCodec, file).encode(pa.array(texts))
    assert encoded.to_lists().to_pylist() == expected_ids(library(file), texts)


@pytest.mark.parametrize("seed", range(12))
def test_trie_respects_merge_order_with_ties_and_unreachable_tokens(seed):
    rng = np.random.default_rng(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = map(
            str, rng.choice([token for token in tokens if len(token) < 4], 2)
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    tokenizer = Tokenizer(
        models.BPE({token: id_ for id_, token in enumerate(tokens)}, merges)
    )
    words = [
        "".join(letters) for size in range(11) for letters in product("ab", repeat=size)
    ] + ["acb", "c"]
    codec = bpe.TrieCodec(tokenizer.to_str())
    assert codec.encode(pa.array(words)).to_lists().to_pylist() == expected_ids(
        tokenizer, words
    )


def test_cross_word_tokenizer_encodes_full_text_and_ignores_truncation():
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one two,\nthree four.", ""]
    expected = expected_ids(tokenizer, texts)
    tokenizer.enable_truncation(2)
    for encoder_cls in (HuggingFaceEncoder, bpe.TrieCodec):
        assert (
            encoder_cls(tokenizer.to_str())
            .encode(pa.array(texts))
            .to_lists()
            .to_pylist()
            == expected
        )


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encodes_and_decodes_edge_case_rows(odd_docs, odd_rows, file):
    ids = expected_ids(library(file), [text for *_, text in odd_rows])
    expected = list(
        zip(ids, library(file).decode_batch(ids, skip_special_tokens=False))
    )
    assert (
        collect_in_row_order(
            bpe.decode(bpe.encode(odd_docs, file), file), "token_ids", "decoded"
        )
        == expected
    )
    assert bpe.round_trip(odd_docs.limit(0), file).count() == 0
    if file == BYTE_TOKENIZER:
        assert [decoded for _, decoded in expected] == [
            text or "" for *_, text in odd_rows
        ]


def test_decoding_skips_null_and_unknown_ids(spark):
    df = create_literal_df(
        spark,
        [(0, None), (1, [320, None, -7, 2**40, 49407])],
        "row_no int, token_ids array<bigint>",
    )
    assert collect_in_row_order(bpe.decode(df, WORD_TOKENIZER), "decoded") == [
        ("",),
        ("a</w> <|endoftext|>",),
    ]


def test_unsupported_options_fail_fast(odd_docs, tmp_path):
    config = json.loads(read_tokenizer(WORD_TOKENIZER))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(odd_docs, str(tmp_path / "dropout.json"))


def test_round_trip_query_digests_match_reference_ids_and_text(
    spark, data_dir, documents
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ids = expected_ids(library(WORD_TOKENIZER), documents.text)
    decoded = library(WORD_TOKENIZER).decode_batch(ids, skip_special_tokens=False)
    id_strings = (" ".join(map(str, row)) for row in ids)
    expected = zip(
        documents.index.tolist(),
        map(len, ids),
        map(sha256_hex, id_strings),
        map(sha256_hex, decoded),
    )
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_histogram_query_reports_totals_quantiles_and_truncated_totals(
    spark, data_dir, documents
):
    lengths = np.sort(
        [len(ids) for ids in expected_ids(library(BYTE_TOKENIZER), documents.text)]
    )
    quantiles = {
        q: lengths[math.ceil(round(q * len(lengths), 6)) - 1]
        for q in queries.LENGTH_QUANTILES
    }
    expected = []
    for length, count in Counter(lengths.tolist()).items():
        longer_lengths, matching_quantiles = lengths[lengths > length], [
            q for q in quantiles if quantiles[q] == length
        ]
        token_totals = [
            int(values.sum())
            for values in (longer_lengths, np.minimum(lengths, length))
        ]
        expected.append(
            (
                length,
                count,
                len(longer_lengths),
                *token_totals,
                len(lengths),
                int(lengths.sum()),
                matching_quantiles,
            )
        )
    assert_rows(queries.token_length_histogram(spark, data_dir), expected)


def test_truncated_totals_and_quantiles_for_edge_case_rows(
    odd_docs, odd_rows, either_scale
):
    lengths = sorted(
        map(len, expected_ids(library(BYTE_TOKENIZER), [text for *_, text in odd_rows]))
    )
    histogram = token_counts.length_histogram(odd_docs, BYTE_TOKENIZER)
    limits = [0, 1, 4, 4, 1000, 10**9]
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(limits)
    ]
    assert_rows(token_counts.truncated_totals(histogram, limits), expected)
    median = lengths[(len(lengths) - 1) // 2]
    assert_rows(
        token_counts.length_quantiles(histogram, [0, 0.5, 1]),
        [(0.0, 0), (0.5, median), (1.0, lengths[-1])],
    )


def test_empty_corpus_has_no_quantiles_and_zero_totals(odd_docs):
    histogram = token_counts.length_histogram(odd_docs.limit(0), BYTE_TOKENIZER)
    assert rows(token_counts.length_quantiles(histogram, [0.5])) == []
    assert rows(token_counts.truncated_totals(histogram, [8])) == [(8, 0, 0, 0, 0)]


def test_token_count_filter_encodes_once_and_reads_only_text_column(spark, data_dir):
    counts_df = token_counts.with_token_counts(
        queries.load_table(spark, data_dir, "documents"), BYTE_TOKENIZER
    )
    plan = get_executed_plan(counts_df.filter("n_tokens > 5").select("n_tokens"))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "struct<text:string>" in plan
    )
