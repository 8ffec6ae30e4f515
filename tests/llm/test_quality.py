"""Test the quality rules and line classifier: text statistics, model fitting and held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyloom.llm import crf, line_quality, quality_rules, queries
from tallyloom.llm.decision_list import DecisionList, learn_decision_list
from tallyloom.llm.training import (
    SampleLimit,
    collect_sample,
    held_out,
    sample_labelled_docs,
)
from tallyloom.sources.literals import create_literal_df
from tests.llm import plain
from tests.llm.samples import (
    collect_in_row_order,
    generate_junk_text,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows, to_indexed_pandas, rows

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
EXAMPLES = [
    (
        doc_id,
        generate_prose(doc_id) if doc_id % 4 else generate_junk_text(doc_id),
        int(doc_id % 4 > 0),
    )
    for doc_id in range(200)
]


@pytest.fixture(scope="module")
def labelled(spark):
    return create_literal_df(spark, EXAMPLES, "doc_id bigint, text string, quality int")


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    def sample_texts(docs, limit):
        sample = sample_labelled_docs(
            docs, labelled, limit, key="doc_id", text="text", label="quality"
        )
        return collect_sample(sample, "text")[0].to_pylist()

    row_limited = sample_texts(labelled, SampleLimit(rows=30))
    assert (
        len(row_limited) == 30
        and sample_texts(labelled.union(labelled).repartition(7), SampleLimit(rows=30))
        == row_limited
    )
    byte_limited = sample_texts(labelled, SampleLimit(rows=30, text_bytes=5000))
    assert 4000 < sum(map(len, byte_limited)) <= 5000 and set(byte_limited) < set(
        row_limited
    )


def test_sequential_covering_recovers_noisy_rule_as_spark_expression(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.random((3, 3000))
    true_labels = ~(((a > 0.6) & (b <= 0.4)) | (c > 0.9))
    model = learn_decision_list(
        {"a": a, "b": b, "c": c}, true_labels ^ (rng.random(3000) < 0.03)
    )
    assert 2 <= len(model.rules) <= 4 and model.default
    df = create_literal_df(
        spark,
        zip(a, b, c, true_labels.tolist()),
        "a double, b double, c double, truth boolean",
    )
    assert (
        df.where(
            model.verdict({name: col(name) for name in "abc"}) != col("truth")
        ).count()
        < 30
    )


@pytest.mark.parametrize("labels", [[], [True], [False] * 9, [True, False] * 20])
def test_constant_feature_yields_no_rules(labels):
    model = learn_decision_list({"a": np.ones(len(labels))}, np.array(labels, bool))
    assert model == DecisionList((), default=any(labels) or not labels)


def test_rule_query_computes_exact_statistics_and_detects_held_out_junk(
    spark, data_dir, documents
):
    result = to_indexed_pandas(queries.quality_rule_verdicts(spark, data_dir), "doc_id")
    assert list(result[STATISTIC_COLUMNS].itertuples(index=False)) == [
        plain.compute_text_statistics(text) for text in documents.text
    ]
    assert result.base_failed.equals(
        (result.n_words < 20) | (100 * result.n_repeat_words > 30 * result.n_words)
    )
    assert not result.kept[result.base_failed].any()
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.index]
    eval_mask = ~result.base_failed & documents.quality.notna() & np.array(is_held_out)
    assert (result.kept[eval_mask] == documents.quality[eval_mask]).mean() >= 0.97


def test_rules_handle_edge_case_rows_and_null_labels(odd_docs, odd_rows, labelled):
    rules = quality_rules.learn_quality_rules(
        odd_docs, labelled.withColumn("quality", lit(None))
    )
    expected = [plain.compute_text_statistics(text) for *_, text in odd_rows]
    actual = collect_in_row_order(
        quality_rules.apply_quality_rules(odd_docs, rules), *STATISTIC_COLUMNS, "kept"
    )
    assert actual == [
        (*row, row[0] >= 20 and 100 * row[4] <= 30 * row[0]) for row in expected
    ]
    assert quality_rules.apply_quality_rules(odd_docs.limit(0), rules).isEmpty()


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_offsets = np.array([0, 1, 8, 10, 15])
    scores = rng.normal(0, 2, 15)
    transitions = rng.normal(0, 2, (2, 2))
    expected_marginals, expected_log_partition = [], 0
    for start, end in pairwise(chain_offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            paths @ scores[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(weights @ paths / weights.sum())
        expected_log_partition += np.log(weights.sum())
    pair_marginals, log_partition = crf.forward_backward(
        scores, transitions, chain_offsets
    )
    assert np.allclose(
        pair_marginals[:, 1].sum(axis=0), expected_marginals
    ) and np.isclose(log_partition, expected_log_partition)


def test_crf_learns_from_features_of_both_neighbours():
    signal = np.random.default_rng(0).normal(size=(100, 12))
    chain_offsets = np.arange(0, 1201, 12)
    padded = np.pad(signal, [(0, 0), (1, 1)])
    labels = (padded[:, :-2] - 2 * padded[:, 2:] > 0).ravel()
    features = signal.reshape(-1, 1)
    marginals = crf.fit_crf(features, chain_offsets, labels, penalty=0.1).marginals(
        features, chain_offsets
    )
    assert ((marginals > 0.5) == labels).mean() > 0.97


def test_lines_are_scored_individually_and_weighted_by_length(spark, labelled):
    good_line = generate_prose(900, 60).replace("\n", " ")
    bad_line = generate_junk_text(903).replace("\n", " ")
    mixed_docs = [
        (
            n,
            f"{generate_prose(n + 1000, 9)}\n{text}\n{generate_prose(n + 2000, 9)}",
            label,
        )
        for n, text, label in EXAMPLES
    ]
    model = line_quality.fit_line_quality(
        create_literal_df(spark, mixed_docs, labelled.schema), labelled
    )
    lines = [good_line, bad_line, "", generate_prose(901, 30).replace("\n", " ")]
    scored = line_quality.score_quality(
        create_literal_df(spark, [("\n".join(lines),)], "text string"), model
    ).first()
    assert [round(scored.line_scores[index]) for index in (0, 1, 3)] == [1, 0, 1]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert scored.good_share == pytest.approx(
        np.average(scored.line_scores, weights=lengths), abs=1e-6
    )


@pytest.mark.parametrize("condition", ["true", "false", "quality = 1"])
def test_classifier_fits_and_scores_edge_case_rows_with_any_labels(
    odd_docs, odd_rows, labelled, condition
):
    model = line_quality.fit_line_quality(odd_docs, labelled.where(condition))
    scored = collect_in_row_order(
        line_quality.score_quality(odd_docs, model), "score", "line_scores"
    )
    for (score, line_scores), (*_, text) in zip(scored, odd_rows, strict=True):
        assert len(line_scores) == (text or "").count("\n") + 1
        assert (0 < score < 1) if plain.words(text) else score == 0
        assert score >= 0.5 or score == 0 or condition == "true"
    assert line_quality.score_quality(odd_docs.limit(0), model).isEmpty()


def test_classifier_query_is_accurate_on_held_out_documents(spark, data_dir, documents):
    result = to_indexed_pandas(queries.line_quality_scores(spark, data_dir), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in documents.index
    ]
    assert (result.predicted == (result.score >= 0.3)).all()
    eval_mask = result.held_out & documents.quality.notna()
    assert (result.predicted[eval_mask] == documents.quality[eval_mask]).mean() >= 0.97


def test_held_out_labels_do_not_affect_results(spark, labelled, tmp_path_factory):
    original_labels = rows(labelled.select("doc_id", "quality"))
    flipped_labels = rows(
        labelled.select(
            "doc_id", when(held_out(), 1 - col("quality")).otherwise(col("quality"))
        )
    )
    docs = [row[:2] for row in EXAMPLES]
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels)
        for labels in (original_labels, flipped_labels)
    ]
    for query in (queries.line_quality_scores, queries.quality_rule_verdicts):
        assert_rows(query(spark, corpus_dirs[0]), rows(query(spark, corpus_dirs[1])))
