"""Tests for language identification features, training, calibration and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyloom.llm import ftrl, language_id, queries
from tallyloom.llm.optimisers import softmax
from tallyloom.llm.training import SampleLimit, held_out
from tallyloom.sources.literals import create_literal_df
from tests.llm import plain
from tests.llm.samples import collect_in_row_order, generate_prose, write_corpus
from tests.support import assert_rows, to_indexed_pandas, rows


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["yb" if doc_id % 25 == 0 else "xa" for doc_id in range(500)]
    examples = [
        (doc_id, generate_prose(doc_id, 30, language), language)
        for doc_id, language in enumerate(languages)
    ]
    return create_literal_df(spark, examples, "doc_id bigint, text string, lang string")


@pytest.mark.parametrize("copies", [1, 6000])
def test_ngrams_are_counted_per_text(copies):
    ngrams = language_id.Ngrams.of(pa.array(["Abab, É 12 ab!", None, "ba"] * copies))
    for counts, normalized_text in zip(
        np.split(ngrams.counts, ngrams.per_text[1:-1])[-3:],
        [" abab é ab ", " ", " ba "],
    ):
        expected = Counter(
            ngram
            for size in (1, 2, 3)
            for ngram in plain.sliding_windows(normalized_text, size)
        )
        assert sorted(counts) == sorted(expected.values())
    assert ngrams.has_letter.tolist() == [True, False, True] * copies


def test_document_frequencies_cover_all_rows(spark):
    texts_df = create_literal_df(
        spark, [("q q q",)] * 3 + [("z",)] * 96, "text string"
    ).repartition(5)
    idf = language_id.inverse_document_frequencies(texts_df)
    assert np.allclose(np.unique(idf), 1 + np.log(100 / np.array([100, 97, 4, 1])))


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        (np.array([label, rng.integers(3, 900)]), np.ones(2), label)
        for label in rng.integers(0, 3, 900)
    ]
    weights = ftrl.fit_ftrl(examples, 900, 3, ftrl.FtrlSettings(l1=1.5))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


@pytest.mark.parametrize("exaggeration", [0.25, 3.0])
def test_fit_temperature_recovers_logit_scale(exaggeration):
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert ftrl.fit_temperature(exaggeration * logits, labels) == pytest.approx(
        exaggeration, rel=0.05
    )


def test_small_training_sample_includes_rare_language(labelled):
    model = language_id.fit_language_model(labelled, bound=SampleLimit(rows=30))
    assert (
        language_id.identify_languages(labelled, model)
        .where("lang_pred != lang")
        .isEmpty()
    )


def test_training_and_prediction_handle_edge_case_rows(odd_docs, odd_rows, labelled):
    edge_case_df = odd_docs.withColumn("lang", when(col("row_no") % 2 == 1, "xa"))
    model = language_id.fit_language_model(
        edge_case_df.unionByName(labelled, allowMissingColumns=True)
    )
    predictions = collect_in_row_order(
        language_id.identify_languages(edge_case_df, model), "lang_pred", "score"
    )
    for (language, score), (*_, text) in zip(predictions, odd_rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert language in ("xa", "yb") and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert language_id.identify_languages(edge_case_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("condition", "answer"), [("false", ("und", 0.0)), ("doc_id = 1", ("xa", 1.0))]
)
def test_prediction_is_constant_with_zero_or_one_training_language(
    labelled, condition, answer
):
    model = language_id.fit_language_model(labelled.where(condition))
    assert set(
        rows(
            language_id.identify_languages(labelled, model).select("lang_pred", "score")
        )
    ) == {answer}


def test_query_is_accurate_and_calibrated_on_held_out_documents(
    spark, data_dir, documents
):
    result_pdf = to_indexed_pandas(
        queries.document_languages(spark, data_dir), "doc_id"
    )
    is_correct = (result_pdf.lang_pred == documents.lang)[result_pdf.held_out]
    assert (
        is_correct.mean() >= 0.98
        and abs(is_correct.mean() - result_pdf.score[result_pdf.held_out].mean()) < 0.02
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, labelled, tmp_path_factory
):
    relabelled_df = labelled.withColumn(
        "lang", when(held_out(), "zz").otherwise(col("lang"))
    )
    folders = [
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows(df))
        for df in (labelled, relabelled_df)
    ]
    assert_rows(
        queries.document_languages(spark, folders[0]),
        rows(queries.document_languages(spark, folders[1])),
    )
