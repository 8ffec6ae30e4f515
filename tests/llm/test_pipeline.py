"""Test the pipeline on synthetic cases and every query on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

import corpus_pipeline
from tallyloom.plans import find_queries
from tests.llm.samples import (
    CLASHING_NAMES,
    generate_junk_text,
    generate_prose,
    write_corpus,
)
from tests.support import rows

CLEAN_DOC_IDS = range(100, 220)
JUNK_DOC_IDS = range(300, 330)
NO_LETTERS, NO_TEXT, COPY, NEAR_COPY, LEAK = range(400, 405)
QUESTION = generate_prose(7000, 30)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    languages = {doc_id: "yb" if doc_id % 3 == 0 else "xa" for doc_id in CLEAN_DOC_IDS}
    docs = [
        (doc_id, generate_prose(doc_id, 3000 if doc_id == 100 else 90, lang), lang)
        for doc_id, lang in languages.items()
    ]
    docs += [(doc_id, generate_junk_text(doc_id), "xa") for doc_id in JUNK_DOC_IDS]
    docs += [
        (NO_LETTERS, "12 345, 6789. 10 11", "xa"),
        (NO_TEXT, None, None),
        (COPY, *docs[1][1:]),
        (NEAR_COPY, docs[0][1] + " Kalo.", None),
        (LEAK, f"{generate_prose(8000)} {QUESTION} {generate_prose(8001)}", "xa"),
        docs[2],
    ]
    labels = [(doc_id, 1) for doc_id in (*CLEAN_DOC_IDS[::2], NO_LETTERS)] + [
        (doc_id, 0) for doc_id in JUNK_DOC_IDS[:20]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        labels=labels,
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    input_rows = set(rows(docs))
    dropped_ids_by_stage = [
        {*JUNK_DOC_IDS, NO_TEXT},
        {NO_LETTERS, NO_TEXT},
        {COPY, NEAR_COPY},
        {LEAK},
    ]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df = stage(spark, docs, corpus)
        assert filtered_df.dtypes == docs.dtypes
        assert set(rows(filtered_df)) == {
            row for row in input_rows if row[0] not in dropped_ids
        }


def test_pipeline_encodes_each_clean_document_once(spark, corpus, tmp_path):
    corpus_pipeline.main([corpus, str(tmp_path / "out")])
    result = rows(
        spark.read.parquet(str(tmp_path / "out")).select(
            "doc_id", "n_tokens", F.size("token_ids")
        )
    )
    assert sorted(doc_id for doc_id, *_ in result) == list(CLEAN_DOC_IDS)
    assert all(n_tokens == size > 90 for _, n_tokens, size in result)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_preserves_columns_with_conflicting_names(
    spark, corpus, odd_docs, name, stage
):
    docs = odd_docs.withColumn("lang", when(col("row_no") % 2 == 1, "xa"))
    result = stage(spark, docs, corpus)
    if name == "bpe_encoding":
        assert result.count() == docs.count()
    else:
        assert result.columns == docs.columns
        assert {row[3:-1] for row in rows(result)} == {tuple(CLASHING_NAMES)}


@pytest.mark.parametrize(
    "query", [*find_queries("tallyloom.llm").values(), corpus_pipeline.run]
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(tmp_path))) == []
