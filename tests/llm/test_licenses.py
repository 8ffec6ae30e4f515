"""Tests comparing the license scan with brute-force matching of every text against every template."""

from __future__ import annotations

import random

import pytest

from tallyloom.llm import licenses, queries
from tallyloom.llm.license_templates import LicenseTemplate, standard_templates
from tallyloom.sources.literals import create_literal_df
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_rows, to_indexed_pandas, get_executed_plan, rows

TEMPLATES = standard_templates()


def find_all_matches(texts: dict) -> list[tuple]:
    best_scores: dict[tuple, float] = {}
    for key, text in texts.items():
        for template, score in zip(
            TEMPLATES,
            plain.compute_containment_scores([t.text for t in TEMPLATES], text),
        ):
            if score >= 0.8:
                best_scores[key, template.license] = max(
                    score, best_scores.get((key, template.license), 0)
                )
    return [(*pair, score) for pair, score in best_scores.items()]


@pytest.mark.parametrize("min_containment", [0.5, 0.8, 1.0])
def test_lsh_banding_meets_target_collision_probability_for_all_template_lengths(
    min_containment,
):
    bandings = [
        licenses.Banding.for_template(size, min_containment, 0.9999)
        for size in range(1, 3000)
    ]
    assert min(banding.collision_probability for banding in bandings) >= 0.9999


def test_query_matches_brute_force_reference(spark, data_dir, documents):
    expected = find_all_matches(documents.text.to_dict())
    result_pdf = to_indexed_pandas(queries.document_licenses(spark, data_dir), "doc_id")
    actual = {
        (doc_id, name)
        for doc_id, names in result_pdf.licenses.items()
        for name in names.split(",")
        if name
    }
    assert (
        len(result_pdf) == len(documents)
        and actual == {row[:2] for row in expected} != set()
    )


def test_edited_templates_match_according_to_containment_threshold(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(1200):
        words = TEMPLATES[doc_id % len(TEMPLATES)].text.split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        edited_text = rng.choice([" ", "\n * "]).join(words)
        padding = [
            generate_prose(doc_id + side, rng.choice([0, 1, 2, 3, 150]))
            for side in range(2)
        ]
        texts[doc_id] = (
            f"{padding[0]} {edited_text.upper() if doc_id % 3 else edited_text} {padding[1]}"
        )
    matches_df = licenses.find_license_matches(
        create_literal_df(spark, texts.items(), "doc_id bigint, text string")
    )
    expected = find_all_matches(texts)
    assert sum(score < 1 for *_, score in expected) > 50
    assert_rows(matches_df.drop("n_shared"), expected)


def test_each_standard_template_ranks_its_own_license_first(spark):
    docs_df = create_literal_df(
        spark,
        enumerate(template.text for template in TEMPLATES),
        "doc_id int, text string",
    )
    expected = [
        (doc_id, template.license, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]
    assert_rows(licenses.scan_licenses(docs_df).drop("matches"), expected)


def test_scan_preserves_all_edge_case_rows(odd_docs, odd_rows, either_scale):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    custom_templates = [
        LicenseTemplate("end", suffix),
        LicenseTemplate("used", "under a used id"),
    ]
    license_by_text = {
        EDGE_CASE_TEXTS[-1]: "end",
        "another text under a used id": "used",
    }
    result_df = licenses.scan_licenses(odd_docs, custom_templates).select(
        "doc_id", "license"
    )
    assert_rows(
        result_df, [(key, license_by_text.get(text)) for _, key, text in odd_rows]
    )
    assert rows(licenses.scan_licenses(odd_docs.limit(0))) == []
    assert_rows(
        licenses.scan_licenses(odd_docs, []).select("matches"), [([],)] * len(odd_rows)
    )


def test_rows_with_null_or_duplicate_keys_are_matched_independently(
    spark, either_scale
):
    license_by_text = {
        "under the MIT License": "MIT",
        "under the ISC License": "ISC",
        "no notice at all": None,
        None: None,
    }
    input_rows = [(key, text) for key in (None, "a", "a") for text in license_by_text]
    docs_df = create_literal_df(spark, input_rows, "identity string, key string")
    result_df = licenses.scan_licenses(docs_df, key="identity", text="key")
    assert_rows(
        result_df.select("identity", "license"),
        [(key, license_by_text[text]) for key, text in input_rows],
    )


def test_rejects_template_shorter_than_one_shingle(odd_docs):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        licenses.scan_licenses(odd_docs, [LicenseTemplate("MIT", "MIT License")])


def test_scan_plan_has_no_python_udfs_or_cross_joins(spark, data_dir):
    plan = get_executed_plan(queries.document_licenses(spark, data_dir))
    assert not any(
        name in plan
        for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
