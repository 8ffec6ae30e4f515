"""Tests for the corpus operator CLI and the model files shared between its jobs."""

from __future__ import annotations

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from tokenizers import Tokenizer

from tallyloom.llm import commands, model_files
from tallyloom.llm.decision_list import Condition, DecisionList, Rule
from tallyloom.llm.queries import BYTE_TOKENIZER
from tallyloom.llm.token_store import TokenReader
from tallyloom.llm.tokenizer import read_tokenizer
from tests.llm.samples import TABLES, generate_junk_text, generate_prose, write_corpus

# Synthetic documents: clean prose, an exact duplicate, low-quality text, a second language and a license notice.
NEW_TEXTS = [
    generate_prose(900),
    generate_prose(900),
    generate_junk_text(901),
    generate_prose(902, language="yb"),
    "Released under the MIT License.",
]


def run(command: str, **options) -> None:
    commands.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def read(path, sort_key: str = "doc_id") -> pd.DataFrame:
    return pd.read_parquet(path).sort_values(sort_key)


def table_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder}/{name}.parquet" for name in TABLES}


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    languages = ["xa", "yb"] * 40
    clean_docs = [
        (doc_id, generate_prose(doc_id, 60, language), language)
        for doc_id, language in enumerate(languages)
    ]
    junk_docs = [
        (doc_id, generate_junk_text(doc_id), "xa") for doc_id in range(100, 160)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, *_ in clean_docs + junk_docs]
    return table_paths(
        write_corpus(
            tmp_path_factory.mktemp("known"),
            documents=clean_docs + junk_docs,
            labels=labels,
        )
    )


@pytest.fixture(scope="module")
def new(spark, tmp_path_factory):
    page = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{generate_prose(1, 80)}</article><footer>© us</footer>"
    tables = {
        "documents": enumerate(NEW_TEXTS),
        "pages": [(1, "/a", page)],
        "benchmark": [(8, "under the mit")],
    }
    return table_paths(write_corpus(tmp_path_factory.mktemp("new"), **tables))


@pytest.mark.parametrize(
    ("command", "inputs", "condition", "expected"),
    [
        ("fit-rules", ["documents", "labels"], "kept and doc_id < 3", [0, 1]),
        ("fit-quality", ["documents", "labels"], "score > 0.5 and doc_id < 3", [0, 1]),
        ("fit-languages", ["documents"], "lang_pred == 'yb' and doc_id < 4", [3]),
    ],
)
def test_saved_model_classifies_unseen_documents(
    known, new, tmp_path, command, inputs, condition, expected
):
    run(command, model=tmp_path / "model.npz", **{name: known[name] for name in inputs})
    run(
        "apply-model",
        model=tmp_path / "model.npz",
        table=new["documents"],
        output=tmp_path / "out",
    )
    predictions_pdf = read(tmp_path / "out")
    assert predictions_pdf.text.tolist() == NEW_TEXTS
    assert predictions_pdf.query(condition).doc_id.tolist() == expected


def test_saved_labeller_extracts_main_text_from_unseen_pages(known, new, tmp_path):
    run("fit-extractor", pages=known["pages"], model=tmp_path / "model.npz")
    run(
        "apply-model",
        model=tmp_path / "model.npz",
        table=new["pages"],
        output=tmp_path / "out",
    )
    assert read(tmp_path / "out", "page_id").text.tolist() == [
        "Title\n" + " ".join(generate_prose(1, 80).split())
    ]


def test_model_files_reject_overwrite_and_format_version_mismatch(
    spark, tmp_path, monkeypatch
):
    rules = DecisionList((Rule((Condition("digit_share", True, 0.1 + 0.2),), False),))
    path = str(tmp_path / "rules")
    model_files.save_model(spark, rules, path)
    with pytest.raises(Py4JJavaError, match="already exists"):
        model_files.save_model(spark, DecisionList(), path)
    assert model_files.load_model(spark, path) == rules
    monkeypatch.setattr(model_files, "FORMAT_VERSION", model_files.FORMAT_VERSION + 1)
    with pytest.raises(ValueError, match="fit the model again"):
        model_files.load_model(spark, path)


def test_commands_detect_duplicates_contamination_and_licenses(new, tmp_path):
    run("deduplicate", documents=new["documents"], output=tmp_path / "unique")
    assert read(tmp_path / "unique").doc_id.tolist() == [0, 2, 3, 4]
    run(
        "mark-benchmark-text",
        documents=new["documents"],
        benchmark=new["benchmark"],
        output=tmp_path / "marked",
    )
    [[span]] = read(tmp_path / "marked").query("contaminated").spans
    assert NEW_TEXTS[4][span["start"] : span["end"]] == "under the MIT"
    run("find-licenses", documents=new["documents"], output=tmp_path / "licenses")
    assert read(tmp_path / "licenses").set_index(
        "doc_id"
    ).license.dropna().to_dict() == {4: "MIT"}


def test_commands_encode_decode_budget_and_store_tokens(new, tmp_path):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in NEW_TEXTS
    ]
    inputs = {"documents": new["documents"], "tokenizer": BYTE_TOKENIZER}
    run("encode", output=tmp_path / "ids", **inputs)
    run(
        "decode",
        encoded=tmp_path / "ids",
        tokenizer=BYTE_TOKENIZER,
        output=tmp_path / "texts",
    )
    assert read(tmp_path / "texts").decoded.tolist() == NEW_TEXTS
    run("budget-tokens", limits="5,100", output=tmp_path / "budget", **inputs)
    retained_counts = [sum(len(row[:limit]) for row in token_ids) for limit in (5, 100)]
    assert (
        read(tmp_path / "budget", "context_limit").truncated_tokens.tolist()
        == retained_counts
    )
    run("store-tokens", end_id=7, output=tmp_path / "store", **inputs)
    assert TokenReader(str(tmp_path / "store")).get(3).tolist() == [*token_ids[3], 7]
