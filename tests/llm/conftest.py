"""Fixtures for the corpus tests."""

from __future__ import annotations

import pandas as pd
import pytest

from tallyloom.sources.literals import create_literal_df
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def documents(data_dir):
    """Return the representative documents joined with their quality labels, indexed by ``doc_id``."""
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .join(labels_pdf)
        .sort_index()
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Return (row_no, doc_id, text) rows: edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    duplicates = [(4, EDGE_CASE_TEXTS[4]), (5, "another text under a used id")]
    rows = [*enumerate(EDGE_CASE_TEXTS), *duplicates, (None, "no id"), (None, None)]
    return [(row_no, *row) for row_no, row in enumerate(rows)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Return the edge-case rows as a DataFrame, with extra columns that collide with operator column names."""
    schema = ", ".join(
        [
            "row_no int, doc_id bigint, text string",
            *(f"`{name}` string" for name in CLASHING_NAMES),
        ]
    )
    return create_literal_df(
        spark, [(*row, *CLASHING_NAMES) for row in odd_rows], schema
    ).repartition(3)
