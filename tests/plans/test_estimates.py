"""Tests for queries whose exact output is implementation-dependent: sketches, samples and hashed features."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tallyloom.plans.accounts.selection import exact_row_sample
from tallyloom.plans.documents.features import hashed_term_features
from tallyloom.plans.prices.history import MEASURES
from tallyloom.plans.prices.summaries import approx_price_quartiles
from tallyloom.plans.shop.traffic import approx_distinct_visitors
from tests.brute_force import read_table
from tests.support import to_indexed_pandas, write_tables


def test_approx_quartiles_are_within_rank_error_bound(spark, any_tables):
    prices_pdf = read_table(any_tables, "daily_prices")
    result_pdf = to_indexed_pandas(
        approx_price_quartiles(spark, any_tables), "column_name"
    )
    assert set(result_pdf.index) == set(MEASURES)
    for col_name, row in result_pdf.iterrows():
        values = np.sort(prices_pdf[col_name][np.isfinite(prices_pdf[col_name])])
        assert row.value_count == len(values)
        for probability, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_approx_distinct_visitors_are_within_five_percent(spark, any_tables):
    events_pdf = read_table(any_tables, "web_events")
    months = pd.to_datetime(events_pdf.event_timestamp, unit="us").dt.strftime("%Y-%m")
    expected = (
        pd.concat([events_pdf.assign(label=months), events_pdf.assign(label="all")])
        .groupby("label")
        .user_id
    )
    result_pdf = to_indexed_pandas(
        approx_distinct_visitors(spark, any_tables), "period_label"
    )
    assert result_pdf.event_count.to_dict() == expected.size().to_dict()
    assert np.allclose(result_pdf.visitors, expected.nunique(), rtol=0.05)


def test_exact_row_sample_returns_five_unmodified_accounts(spark, any_tables):
    sample_pdf = to_indexed_pandas(exact_row_sample(spark, any_tables), "account_id")
    assert sorted(sample_pdf.pop("draw_no")) == [1, 2, 3, 4, 5]
    accounts_pdf = read_table(any_tables, "agency_accounts").set_index("account_id")
    pd.testing.assert_frame_equal(
        sample_pdf, accounts_pdf.loc[sample_pdf.index, sample_pdf.columns]
    )


def test_hashed_features_count_all_terms_and_use_tf_idf_weights(spark, any_tables):
    texts = (
        read_table(any_tables, "documents")
        .set_index("doc_id")
        .sort_index()
        .text.fillna("")
    )
    result_pdf = to_indexed_pandas(hashed_term_features(spark, any_tables), "doc_id")
    counts = np.stack(result_pdf.bucket_counts.to_numpy())
    assert counts.shape == (len(texts), 20)
    assert (
        list(result_pdf.term_total)
        == list(counts.sum(axis=1))
        == [len(text.encode().split()) for text in texts]
    )
    idf = np.log((len(texts) + 1) / ((counts > 0).sum(axis=0) + 1))
    assert np.allclose(np.stack(result_pdf.weights.to_numpy()), counts * idf)


def test_hash_bucket_depends_only_on_term(spark, tmp_path):
    texts = [
        "Red fox",
        "lazy\tDOG dog",
        "dog fox  lazy red dog",
        None,
        " ".join(f"w{i}" for i in range(4000)),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    first, second, combined, empty, large = to_indexed_pandas(
        hashed_term_features(spark, data_dir), "doc_id"
    ).bucket_counts
    assert list(first + second) == list(combined)
    assert not empty.any()
    assert large.min() > 140 and large.max() < 260
