"""Tests for deduplication, using Spark's ``distinct`` as the reference."""

from __future__ import annotations

import math
from itertools import product

import pytest

from tallyloom.operators import skew
from tallyloom.operators.duplicates import deduplicate_within_partitions
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, rows, settings


@pytest.mark.parametrize(
    ("hot_rows", "listed"),
    [(1000, 10), (60, 10), (60, 0)],
    ids=["none", "one", "too many"],
)
def test_deduplication_matches_distinct_regardless_of_hot_keys(
    spark, monkeypatch, hot_rows, listed
):
    records = product(
        [None, 1, 2, 2],
        [None, 0.0, -0.0, math.nan, 1.5],
        [None, [], [None], [math.nan], [-0.0]],
    )
    df = create_literal_df(
        spark, list(records) * 2, "key int, `a.b` double, parts array<double>"
    ).repartition(3)
    monkeypatch.setattr(skew, "MAX_LISTED_HOT_KEYS", listed)
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: hot_rows}):
        assert_rows(deduplicate_within_partitions(df, ["key"]), rows(df.distinct()))
        assert rows(deduplicate_within_partitions(df.limit(0), ["key"])) == []
