"""Tests for predicates, value mapping, aggregate expressions and random value generation."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyloom.functions import draws, statistics, values
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, evaluate, rows


def test_non_finite_numbers_become_null(spark):
    numbers = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, values.finite("x"), numbers, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, values.nan_to_null("x"), numbers, "double") == [
        1.5,
        None,
        math.inf,
        -math.inf,
        None,
    ]


def test_negated_null_safe_predicate_is_true_for_null(spark):
    assert evaluate(spark, ~values.holds(col("x") < 5), [1, 9, None], "int") == [
        False,
        True,
        True,
    ]


def test_truncate_to_bigint_rounds_toward_zero(spark):
    numbers = [12.7, -12.7, 2.0**63, -(2.0**63), 1e300, math.nan]
    assert evaluate(spark, values.truncate_to_bigint("x"), numbers, "double") == [
        12,
        -12,
        None,
        -(2**63),
        None,
        None,
    ]
    assert evaluate(spark, values.truncate_to_bigint("x"), ["12.7", "many"]) == [
        12,
        None,
    ]


@pytest.mark.parametrize(
    ("low", "high"), [((1, 2), (3, 0)), ((2,), (2,)), (None, (1, 1)), ((3, 3), (1, 1))]
)
def test_in_key_range_compares_keys_lexicographically(spark, low, high):
    keys = list(product(range(4), repeat=2))
    df = create_literal_df(spark, [*keys, (2, None), (None, 1)], "a int, b int")
    expected = [key for key in keys if (low or ()) <= key and key[: len(high)] <= high]
    assert_rows(df.filter(values.in_key_range(["a", "b"], low, high)), expected)


def test_map_values_nulls_unmapped_values_and_replace_values_preserves_them(spark):
    tiers = ["basic", "other", None]
    assert evaluate(spark, values.map_values("x", {"basic": 1, None: 0}), tiers) == [
        1,
        None,
        0,
    ]
    replaced = values.replace_values("x", {"basic": "other", "other": None})
    assert evaluate(spark, replaced, tiers) == ["other", None, None]
    assert evaluate(spark, values.replace_values("x", {}), tiers) == tiers


def test_bin_upper_bounds_are_inclusive(spark):
    bin_labels = evaluate(
        spark,
        values.band("x", [50, 100], "abc"),
        [50, 50.01, 100, 101, math.nan, None],
        "double",
    )
    assert bin_labels == ["a", "b", "b", "c", None, None]
    with pytest.raises(ValueError, match="ascending"):
        values.band("x", [100, 50], "abc")


def test_aggregates_handle_all_null_constant_and_tied_groups(spark):
    records = [
        *[
            ("tied", 1, None, 9.0),
            ("tied", 2, 5.0, 1.0),
            ("tied", 3, 5.0, 1.0),
            ("tied", 4, 1.0, 3.0),
        ],
        *[("constant", day, 0.1, float(day)) for day in range(7)],
        ("empty", 1, None, 1.0),
    ]
    df = create_literal_df(
        spark, records, "name string, day int, x double, y double"
    ).repartition(3)
    summary_df = df.groupBy("name").agg(
        statistics.total("x"),
        statistics.correlation("x", "y"),
        statistics.first_non_null("x", "day"),
        statistics.last_non_null("x", "day"),
        statistics.argmax("day", "x"),
        statistics.percent_where(col("x") > 2),
    )
    expected = [
        ("tied", 11.0, -1.0, 5.0, 1.0, 2, 50.0),
        ("constant", 0.7, None, 0.1, 0.1, 0, 0.0),
        ("empty", 0.0, None, None, None, None, 0.0),
    ]
    assert_rows(summary_df, expected)


def test_random_values_depend_only_on_key_seed_and_salt(spark):
    def sample_normals(num_partitions: int, seed: int) -> np.ndarray:
        normal_cols = [draws.normal("id", seed, salt) for salt in "ab"]
        return np.array(
            sorted(
                rows(spark.range(0, 4000, 1, num_partitions).select("id", *normal_cols))
            )
        )[:, 1:]

    sample = sample_normals(1, seed=1)
    assert (sample == sample_normals(5, seed=1)).all()
    assert np.allclose(sample.mean(axis=0), 0, atol=0.06)
    assert np.allclose(
        np.cov(np.hstack([sample, sample_normals(1, seed=2)]).T), np.eye(4), atol=0.08
    )


def test_discrete_random_values_cover_full_range(spark):
    start = datetime(2020, 1, 1)
    end = datetime(2020, 1, 1, 0, 0, 1)
    samples_df = spark.range(200).select(
        draws.random_integer("id", 1, "a", -1, 1),
        draws.choice("id", 1, "b", "xyz"),
        draws.random_timestamp("id", 1, "c", start, end),
    )
    assert list(map(set, zip(*rows(samples_df)))) == [
        {-1, 0, 1},
        set("xyz"),
        {start, end},
    ]
