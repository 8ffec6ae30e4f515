"""Tests for row indexes, running totals, ranks, quantiles and group windows, using pandas as the reference."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from tallyloom.operators import ordering, quantiles, skew
from tallyloom.operators.groups import with_group_aggregates, with_global_aggregates
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, pandas_to_tuples, settings

QUANTILES = {"least": 0, "lower": 0.1, "middle": 0.5, "upper": 0.999, "greatest": 1}


@pytest.mark.usefixtures("either_scale")
def test_row_index_respects_sort_direction_and_null_ordering(table, sales):
    sort_keys = [
        ordering.sort_key("shop"),
        ordering.sort_key("amount", descending=True),
        "id",
    ]
    expected = sales.sort_values(
        ["shop", "amount", "id"], ascending=[True, False, True]
    ).id
    indexed_df = ordering.with_row_index(
        table, sort_keys, "position", total="size"
    ).select("position", "id", "size")
    assert_rows(
        indexed_df,
        [(position, row_id, len(sales)) for position, row_id in enumerate(expected)],
    )


@pytest.mark.usefixtures("either_scale")
def test_duplicate_rows_get_consecutive_indexes(table, sales):
    indexed_df = ordering.with_row_index(table.select("day"), ["day"], "position")
    assert_rows(indexed_df.select("position", "day"), enumerate(sorted(sales.day)))


@pytest.mark.usefixtures("either_scale")
def test_running_totals_reset_per_group(table, sales):
    days_by_shop = sales.sort_values("id").groupby("shop", dropna=False).day
    expected = sales.assign(
        before=days_by_shop.cumsum() - sales.day, total=days_by_shop.transform("sum")
    )
    assert_rows(
        ordering.with_running_totals(table, ["shop"], ["id"], ["day"]),
        pandas_to_tuples(expected),
    )


@pytest.mark.usefixtures("either_scale")
def test_tied_values_get_average_rank(table, sales):
    expected = sales.assign(
        up=sales.amount.rank(), down=sales.amount.rank(ascending=False)
    )
    assert_rows(
        ordering.with_average_ranks(table, "amount", "up", "down"),
        pandas_to_tuples(expected),
    )


@pytest.mark.parametrize("merged_rows", [5, 10_000])
def test_top_k_merge_and_sort_strategies_match(table, sales, monkeypatch, merged_rows):
    monkeypatch.setattr(ordering, "MAX_MERGED_TOP_ROWS", merged_rows)
    top_df = ordering.top_k(
        table, [ordering.sort_key("amount", descending=True), "id"], 100
    )
    assert_rows(
        top_df.select("place", "id"),
        enumerate(sales.sort_values("id").nlargest(100, "amount").id, start=1),
    )


def test_top_k_per_group(table, sales):
    expected = sales.sort_values(["day", "id"]).groupby("shop", dropna=False).head(2)
    assert_rows(
        ordering.top_k_per_group(table, ["shop"], ["day", "id"], 2).drop("place"),
        pandas_to_tuples(expected),
    )


def test_top_k_per_group_above_window_group_limit_threshold(spark, either_scale):
    top_df = ordering.top_k_per_group(
        spark.range(4000), [col("id") < 100], [desc("id")], 1500
    )
    groups = [(100, 100), (4000, 1500)]
    assert_rows(
        top_df,
        [(end - rank, rank) for end, size in groups for rank in range(1, size + 1)],
    )


def test_join_by_position_pads_shorter_side_with_nulls(spark):
    left_df = create_literal_df(spark, zip("cab"), "x string")
    right_df = create_literal_df(spark, zip([2, 1]), "x int")
    joined_df = ordering.join_by_position(left_df, ["x"], right_df, ["x"]).select(
        "row_position", "x_x", "x_y"
    )
    assert_rows(joined_df, [(0, "a", 1), (1, "b", 2), (2, "c", None)])


@pytest.mark.parametrize(
    ("hot_key_rows", "listed_keys"),
    [(10**6, 1000), (40, 1000), (3, 2)],
    ids=["none hot", "one hot", "too many hot"],
)
def test_group_aggregates_are_unaffected_by_hot_keys(
    spark, table, sales, monkeypatch, hot_key_rows, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_HOT_KEYS", listed_keys)
    groups = sales.sort_values("id", ascending=False).groupby("shop", dropna=False)
    expected = sales.assign(
        position=groups.cumcount() + 1, most=groups.amount.transform("max")
    )
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: hot_key_rows}):
        result_df = with_group_aggregates(
            table, ["shop"], {"most": F.max("amount")}, order=[desc("id")]
        )
        assert_rows(result_df, pandas_to_tuples(expected))


def test_global_aggregates_are_added_to_every_row(table, sales):
    expected = sales.assign(mean=sales.amount.mean())
    assert_rows(
        with_global_aggregates(table, {"mean": avg("amount")}),
        pandas_to_tuples(expected),
    )


@pytest.mark.usefixtures("either_scale")
def test_group_quantiles_are_interpolated(table, sales):
    amounts = sales.groupby("shop", dropna=False).amount
    expected = pd.concat(
        [amounts.count(), *map(amounts.quantile, QUANTILES.values())],
        axis=1,
        ignore_index=True,
    )
    assert_rows(
        quantiles.exact_quantiles(table, ["shop"], "amount", QUANTILES),
        pandas_to_tuples(expected.reset_index()),
    )


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [1e15 + i for i in range(50)],
        [i * 1e-12 for i in range(-20, 30)],
        [-1e150, -0.0, 0.0, 1e150],
    ],
    ids=["single", "one bin", "tiny", "extreme"],
)
def test_quantiles_are_exact_regardless_of_binning(spark, values):
    df = create_literal_df(spark, zip([*values, None, math.nan, math.inf]), "x double")
    [result] = quantiles.exact_quantiles(df, [], "x", QUANTILES).collect()
    assert result.value_count == len(values)
    assert result[1:] == pytest.approx(
        np.quantile(values, list(QUANTILES.values())), rel=4e-16, abs=0
    )
