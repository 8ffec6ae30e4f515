"""Tests for aggregation, profiling and reshaping, using pandas as the reference."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tallyloom.operators import aggregates, nested, profiling, reshape
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, pandas_to_tuples, rows, settings


def test_group_statistics_cover_all_numeric_columns_by_default(table, sales):
    groups = sales.groupby(["shop", "day"])
    expected = groups.agg(["mean", "std", "count"])
    expected.insert(0, "rows", groups.size())
    stats_df = aggregates.compute_group_statistics(
        table, ["shop", "day"], ["mean", "stddev", "count"], drop_null_keys=True
    )
    assert stats_df.columns[2:5] == ["row_count", "mean_id", "stddev_id"]
    assert_rows(stats_df, pandas_to_tuples(expected.reset_index()))


@pytest.mark.usefixtures("either_scale")
def test_value_counts_reports_all_modes_and_first_seen_order(spark):
    records = [
        (5, "b"),
        (6, "b"),
        (1, None),
        (2, None),
        (3, None),
        (1, "c"),
        (5, "a"),
        (9, "a"),
    ]
    counts_df = aggregates.value_counts(
        create_literal_df(spark, records, "time int, x string"), ["x"], "time"
    )
    expected = [
        ("c", 1, 0.2, False, 1),
        (None, 3, None, False, 2),
        ("a", 2, 0.4, True, 3),
        ("b", 2, 0.4, True, 4),
    ]
    assert_rows(counts_df.drop("column_name"), expected)


def test_estimate_distinct_is_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(0, 200_000, 1, 2).withColumn("month", col("id") % 2)
    baseline_df = aggregates.estimate_distinct(df, "month", "id").drop("row_count")
    result_df = aggregates.estimate_distinct(
        df.union(df).repartition(7), "month", "id"
    ).drop("row_count")
    assert_rows(result_df, rows(baseline_df))
    assert baseline_df.where("is_total").first().estimate == pytest.approx(
        200_000, rel=0.03
    )


def test_describe_and_correlations_skip_missing_values(table, sales):
    numeric_pdf = sales.drop(columns="shop")
    expected = (
        numeric_pdf.describe()
        .loc[["count", "mean", "std", "min", "max"]]
        .T.astype({"count": int})
    )
    assert_rows(profiling.describe(table), pandas_to_tuples(expected.reset_index()))
    assert_rows(
        profiling.compute_correlations(table).drop("pair_count"),
        pandas_to_tuples(numeric_pdf.corr().stack().reset_index()),
    )


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(spark):
    df = create_literal_df(
        spark,
        [(0.0, ""), (-0.0, "a"), (math.nan, "A"), (None, None)],
        "x double, `my name` string",
    )
    expected = [
        ("t", "x", 1, "double", 4, 2, 1, 2, False),
        ("t", "my name", 2, "string", 4, 3, 3, 4, True),
    ]
    assert_rows(profiling.profile({"t": df}), expected)
    assert_rows(
        profiling.table_catalog({"t": df, "none": df.limit(0)}),
        [("t", 2, 4), ("none", 2, 0)],
    )


@pytest.mark.parametrize("statistic", ["sum", "mean", "count", "max"])
def test_pivot_table_leaves_empty_cells_null(table, sales, statistic):
    expected = (
        sales.dropna().pivot_table("amount", "shop", "day", statistic).astype(float)
    )
    pivoted_df = reshape.pivot_table(
        table, ["shop"], {"day": None}, "amount", [statistic]
    )
    assert pivoted_df.columns == ["shop", "statistic", "0", "1", "2", "3"]
    assert_rows(pivoted_df.drop("statistic"), pandas_to_tuples(expected.reset_index()))


def test_melt_reverses_unstack(spark):
    records = [
        ("a", 2024, "in", 1.0),
        ("a", 2025, "out", 2.0),
        (None, 2024, "out", 3.0),
    ]
    long_df = create_literal_df(
        spark, records, "shop string, year int, flow string, amount double"
    )
    wide_df = reshape.unstack(long_df, {"year": None, "flow": None}, "amount")
    assert wide_df.columns == ["shop", "2024__in", "2024__out", "2025__in", "2025__out"]
    assert reshape.melt(wide_df, ["shop"]).count() == 8
    expected = [
        (shop, f"{year}__{flow}", amount) for shop, year, flow, amount in records
    ]
    assert_rows(reshape.melt(wide_df, ["shop"], drop_nulls=True), expected)


@pytest.mark.parametrize("second", [2.0, None])
def test_pivot_accepts_duplicates_and_rejects_conflicting_values(spark, second):
    def collect_pivot(*values: float | None) -> list:
        long_df = create_literal_df(
            spark,
            [("a", "x", value) for value in values],
            "key string, label string, value double",
        )
        return reshape.pivot(long_df, ["key"], {"label": ["x"]}, "value").collect()

    assert collect_pivot(1.0, 1.0) == [("a", 1.0)]
    with pytest.raises(SparkRuntimeException, match="different values fall into x"):
        collect_pivot(1.0, second)


def test_pivot_enforces_spark_max_values_limit(spark):
    with settings(spark, {reshape.PIVOT_WIDTH_SETTING: 20}):
        assert len(reshape.pivot(spark.range(20), [], {"id": None}, "id").columns) == 20
        with pytest.raises(ValueError, match="list the wanted ones"):
            reshape.pivot(spark.range(21), [], {"id": None}, "id")


def test_transpose_swaps_rows_and_columns(spark):
    df = create_literal_df(
        spark, [("min", 1, None), ("max", 3, 4)], "statistic string, a int, b int"
    )
    assert_rows(
        reshape.transpose(df, "statistic", ["min", "max"]),
        [("a", 1, 3), ("b", None, 4)],
    )


def test_union_tables_aligns_columns_by_name(spark):
    df1 = create_literal_df(spark, [(1, 2)], "a int, b int")
    df2 = create_literal_df(spark, [(3, 4)], "c int, a int")
    assert_rows(
        reshape.union_tables({"x": df1, "y": df2}, "source"),
        [("x", 1, 2, None), ("y", 4, None, 3)],
    )


def test_flattens_unnests_and_pivots_nested_data(spark):
    items = [
        {"item": "a", "n": 1},
        None,
        {"item": "a", "n": 2},
        {"item": "b", "n": None},
    ]
    schema = "id int, geo struct<city: string, point: struct<x: int>>, items array<struct<item: string, n: int>>"
    orders_df = create_literal_df(
        spark, [(1, {"city": "Ely", "point": {"x": 5}}, items), (2, None, None)], schema
    )
    assert_rows(
        nested.flatten_structs(orders_df).select("id", "city", "x"),
        [(1, "Ely", 5), (2, None, None)],
    )
    line_items_df = nested.unnest(orders_df, "items", "line_no", ["id"])
    assert_rows(
        line_items_df,
        [(1, 1, "a", 1), (1, 2, None, None), (1, 3, "a", 2), (1, 4, "b", None)],
    )
    totals_df = nested.pivot_elements(
        orders_df, ["id"], "items", "item", "n", {"of_a": "a", "of_b": "b"}
    )
    assert_rows(totals_df, [(1, 3, None), (2, None, None)])
