"""Tests for joins, using pandas as the reference."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallyloom.operators import joins
from tallyloom.operators.skew import HOT_KEY_ROWS_SETTING
from tallyloom.sources.literals import create_literal_df
from tests.support import STRESS_SETTINGS, assert_rows, pandas_to_tuples, settings


@pytest.fixture
def regions(spark):
    records = [("hot", "north"), (None, "nowhere"), ("closed", "south")]
    return create_literal_df(spark, records, "shop string, region string")


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_matches_null_keys_and_suffixes_overlapping_columns(table, sales, how):
    left_pdf = sales[sales.id < 40].convert_dtypes()
    right_pdf = sales[sales.id >= 200].convert_dtypes()
    expected = left_pdf.merge(right_pdf, how, ["shop", "day"], indicator="side")
    merged_df = joins.merge(
        table.where("id < 40"),
        table.where("id >= 200"),
        ["shop", "day"],
        how,
        indicator="side",
    )
    assert merged_df.columns == list(expected.columns)
    assert_rows(merged_df, pandas_to_tuples(expected))


def test_merge_supports_different_key_names_and_sql_null_semantics(spark, regions):
    visits_df = create_literal_df(spark, zip(["hot", "a", None]), "store string")
    merged_df = joins.merge(
        visits_df, regions, ["store"], "left", right_on=["shop"], null_safe=False
    )
    assert_rows(merged_df, [("hot", "north"), ("a", None), (None, None)])


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookups_do_not_drop_or_duplicate_rows(table, sales, regions, null_safe):
    region_by_shop = {"hot": "north", None: "nowhere" if null_safe else None}
    expected = sales.assign(region=[region_by_shop.get(shop) for shop in sales.shop])
    assert_rows(
        joins.lookup(table, regions, ["shop"], null_safe=null_safe),
        pandas_to_tuples(expected),
    )

    duplicated_df = regions.union(regions)
    matched = expected.region.notna()
    assert_rows(
        joins.semi_join(table, duplicated_df, ["shop"], null_safe=null_safe),
        pandas_to_tuples(sales[matched]),
    )
    assert_rows(
        joins.anti_join(table, duplicated_df, ["shop"], null_safe=null_safe),
        pandas_to_tuples(sales[~matched]),
    )


@pytest.mark.usefixtures("either_scale")
def test_lookup_nullable_key_matches_plain_lookup(table, sales, regions):
    expected = sales.assign(region=[{"hot": "north"}.get(shop) for shop in sales.shop])
    assert_rows(
        joins.lookup_nullable_key(table, regions, ["shop"]), pandas_to_tuples(expected)
    )


def test_null_join_keys_are_spread_across_partitions(spark, regions):
    visits_df = spark.range(0, 6400, numPartitions=64).select(
        when(col("id") % 100 == 0, "hot").alias("shop")
    )
    with settings(spark, STRESS_SETTINGS):
        by_partition = joins.lookup_nullable_key(visits_df, regions, ["shop"]).groupBy(
            spark_partition_id()
        )
        _, row_counts, match_counts = zip(
            *by_partition.agg(count("*"), count("region")).collect()
        )
    assert (sum(row_counts), sum(match_counts)) == (6400, 64)
    assert max(row_counts) < 6400 / 3


@pytest.mark.usefixtures("either_scale")
def test_salted_join_returns_each_match_once(table, sales):
    non_null_pdf = sales[["shop", "day"]].dropna()
    df = table.select("shop", "day")
    assert_rows(
        joins.salted_join(df, df, ["shop"]),
        pandas_to_tuples(non_null_pdf.merge(non_null_pdf, on="shop")),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = create_literal_df(
        spark, [("hot", i) for i in range(300)], "key string, id int"
    )
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: 900, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        partition_sizes = dict(
            joins.salted_join(df, df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(partition_sizes.values()) == 300**2
    assert max(partition_sizes.values()) < 300**2 / 4


def test_range_join_bounds_are_inclusive(spark):
    weeks_df = create_literal_df(
        spark, [("a", 4), ("a", 5), ("a", 10), ("b", 4)], "year string, week int"
    )
    week_ranges = [("a", 1, 4, "Feb"), ("a", 5, 9, "Mar")]
    months_df = create_literal_df(
        spark, week_ranges, "year string, low int, high int, name string"
    )
    joined_df = joins.range_join(
        weeks_df, months_df, ["year"], "week", "low", "high"
    ).drop("low", "high")
    assert_rows(
        joined_df, [("a", 4, "Feb"), ("a", 5, "Mar"), ("a", 10, None), ("b", 4, None)]
    )


def test_joins_require_at_least_one_key(table, regions):
    for join in (joins.lookup, joins.merge, joins.salted_join):
        with pytest.raises(ValueError, match="needs a key"):
            join(table, regions, [])
    with pytest.raises(ValueError, match="needs a key"):
        joins.range_join(table, regions, [], "day", "low", "high")
