"""Wholesale revenue by customer region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyloom.functions.values import finite, holds
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.joins import merge
from tallyloom.operators.reshape import with_totals
from tallyloom.sources.datasets import load
from tallyloom.workspace import materialize

REGIONS = ["AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"]


def daily_revenue_by_region(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the daily order count and revenue pivoted by region, with row and column totals.

    Orders that do not join to any of the :data:`REGIONS` are reported under ``no_region``.
    """
    nation_regions = merge(
        nations,
        regions,
        ["n_regionkey"],
        "left",
        right_on=["r_regionkey"],
        null_safe=False,
    )
    customer_regions = merge(
        customers,
        nation_regions,
        ["c_nationkey"],
        "left",
        right_on=["n_nationkey"],
        null_safe=False,
    )
    sales = merge(
        orders,
        customer_regions,
        ["o_custkey"],
        "left",
        right_on=["c_custkey"],
        null_safe=False,
    )

    region = col("r_name")
    region_filters = {
        name.lower().replace(" ", "_"): region == name for name in REGIONS
    }
    region_filters["no_region"] = ~holds(region.isin(REGIONS))
    revenues = {
        name: F.sum(when(condition, finite("o_totalprice")))
        for name, condition in region_filters.items()
    }
    with_date = sales.withColumn("order_date", col("o_orderdate").cast("date"))
    daily_sales = materialize(
        summarize(with_date, ["order_date"], {"order_count": count("*"), **revenues}),
        "region-days",
    )
    return with_totals(
        daily_sales, list(region_filters), also_summed=["order_count"], row_label="day"
    )


def region_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily wholesale revenue per region, with daily, regional and grand totals."""
    tables = (
        load(spark, data_dir, name)
        for name in ("orders", "customer", "nation", "region")
    )
    return daily_revenue_by_region(*tables)
