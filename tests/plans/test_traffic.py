"""Tests that flattening web events removes duplicates with low shuffle volume."""

from __future__ import annotations

import math

from tallyloom.plans import get_equivalent_sql
from tallyloom.plans.shop import traffic
from tallyloom.sources.datasets import load
from tests.support import (
    assert_matches_sql,
    sum_plan_metric,
    rows,
    get_tables_dir,
    write_tables,
)

# Synthetic events. Each variant differs from the base event in one column.
PURCHASE = {"user_id": "v1", "event_timestamp": 0, "event_name": "purchase"}
FIELD_VARIANTS = {
    "user_id": [None, "V1"],
    "event_timestamp": [None, -1, traffic.MICROS_PER_DAY],
    "event_name": [None, "payment"],
    "event_previous_timestamp": [0],
    "user_first_touch_timestamp": [0],
    "device": [""],
    "traffic_source": [""],
    "geo": [{}, {"city": "Ely"}, {"state": "Ely"}],
    "ecommerce": [
        {},
        {"purchase_revenue_in_usd": 2.5},
        {"purchase_revenue_in_usd": math.nan},
        {"unique_items": 1},
    ],
    "items": [
        [],
        [None],
        [{}],
        [{"coupon": "a"}],
        [{"item_id": "a"}],
        [{"price_in_usd": math.nan}],
    ],
}
EVENTS = [
    PURCHASE,
    *(
        PURCHASE | {name: value}
        for name, values in FIELD_VARIANTS.items()
        for value in values
    ),
]


def test_flattening_removes_only_exact_duplicates(spark, tmp_path, either_scale):
    folder = write_tables(tmp_path, web_events=EVENTS * 3)
    flattened_df = traffic.web_events_flatten(spark, folder)
    assert flattened_df.count() == len(EVENTS)
    assert_matches_sql(
        flattened_df, get_equivalent_sql(traffic.web_events_flatten), folder
    )


def test_negative_zero_revenue_is_normalized(spark, tmp_path):
    zeros = [("v1", -0.0), ("v1", 0.0), ("v2", -0.0)]
    events = [
        PURCHASE | {"user_id": user, "ecommerce": {"purchase_revenue_in_usd": zero}}
        for user, zero in zeros
    ]
    flattened_df = traffic.web_events_flatten(
        spark, write_tables(tmp_path, web_events=events)
    )
    assert [
        str(revenue)
        for (revenue,) in rows(flattened_df.select("purchase_revenue_in_usd"))
    ] == ["0.0", "0.0"]


def test_flattening_shuffles_fewer_bytes_than_distinct(spark):
    folder = get_tables_dir("sf0.1")
    baseline_bytes = sum_plan_metric(
        load(spark, folder, "web_events").distinct(), "shuffleBytesWritten"
    )
    assert (
        sum_plan_metric(
            traffic.web_events_flatten(spark, folder), "shuffleBytesWritten"
        )
        < 0.8 * baseline_bytes
    )
