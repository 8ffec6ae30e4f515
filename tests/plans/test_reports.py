"""Tests for reports, using hand-computed rows and reconciliation totals. All records are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyloom.plans import find_queries
from tallyloom.plans.accounts.measures import unpivot_measures
from tallyloom.plans.postings.term_audit import audit_terms
from tallyloom.plans.shop import customers
from tallyloom.sources.datasets import SCHEMAS, get_dataset_path
from tallyloom.sources.literals import create_literal_df
from tallyloom.sources.tables import StoredTable
from tests.support import (
    assert_rows,
    make_message,
    run_sql,
    create_input_df,
    write_tables,
)

QUERIES = find_queries()
EVENTS = "SELECT DISTINCT * FROM web_events"
HOUR_MICROS = 3600 * 10**6
PAGE = {
    "search_id": 1,
    "run_date": date(2026, 6, 30),
    "results_to_skip": 0,
    "http_status": 200,
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given records as tables and runs a named query on them."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize(
    ("name", "total", "whole"),
    [
        (
            "daily_purchases_by_device",
            "sum(day_total)",
            f"{EVENTS} WHERE event_name = 'purchase'",
        ),
        ("industry_statistics", "sum(row_count)", "FROM agency_accounts"),
        (
            "industry_plan_mix",
            "sum(premium_accounts)",
            "FROM agency_accounts WHERE plan_tier = 'premium'",
        ),
        (
            "orders_per_time_slot",
            "sum(order_count)",
            "SELECT DISTINCT order_id FROM shop_orders",
        ),
        ("order_item_pivot", "count(*)", "SELECT DISTINCT order_id FROM shop_orders"),
        ("order_date_offsets", "count(*)", "SELECT DISTINCT order_id FROM shop_orders"),
        (
            "shop_customer_refresh",
            "sum(order_count)",
            "SELECT DISTINCT order_id FROM shop_orders",
        ),
        ("shop_users_upsert", "count(*)", "SELECT DISTINCT user_id FROM shop_users"),
        ("region_revenue_totals", "max(order_count)", "FROM orders"),
        ("traffic_source_conversion", "sum(event_count)", EVENTS),
        ("web_events_flatten", "count(*)", EVENTS),
        ("event_value_counts", "sum(row_count) div 4", "FROM web_events"),
        (
            "visitor_event_sequence",
            "sum(if(event_no = 1, event_total, 0))",
            "FROM web_events",
        ),
        ("postings_clean", "count(*)", "FROM job_details"),
        ("postings_skill_refresh", "count(*)", "FROM job_details"),
        ("account_recode", "count(*)", "FROM agency_accounts"),
        ("missing_values_fill", "count(*)", "FROM agency_accounts"),
    ],
)
def test_report_total_matches_source_row_count(
    spark, data_dir, awkward_dir, name, total, whole
):
    for folder in (data_dir, awkward_dir):
        _, expected = run_sql(f"SELECT count(*) FROM ({whole})", folder)
        assert_rows(QUERIES[name](spark, folder).selectExpr(total), expected)


def test_table_sizes_lists_every_declared_table(spark, data_dir):
    files = {name: pq.ParquetFile(get_dataset_path(data_dir, name)) for name in SCHEMAS}
    expected = [
        (name, len(file.schema_arrow), file.metadata.num_rows)
        for name, file in files.items()
    ]
    assert_rows(QUERIES["table_sizes"](spark, data_dir), expected)


def test_purchase_pivot_includes_unknown_and_null_devices(report):
    events = [
        {"event_timestamp": 5, "event_name": "purchase", "device": name}
        for name in ("tv", "tv", "watch", None)
    ]
    expected = (date(1970, 1, 1), None, None, None, 1, None, 1, 1, 3)
    assert_rows(report("daily_purchases_by_device", web_events=events), [expected])


def test_prompt_purchase_threshold_is_84_hours_inclusive(report):
    purchase = {
        "event_name": "purchase",
        "traffic_source": "mail",
        "user_first_touch_timestamp": 0,
    }
    events = [
        purchase | {"event_timestamp": hours * HOUR_MICROS} for hours in (2, 84, 85)
    ]
    assert_rows(
        report("time_to_purchase", web_events=events),
        [("mail", 3, 2, 7200.0, 306_000.0, 205_200.0)],
    )


def test_empty_time_slots_are_zero_filled(report):
    orders = [
        {"order_id": n, "transaction_timestamp": hours * HOUR_MICROS}
        for n, hours in [(1, 6), (1, 6), (2, 11), (3, 18)]
    ]
    expected = [
        (datetime(1970, 1, 1, hour), count)
        for hour, count in [(0, 0), (6, 2), (12, 0), (18, 1)]
    ]
    assert_rows(report("orders_per_time_slot", shop_orders=orders), expected)


def test_tied_revenues_get_average_rank(report):
    orders = [
        {"order_id": n, "purchase_revenue_in_usd": revenue}
        for n, revenue in enumerate([9.0, 5.0, 5.0, math.nan])
    ]
    ranks = report("order_revenue_rank", shop_orders=orders).select(
        "order_id", "rank_descending", "rank_ascending"
    )
    assert_rows(ranks, [(0, 1.0, 3.0), (1, 2.5, 1.5), (2, 2.5, 1.5), (3, None, None)])


def test_only_orders_with_unmatched_non_null_email_are_orphans(report):
    orders = [
        {"order_id": n, "email": email}
        for n, email in enumerate(["a@x.org", " A@x.org", "b@x.org", None])
    ]
    orphans = report(
        "orphan_orders",
        shop_orders=orders,
        shop_users=[{"user_id": "a", "email": "a@x.org"}],
    )
    assert_rows(
        orphans.select("order_id", orphans.columns[-1]), [(1, True), (2, False)]
    )


def test_quarantined_messages_report_first_validation_error(report):
    errors_by_value = {
        None: "no value",
        "!": "not base64",
        "/w==": "not UTF-8",
        "W10=": "not a JSON object",
    }
    messages = [
        make_message(n) | {"msg_value": value}
        for n, value in enumerate(errors_by_value)
    ]
    messages += [
        make_message(4, user_id=1),
        make_message(5, user_id="u"),
        make_message(6, user_id="u", event_timestamp=1),
    ]
    expected = enumerate(
        [*errors_by_value.values(), "no string user_id", "no integer event_timestamp"]
    )
    assert_rows(
        report("quarantined_messages", event_messages=messages).select(
            "msg_offset", "problem"
        ),
        expected,
    )


def test_malformed_array_element_does_not_drop_line_items(report):
    message = make_message(
        0, user_id="u", event_timestamp=1, items=[{"item_id": "a"}, 7, {"item_id": "b"}]
    )
    assert_rows(
        report("event_messages_decode", event_messages=[message]).select("item_ids"),
        [(["a", None, "b"],)],
    )


def test_listed_postings_without_details_are_reported(report):
    pages = [
        PAGE | {"request_id": n, "body": '{"results": [{"jobId": 1}, 7, {"jobId": 2}]}'}
        for n in (8, 5)
    ]
    assert_rows(
        report(
            "unfetched_postings", job_search_pages=pages, job_details=[{"job_id": 1}]
        ),
        [(2, 2, 5)],
    )


def test_empty_page_is_not_reported_as_failed(report):
    responses = [(200, '{"results": []}'), (200, "<html>"), (503, '{"results": []}')]
    pages = [
        PAGE | {"request_id": n, "http_status": status, "body": body}
        for n, (status, body) in enumerate(responses)
    ]
    failed_df = report("failed_search_pages", job_search_pages=pages).select(
        "request_id", "failure"
    )
    assert_rows(failed_df, [(1, "bad body"), (2, "request failed")])


def test_region_revenue_has_row_and_column_totals(report):
    day = datetime(2026, 1, 2, 23)
    sales = [(1, 10.0, day), (1, math.nan, day), (2, 5.0, day), (None, 1.0, None)]
    result = report(
        "region_revenue_totals",
        orders=[
            {"o_custkey": cust_key, "o_totalprice": price, "o_orderdate": ts}
            for cust_key, price, ts in sales
        ],
        customer=[{"c_custkey": 1, "c_nationkey": 4}, {"c_custkey": 2}],
        nation=[{"n_nationkey": 4, "n_regionkey": 7}, {"n_regionkey": 7}],
        region=[{"r_regionkey": 7, "r_name": "MIDDLE EAST"}],
    )
    expected = [
        ("day", day.date(), 3, None, 10.0, 5.0, 15.0),
        ("day", None, 1, None, None, 1.0, 1.0),
        ("total", None, 4, 0.0, 10.0, 6.0, 16.0),
    ]
    assert_rows(result.drop("africa", "america", "asia"), expected)


def test_measures_are_selected_by_position_sorted_and_unpivoted(spark):
    records = [(0, 1, "x", math.inf), (None, 2, "y", math.nan)]
    df = create_literal_df(spark, records, "z int, id int, note string, a double")
    wide_df, long_df = unpivot_measures(df, "id", [0, -1])
    assert wide_df.columns == ["id", "a", "z"]
    assert_rows(long_df, [(1, "a", 3, 0, math.inf), (1, "z", 0, 1, 0.0)])


@pytest.mark.parametrize("terms_per_scan", [100, 2])
def test_term_audit_distinguishes_substring_and_whole_word_matches(
    spark, terms_per_scan
):
    texts = ["aaaaa <b>R</b>are", "POWER&nbsp;\n bi, aa", None]
    postings = create_input_df(
        spark,
        "job_details",
        [{"job_id": n, "job_description": text} for n, text in enumerate(texts)],
    )
    expected = [
        ("A", "aa", 3, 2, 1),
        ("B", "AA", 3, 2, 1),
        ("R", "r", 3, 2, 1),
        ("P", "power  bi", 1, 1, 1),
    ]
    expected += [("none", "", 0, 0, 0), ("none", "sql", 0, 0, 0)]
    terms = create_input_df(
        spark,
        "skill_terms",
        [{"skill": skill, "term": term} for skill, term, *_ in expected],
    )
    assert_rows(audit_terms(postings, terms, terms_per_scan), expected)


@pytest.fixture
def feeds(tmp_path):
    event = {"user_id": "a", "event_timestamp": 10**6}
    old_ts = datetime(2026, 1, 1, tzinfo=UTC)
    new_ts = datetime(2026, 1, 2, tzinfo=UTC)
    users = [
        ("a", "old@x", old_ts, "history"),
        ("a", "new@x", new_ts, "update"),
        ("b", "old@x", old_ts, "history"),
    ]
    orders = [
        (1, "old@x", 5.0),
        (1, "old@x", 5.0),
        (2, "new@x", math.nan),
        (3, "nobody@x", 2.0),
    ]
    folder = write_tables(
        tmp_path,
        web_events=[event, event],
        event_messages=[
            make_message(0, **event),
            make_message(1, user_id="c", event_timestamp=0),
            make_message(2),
        ],
        shop_users=[
            dict(zip(["user_id", "email", "updated", "feed"], user)) for user in users
        ],
        shop_orders=[
            dict(zip(["order_id", "email", "purchase_revenue_in_usd"], order))
            for order in orders
        ],
    )
    return customers.ShopFeeds(
        *(get_dataset_path(folder, name) for name in customers.ShopFeeds._fields)
    )


def test_customer_refresh_is_idempotent(spark, tmp_path, feeds):
    expected = [
        ("a", "new@x", 1, 2, 5.0),
        ("b", "old@x", 0, 0, 0.0),
        ("c", None, 1, 0, 0.0),
        (None, None, 0, 1, 2.0),
    ]
    for _ in range(2):
        published_df = customers.refresh_customers(spark, feeds, str(tmp_path / "out"))
        assert_rows(published_df.drop("last_seen", "last_ordered"), expected)
    row_counts = {
        "events": 2,
        "quarantine": 1,
        "visitors": 2,
        "orders": 3,
        "customers": 4,
    }
    assert {
        name: StoredTable(spark, str(tmp_path / "out" / name)).read().count()
        for name in row_counts
    } == row_counts


def test_customers_are_not_published_when_reconciliation_fails(
    spark, tmp_path, feeds, monkeypatch
):
    monkeypatch.setattr(
        customers,
        "with_visitor",
        lambda orders, _: orders.limit(1).withColumn("user_id", lit("a")),
    )
    with pytest.raises(RuntimeError, match="but the tables hold"):
        customers.refresh_customers(spark, feeds, str(tmp_path / "out"))
    assert not StoredTable(spark, str(tmp_path / "out" / "customers")).exists()
