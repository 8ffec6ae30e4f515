"""Tests for queries on small synthetic tables, with expected results computed by hand independently of their SQL."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from tallyloom.plans import find_queries
from tests.support import assert_rows, make_message, make_records, write_tables

QUERIES = find_queries()
WEEK_MICROS = 7 * 86_400 * 10**6

HITS = [
    {"jobId": 1, "jobTitle": "Remote analyst"},
    {"jobId": 2, "jobTitle": "Remotely odd"},
    {"jobId": 9},
]
TABLES = {
    "job_search_pages": make_records(
        "request_id results_to_skip http_status body",
        (1, 0, 200, json.dumps({"results": HITS})),
        (2, 3, 500, None),
        (3, 6, 200, json.dumps({"results": [{"jobId": 3}]})),
        search_id=1,
        run_date=date(2026, 6, 30),
    ),
    "job_details": make_records(
        "job_id job_title employer_name contract_type job_description yearly_minimum_salary yearly_maximum_salary",
        (1, "Analyst", "banana co", "Permanent", "<b>SQL</b>", 10.0, 30.0),
        (2, "Analyst", "New", "Contract", "sql, mysql", 40.0, 40.0),
        (3, "Cook", None, None, "nosql", None, 5.0),
    ),
    "skill_terms": make_records("skill term", ("SQL", "sql"), ("R", "r")),
    "web_events": make_records(
        "event_timestamp event_name",
        (1, "search"),
        (2, "basket_add"),
        (3, "help"),
        (4, "purchase"),
        user_id="a",
    ),
    "event_messages": [
        make_message(0, user_id="a", event_timestamp=4),
        make_message(1, user_id="a", event_timestamp=5),
        # Base64 for "a" and "b" with a deliberately invalid UTF-8 byte between them.
        make_message(2) | {"msg_value": "Yf9i"},
    ],
    "shop_users": make_records("user_id email", ("a", "a@x"), ("b", "a@x")),
    "shop_orders": make_records(
        "order_id email transaction_timestamp",
        (1, "a@x", 0),
        (1, "a@x", 0),
        (2, "a@x", WEEK_MICROS),
        (3, None, 3000 * WEEK_MICROS),
        items=[{"item_id": "L_CAMP"}],
    ),
    "daily_prices": make_records(
        "trade_date close_price volume",
        (date(2024, 4, 11), 50.0, 1),
        (date(2024, 4, 12), 100.0, 6),
        (date(2024, 4, 12), 100.0, 6),
        (date(2024, 4, 15), 300.0, 3),
        (date(2024, 4, 16), math.nan, None),
        ticker="T",
    ),
    "agency_accounts": make_records(
        "account_id company contact_name industry age num_sites account_manager churn",
        (7, "banana co", "DOE,  ANN", "retail", 20.0, 12.0, 0, 0),
        (3, None, "ROE,  ANN B", "legal", 30.0, 8.0, 0, 1),
        (5, "x", None, "retail", 40.0, 4.0, 1, 0),
    ),
    "documents": make_records(
        "doc_id text", (1, "The cat  and the Hat"), (2, "cat cat"), (3, None)
    ),
}

# Maps each query name to (filter condition, columns to select, expected rows).
EXAMPLES = {
    "search_pages_scan": ("true", "result_position job_id", [(0, 1), (1, 2), (2, 9)]),
    "remote_postings_newest": ("true", "job_id place", [(1, 1)]),
    "postings_incremental_load": (
        "true",
        "job_id skills_list",
        [(1, "SQL"), (2, "SQL"), (3, "")],
    ),
    "remote_skill_demand": ("true", "skill postings percent", [("SQL", 1, 100.0)]),
    "skill_salary_report": (
        "true",
        "skill postings median_pay",
        [("SQL", 2, 30.0), ("R", 0, None)],
    ),
    "skill_term_audit": (
        "term = 'sql'",
        "occurrences substring_postings word_postings",
        [(4, 3, 2)],
    ),
    "duplicate_postings": (
        "is_repeated",
        "job_id copies repeats_earlier",
        [(1, 2, False), (2, 2, True)],
    ),
    "distinct_vacancies": ("true", "job_id", [(2,), (3,)]),
    "positional_join": (
        "true",
        "row_position order_id user_id",
        [(0, 1, "a"), (1, 2, None), (2, 3, None)],
    ),
    "web_events_merge": (
        "event_timestamp > 3",
        "event_timestamp origin",
        [(4, "history"), (5, "update")],
    ),
    "repair_invalid_utf8": (
        "bytes_dropped > 0",
        "clean_text bytes_dropped",
        [("ab", 1)],
    ),
    "events_between_labels": (
        "true",
        "step_no event_name",
        [(1, "basket_add"), (2, "help"), (3, "purchase")],
    ),
    "email_label_lookup": (
        "order_id > 1",
        "order_id user_id",
        [(2, "a"), (2, "b"), (3, "unknown")],
    ),
    "buyer_year_reconcile": (
        "true",
        "email side",
        [("a@x", "left_only"), (None, "right_only")],
    ),
    "repeat_purchase_pairs": ("true", "order_id_first order_id_second", [(1, 2)]),
    "constraint_report": (
        "rule_name = 'order_key'",
        "checked_rows violating_rows passed",
        [(4, 2, False)],
    ),
    "activity_ragged_union": (
        "row_position IN (1, 2)",
        "source_name user_id",
        [("users", "b"), ("orders", None)],
    ),
    "trading_calendar_build": (
        "calendar_date = '2025-02-23'",
        "week_number month_name",
        [(5, "March")],
    ),
    "trading_calendar_extend": (
        "calendar_date = '2027-02-06'",
        "week_number month_name",
        [(53, "January")],
    ),
    "anniversary_prices": ("true", "years_since close_price", [(33, 100.0)]),
    "price_row_slices": (
        "slice_name = 'tail' AND row_position > 2",
        "trade_date",
        [(date(2024, 4, 16),)],
    ),
    "ticker_date_schedules": (
        "schedule_name = 'sunday'",
        "schedule_date has_row",
        [(date(2024, 4, 14), False)],
    ),
    "price_describe": (
        "column_name = 'close_price'",
        "value_count mean_value max_value",
        [(3, 150.0, 300.0)],
    ),
    "price_describe_transposed": ("close_price = 300", "volume", [(6.0,)]),
    "price_period_report": (
        "true",
        "period_no day_count mean_close",
        [(2024, 4, 150.0), (4, 4, 150.0)],
    ),
    "price_band_counts": (
        "scheme = 'band'",
        "class_name",
        [("Poor",), ("Satisfactory",), ("Excellent",)],
    ),
    "exact_price_quartiles": (
        "column_name = 'close_price'",
        "q25 median_value q75",
        [(75.0, 100.0, 200.0)],
    ),
    "user_function_groups": (
        "true",
        "place volume volume_share",
        [(1, 6, 0.6), (2, 3, 0.3)],
    ),
    "missing_rows_drop": (
        "policy = 'all'",
        "account_id present_count",
        [(7, 3), (3, 3), (5, 2)],
    ),
    "contact_word_counts": ("true", "part word contacts", [("first_name", "Ann", 2)]),
    "user_function_rows": (
        "account_id = 7",
        "letter_a_count company_words",
        [(3, ["banana", "co"])],
    ),
    "column_profile": (
        "column_name = 'close_price'",
        "row_count present_count distinct_count",
        [(5, 4, 3)],
    ),
    "correlation_matrix": (
        "column_a = 'age' AND column_b = 'num_sites'",
        "pair_count correlation",
        [(3, -1.0)],
    ),
    "accounts_sorted_positions": (
        "true",
        "account_id name_position",
        [(5, 0), (3, 1), (7, 2)],
    ),
    "update_delete_returning": (
        "change_kind = 'updated'",
        "account_id account_manager",
        [(7, 1)],
    ),
    "insert_with_serial_ids": ("is_new", "account_id company", [(8, "New")]),
    "account_measures_stack": (
        "measure_value = 12",
        "measure_name source_position",
        [("num_sites", 12)],
    ),
    "category_encoding": (
        "account_id = 3",
        "sorted_code frequency_index one_hot",
        [(0, 1, [0.0])],
    ),
    "feature_scaling": (
        "account_id = 3 AND feature = 'age'",
        "std_scaled range_scaled",
        [(3.0, 50.0)],
    ),
    "score_auc": ("score_name = 'age'", "positives negatives auc", [(1, 2, 0.5)]),
    "document_token_counts": (
        "doc_id = 1",
        "plain_count word_count distinct_words",
        [(6, 5, 4)],
    ),
    "stopword_free_bigrams": ("doc_id = 1", "kept_count bigrams", [(2, ["cat hat"])]),
    "vocabulary_tfidf": (
        "true",
        "doc_id term weight",
        [(1, "cat", math.log(4 / 3)), (2, "cat", 2 * math.log(4 / 3))],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(spark, folder, name):
    condition, columns, expected = EXAMPLES[name]
    assert_rows(
        QUERIES[name](spark, folder).filter(condition).select(columns.split()), expected
    )
