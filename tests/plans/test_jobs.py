"""Tests for job outputs, run reports and idempotency. All postings and messages are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.operators.trading_calendar import TradingYear, month_rules
from tallyloom.plans.accounts import raw_zone, upkeep
from tallyloom.plans.documents.features import extract_content_ngrams
from tallyloom.plans.postings import daily_load, search, skills
from tallyloom.plans.shop import buyers, calendar, ingest, orders, visitors
from tallyloom.sources.literals import create_literal_df
from tallyloom.sources.services import RateLimit
from tallyloom.sources.tables import CsvExport, StoredTable
from tests.support import (
    assert_rows,
    make_message,
    rows,
    create_input_df,
    write_records,
)

MONDAY = date(2026, 6, 29)
TUESDAY = date(2026, 6, 30)
UNLIMITED = RateLimit(requests_per_second=10**6)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def skill_terms(spark):
    return create_input_df(spark, "skill_terms", [{"skill": "SQL", "term": "sql"}])


def page(run_date: date, *job_ids: int, title: str = "Analyst") -> dict:
    body = json.dumps(
        {"results": [{"jobId": job_id, "jobTitle": title} for job_id in job_ids]}
    )
    return {"request_id": 1, "run_date": run_date, "http_status": 200, "body": body}


def test_daily_load_fetches_each_posting_once_and_retries_failures(
    spark, tmp_path, table, skill_terms
):
    def get_details(job_id: int) -> str | None:
        with open(tmp_path / "requests", "a") as request_log:
            request_log.write(str(job_id))
        details = {
            "jobId": job_id,
            "jobDescription": "<b>SQL</b> &amp; tea",
            "expirationDate": "2/7/2026",
        }
        return None if job_id == 2 else json.dumps(details)

    pages_df = create_input_df(
        spark, "job_search_pages", [page(MONDAY, 1, 1, 2), page(TUESDAY, 1, 3, 4)]
    )
    fetcher = daily_load.make_service_fetcher(get_details, UNLIMITED)
    tagger = skills.build_skill_tagger(skill_terms)

    def run_load(day: date) -> tuple:
        return daily_load.run_daily_load(
            pages_df, day, fetcher, tagger, table, str(tmp_path)
        )[:4]

    assert [run_load(MONDAY), run_load(MONDAY), run_load(TUESDAY)] == [
        (2, 2, 1, 1),
        (2, 1, 0, 1),
        (3, 2, 2, 3),
    ]
    assert sorted((tmp_path / "requests").read_text()) == list("12234")
    stored_df = table.read().select(
        "job_id", "loaded_on", "job_description", "skills_list", "days_remaining"
    )
    assert_rows(
        stored_df,
        [
            (1, MONDAY, "SQL & tea", "SQL", 2),
            *[(n, TUESDAY, "SQL & tea", "SQL", 1) for n in (3, 4)],
        ],
    )
    assert_rows(
        CsvExport(spark, f"{tmp_path}/new_postings_20260629_120000")
        .read()
        .select("job_id"),
        [("1",)],
    )
    assert_rows(
        CsvExport(spark, f"{tmp_path}/failed_ids_20260629_120000").read(), [("2",)]
    )


def test_replay_produces_daily_reports_and_backups_including_on_resume(
    spark, tmp_path, table, skill_terms
):
    empty_day = date(2026, 7, 1)
    pages_df = create_input_df(
        spark,
        "job_search_pages",
        [page(MONDAY, 1, 1, 2), page(TUESDAY, 1, 2, 3, 4), page(empty_day)],
    )
    details_df = create_input_df(
        spark, "job_details", [{"job_id": job_id} for job_id in (1, 3, 4, 5)]
    )
    fetcher = daily_load.make_table_fetcher(details_df)
    tagger = skills.build_skill_tagger(skill_terms)

    def replay(input_df) -> dict:
        reports = daily_load.replay_daily_loads(
            input_df, fetcher, tagger, table, str(tmp_path)
        )
        return {day: report[:4] for day, report in reports.items()}

    def read_backup(name: str, day: date) -> list:
        return sorted(
            rows(
                CsvExport(spark, f"{tmp_path}/{name}_{day:%Y%m%d}_120000")
                .read()
                .select("job_id")
            )
        )

    assert replay(pages_df) == {
        MONDAY: (2, 2, 1, 1),
        TUESDAY: (4, 3, 2, 3),
        empty_day: (0, 0, 0, 3),
    }
    assert replay(pages_df.filter(col("run_date") == TUESDAY)) == {
        TUESDAY: (4, 1, 0, 3)
    }
    assert_rows(
        table.read().select("job_id", "loaded_on"),
        [(1, MONDAY), (3, TUESDAY), (4, TUESDAY)],
    )
    assert [read_backup("new_postings", day) for day in (MONDAY, TUESDAY)] == [
        [("1",)],
        [("3",), ("4",)],
    ]
    assert (
        read_backup("failed_ids", MONDAY)
        == read_backup("failed_ids", TUESDAY)
        == [("2",)]
    )


def test_replay_input_scan_count_is_independent_of_day_count(
    spark, tmp_path, skill_terms
):
    def count_input_scans(num_days: int) -> float:
        rows_read = spark.sparkContext.accumulator(0)

        def track_rows_read(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        pages_df = create_input_df(
            spark,
            "job_search_pages",
            [page(date(2026, 1, i + 1), i) for i in range(num_days)],
        )
        details_df = create_input_df(
            spark, "job_details", [{"job_id": i} for i in range(num_days)]
        )
        pages_df, details_df = (
            df.mapInArrow(track_rows_read, df.schema) for df in (pages_df, details_df)
        )
        fetcher = daily_load.make_table_fetcher(details_df)
        tagger = skills.build_skill_tagger(skill_terms)
        daily_load.replay_daily_loads(
            pages_df,
            fetcher,
            tagger,
            StoredTable.scratch(spark, "postings"),
            str(tmp_path),
        )
        return rows_read.value / num_days

    assert count_input_scans(2) == count_input_scans(8)


def test_scan_searches_reports_failed_pages(spark):
    def fetch_page(keywords: str, offset: int, limit: int) -> tuple[int, str | None]:
        return (
            (200, json.dumps({"results": [{"jobId": offset, "jobTitle": keywords}]}))
            if offset <= limit
            else (503, None)
        )

    searches_df = create_literal_df(
        spark, [(7, "analyst")], "search_id bigint, keywords string"
    )
    scan = search.scan_searches(searches_df, fetch_page, page_size=10, limit=UNLIMITED)
    assert_rows(
        scan.results.select("result_position", "job_id", "job_title"),
        [(0, 0, "analyst"), (10, 10, "analyst")],
    )
    assert_rows(scan.failed_pages.drop("request_id"), [(7, 20, 503, "request failed")])


@pytest.mark.parametrize(
    ("title", "scope", "adverts"), [("Remote", "remote", 1), ("On site", "all", 2)]
)
def test_remote_demand_falls_back_to_all_listed_postings(
    spark, tmp_path, skill_terms, title, scope, adverts
):
    pages_df = create_input_df(
        spark, "job_search_pages", [page(MONDAY, 1, title=title), page(MONDAY, 2)]
    )
    details_df = create_input_df(
        spark,
        "job_details",
        [{"job_id": 1, "job_description": "sql"}, {"job_id": 2}, {"job_id": 3}],
    )
    export = CsvExport(spark, str(tmp_path))
    demand = skills.report_remote_demand(pages_df, details_df, skill_terms, export)
    assert (demand.scope, demand.adverts, export.read().count()) == (
        scope,
        adverts,
        adverts,
    )
    assert_rows(demand.skills, [("SQL", 1, 1, 100 / adverts)])


def test_ingest_dump_deduplicates_messages(tmp_path, table):
    (tmp_path / "dump.json").write_text(
        "\n".join(map(json.dumps, [make_message(1), make_message(1), make_message(2)]))
    )
    for _ in range(2):
        write_stats = ingest.ingest_dump(str(tmp_path / "dump.json"), table)
    assert (
        write_stats.rows == 2 and write_stats.files >= 1 and write_stats.size_bytes > 0
    )
    assert_rows(
        table.read().select("msg_offset", "key_bytes", "value_bytes"),
        [(1, None, b"{}"), (2, None, b"{}")],
    )


def test_merge_events_is_idempotent(spark, table):
    existing = {"user_id": "v", "event_timestamp": 1}
    table.create(
        create_input_df(spark, "web_events", [existing, existing]).withColumn(
            "origin", lit("history")
        )
    )
    new = [
        make_message(offset, user_id="v", event_timestamp=2, device=str(offset))
        for offset in (2, 3)
    ]
    batch_df = create_input_df(
        spark,
        "event_messages",
        [make_message(1, **existing), *new, *new, make_message(4, user_id="v")],
    )
    assert [ingest.merge_events(batch_df, table) for _ in range(2)] == [
        (1, 2, 1),
        (0, 3, 1),
    ]
    assert_rows(
        table.read().select("device", "origin"),
        [(None, "history"), (None, "history"), ("3", "update")],
    )


def test_overlapping_order_exports_are_deduplicated(tmp_path, table):
    old_path = tmp_path / "old.parquet"
    new_path = tmp_path / "new.parquet"
    write_records(
        old_path, "shop_orders", [{"order_id": order_id} for order_id in (1, 2, 2)]
    )
    write_records(
        new_path, "shop_orders", [{"order_id": order_id} for order_id in (2, 3, 3)]
    )
    assert orders.create_orders(str(old_path), table) == 2
    assert [orders.append_orders(str(new_path), table) for _ in range(2)] == [1, 0]
    with pytest.raises(FileExistsError):
        orders.create_orders(str(old_path), table)
    assert_rows(
        table.read().select("order_id", "loaded_by"),
        [(1, "history"), (2, "history"), (3, "update")],
    )


def test_upsert_visitors_is_idempotent(spark, table):
    def create_users_df(*versions: tuple[str, int]):
        records = [
            {"user_id": user_id, "updated": datetime(2026, 1, day, tzinfo=UTC)}
            for user_id, day in versions
        ]
        return create_input_df(spark, "shop_users", records).drop("feed")

    table.create(create_users_df(("a", 5), ("b", 5)))
    updates_df = create_users_df(("a", 4), ("b", 6), ("c", 1), ("c", 2))
    assert visitors.upsert_visitors(updates_df, table).counts == {
        "inserted": 1,
        "updated": 1,
        "kept": 1,
    }
    visitors.upsert_visitors(updates_df, table)
    assert_rows(
        table.read().drop("outcome"),
        rows(create_users_df(("a", 5), ("b", 6), ("c", 2))),
    )


def test_reconcile_buyers_matches_null_emails_across_periods(spark):
    purchases = [(None, -1), (None, 0), ("a", -1), ("b", 0)]
    records = [
        {"order_id": n, "email": email, "transaction_timestamp": ts}
        for n, (email, ts) in enumerate(purchases)
    ]
    result = buyers.reconcile_buyers(
        create_input_df(spark, "shop_orders", records), cutoff=datetime(1970, 1, 1)
    )
    assert result.counts == {"both": 1, "left_only": 1, "right_only": 1}
    assert_rows(
        result.one_side_only.select("email", "side"),
        [("a", "left_only"), ("b", "right_only")],
    )


def test_add_trading_year_applies_month_rules_and_preserves_existing_year(
    spark, tmp_path, table
):
    old_year, new_year = calendar.TRADING_YEARS
    original_rows = rows(
        calendar.create_calendar(table, old_year.label, old_year.start, old_year.end)
    )
    rules_table = StoredTable(spark, str(tmp_path / "rules"))
    rules_table.create(
        month_rules(
            spark, [new_year], end_weeks=(5, 9, 13, 18, 22, 26, 31, 35, 39, 44, 48, 53)
        )
    )
    for _ in range(2):
        df = calendar.add_trading_year(
            table, rules_table, new_year.label, new_year.start, new_year.end
        )
    assert (
        df.count(),
        rules_table.read().count(),
        df.filter("year_and_month_sort = 202601").count(),
    ) == (742, 12, 35)
    assert_rows(df.filter(col("year_label") == old_year.label), original_rows)

    for conflict in (
        TradingYear("2027", new_year.end, date(2028, 1, 1)),
        TradingYear(old_year.label, date.min, date.min),
    ):
        with pytest.raises(ValueError, match="clashes"):
            calendar.add_trading_year(
                table, rules_table, conflict.label, conflict.start, conflict.end
            )


def test_insert_new_accounts_is_idempotent(spark, table):
    table.create(
        create_input_df(spark, "agency_accounts", [{"account_id": 7, "company": "Old"}])
    )
    prospects_df = create_literal_df(
        spark, zip(["Old", "b", "B", "B", None]), "company string"
    )
    assert [
        upkeep.insert_new_accounts(table, prospects_df).count() for _ in range(2)
    ] == [2, 0]
    assert_rows(
        table.read().select("account_id", "company"), [(7, "Old"), (8, "B"), (9, "b")]
    )


def test_deletes_and_updates_are_written_to_table(spark, table):
    created_at = datetime(2020, 1, 1, tzinfo=UTC)
    modified_at = datetime(2026, 7, 1)
    accounts = [
        {"account_id": n, "churn": churn, "modified_date": created_at}
        for n, churn in enumerate([1, 0, None])
    ]
    table.create(create_input_df(spark, "agency_accounts", accounts))
    churn = col("churn")
    upkeep.delete_and_update(
        table.read(),
        table,
        churn == 1,
        churn >= 0,
        {"company": lit("New")},
        modified_at,
    )
    stored_df = table.read().select(
        "account_id", "company", "modified_date", "previous_modified"
    )
    assert_rows(
        stored_df, [(1, "New", modified_at, created_at), (2, None, created_at, None)]
    )


def test_clean_extract_rejects_column_name_collisions(spark, tmp_path, table):
    create_literal_df(spark, [(1, 2)], "UserID int, user_id int").write.parquet(
        str(tmp_path / "raw")
    )
    with pytest.raises(ValueError, match="collide: user_id"):
        raw_zone.clean_extract(str(tmp_path / "raw"), table)
    assert not table.exists()


def test_ngrams_respect_length_stop_words_and_case_sensitivity(spark):
    documents_df = create_input_df(
        spark, "documents", [{"doc_id": 1, "text": "The Cat sat on the mat"}]
    )
    assert_rows(extract_content_ngrams(documents_df, n=3), [(1, 3, ["cat sat mat"])])
    assert_rows(
        extract_content_ngrams(documents_df, 5, ["The"], case_sensitive=True),
        [(1, 5, ["Cat sat on the mat"])],
    )
    assert_rows(extract_content_ngrams(documents_df, 5, ["The"]), [(1, 4, [])])
