"""Tests for the CLI, using the smallest dataset."""

from __future__ import annotations

import shlex

import pytest
from pyspark.sql.functions import col

from tallyloom import cli
from tallyloom.plans import find_queries
from tallyloom.plans.models import churn
from tallyloom.sources.datasets import load
from tallyloom.sources.files import write_csv
from tallyloom.sources.literals import to_struct_type
from tallyloom.sources.tables import StoredTable
from tallyloom.streaming.events import EventIngest
from tests.support import assert_rows, get_tables_dir


@pytest.fixture
def tables():
    return get_tables_dir("sf0.001")


@pytest.fixture
def run(spark, tmp_path, tables):
    """Return a CLI runner that expands ``{data}`` to the input directory and ``{work}`` to a fresh temp directory."""

    def run_command(command: str) -> StoredTable:
        cli.main(
            [arg.format(data=tables, work=tmp_path) for arg in shlex.split(command)]
        )
        return StoredTable(spark, str(tmp_path / "out"))

    return run_command


def test_list_prints_all_queries(run, capsys):
    run("list")
    query_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    }
    assert query_names == set(find_queries())


def test_run_prints_result_or_writes_table(run, capsys):
    run("run --query top_accounts_by_value --data-dir {data}")
    assert "ltv_amount" in capsys.readouterr().out
    assert (
        run("run --query top_accounts_by_value --data-dir {data} --table {work}/out")
        .read()
        .count()
        == 10
    )


@pytest.mark.parametrize(
    "command",
    [
        "",
        "run --query unknown --data-dir {data}",
        "add-trading-year --label 2025 --start soon --end 2026-01-31",
    ],
)
def test_exits_on_invalid_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)


@pytest.mark.parametrize(
    "command",
    [
        "load-orders --export {data}/shop_orders.parquet",
        "upsert-visitors --updates {data}/shop_users.parquet",
        "merge-events --messages {data}/event_messages.parquet",
        "decode-messages --messages {data}/event_messages.parquet --quarantine {work}/bad",
        "clean-extract --extract {data}/agency_accounts.parquet",
        "add-trading-year --label '2025 - 26' --start 2025-01-26 --end 2026-01-31 --rules {work}/rules",
        """refresh-skills --details {data}/job_details.parquet --skill-terms {data}/skill_terms.parquet
            --export {work}/export""",
        """load-postings --run-date 2026-06-30 --pages {data}/job_search_pages.parquet --backups {work}/backups
            --details {data}/job_details.parquet --skill-terms {data}/skill_terms.parquet""",
    ],
    ids=lambda command: command.split()[0],
)
def test_rerunning_job_preserves_row_count(run, command):
    first_count, second_count = (
        run(command + " --table {work}/out").read().count() for _ in range(2)
    )
    assert first_count == second_count > 0


def test_creates_compacts_and_inspects_table(run, capsys):
    run(
        "create-table --source {data}/shop_users.parquet --table {work}/out --partition-by feed"
    )
    table = run("compact-table --table {work}/out --partition-by feed")
    assert all("/feed=" in file.path for file in table.files().collect())
    run("inspect-table --table {work}/out")
    assert f"superseded: {table.path}/write=000000-replace" in capsys.readouterr().out


def test_scores_churn_for_new_accounts_from_csv(spark, run, tmp_path, tables):
    accounts = load(spark, tables, "agency_accounts")
    write_csv(
        accounts,
        str(tmp_path / "history"),
        to_struct_type(churn.HISTORY_EXPORT_SCHEMA).names,
    )
    new_accounts = accounts.filter(col("churn").isNull())
    write_csv(
        new_accounts,
        str(tmp_path / "new"),
        to_struct_type(churn.NEW_ACCOUNTS_EXPORT_SCHEMA).names,
    )
    scored = run(
        "score-churn --history-csv {work}/history --accounts-csv {work}/new --table {work}/out"
    ).read()
    assert (
        0
        < scored.filter(col("churn_probability").between(0, 1)).count()
        <= new_accounts.count()
    )


def test_ingests_messages_from_dump_and_stream(spark, run, tmp_path, tables):
    envelopes = load(spark, tables, "event_messages")
    envelopes.write.json(str(tmp_path / "dump"))
    envelopes.write.parquet(str(tmp_path / "arriving"))
    distinct_count = envelopes.distinct().count()
    assert (
        run("ingest-dump --dump-json {work}/dump --table {work}/out").read().count()
        == distinct_count
    )
    run("ingest-events --source {work}/arriving --folder {work}/stream")
    assert (
        0
        < EventIngest(spark, f"{tmp_path}/stream").events.read().count()
        <= distinct_count
    )


def test_report_shares_writes_one_row_per_ticker(spark, run, tmp_path, tables):
    prices = load(spark, tables, "daily_prices")
    write_csv(prices, str(tmp_path / "prices"))
    report = run("report-shares --prices-csv {work}/prices --table {work}/out").read()
    assert_rows(report.select("ticker"), prices.select("ticker").distinct().collect())


def test_suggest_meals_writes_requested_count_per_diner(run):
    suggestions = run(
        "suggest-meals --ratings {data}/meal_ratings.parquet --count 2 --table {work}/out"
    ).read()
    assert_rows(
        suggestions.groupBy("diner_id").count().select("count").distinct(), [(2,)]
    )


def test_report_commit_log_writes_version_history(run, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "007.json").write_text('{"add": {"path": "a", "size": 10}}')
    report = run("report-commit-log --log-json {work}/log --table {work}/out").read()
    assert_rows(report.select("version_no", "bytes_added", "live_files"), [(7, 10, 1)])


def test_loads_malformed_csv_and_renames_columns(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text("ID,Name\n 1,Ann,\nnone,Bo\n")
    run(
        "load-csv --source-csv {work}/a.csv --schema 'ID int, Name string' --table {work}/out --quarantine {work}/bad"
    )
    table = run("rename-columns --table {work}/out --renames ID=id,Name=name")
    assert [row.asDict() for row in table.read().collect()] == [
        {"id": 1, "name": "Ann"}
    ]
    assert StoredTable(spark, f"{tmp_path}/bad").read().count() == 1


def test_infers_csv_schema(run, tmp_path):
    (tmp_path / "a.csv").write_text("id,day\n1,2026-06-30\n")
    table = run("infer-csv --source-csv {work}/a.csv --table {work}/out")
    assert table.read().dtypes == [("id", "int"), ("day", "date")]


def test_refreshes_customers_from_feeds(spark, run, tmp_path):
    feeds = {
        "events": "web_events",
        "messages": "event_messages",
        "users": "shop_users",
        "exports": "shop_orders",
    }
    options = " ".join(
        f"--{option} {{data}}/{name}.parquet" for option, name in feeds.items()
    )
    run("refresh-customers --folder {work}/shop " + options)
    assert (
        StoredTable(spark, f"{tmp_path}/shop/customers")
        .read()
        .filter("lifetime_value > 0")
        .count()
        > 0
    )


def test_saved_spam_model_labels_feed(spark, run, tmp_path):
    run("train-spam-filter --posts {data}/feed_posts.parquet --model {work}/model")
    run(
        "label-spam --source {data}/feed_posts* --model {work}/model --folder {work}/job"
    )
    labelled = StoredTable(spark, f"{tmp_path}/job/labelled").read()
    assert_rows(labelled.select("prediction").distinct(), [("ham",), ("spam",)])
