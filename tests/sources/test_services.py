"""Tests for remote service and database sources, using mock services and responses."""

from __future__ import annotations

import json
import time
from datetime import UTC, datetime

import pytest

from tallyloom.sources import messages
from tallyloom.sources.literals import create_literal_df
from tallyloom.sources.services import RateLimit, fetch_pages, fetch_records
from tests.support import assert_rows

UNLIMITED = RateLimit(requests_per_second=10**6)


def test_fetch_records_reports_failures_without_raising(spark):
    def fetch(key: int) -> str | None:
        if key == 2:
            raise TimeoutError("no answer")
        return None if key == 1 else f"record {key}"

    keys = create_literal_df(spark, zip([0, 0, 1, 2]), "id int")
    expected = [
        (0, "record 0", None),
        (1, None, "not found"),
        (2, None, "TimeoutError('no answer')"),
    ]
    assert_rows(fetch_records(keys, "id", fetch, UNLIMITED), expected)


def test_requests_respect_rate_limit_and_are_not_repeated(spark):
    responses = fetch_records(
        spark.range(12), "id", lambda _: repr(time.time()), RateLimit(20, connections=2)
    )
    request_times = [float(row.body) for row in responses.collect()]
    assert max(request_times) - min(request_times) >= (12 - 2) / 20 - 0.01
    assert sorted(float(row.body) for row in responses.collect()) == sorted(
        request_times
    )
    with pytest.raises(ValueError, match="positive rate"):
        RateLimit(0)


def test_pagination_stops_at_first_failed_or_empty_page(spark):
    def fetch(keywords: str, offset: int, page_size: int) -> tuple[int, str | None]:
        if offset < (100 if keywords == "long" else page_size):
            return 200, json.dumps({"results": [{}] * page_size})
        if keywords == "offline":
            raise ConnectionError
        return {"empty": (200, '{"results": []}'), "broken": (200, "<html>")}.get(
            keywords, (429, None)
        )

    last_status = {"empty": 200, "broken": 200, "busy": 429, "offline": 0}
    searches = create_literal_df(spark, zip([*last_status, "long"]), "keywords string")
    pages = fetch_pages(searches, fetch, page_size=2, limit=UNLIMITED)
    expected = [
        (name, *page)
        for name, status in last_status.items()
        for page in [(0, 200), (2, status)]
    ]
    expected += [
        ("long", offset, 200 if offset < 100 else 429) for offset in range(0, 101, 2)
    ]
    assert_rows(pages.select("keywords", "results_to_skip", "http_status"), expected)


def test_kafka_records_decode_like_dumped_messages(spark):
    value = json.dumps({"user_id": "v" * 200, "event_timestamp": 5}).encode()
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = create_literal_df(
        spark, [(None, value, "shop", 1, 2, datetime.fromtimestamp(3, UTC))], schema
    )
    [event] = messages.get_valid_events(
        messages.decode_events(messages.kafka_to_envelopes(records))
    ).collect()
    assert event[:6] == ("shop", 1, 2, 3000, "v" * 200, 5)
