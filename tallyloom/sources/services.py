"""Rate-limited requests to a remote service from Spark executors.

The caller supplies a function that makes a single request. Spark may retry a task, so requests must be idempotent.
Responses are eagerly materialized in the shared directory, so downstream steps never repeat a request.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.names import as_column, as_columns
from tallyloom.sources.literals import to_struct_type
from tallyloom.workspace import materialize

_RESPONSES_PER_BATCH = 100

PageFetcher = Callable[[str, int, int], tuple[int, str | None]]
"""Takes keywords, an offset and a page size; returns the HTTP status and response body."""

RecordFetcher = Callable[[Any], str | None]
"""Takes a key; returns the response body, or ``None`` if the record is not found."""


@dataclass(frozen=True)
class RateLimit:
    """A job-wide rate limit, divided evenly among ``connections`` tasks."""

    requests_per_second: float = 10.0
    connections: int = 4

    def __post_init__(self) -> None:
        if self.requests_per_second <= 0 or self.connections < 1:
            raise ValueError(
                "a rate limit needs a positive rate and at least one connection"
            )


def _call_per_row(
    requests: DataFrame,
    fetch_responses: Callable[[dict, Callable[[], None]], Iterable[dict]],
    response_schema: str,
    limit: RateLimit,
) -> DataFrame:
    """Return one row per response, with the request columns. ``fetch_responses`` must call its throttle before each request."""
    schema = StructType(
        [*requests.schema.fields, *to_struct_type(response_schema).fields]
    )
    arrow_schema = to_arrow_schema(schema)
    interval = limit.connections / limit.requests_per_second

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_request_time = time.monotonic()

        def throttle() -> None:
            nonlocal next_request_time
            time.sleep(max(0.0, next_request_time - time.monotonic()))
            next_request_time = time.monotonic() + interval

        rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (
            row | response
            for row in rows
            for response in fetch_responses(row, throttle)
        )
        while chunk := list(islice(output_rows, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    repartitioned = requests.repartition(
        limit.connections, *as_columns(requests.columns)
    )
    return materialize(repartitioned.mapInArrow(process_partition, schema), "responses")


def fetch_records(
    keys: DataFrame, key: str, fetch: RecordFetcher, limit: RateLimit = RateLimit()
) -> DataFrame:
    """Fetch each distinct key once and return it with the response ``body``, or an ``error`` on failure."""

    def fetch_record(row: dict, throttle: Callable[[], None]) -> list[dict]:
        throttle()
        try:
            body = fetch(row[key])
        except OSError as error:
            return [{"error": repr(error)}]
        return [{"error": "not found"} if body is None else {"body": body}]

    return _call_per_row(
        keys.select(as_column(key)).distinct(),
        fetch_record,
        "body string, error string",
        limit,
    )


def fetch_pages(
    searches: DataFrame,
    fetch: PageFetcher,
    *,
    page_size: int = 100,
    limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch paginated search results for each row's ``keywords``, up to and including the first failed or empty page.

    Returns one row per request: the search's columns, ``results_to_skip``, ``results_to_take``, ``http_status`` and
    ``body``. A request that raises ``OSError``, such as a connection failure, has status 0.
    """

    def has_results(body: str | None) -> bool:
        try:
            results = json.loads(body)["results"]
        except (TypeError, ValueError, KeyError):
            return False
        return isinstance(results, list) and bool(results)

    def paginate(search: dict, throttle: Callable[[], None]) -> Iterator[dict]:
        for offset in count(0, page_size):
            throttle()
            try:
                status, body = fetch(search["keywords"], offset, page_size)
            except OSError:
                status, body = 0, None
            yield {
                "results_to_skip": offset,
                "results_to_take": page_size,
                "http_status": status,
                "body": body,
            }
            if status != 200 or not has_results(body):
                return

    response_schema = (
        "results_to_skip int, results_to_take int, http_status int, body string"
    )
    return _call_per_row(searches, paginate, response_schema, limit)
