"""Shared test helpers."""

from __future__ import annotations

import base64
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.operators.skew import HOT_KEY_ROWS_SETTING
from tallyloom.sources.datasets import SCHEMAS, get_dataset_path
from tallyloom.sources.literals import to_struct_type, create_literal_df

# Force large-table code paths on small inputs: many tasks, no broadcast joins, and hot-key handling.
# Results must not depend on the session time zone.
STRESS_SETTINGS = {
    HOT_KEY_ROWS_SETTING: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/St_Johns",
}


def get_tables_dir(name: str) -> str:
    """Return the path of a directory of input tables under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def has_edge_case_tables() -> bool:
    """Whether the optional copy of the tables with odd rows is there."""
    return Path(get_tables_dir("odd")).exists()


def make_records(columns: str, *values: tuple, **constants: Any) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``, adding ``constants`` to each."""
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


def write_records(path: Path, name: str, records: Sequence[Mapping[str, Any]]) -> None:
    """Write records to one Parquet file with the named input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(to_struct_type(SCHEMAS[name]))
    assert all(set(record) <= set(schema.names) for record in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(folder: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write each input table as two Parquet files and return the data directory."""
    for name, records in tables.items():
        for part in range(2):
            write_records(
                Path(get_dataset_path(str(folder), name)) / f"part-{part}.parquet",
                name,
                records[part::2],
            )
    return str(folder)


def create_input_df(
    spark: SparkSession, name: str, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    columns = to_struct_type(SCHEMAS[name]).names
    assert all(set(record) <= set(columns) for record in records)
    return create_literal_df(
        spark,
        [[record.get(column) for column in columns] for record in records],
        SCHEMAS[name],
    )


def make_message(offset: int, **event: Any) -> dict:
    """Build a broker message with ``event`` as its payload. Higher offsets get earlier timestamps."""
    value = base64.b64encode(json.dumps(event).encode()).decode()
    return {
        "topic": "shop",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": -offset,
        "msg_value": value,
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _plain(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return [_plain(element) for element in value] if isinstance(value, list) else value


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps converted to naive UTC."""
    return list(zip(*[_plain(column.to_pylist()) for column in df.toArrow().columns]))


def pandas_to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    """Convert pandas rows to tuples of Python values, using ``None`` for missing values."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def to_indexed_pandas(df: DataFrame, key: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, indexed and sorted by ``key``, which must be unique."""
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Iterable[Any],
    data_type: str = "string",
) -> list:
    """Evaluate an expression with ``values`` as column ``x`` and return the results in input order."""
    df = create_literal_df(
        spark, enumerate(values), f"i int, x {data_type}"
    ).repartition(2)
    return [
        result for _, result in sorted(rows(df.select("i", expression.alias("result"))))
    ]


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return type(a) is type(b) and a == b


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that a DataFrame matches the expected rows, ignoring order and within floating-point tolerance."""
    actual = sorted(rows(df), key=_sort_key)
    expected = sorted((tuple(map(_plain, row)) for row in expected_rows), key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:3],
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL query."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    try:
        assert_rows(df, expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, name: str) -> int:
    """Run a query and sum a Spark SQL metric, such as ``shuffleRecordsWritten``, over its final plan."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metrics = node.metrics()
        children = node.children()
        node_value = metrics.apply(name).value() if metrics.contains(name) else 0
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
