"""Load CSV exports using schema inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from tallyloom.functions.dates import make_utc_timestamp, start_of_day
from tallyloom.functions.names import as_column, as_columns
from tallyloom.operators.columns import numeric_columns
from tallyloom.operators.profiling import aggregate_per_column
from tallyloom.sources.files import read_csv
from tallyloom.sources.tables import StoredTable


def load_untyped_csv(
    csv_path: str,
    table: StoredTable,
    timestamp_parts: Mapping[str, Sequence[str]] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite a table from a directory of CSV files with headers, inferring the schema, and profile its columns.

    ``timestamp_parts`` maps each timestamp column to add to the columns holding its UTC components: year, month and
    day, then optionally hour, minute and second. Components that do not form a valid timestamp produce null.
    """
    typed_df = read_csv(table.spark, csv_path, multiline=multiline)
    timestamp_exprs = {
        name: make_utc_timestamp(*as_columns(parts))
        for name, parts in (timestamp_parts or {}).items()
    }
    return profile_columns(table.replace(typed_df.withColumns(timestamp_exprs)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, type and non-null count, plus numeric means and date/timestamp ranges."""
    dtypes = dict(df.dtypes)
    numeric_cols = numeric_columns(df)

    def build_aggregates(name: str) -> dict[str, Column]:
        value, null_lit = as_column(name), lit(None)
        timestamp = {"date": start_of_day(name), "timestamp": value}.get(
            dtypes[name], null_lit.cast("timestamp")
        )
        return {
            "column_position": lit(df.columns.index(name) + 1),
            "type_name": lit(dtypes[name]),
            "value_count": count(value),
            "mean_value": avg(
                (value if name in numeric_cols else null_lit).cast("double")
            ),
            "earliest": F.min(timestamp),
            "latest": F.max(timestamp),
        }

    return aggregate_per_column(df, df.columns, build_aggregates)
