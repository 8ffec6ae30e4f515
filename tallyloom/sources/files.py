"""I/O helpers for CSV, JSON Lines and LIBSVM files, and directory listings."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    from_csv,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.dates import parse_date
from tallyloom.functions.names import as_column, as_columns, quote_identifier
from tallyloom.functions.values import any_of, case_when
from tallyloom.sources import filesystem
from tallyloom.sources.literals import Schema, to_struct_type
from tallyloom.workspace import map_concurrently, materialize

# Round-trip-safe CSV: inner quotes are doubled, whitespace is preserved, an empty field is null and "" is an empty string.
_CSV_DIALECT = {"header": "true", "escape": '"'}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": "\0",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
CSV_MULTILINE_OPTIONS = {"multiLine": "true", "lineSep": "\n"}

RAW_RECORD = "raw_record"

_HEADER_BYTES = 2**16
# Candidate types for inference, in priority order, with the regex their values must match. Dates are yyyy-MM-dd.
_INTEGER = "[+-]?[0-9]+"
_INFERRED_TYPES = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


class CsvLoadResult(NamedTuple):
    """The successfully parsed rows and the raw text of malformed records."""

    rows: DataFrame
    unreadable: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    columns: Sequence[str] | None = None,
    date_layouts: Mapping[str, str] | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, with a header in each file. Records that do not match the schema raise an error.

    Without a ``schema``, :func:`infer_types` makes an extra pass over the data. ``date_layouts`` maps string columns to
    the date formats used to parse them. Set ``multiline`` only if quoted fields contain line breaks, as such files are
    not splittable. Both LF and CRLF line endings are supported, and quoted line breaks are preserved.
    """

    def read(source: str | list[str], **options: str) -> DataFrame:
        return spark.read.options(**CSV_READ_OPTIONS, **options, sep=separator).csv(
            source, schema=schema
        )

    if multiline:
        dfs = [
            read(files, multiLine="true", lineSep=line_ending)
            for line_ending, files in _group_files_by_line_ending(spark, path).items()
        ]
        df = reduce(DataFrame.union, dfs)
    else:
        df = read(path)
    date_columns = {
        name: parse_date(name, date_format)
        for name, date_format in (date_layouts or {}).items()
    }
    selected = df.select(
        [
            date_columns.get(name, as_column(name)).alias(name)
            for name in columns or df.columns
        ]
    )
    return infer_types(selected) if schema is None else selected


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of int, bigint, double and date that fits all its non-empty values.

    Requires one full scan. Empty strings become null, and columns with no other values remain strings. Spark's built-in
    inference also detects decimals, booleans and times of day, which could cause schema drift between daily exports.
    """
    string_columns = {
        name: nullif(as_column(name), lit(""))
        for name, dtype in df.dtypes
        if dtype == "string"
    }

    def infer_column_type(column: Column) -> Column:
        def can_cast(dtype: str) -> Column:
            return bool_and(
                when(
                    column.isNotNull(),
                    column.rlike(patterns[dtype]) & column.try_cast(dtype).isNotNull(),
                )
            )

        patterns = {
            dtype: rf"\A(?:{pattern})\z" for dtype, pattern in _INFERRED_TYPES.items()
        }
        return case_when(((can_cast(dtype), dtype) for dtype in patterns), "string")

    dtypes = (
        df.agg(array(*map(infer_column_type, string_columns.values()))).first()[0]
        if string_columns
        else []
    )
    return df.withColumns(
        {
            name: column.cast(dtype)
            for (name, column), dtype in zip(string_columns.items(), dtypes)
        }
    )


def _group_files_by_line_ending(
    spark: SparkSession, path: str
) -> dict[str, str | list[str]]:
    """Group files by their header's line ending, because Spark's auto-detection alters quoted line breaks."""

    def detect_line_ending(file: str) -> str:
        header = filesystem.read_first_bytes(spark, file, _HEADER_BYTES).partition(
            b"\n"
        )[0]
        return "\r\n" if header.endswith(b"\r") else "\n"

    files = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    groups = defaultdict(list)
    for file, line_ending in zip(
        files, map_concurrently(spark, detect_line_ending, files)
    ):
        groups[line_ending].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file))
    return groups if len(groups) > 1 else {next(iter(groups), "\n"): path}


def read_delimited(
    spark: SparkSession, path: str, schema: Schema, separator: str = "\t"
) -> DataFrame:
    """Read delimited files with no header or quoting, such as tab-separated labeled text."""
    return spark.read.csv(path, schema=schema, sep=separator, quote="")


def load_messy_csv(spark: SparkSession, path: str, schema: Schema) -> CsvLoadResult:
    """Load CSV exports with quoted line breaks, whitespace-padded numbers and extra trailing fields.

    Empty strings become null and line breaks are normalized to LF. Records with too few fields or a type mismatch are
    malformed; they are materialized in the shared directory with the valid rows and returned separately.
    """
    struct = to_struct_type(schema)
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    }
    records = spark.read.options(**csv_options).csv(
        path,
        schema=StructType([*struct.fields, StructField(RAW_RECORD, StringType())]),
        header=True,
        multiLine=True,
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    # Spark also marks records with extra fields as corrupt. Treat a record as malformed only if a non-empty field
    # parsed to null; pad with placeholders so that records with missing fields also fail this check.
    padded_record = concat(rtrim(col(RAW_RECORD), lit("\r\n")), lit(",?" * len(struct)))
    raw_fields = from_csv(
        padded_record,
        ", ".join(f"{quote_identifier(name)} string" for name in struct.names),
        csv_options,
    )
    is_malformed = any_of(
        col("_texts")[name].isNotNull() & as_column(name).isNull()
        for name in struct.names
    )
    normalized_columns = [
        (
            regexp_replace(as_column(field.name), r"\r\n?", "\n").alias(field.name)
            if isinstance(field.dataType, StringType)
            else as_column(field.name)
        )
        for field in struct
    ]
    flagged = records.withColumn("_texts", raw_fields).select(
        *normalized_columns, when(is_malformed, col(RAW_RECORD)).alias(RAW_RECORD)
    )
    loaded = materialize(flagged, "csv-load")
    return CsvLoadResult(
        rows=loaded.filter(col(RAW_RECORD).isNull()).drop(RAW_RECORD),
        unreadable=loaded.filter(col(RAW_RECORD).isNotNull()).select(RAW_RECORD),
    )


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    separator: str = ",",
) -> None:
    """Write CSV files with headers to a new directory. Fail if the directory already exists."""
    df.select(as_columns(columns or df.columns)).write.options(
        **CSV_WRITE_OPTIONS, sep=separator
    ).csv(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read one JSON object per line. Missing fields are null, and malformed lines raise an error."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_libsvm(spark: SparkSession, path: str, feature_count: int) -> DataFrame:
    """Read ``label index:value`` lines as ``label`` and sparse ``features``. ``feature_count`` avoids an extra scan."""
    return spark.read.format("libsvm").option("numFeatures", feature_count).load(path)


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively list the ``path`` and ``size_bytes`` of all data files without opening them."""
    directories = [paths] if isinstance(paths, str) else list(paths)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directories)
    )
    return listing.select("path", col("length").alias("size_bytes"))
