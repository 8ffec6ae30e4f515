"""Clean source system extracts landed in the raw zone."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date

from tallyloom.functions.dates import utc_date
from tallyloom.functions.names import snake_case
from tallyloom.functions.statistics import total
from tallyloom.operators.columns import rename_columns
from tallyloom.sources.files import list_files
from tallyloom.sources.tables import StoredTable

log = logging.getLogger(__name__)


class CleanedExtract(NamedTuple):
    """The cleaned table and a listing of its raw source files with their sizes."""

    rows: DataFrame
    raw_files: DataFrame


def clean_extract(raw_path: str, table: StoredTable) -> CleanedExtract:
    """Overwrite ``table`` with a cleaned Parquet extract of any schema.

    Converts column names to snake_case and, where present, drops ``rowguid`` and casts ``modified_date`` to a date.
    """
    raw_files = list_files(table.spark, raw_path)
    log.info(
        "%s holds %d files of %d bytes",
        raw_path,
        *raw_files.agg(count("*"), total("size_bytes")).first(),
    )
    cleaned_df = rename_columns(table.spark.read.parquet(raw_path), snake_case).drop(
        "rowguid"
    )
    dtype = dict(cleaned_df.dtypes).get("modified_date")
    if dtype:
        modified_date = (
            utc_date("modified_date")
            if dtype == "timestamp"
            else to_date("modified_date")
        )
        cleaned_df = cleaned_df.withColumn("modified_date", modified_date)
    return CleanedExtract(table.replace(cleaned_df), raw_files)
