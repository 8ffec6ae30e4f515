"""Parquet table maintenance: compaction and per-file statistics."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from tallyloom.functions.names import as_column, as_columns
from tallyloom.sources.tables import TableStats, StoredTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


class CompactionResult(NamedTuple):
    """Statistics for the files removed and added by a compaction."""

    removed: TableStats
    added: TableStats


def compact(
    table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite a table into files of about the target size. Readers see the old files until the rewrite is complete.

    An unpartitioned table needs no shuffle: each task reads several small files and writes one. A partitioned table is
    range-partitioned by its partition columns and source task, so a large partition is still written in parallel.
    """
    removed = table.footprint()
    file_count = max(1, math.ceil(removed.size_bytes / target_file_bytes))
    df = table.read()
    if table.partition_by:
        tagged = df.withColumn("_source_task", spark_partition_id())
        compacted = tagged.repartitionByRange(
            file_count, *table.partition_by, "_source_task"
        ).drop("_source_task")
    else:
        compacted = df.coalesce(file_count)
    table.replace(compacted)
    result = CompactionResult(removed, table.footprint())
    log.info("compacted %s: %s", table.path, result)
    return result


def compute_file_statistics(
    df: DataFrame, columns: Sequence[str], partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, null count, minimum and maximum per data file and column in one pass.

    ``df`` must come directly from a file reader, and ``columns`` must share a common type.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(as_column(name).isNull()).alias("null_count"),
            F.min(as_column(name)).alias("min_value"),
            F.max(as_column(name)).alias("max_value"),
        )
        for name in columns
    ]
    file_stats = df.groupBy(
        *as_columns(partition_columns),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size_bytes"),
    ).agg(count("*").alias("row_count"), array(*column_stats).alias("_columns"))
    return file_stats.select("*", inline("_columns")).drop("_columns")


def aggregate_partition_statistics(
    file_stats: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`compute_file_statistics` output by partition and column, without rescanning the data."""
    return file_stats.groupBy(*as_columns(partition_columns), "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        count("*").alias("file_count"),
    )
