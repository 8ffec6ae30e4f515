"""Read the JSON commit log of a versioned table as a DataFrame.

A log is a directory with one JSON Lines file per version, named by version number. Each line holds a ``commitInfo``,
``add`` or ``remove`` entry; other entries are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    from_json,
    last,
    regexp_extract,
    regexp_replace,
    when,
)

from tallyloom.functions.statistics import total
from tallyloom.operators.ordering import with_running_totals

ENTRY_SCHEMA = """
    commitInfo struct<operation: string>,
    add struct<path: string, size: bigint, stats: string>,
    remove struct<path: string, size: bigint>
"""


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per log entry. ``path`` may be a glob over several tables' logs, distinguished by ``log_folder``."""
    lines = spark.read.json(
        path, schema=ENTRY_SCHEMA, mode="FAILFAST", pathGlobFilter="*.json"
    )
    entries = lines.select(
        regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("log_folder"),
        regexp_extract("_metadata.file_name", r"^(\d+)\.json$", 1)
        .try_cast("bigint")
        .alias("version_no"),
        col("commitInfo.operation").alias("operation"),
        when(col("add").isNotNull(), "add")
        .when(col("remove").isNotNull(), "remove")
        .alias("action"),
        coalesce("add.path", "remove.path").alias("path"),
        coalesce("add.size", "remove.size").alias("size_bytes"),
        from_json("add.stats", "numRecords bigint")["numRecords"].alias("records"),
    )
    return entries.filter(col("version_no").isNotNull())


def build_version_history(entries: DataFrame) -> DataFrame:
    """Compute the files, rows and bytes added and removed per version, and the resulting live file and row counts.

    Remove entries have no record count, so it is forward-filled from the file's most recent add entry.
    """
    # Partition entries with a null path by version to avoid one skewed window partition.
    file_key = coalesce("path", col("version_no").cast("string"))
    file_window = Window.partitionBy("log_folder", file_key).orderBy(
        "version_no", desc("action")
    )
    with_counts = entries.withColumn(
        "records", last("records", ignorenulls=True).over(file_window)
    )

    def build_action_metrics(action: str, suffix: str) -> list[Column]:
        matches_action = col("action") == action
        return [
            count_if(matches_action).alias(f"files_{suffix}"),
            total(when(matches_action, col("records"))).alias(f"rows_{suffix}"),
            total(when(matches_action, col("size_bytes"))).alias(f"bytes_{suffix}"),
        ]

    versions = with_counts.groupBy("log_folder", "version_no").agg(
        F.max("operation").alias("operation"),
        *build_action_metrics("add", "added"),
        *build_action_metrics("remove", "removed"),
    )
    net_changes = {
        metric: col(f"{metric}_added") - col(f"{metric}_removed")
        for metric in ("files", "rows")
    }
    running_totals = with_running_totals(
        versions.withColumns(net_changes),
        ["log_folder"],
        ["version_no"],
        list(net_changes),
    )
    live_counts = [
        (col(f"{metric}_before") + col(metric)).alias(f"live_{metric}")
        for metric in net_changes
    ]
    return running_totals.select(*versions.columns, *live_counts)
