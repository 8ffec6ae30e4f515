"""Tests for materializing intermediate results to shared storage and running steps concurrently."""

from __future__ import annotations

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import current_timestamp

from tallyloom import workspace
from tests.support import rows, settings


def test_materialize_writes_to_configured_directory(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {workspace.SHARED_FOLDER_SETTING: f"{tmp_path}/"}):
            df = workspace.materialize(
                spark.range(3).select(current_timestamp().alias("now")), "times"
            )
    assert all(f"{tmp_path}/times-" in file for file in df.inputFiles())
    assert rows(df) == rows(df)


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.tallyloom.neverSet")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        workspace.new_scratch_path(spark, "anything")


def test_concurrent_steps_preserve_result_order_and_propagate_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(5).count, spark.range(1).count
    ) == [5, 1]
    with pytest.raises(ZeroDivisionError):
        workspace.map_concurrently(spark, lambda x: 1 / x, [1, 0])
