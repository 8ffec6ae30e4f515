"""Storage for intermediate results that survives executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``. The library never deletes
files there, so set a retention policy on that directory.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Downstream steps all see the same rows, executor loss triggers no recomputation, and the planner can use the
    table's actual size to choose a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for repeated reads and unpersist it on exit. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item, submitting its Spark jobs concurrently, and return the results in input order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
