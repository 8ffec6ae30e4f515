"""Directory metadata and small-file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, because a Py4J call per path would be slow for a large directory.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in joined.splitlines())


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fail if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it based on its extension."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_streams = _java_class(
        spark, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    with closing(
        codec_streams.createInputStream(
            spark._jsparkSession.sessionState().newHadoopConf(), hadoop_path
        )
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))
