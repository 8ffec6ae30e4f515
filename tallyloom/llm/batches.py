"""Helpers for running vectorized code in Spark tasks on Arrow chunks of bounded size."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8

import tallyloom
from tallyloom.functions.names import as_column
from tallyloom.llm.ragged import chunk_slices
from tallyloom.sources import filesystem
from tallyloom.sources.literals import Schema, to_struct_type
from tallyloom.workspace import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text. A text above this size is processed unsplit in its own chunk.
CHUNK_BYTES = 2**20

_ARCHIVE_NAME = "tallyloom-modules.zip"


def text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(as_column(name).cast("string"))


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for null."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return pc.fill_null(length_func(values), 0).to_numpy()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``chunk_bytes`` each."""
    return (texts[rows] for rows in chunk_slices(value_sizes(texts), chunk_bytes))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` receives one Arrow array per input, chunked by the size of the first, and returns one array per output
    column. The other columns never leave the JVM and are pruned from the scan if unused.
    """
    struct = to_struct_type(schema)
    distribute_library(df.sparkSession)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in chunk_slices(value_sizes(columns[0]), chunk_bytes):
                yield pa.StructArray.from_arrays(
                    compute(*(column[rows] for column in columns)), struct.names
                )

    result = arrow_udf(map_batches, struct)(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    )
    # Use a generator so the UDF runs once. Spark would re-evaluate a plain projection for a filter on its result.
    temp_columns = [f"_computed_{name}" for name in struct.names]
    result_df = df.drop(*temp_columns).select(
        "*", inline(array(result)).alias(*temp_columns)
    )
    return result_df.drop(*struct.names).withColumnsRenamed(
        dict(zip(temp_columns, struct.names))
    )


def filter_by_annotation(
    docs: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` on the columns that ``annotate`` derives from ``text_col``, returning matching rows unchanged.

    ``annotate`` receives the text in a column named ``text``. The original row is packed into a struct to avoid column
    name collisions.
    """
    packed = docs.select(
        F.struct("*").alias("row"), text_column(text_col).alias("text")
    )
    return annotate(packed).filter(condition).select("row.*")


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it."""
    _add_library_archive(spark.sparkContext)


@functools.lru_cache(maxsize=1)
def _add_library_archive(context: SparkContext) -> None:
    package_dir = Path(tallyloom.__file__).parent
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which spark-submit already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
    filesystem.write_new_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
