"""Export a DataFrame as multiple named output tables and read them back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.functions.names import as_columns
from tallyloom.functions.values import any_of, holds
from tallyloom.operators.reshape import union_tables
from tallyloom.sources import filesystem
from tallyloom.sources.tables import StoredTable
from tallyloom.workspace import map_concurrently


class OutputSpec(NamedTuple):
    """The columns and row filter of one output. Without ``where``, it gets the rows that match no other filter."""

    columns: Sequence[str]
    where: Column | None = None


def write_outputs(
    df: DataFrame, output_dir: str, outputs: Mapping[str, OutputSpec]
) -> None:
    """Write each output as a separate table under ``output_dir``, overwriting any table with the same name."""
    spark = df.sparkSession
    is_unmatched = ~holds(
        any_of(output.where for output in outputs.values() if output.where is not None)
    )

    def write(name: str) -> None:
        columns, condition = outputs[name]
        output_df = df.filter(is_unmatched if condition is None else condition).select(
            as_columns(columns)
        )
        StoredTable(spark, f"{output_dir}/{name}").replace(output_df)

    map_concurrently(spark, write, outputs)


def read_outputs(
    spark: SparkSession, output_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Union the named outputs (all by default), adding an ``output_name`` column. Missing columns are null."""
    output_names = (
        filesystem.list_directory(spark, output_dir) if names is None else names
    )
    if not output_names:
        raise FileNotFoundError(f"no outputs in {output_dir}")
    return union_tables(
        {
            name: StoredTable(spark, f"{output_dir}/{name}").read()
            for name in output_names
        },
        "output_name",
    )
