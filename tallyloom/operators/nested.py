"""Flattening structs and arrays of structs into columns and rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, posexplode, when
from pyspark.sql.types import StructField, StructType

from tallyloom.functions.names import as_column, as_columns, require_distinct_names


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten struct columns into their fields. Null structs yield nulls, and arrays are unchanged."""

    def iter_leaves(column: Column, field: StructField) -> Iterable[tuple[str, Column]]:
        if isinstance(field.dataType, StructType):
            for child in field.dataType:
                yield from iter_leaves(column[child.name], child)
        else:
            yield field.name, column

    leaves = [
        leaf
        for field in df.schema
        for leaf in iter_leaves(as_column(field.name), field)
    ]
    require_distinct_names(name for name, _ in leaves)
    return df.select([column.alias(name) for name, column in leaves])


def unnest(
    df: DataFrame, array_col: str, position: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into rows containing ``keep_cols``, a 1-based ``position`` and the struct fields."""
    exploded_df = df.select(
        *as_columns(keep_cols),
        posexplode(as_column(array_col)).alias("_index", "_element"),
    )
    return exploded_df.select(
        *as_columns(keep_cols), (col("_index") + 1).alias(position), "_element.*"
    )


def pivot_elements(
    df: DataFrame,
    keys: Sequence[str],
    array_col: str,
    label_field: str,
    value_field: str,
    labels: Mapping[str, Any],
) -> DataFrame:
    """Pivot an array of structs into one column per label, summing ``value_field``.

    ``keys`` must uniquely identify a row. ``labels`` maps output column names to values of ``label_field``. A sum is
    null if there are no values to add. Input that was just deduplicated by one of the ``keys`` is not shuffled again.
    """
    element = col("_element")
    sums = [
        F.sum(when(element[label_field] == label, element[value_field])).alias(name)
        for name, label in labels.items()
    ]
    return (
        df.withColumn("_element", explode_outer(as_column(array_col)))
        .groupBy(as_columns(keys))
        .agg(*sums)
    )
