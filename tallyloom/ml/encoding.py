"""Categorical encoding and feature vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    desc,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions.names import ColumnLike, as_column
from tallyloom.functions.values import is_finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.ordering import with_row_index

FEATURES = "features"


def build_category_index(
    df: DataFrame, column: str, name: str, *, by_frequency: bool = False
) -> DataFrame:
    """Build a lookup table of distinct non-null values, their zero-based codes and the number of ``categories``.

    Codes are assigned in code point order or, with ``by_frequency``, by descending count with ties in code point
    order. The index is a DataFrame, so it supports any cardinality; apply it with ``joins.lookup``.
    """
    counts = summarize(df, [column], {"_rows": count("*")}, drop_null_keys=True)
    sort_keys = [desc("_rows"), column] if by_frequency else [column]
    indexed_df = with_row_index(counts, sort_keys, name, total="categories")
    return indexed_df.select(
        as_column(column), as_column(name).cast("int"), col("categories").cast("int")
    )


def one_hot(code: ColumnLike, num_categories: ColumnLike) -> Column:
    """One-hot encode a category code, with the last category encoded as all zeros; null for a null code."""
    index = as_column(code)
    size = as_column(num_categories) - 1
    indicators = concat(
        array_repeat(lit(0.0), index), array(lit(1.0)), array_repeat(lit(0.0), size)
    )
    return F.slice(indicators, 1, size)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate numeric and array columns into one array; null if any input is null or any scalar is non-finite."""
    arrays = [
        (
            as_column(name).cast("array<double>")
            if isinstance(df.schema[name].dataType, ArrayType)
            else when(is_finite(name), array(as_column(name).cast("double")))
        )
        for name in columns
    ]
    return concat(*arrays)


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector for Spark ML estimators. The input columns must have no missing values."""
    vector = array_to_vector(
        array(*[as_column(name).cast("double") for name in columns])
    )
    # Store the vector size in the column metadata so estimators don't run a job to infer it.
    return df.select(
        "*", vector.alias(FEATURES, metadata={"ml_attr": {"num_attrs": len(columns)}})
    )
