"""Data profiling: column metadata, summary statistics, uniqueness and correlations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyloom.functions.names import quote_identifier
from tallyloom.functions.statistics import correlation, deviation, total
from tallyloom.functions.values import array_literal, finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.columns import numeric_columns
from tallyloom.operators.missing import nans_as_null
from tallyloom.operators.reshape import union_tables
from tallyloom.sources.literals import create_literal_df


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute each column's aggregates in a single pass and return one row per ``column_name``."""
    structs = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(alias) for alias, expr in build_aggregates(name).items()],
        )
        for name in columns
    ]
    return df.agg(array(*structs).alias("_rows")).select(inline("_rows"))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each numeric column's finite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = finite(name).cast("double")
        return {
            "value_count": count(value),
            "mean_value": avg(value),
            "stddev_value": deviation(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns or numeric_columns(df), build_aggregates)


def compute_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return Pearson's r and ``pair_count`` for each ordered column pair, using rows where both values are finite.

    Each unordered pair is aggregated once, map-side, and the result is reused for both orderings.
    """
    names = list(columns or numeric_columns(df))
    indexes = range(len(names))
    pairs = list(combinations_with_replacement(indexes, 2))
    arrays_df = df.select(
        array(*[finite(name).cast("double") for name in names]).alias("row")
    )
    exploded_df = arrays_df.select(
        "row", explode(array_literal(range(len(pairs)), "int")).alias("pair")
    )
    a, b = (col("row")[array_literal(side, "int")[col("pair")]] for side in zip(*pairs))
    complete_pairs_df = exploded_df.select("pair", a.alias("a"), b.alias("b")).dropna()
    correlations_df = summarize(
        complete_pairs_df,
        ["pair"],
        {"pair_count": count("*"), "correlation": correlation("a", "b")},
    )

    pair_ids = {pair: pair_id for pair_id, pair in enumerate(pairs)}
    matrix_entries = [
        (names[i], names[j], pair_ids[min(i, j), max(i, j)])
        for i, j in product(indexes, repeat=2)
    ]
    matrix_df = create_literal_df(
        df.sparkSession, matrix_entries, "column_a string, column_b string, pair int"
    )
    return (
        matrix_df.join(correlations_df, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def table_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``column_count`` and ``row_count`` of each table."""
    counts_by_table = {
        table: df.agg(
            lit(len(df.columns)).alias("column_count"), count("*").alias("row_count")
        )
        for table, df in tables.items()
    }
    return union_tables(counts_by_table, "table_name")


def column_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, 1-based position and data type of every column in ``tables``. No data is read."""
    rows = [
        (table, name, position, dtype)
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_literal_df(
        spark,
        rows,
        "table_name string, column_name string, column_position int, type_name string",
    )


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extend :func:`column_catalog` with exact row, non-missing and distinct counts. Null and NaN count as missing."""
    counts_df = union_tables(
        {table: _count_values(df) for table, df in tables.items()}, "table_name"
    )
    joined_df = (
        column_catalog(tables)
        .join(counts_df, ["table_name", "column_position"], "left")
        .fillna(0)
    )
    return joined_df.select(
        "table_name",
        "column_name",
        "column_position",
        "type_name",
        "row_count",
        "present_count",
        "distinct_count",
        "distinct_with_missing",
        (col("distinct_with_missing") == col("row_count")).alias("is_unique"),
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count the values of all columns in one scan and one shuffle by unpivoting to one value column per data type."""
    value_col_by_type = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }
    stack_args = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        stack_args += [str(position), f"{quote_identifier(name)} IS NOT NULL"]
        stack_args += [
            quote_identifier(name) if value_type == dtype else "NULL"
            for value_type in value_col_by_type
        ]
    stacked_df = nans_as_null(df).select(
        F.expr(f"stack({len(df.columns)}, {', '.join(stack_args)})").alias(
            "column_position", "is_present", *value_col_by_type.values()
        )
    )
    return summarize(
        stacked_df.groupBy(stacked_df.columns).count(),
        ["column_position"],
        {
            "row_count": F.sum("count"),
            "present_count": total(when(col("is_present"), col("count"))),
            "distinct_count": count_if("is_present"),
            "distinct_with_missing": count("*"),
        },
    )
