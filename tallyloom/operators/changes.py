"""INSERT, UPDATE, DELETE and MERGE as functions.

Files cannot be modified in place, so each function returns the resulting rows for the caller to write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, max_by, when

from tallyloom.functions.names import as_column, as_columns
from tallyloom.functions.values import all_of, holds
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.duplicates import require_unique
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_row_index
from tallyloom.sources.literals import Schema, to_struct_type


class ChangeResult(NamedTuple):
    """A table after a change, and the rows that the change affected."""

    table: DataFrame
    affected: DataFrame


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing columns become null; unknown ones raise ``ValueError``."""
    struct = to_struct_type(schema)
    unknown_cols = [name for name in df.columns if name not in struct.names]
    if unknown_cols:
        raise ValueError(f"the table has no columns named {', '.join(unknown_cols)}")
    input_cols = set(df.columns)
    return df.select(
        [
            (as_column(f.name) if f.name in input_cols else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in struct
        ]
    )


def with_sequential_ids(
    df: DataFrame, target: DataFrame, id_col: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids by ``order``, starting after the maximum id in ``target``, or at 1 if it has none."""
    max_id = target.agg(coalesce(F.max(as_column(id_col)), lit(0))).scalar()
    return with_row_index(df, order, id_col).withColumn(
        id_col, as_column(id_col) + max_id + 1
    )


def update(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> ChangeResult:
    """Apply ``assignments`` to the rows matching ``condition``.

    All expressions are evaluated against the original row. New columns are null in non-matching rows.
    """
    existing_cols = set(df.columns)
    update_exprs = {
        name: when(condition, value).otherwise(
            as_column(name) if name in existing_cols else None
        )
        for name, value in assignments.items()
    }
    return ChangeResult(
        df.withColumns(update_exprs), df.filter(condition).withColumns(update_exprs)
    )


def delete(df: DataFrame, condition: Column) -> ChangeResult:
    """Delete the rows matching ``condition``. Rows where it evaluates to null are kept."""
    return ChangeResult(df.filter(~holds(condition)), df.filter(condition))


def update_from(
    target: DataFrame, source: DataFrame, on: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Update matching ``target`` rows with the non-key columns of ``source``, including null values.

    ``flag`` names an output column that marks matched rows. Duplicate source keys raise ``ValueError``, because the
    result would depend on row order.
    """
    source = source.filter(all_of(key.isNotNull() for key in as_columns(on)))
    require_unique(source, on, "the source of the update")
    source_aliases = {
        name: f"_new_{index}"
        for index, name in enumerate(source.columns)
        if name not in on
    }
    joined_df = lookup(
        target,
        source.withColumnsRenamed(source_aliases).withColumn("_matched", lit(True)),
        on,
    )
    is_matched = col("_matched").isNotNull()
    updated_df = update(
        joined_df,
        is_matched,
        {name: col(alias) for name, alias in source_aliases.items()},
    ).table
    if flag:
        updated_df = updated_df.withColumn(flag, is_matched)
    return updated_df.drop("_matched", *source_aliases.values())


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the row with the highest ``version_col`` for each key.

    Ties prefer updates over target rows, then the highest ``tie_breakers``, with nulls lowest. The ``outcome`` column
    is ``inserted`` for a new key, ``kept`` if a target row is retained and ``updated`` otherwise. Each task
    aggregates partially before the single shuffle.
    """
    value_cols = [name for name in target.columns if name not in keys]
    is_update = col("_is_update")
    versions_df = target.withColumn("_is_update", lit(False)).unionByName(
        updates.withColumn("_is_update", lit(True))
    )
    precedence = F.struct(as_column(version_col), is_update, *as_columns(tie_breakers))
    latest_df = summarize(
        versions_df,
        keys,
        {
            "_winner": max_by(F.struct(*as_columns(value_cols), is_update), precedence),
            "_is_new": every(is_update),
        },
    )
    outcome = (
        when(col("_is_new"), "inserted")
        .when(col("_winner._is_update"), "updated")
        .otherwise("kept")
    )
    return latest_df.select(
        *as_columns(keys), "_winner.*", outcome.alias("outcome")
    ).drop("_is_update")
