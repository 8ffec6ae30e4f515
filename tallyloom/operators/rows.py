"""Row selection by rule, label, position and random sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tallyloom.functions.draws import DEFAULT_SEED, random_sort_keys
from tallyloom.functions.names import as_column, as_columns
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.joins import lookup, anti_join, salted_join
from tallyloom.operators.ordering import (
    MAX_MERGED_TOP_ROWS,
    sort_key,
    top_k,
    with_row_index,
)
from tallyloom.workspace import materialize

Positions = slice | Sequence[int]


def select_rows_by_rules(
    df: DataFrame, rules: Mapping[str, Column], name: str
) -> DataFrame:
    """Return each row once per matching rule, tagged with the rule name. All rules are evaluated in one scan."""
    matched_rules = array(*[when(condition, rule) for rule, condition in rules.items()])
    return df.withColumn(name, explode(matched_rules)).filter(
        as_column(name).isNotNull()
    )


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, numbered by ``draw_no``. ``key`` must be unique."""
    return top_k(df, random_sort_keys(key, seed, "sample"), size, "draw_no")


def take_slices(
    df: DataFrame, order: Sequence[str], slices: Mapping[str, Positions]
) -> DataFrame:
    """Select rows by Python slices or lists of positions, adding ``slice_name`` and ``row_position``.

    ``order`` is ascending and must be unique. Negative positions count from the end, and out-of-range positions are
    ignored. A full sort is only needed if a position is far from both ends of the table.
    """
    row_count = df.count()

    def resolve_positions(selection: Positions) -> Sequence[int]:
        if isinstance(selection, slice):
            indexes = range(row_count)[selection]
            return indexes if indexes.step > 0 else indexes[::-1]
        return sorted(
            position % row_count
            for position in selection
            if -row_count <= position < row_count
        )

    def build_position_filter(positions: Sequence[int]) -> Column:
        position = col("row_position")
        if isinstance(positions, range):
            matches_step = (position - positions.start) % positions.step == 0
            return (
                (position >= positions.start)
                & (position < positions.stop)
                & matches_step
            )
        return position.isin(positions)

    positions_by_slice = {
        name: resolve_positions(selection) for name, selection in slices.items()
    }
    indexed_df = _index_rows_in_spans(
        df,
        order,
        row_count,
        [
            (indexes[0], indexes[-1])
            for indexes in positions_by_slice.values()
            if indexes
        ],
    )
    return select_rows_by_rules(
        indexed_df,
        {
            name: build_position_filter(positions)
            for name, positions in positions_by_slice.items()
        },
        "slice_name",
    )


def _index_rows_in_spans(
    df: DataFrame, order: Sequence[str], size: int, spans: Sequence[tuple[int, int]]
) -> DataFrame:
    """Index at least the rows in ``spans``, using top-k from the nearer end of the table where possible."""
    head_size = max(
        (last + 1 for first, last in spans if last + 1 <= size - first), default=0
    )
    tail_size = max(
        (size - first for first, last in spans if last + 1 > size - first), default=0
    )
    if max(head_size, tail_size) > MAX_MERGED_TOP_ROWS:
        return with_row_index(df, order, "row_position")
    row_number = col("row_position").cast("bigint")
    head_df = top_k(df, order, head_size, "row_position").withColumn(
        "row_position", row_number - 1
    )
    descending_order = [key.desc() for key in as_columns(order)]
    tail_df = top_k(
        df, descending_order, min(tail_size, size - head_size), "row_position"
    ).withColumn("row_position", size - row_number)
    return head_df.unionByName(tail_df)


def select_rows_between_labels(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: Column,
    stop: Column,
) -> DataFrame:
    """Select each group's rows from the first ``start`` match through the first ``stop`` match, adding ``step_no``.

    ``order`` is ascending with nulls last, and its first column must be non-null. A group is dropped if either match
    is missing or the stop precedes the start. Bounds are found by aggregation, so only rows within them are sorted.
    """
    first_sort_col = as_column(order[0])
    step = col("step_no")

    def build_bounds(column: Column) -> dict[str, Column]:
        return {
            "_start": F.min(when(start, column)),
            "_stop": F.min(when(stop, column)),
        }

    lower_bound = col("_start")
    upper_bound = col("_stop")
    bounds_df = summarize(
        df.filter(start | stop), keys, build_bounds(first_sort_col)
    ).filter(lower_bound <= upper_bound)
    candidates_df = (
        lookup(df, bounds_df, keys, "inner", null_safe=True)
        .filter(first_sort_col.between(lower_bound, upper_bound))
        .drop("_start", "_stop")
    )

    sort_cols = [sort_key(name) for name in order]
    numbered_df = with_group_aggregates(
        materialize(candidates_df, "spans"),
        keys,
        build_bounds(step),
        order=sort_cols,
        position="step_no",
    )
    return (
        numbered_df.filter(step.between(lower_bound, upper_bound))
        .withColumn("step_no", step - lower_bound + 1)
        .drop("_start", "_stop")
    )


def with_exists_flag(
    labels: DataFrame, table: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each join key exists in ``table``. Null keys never match."""
    existing_keys_df = (
        table.select(as_columns(on)).distinct().withColumn(name, lit(True))
    )
    return lookup(labels, existing_keys_df, on).withColumn(
        name, as_column(name).isNotNull()
    )


def lookup_labels(
    requests_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    defaults: Mapping[str, Any] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Join each request to all matching rows of ``table`` and add ``is_found``. Keys may repeat on both sides.

    An unmatched request yields one row filled with ``defaults``, or raises ``KeyError`` if ``strict`` is set.
    """
    unmatched_df = anti_join(requests_df, table, on)
    if strict and (examples := unmatched_df.select(as_columns(on)).take(3)):
        raise KeyError(f"labels not found, such as {[tuple(row) for row in examples]}")
    matched_df = salted_join(requests_df, table, on).withColumn("is_found", lit(True))
    default_cols = {
        name: lit(value)
        for name, value in {**(defaults or {}), "is_found": False}.items()
    }
    return matched_df.unionByName(
        unmatched_df.withColumns(default_cols), allowMissingColumns=True
    )
