"""Tests for applying user-defined Python functions (UDFs)."""

from __future__ import annotations

from tallyloom.operators.skew import HOT_KEY_ROWS_SETTING
from tallyloom.operators.user_code import (
    apply_per_group,
    apply_per_row,
    apply_per_value,
)
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, pandas_to_tuples, settings

FLOAT_UNSAFE_INT = 2**53 + 1


def test_udfs_receive_native_python_values_without_precision_loss(spark):
    df = create_literal_df(
        spark, [(FLOAT_UNSAFE_INT, "a b"), (None, None)], "n bigint, text string"
    )
    result_df = df.select(
        apply_per_value(lambda x: x + 2, "bigint", "n"),
        apply_per_value(str.split, "array<string>", "text"),
        apply_per_row(repr, "string", ["n", "text"]),
    )
    expected = [
        (
            FLOAT_UNSAFE_INT + 2,
            ["a", "b"],
            repr({"n": FLOAT_UNSAFE_INT, "text": "a b"}),
        ),
        (None, None, repr({"n": None, "text": None})),
    ]
    assert_rows(result_df, expected)


def test_apply_per_group_passes_each_group_as_pandas_dataframe(table, sales):
    top_df = apply_per_group(
        table, ["shop"], lambda pdf: pdf.nlargest(2, "id"), "shop string, id bigint"
    )
    assert_rows(
        top_df,
        pandas_to_tuples(
            sales.sort_values("id")
            .groupby("shop", dropna=False)
            .tail(2)[["shop", "id"]]
        ),
    )


def test_apply_per_group_preserves_nullable_bigint_precision(spark):
    df = create_literal_df(
        spark, [("a", FLOAT_UNSAFE_INT), ("a", None)], "key string, n bigint"
    )
    assert_rows(
        apply_per_group(df, ["key"], lambda pdf: pdf, df.schema),
        [("a", FLOAT_UNSAFE_INT), ("a", None)],
    )


def test_apply_per_group_is_unaffected_by_hot_key_threshold(spark, table):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 3}):
        assert (
            apply_per_group(table, ["shop"], lambda pdf: pdf, table.schema).count()
            == table.count()
        )
