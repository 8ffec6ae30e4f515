"""Tests for row and column selection, missing value handling and deduplication."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyloom.operators import columns, duplicates, missing
from tallyloom.operators import rows as selection
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows, pandas_to_tuples, rows


@pytest.mark.parametrize("merged_rows", [5, 10_000])
def test_take_slices_matches_list_slicing(table, sales, monkeypatch, merged_rows):
    monkeypatch.setattr(selection, "MAX_MERGED_TOP_ROWS", merged_rows)
    slices = {
        "head": slice(5),
        "tail": slice(-5, None),
        "clipped": slice(230, 999),
        "stepped": slice(100, 20, -7),
    }
    slices |= {"reversed": slice(9, 3), "middle": slice(110, 130)}
    expected = [
        (name, row_id, row_id)
        for name, row_slice in slices.items()
        for row_id in sorted(sales.id)[row_slice]
    ]
    result_df = selection.take_slices(
        table, ["id"], slices | {"picked": [3, -1, 240, -241]}
    )
    assert_rows(
        result_df.select("slice_name", "row_position", "id"),
        [*expected, ("picked", 3, 3), ("picked", 239, 239)],
    )


@pytest.mark.usefixtures("either_scale")
def test_selects_rows_from_first_start_label_to_first_stop_label(spark):
    events_by_visitor = {
        None: [
            (1, "x"),
            (2, "a"),
            (2, "in"),
            (2, "in"),
            (2, None),
            (3, "out"),
            (3, "out"),
            (3, "x"),
            (4, "in"),
        ],
        "reversed": [(1, "out"), (2, "in"), (3, "out")],
        "unfinished": [(1, "in"), (2, "x")],
        "at once": [(1, "out"), (1, "in")],
    }
    records = [
        (visitor, *event)
        for visitor, events in events_by_visitor.items()
        for event in events
    ]
    df = create_literal_df(spark, records, "visitor string, time int, name string")
    name = col("name")
    result_df = selection.select_rows_between_labels(
        df, ["visitor"], ["time", "name"], name == "in", name == "out"
    )
    expected = [
        (None, 2, "in", 1),
        (None, 2, "in", 2),
        (None, 2, None, 3),
        (None, 3, "out", 4),
    ]
    assert_rows(
        result_df, [*expected, ("at once", 1, "in", 1), ("at once", 1, "out", 2)]
    )


def test_lookup_labels_returns_all_matches_or_default(spark):
    films_df = create_literal_df(
        spark, [("a", 1), ("a", 1), ("a", 2), (None, 3)], "title string, year int"
    )
    keys_df = create_literal_df(spark, zip(["a", "A", None]), "title string")
    expected = [
        ("a", 1, True),
        ("a", 1, True),
        ("a", 2, True),
        ("A", 0, False),
        (None, 0, False),
    ]
    assert_rows(
        selection.lookup_labels(keys_df, films_df, ["title"], {"year": 0}), expected
    )
    flagged_df = selection.with_exists_flag(keys_df, films_df, ["title"], "occurs")
    assert_rows(flagged_df, [("a", True), ("A", False), (None, False)])
    with pytest.raises(KeyError, match="not found"):
        selection.lookup_labels(keys_df, films_df, ["title"], strict=True)


def test_sample_rows_is_deterministic_and_uniform(spark, table):
    assert_rows(
        selection.sample_rows(table.repartition(7), "id", 5),
        rows(selection.sample_rows(table, "id", 5)),
    )
    assert selection.sample_rows(spark.range(3), "id", 5).count() == 3
    buckets = [
        row.id // 60
        for seed in range(4)
        for row in selection.sample_rows(table, "id", 100, seed).collect()
    ]
    assert all(70 < count < 130 for count in Counter(buckets).values())


def test_selects_sorts_inserts_and_samples_columns(spark):
    df = create_literal_df(
        spark, [(1, 2, 3, 4)], "d int, `a.b` int, `Bonus %` int, c int"
    )
    assert rows(columns.select_span(df, "a.b", "Bonus %")) == [(2, 3)]
    assert rows(columns.select_span(df, "Bonus %")) == [(3, 4)]
    assert rows(columns.select_positions(df, [-1, 0])) == [(4, 1)]
    assert rows(columns.select_positions(df, slice(1, 3))) == [(2, 3)]
    assert rows(columns.sort_columns(df)) == [(3, 2, 4, 1)]
    assert rows(columns.insert_column(df, 1, "new", col("c") + 5)) == [(1, 9, 2, 3, 4)]
    sampled = columns.sample_columns(df, 2, seed=1).columns
    assert (
        len(set(sampled)) == 2
        and sampled
        == columns.sample_columns(columns.sort_columns(df), 2, seed=1).columns
    )


def test_rename_columns_is_simultaneous_and_rejects_collisions(table):
    assert columns.rename_columns(
        table, {"id": "day", "day": "id", "SHOP": "x"}
    ).columns[:3] == ["day", "shop", "id"]
    assert columns.rename_columns(table, str.upper).columns == [
        "ID",
        "SHOP",
        "DAY",
        "AMOUNT",
    ]
    with pytest.raises(ValueError, match="collide"):
        columns.rename_columns(table, {"id": "Day"})


def test_mask_keeps_all_rows(table, sales):
    expected = sales.assign(amount=sales.amount.where(sales.shop == "hot"))
    assert_rows(
        columns.mask(table, col("shop") == "hot", ["amount"]),
        pandas_to_tuples(expected),
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ({}, {}),
        ({"how": "all"}, {"how": "all"}),
        ({"how": "all", "at_least": 2}, {"thresh": 2}),
    ],
)
def test_drop_missing_matches_pandas_dropna(table, sales, ours, theirs):
    with_nans_df = table.fillna({"amount": math.nan})
    result_df = missing.drop_missing(with_nans_df, ["shop", "amount"], **ours)
    assert_rows(
        missing.nans_as_null(result_df),
        pandas_to_tuples(sales.dropna(subset=["shop", "amount"], **theirs)),
    )


def test_mean_imputation_does_not_truncate_to_integer(spark):
    df = create_literal_df(
        spark,
        [("", 1, None), (None, 2, None), (None, None, None)],
        "name string, n int, x double",
    )
    filled_df = missing.fill_missing(df, {"name": "?"}, ["n", "x"], counter="filled")
    assert_rows(
        filled_df, [("", 1.0, None, 0), ("?", 2.0, None, 1), ("?", 1.5, None, 2)]
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(
    ("ours", "theirs"), [("first", "first"), ("last", "last"), ("none", False)]
)
def test_deduplication_respects_keep_policy(table, sales, ours, theirs):
    flagged_df = duplicates.flag_duplicates(table, ["shop", "amount"], "id")
    expected = sales.sort_values("id").drop_duplicates(["shop", "amount"], keep=theirs)
    assert_rows(
        duplicates.drop_flagged_duplicates(flagged_df, ours), pandas_to_tuples(expected)
    )
