"""Tests for inserts, updates, deletes, upserts, constraints and views."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from tallyloom.operators import changes, constraints
from tallyloom.operators.views import SqlModel
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows


@pytest.fixture
def people(spark):
    return create_literal_df(
        spark,
        [(1, "Ann", 30), (2, "Bo", None), (7, "Cy", 50)],
        "id bigint, name string, age int",
    )


def test_new_rows_get_sequential_ids_and_conform_to_schema(spark, people):
    new_df = create_literal_df(spark, zip(["Ed", "Di"]), "name string")
    with_ids_df = changes.with_sequential_ids(new_df, people, "id", ["name"])
    assert_rows(
        changes.conform_to_schema(with_ids_df, people.schema),
        [(8, "Di", None), (9, "Ed", None)],
    )
    assert_rows(
        changes.with_sequential_ids(new_df, people.limit(0), "id", ["name"]),
        [("Di", 1), ("Ed", 2)],
    )
    with pytest.raises(ValueError, match="no columns named nmae"):
        changes.conform_to_schema(new_df.toDF("nmae"), people.schema)


def test_update_reads_original_values_and_skips_null_conditions(people):
    result = changes.update(
        people, col("age") < 40, {"age": col("age") + 20, "old_age": col("age")}
    )
    assert_rows(
        result.table, [(1, "Ann", 50, 30), (2, "Bo", None, None), (7, "Cy", 50, None)]
    )
    assert_rows(result.affected, [(1, "Ann", 50, 30)])


def test_delete_keeps_rows_where_condition_is_null(people):
    result = changes.delete(people, col("age") < 40)
    assert_rows(result.table.select("id"), [(2,), (7,)])
    assert_rows(result.affected.select("id"), [(1,)])


def test_update_from_allows_null_values_and_requires_unique_keys(spark, people):
    source_df = create_literal_df(
        spark, [(1, None), (2, 21), (None, 5), (None, 6), (99, 1)], "id bigint, age int"
    )
    updated_df = changes.update_from(people, source_df, ["id"], flag="was_updated")
    assert_rows(
        updated_df, [(1, "Ann", None, True), (2, "Bo", 21, True), (7, "Cy", 50, False)]
    )
    with pytest.raises(ValueError, match="more than once"):
        changes.update_from(people, source_df.union(source_df), ["id"])


def test_upsert_keeps_latest_version(spark):
    schema = "key string, version int, value string"
    target_df = create_literal_df(
        spark, [("stale", 5, "old"), ("tied", 5, "old"), ("alone", 1, "old")], schema
    )
    updates = [
        ("stale", 4, "new"),
        ("tied", 5, "a"),
        ("tied", 5, None),
        ("new", 1, "x"),
        ("new", 2, None),
    ]
    merged_df = changes.upsert(
        target_df,
        create_literal_df(spark, updates, schema),
        ["key"],
        "version",
        ["value"],
    )
    expected = [
        ("stale", 5, "old", "kept"),
        ("alone", 1, "old", "kept"),
        ("tied", 5, "a", "updated"),
    ]
    assert_rows(merged_df, [*expected, ("new", 2, None, "inserted")])


@pytest.mark.usefixtures("either_scale")
def test_constraint_counts_match_violating_rows(spark, people):
    records = [(0, 1, "ab"), (1, 1, "🎉🎉"), (2, None, "abc"), (3, 4, None)]
    jobs_df = create_literal_df(spark, records, "n int, id bigint, t string")
    rules = {
        "key": constraints.primary_key(jobs_df, "id"),
        "unique": constraints.unique(jobs_df, "id"),
        "unique pair": constraints.unique(jobs_df, "id", "t"),
        "parent": constraints.foreign_key(jobs_df, people, "id"),
        "filled": constraints.not_null(jobs_df, "t"),
        "short": constraints.max_length(jobs_df, "t", 2),
    }
    expected = {
        "key": [0, 1, 2],
        "unique": [0, 1],
        "unique pair": [],
        "parent": [3],
        "filled": [3],
        "short": [2],
    }
    assert_rows(
        constraints.check(rules),
        [(name, 4, len(row_ids), not row_ids) for name, row_ids in expected.items()],
    )
    violations = [
        (name, json.loads(row)["n"])
        for name, row in constraints.violations(rules).collect()
    ]
    assert sorted(violations) == sorted(
        (name, row_id) for name, row_ids in expected.items() for row_id in row_ids
    )


def test_republishing_model_replaces_view(spark, people):
    people.createOrReplaceTempView("people")
    SqlModel("chosen people", "SELECT * FROM people").publish(spark)
    SqlModel("chosen people", "SELECT name FROM people WHERE age > 40").publish(spark)
    assert_rows(spark.sql("SELECT * FROM `chosen people`"), [("Cy",)])
