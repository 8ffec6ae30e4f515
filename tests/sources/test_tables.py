"""Tests for stored tables and table maintenance."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tallyloom.sources import maintenance
from tallyloom.sources.commit_log import read_commit_log, build_version_history
from tallyloom.sources.exports import OutputSpec, read_outputs, write_outputs
from tallyloom.sources.literals import create_literal_df
from tallyloom.sources.migration import migrate_column_names
from tallyloom.sources.tables import BatchWriter, StoredTable
from tests.support import assert_rows, rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, table):
    table.create(spark.range(2))
    table.append(spark.range(2, 3))
    snapshot = table.read()
    table.replace(snapshot.filter("id > 0"))
    table.append(spark.range(7, 8))
    assert_rows(StoredTable(spark, table.path).read(), [(1,), (2,), (7,)])
    assert_rows(snapshot, [(0,), (1,), (2,)])
    assert table.superseded_folders() == [
        f"{table.path}/write=000001-append",
        f"{table.path}/write=000000-replace",
    ]


def test_create_requires_new_table_and_read_requires_existing_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert StoredTable(spark, table.path, "id bigint").read().isEmpty()
    table.create(spark.range(1))
    with pytest.raises(FileExistsError):
        table.create(spark.range(2))
    assert table.create(spark.range(2), replace=True).count() == 2


def test_append_enforces_table_schema(spark, table):
    table.create(create_literal_df(spark, [(1, "a")], "id int, name string"))
    table.append(create_literal_df(spark, [("b", 2)], "name string, id int"))
    for schema in ("id int", "id bigint, name string", "id int, name string, more int"):
        with pytest.raises(ValueError, match="do not fit"):
            table.append(create_literal_df(spark, [], schema))
    assert_rows(StoredTable(spark, table.path).read(), [(1, "a"), (2, "b")])


def test_incomplete_write_leaves_table_unchanged(spark, table):
    table.create(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
        )
    table.append(spark.range(50, 60))
    Path(table.path, "write=000002-append", "_SUCCESS").unlink()
    table.append(spark.range(2, 3))
    assert_rows(StoredTable(spark, table.path).read(), [(0,), (1,), (2,)])


def test_batch_append_is_idempotent_across_compaction(spark, table):
    writer = BatchWriter(table)
    writer.append_once(spark.range(1), batch_id=0)
    writer.append_once(spark.range(1), batch_id=0)
    writer.append_once(spark.range(1, 2), batch_id=1)
    maintenance.compact(table)
    assert table.superseded_folders() == [f"{table.path}/write=000000-batch0"]
    assert_rows(BatchWriter(table).append_once(spark.range(1, 2), batch_id=1), [(1,)])
    assert_rows(table.read(), [(0,), (1,)])


def test_partitioned_table_reads_by_partition_and_rejects_unpartitioned_compaction(
    spark, table
):
    partitioned = StoredTable(
        spark, table.path, "id bigint, day int", partition_by=("day",)
    )
    for record in [(1, -1), (2, 5), (3, -1)]:
        partitioned.append(create_literal_df(spark, [record], partitioned.schema))
    assert_rows(BatchWriter(partitioned).read_partitions([-1, 9]), [(1, -1), (3, -1)])
    with pytest.raises(ValueError, match="partitioned by day"):
        maintenance.compact(table)


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_compaction_preserves_rows_and_partitioning(spark, tmp_path, partition_by):
    df = spark.range(0, 4000, 1, 10).withColumn("part", (col("id") % 2).cast("int"))
    table = StoredTable(spark, str(tmp_path), partition_by=partition_by)
    table.create(df)
    removed, added = maintenance.compact(
        table, math.ceil(table.footprint().size_bytes / 2)
    )
    assert removed.rows == added.rows == 4000
    assert 2 <= added.files <= 2 + len(partition_by) < removed.files
    assert all(
        ("/part=" in file.path) == bool(partition_by)
        for file in table.files().collect()
    )
    assert_rows(table.read(), rows(df))


def test_file_statistics_are_aggregated_per_partition(spark, tmp_path):
    for part, values in [("a", [1, None]), ("a", [5]), ("b", [None])]:
        create_literal_df(spark, zip(values), "x int").coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/part={part}")
    file_stats = maintenance.compute_file_statistics(
        spark.read.parquet(str(tmp_path)), ["x"], ["part"]
    )
    assert all(
        Path(file.path.removeprefix("file:")).stat().st_size == file.size_bytes
        for file in file_stats.collect()
    )
    expected = [("a", "x", 3, 1, 1, 5, 2), ("b", "x", 1, 1, None, None, 1)]
    assert_rows(
        maintenance.aggregate_partition_statistics(file_stats, ["part"]), expected
    )


def test_column_rename_migration_is_atomic(spark, table):
    table.create(
        create_literal_df(
            spark, [(1, None, "x")], "jobId int, jobTitle string, salary string"
        )
    )
    for conflicting_renames in (
        {"jobId": "key", "gone": "key"},
        {"jobId": "jobid", "jobTitle": "salary"},
    ):
        with pytest.raises(ValueError, match="collide"):
            migrate_column_names(table, conflicting_renames)
    assert table.read().columns == ["jobId", "jobTitle", "salary"]

    migration = migrate_column_names(
        table, {"jobTitle": "jobtitle", "salary": "salary", "JOBID": "id"}
    )
    expected = [
        ("jobTitle", "jobtitle", "renamed", 0),
        ("salary", "salary", "unchanged", 1),
        ("JOBID", "id", "absent", None),
    ]
    assert_rows(migration.outcomes, expected)
    assert ("after", "jobtitle", 2, "string") in rows(migration.columns)
    assert StoredTable(spark, table.path).read().first().asDict() == {
        "jobId": 1,
        "jobtitle": None,
        "salary": "x",
    }


def test_named_outputs_select_their_columns_and_are_overwritten(spark, tmp_path):
    people = create_literal_df(
        spark, [(1, "a"), (2, "b"), (3, None)], "id int, team string"
    )
    team = col("team")
    outputs = {
        "first": OutputSpec(["id"], team == "a"),
        "empty": OutputSpec(["id"], team == "z"),
    }
    outputs["rest"] = OutputSpec(people.columns)
    for _ in range(2):
        write_outputs(people, str(tmp_path), outputs)
    assert_rows(read_outputs(spark, str(tmp_path), ["first", "empty"]), [("first", 1)])
    assert_rows(
        read_outputs(spark, str(tmp_path)),
        [("first", 1, None), ("rest", 2, "b"), ("rest", 3, None)],
    )


def test_removed_file_uses_row_count_from_latest_add_action(spark, tmp_path):
    def make_add(num_records: int) -> dict:
        return {
            "add": {
                "path": "a",
                "size": 10,
                "stats": json.dumps({"numRecords": num_records, "minValues": {}}),
            }
        }

    remove = {"remove": {"path": "a", "size": 10}}
    logs = {
        "users": [[{"metaData": {}}, make_add(5)], [make_add(3), remove], [remove]],
        "sales": [[make_add(7)]],
    }
    for name, versions in logs.items():
        (tmp_path / name).mkdir()
        for version, actions in enumerate(versions):
            lines = map(json.dumps, [{"commitInfo": {"operation": name}}, *actions])
            (tmp_path / name / f"{version:020d}.json").write_text("\n".join(lines))
            (tmp_path / name / f"{version:020d}.crc").write_text("not JSON")
    history = build_version_history(read_commit_log(spark, f"{tmp_path}/*"))
    expected = [
        ("users", 0, 5, 0, 1, 5),
        ("users", 1, 3, 5, 1, 3),
        ("users", 2, 0, 3, 0, 0),
        ("sales", 0, 7, 0, 1, 7),
    ]
    columns = [
        "operation",
        "version_no",
        "rows_added",
        "rows_removed",
        "live_files",
        "live_rows",
    ]
    assert_rows(history.select(columns), expected)
