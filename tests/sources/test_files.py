"""Tests for reading, writing and listing files. The corrupt records are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors

from tallyloom.sources import files
from tallyloom.sources.literals import create_literal_df
from tests.support import assert_rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'say "hi", then \\',
        '"',
        "a\nb",
        "a\r\nb",
        "\\N",
        "#1",
        "é🎉",
        "x;y",
    ]
    numbers = [0.1 + 0.2, None, math.nan, -math.inf, 1e-300]
    records = [(text, number) for text in texts for number in numbers]
    files.write_csv(
        create_literal_df(spark, records, "text string, x double").repartition(3),
        str(tmp_path / "out"),
    )
    assert_rows(
        files.read_csv(
            spark, str(tmp_path / "out"), "text string, x double", multiline=True
        ),
        records,
    )


def test_write_csv_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_csv(spark.range(1), str(tmp_path))


def test_read_csv_infers_types_and_parses_dates(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;Bonus %;day\n1;2.5;5/24/98\n2;;soon\n")
    date_formats = {"day": "M/d/yy"}
    df = files.read_csv(
        spark,
        str(tmp_path),
        columns=["day", "Bonus %"],
        date_layouts=date_formats,
        separator=";",
    )
    assert_rows(df, [(date(1998, 5, 24), 2.5), (None, None)])


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,two\n"], ids=["other header", "other type"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_load_messy_csv_quarantines_corrupt_records(spark, tmp_path):
    valid_records = [
        '1,"two\r\nlines ""quoted""", 2.5 ',
        "2,plain,,",
        "3,,4,surplus,fields",
    ]
    records = [*valid_records, "4,bad,many", "5,short", "x,y,1"]
    (tmp_path / "a.csv").write_bytes("\n".join(["id,text,x", *records, ""]).encode())
    result = files.load_messy_csv(spark, str(tmp_path), "id int, text string, x double")
    assert_rows(
        result.rows,
        [(1, 'two\nlines "quoted"', 2.5), (2, "plain", None), (3, None, 4.0)],
    )
    assert (
        sorted(row.raw_record.strip() for row in result.unreadable.collect())
        == records[3:]
    )


def test_read_delimited_treats_quotes_as_literal_text(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('a\t"open, never closed\nb\tplain\n')
    expected = [("a", '"open, never closed'), ("b", "plain")]
    assert_rows(
        files.read_delimited(spark, str(tmp_path), "label string, text string"),
        expected,
    )


def test_missing_json_fields_are_null(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"name": "a"}\n{"name": "b", "age": 30}\n')
    for schema in (None, "age bigint, name string"):
        assert_rows(
            files.read_json_lines(spark, str(tmp_path), schema),
            [(None, "a"), (30, "b")],
        )


def test_libsvm_indices_are_one_based(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1 1:0.5 3:2\n0\n")
    expected = [(1.0, Vectors.sparse(4, {0: 0.5, 2: 2})), (0.0, Vectors.sparse(4, {}))]
    assert files.read_libsvm(spark, str(tmp_path), 4).collect() == expected


def test_list_files_finds_data_files_recursively(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    for name, content in {
        "a.bin": "abc",
        "day=1/b.bin": "hello",
        "_SUCCESS": "x",
    }.items():
        (tmp_path / name).write_text(content)
    listing = files.list_files(spark, str(tmp_path)).collect()
    assert {path.rpartition("/")[2]: size for path, size in listing} == {
        "a.bin": 3,
        "b.bin": 5,
    }


@pytest.mark.parametrize(
    "ends", [["\r\n"], ["\n"], ["\r\n", "\n"]], ids=["CRLF", "LF", "both"]
)
def test_multiline_csv_accepts_crlf_and_lf_and_preserves_quoted_newlines(
    spark, tmp_path, ends
):
    lines = ["id,note", '1,"a\r\nb"', '2,"c\rd\n"', "3, padded ", "4,", ""]
    for i, line_ending in enumerate(ends):
        (tmp_path / f"export [{i}] 100%.csv").write_bytes(
            line_ending.join(lines).encode()
        )
    df = files.read_csv(spark, str(tmp_path), "id int, note string", multiline=True)
    assert_rows(
        df, [(1, "a\r\nb"), (2, "c\rd\n"), (3, " padded "), (4, None)] * len(ends)
    )


def test_schema_inference_uses_all_files(spark, tmp_path):
    header = "small,wide,huge,real,day,no_day,flag,blank\n"
    (tmp_path / "a.csv").write_text(header + "1,1,1,1,2024-02-29,2024-02-28,true,\n")
    (tmp_path / "b.csv").write_text(
        header + '-2147483648,2147483648,9223372036854775808,2.0,,2023-02-29,false,""\n'
    )
    df = files.read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "double",
        "date",
        *["string"] * 3,
    ]
    assert_rows(
        df.select("wide", "day", "blank"),
        [(1, date(2024, 2, 29), None), (2**31, None, None)],
    )
