"""Tests for parallel record splitting and type inference for files without a declared schema."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from tallycast.operators.bounded import create_local_df
from tallycast.sources import records
from tallycast.sources.delimited import read_delimited, write_delimited
from tallycast.sources.inference import (
    infer_types,
    ingest_undeclared_files,
    publish_inferred,
    read_inferred,
)
from tallycast.sources.records import read_records
from tallycast.sources.schemas import LOANS, TableSpec
from tallycast.sources.tables import read_table
from tests.support import collect_sorted_tuples

NOTES = TableSpec("notes", ("id",), {"id": "bigint", "note": "string"})
RECORD_SCHEMA = (
    "layout string, file_name string, record_no bigint, body string, record_id bigint"
)


def reference_split_records(text: str) -> list[str]:
    """Split CSV text into records character by character, as a sequential reference implementation."""
    parsed_records, record, state = [], "", "field start"
    for character in text:
        if character == "\n" and state != "quoted":
            parsed_records, record, state = [*parsed_records, record], "", "field start"
            continue
        record += character
        if character == '"':
            state = {
                "field start": "quoted",
                "quoted": "closed",
                "closed": "quoted",
            }.get(state, state)
        elif state != "quoted":
            state = "field start" if character == "," else "plain"
    return [
        raw.removesuffix("\r")
        for raw in parsed_records + [record.removesuffix("\n")] * bool(record)
    ]


def test_records_match_sequential_parser_across_block_boundaries(
    spark, tmp_path, settings
):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", ',"', '",', "\n", "\n", "\r\n", "é", "text"]
    files = {
        f"{n}.csv": "".join(rng.choices(tokens, k=size))
        for n, size in enumerate([0, 1, 9, 30, 900, 2000])
    }
    files["long.csv"] = 'a,"' + "inside\n" * 300 + '",b\nnext\n'
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    settings(
        {"spark.sql.files.maxPartitionBytes": 211, "spark.sql.files.openCostInBytes": 0}
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    actual = [
        (Path(name).name, *rest)
        for name, *rest in collect_sorted_tuples(
            read_records(spark, str(tmp_path), ",")
        )
    ]
    assert actual == [
        (name, *record)
        for name, text in files.items()
        for record in enumerate(reference_split_records(text))
    ]


def test_parallel_multiline_read_matches_spark_single_task_read(
    spark, small_dir, tmp_path, settings
):
    loans_df = read_table(spark, small_dir, LOANS)
    write_delimited(
        loans_df.selectExpr("7 AS ``", "*").coalesce(1), csv_dir := f"{tmp_path}/loans"
    )
    settings({"spark.sql.files.maxPartitionBytes": 100_000})
    expected_df = spark.read.csv(
        csv_dir,
        f"row int, {LOANS.ddl}",
        header=True,
        multiLine=True,
        escape='"',
        nullValue="\ufffe",
    )
    actual_df = read_delimited(spark, csv_dir, LOANS)
    assert not loans_df.where(r"contains(descripcion, '\n')").isEmpty()
    assert (
        expected_df.rdd.getNumPartitions() == 1
        and len(actual_df.inputFiles()) > 10 < actual_df.rdd.getNumPartitions()
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        expected_df.drop("row")
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_gzip_file_with_bom_preserves_embedded_newlines(spark, tmp_path, ending):
    rows = [(1, 'one\n"two"\r\nthree'), (2, "\n"), (3, "back\\slash\\")]
    with gzip.open(
        tmp_path / "notes.csv.gz", "wt", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file, lineterminator=ending).writerows([("id", "note"), *rows, ()])
    assert collect_sorted_tuples(read_delimited(spark, str(tmp_path), NOTES)) == rows


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("note,id\nx,2\n", "header does not conform"),
        ("id,note\n2,x,extra\n", "MALFORMED"),
    ],
)
def test_multiline_read_rejects_mismatched_headers_and_malformed_rows(
    spark, tmp_path, text, problem
):
    (tmp_path / "one.csv").write_text('id,note\n1,"a\nb"\n')
    (tmp_path / "two.csv").write_text(text)
    with pytest.raises(Exception, match=problem):
        read_delimited(spark, str(tmp_path), NOTES).collect()


def test_unclosed_quote_exceeding_max_record_size_raises(
    spark, tmp_path, settings, monkeypatch
):
    (tmp_path / "notes.csv").write_text('id,note\n1,"never closed\n' + "2,x\n" * 1000)
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 2000)
    with pytest.raises(ValueError, match="record 1 of .*notes.csv opens a quote"):
        read_records(spark, str(tmp_path), ",")


def test_last_row_of_large_file_can_widen_inferred_type(spark, tmp_path, settings):
    header = "whole;fraction;huge;word;none"
    typical_row = "1;+2;3;4;NA"
    last_row = '-5;6.5;9223372036854775808;"x\ny";'
    (tmp_path / "numbers.txt").write_text(
        "\n".join([header, *[typical_row] * 20_000, last_row])
    )
    settings({"spark.sql.files.maxPartitionBytes": 50_000})
    df = read_inferred(spark, str(tmp_path), ";")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert collect_sorted_tuples(df) == [
        (-5, 6.5, 2.0**63, "x\ny", None),
        *[(1, 2.0, 3.0, "4", None)] * 20_000,
    ]


def test_ingest_merges_files_by_column_name_and_quarantines_malformed_records(
    spark, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "a.csv").write_text('\ufeff,id,x,x\n0,1,2,3\n1,too few\n2,"a"b,4,5\n')
    (input_dir / "b.csv").write_text("x,X,id\n0.5, 7,8\n")
    (input_dir / "c.csv").write_text('"a"b\n1\n')
    profile_df = ingest_undeclared_files(spark, str(input_dir), str(tmp_path))
    ingested_df = spark.read.parquet(f"{tmp_path}/table_files")
    expected_types = {
        "Unnamed: 0": "bigint",
        "x": "double",
        "X#2": "string",
        "id": "bigint",
        "x.1": "double",
    }
    assert ingested_df.dtypes == list(expected_types.items())
    assert collect_sorted_tuples(ingested_df) == [
        (None, 0.5, " 7", 8, None),
        (0, 2.0, None, 1, 3.0),
    ]
    assert collect_sorted_tuples(
        profile_df.where("variable = 'x'").select("column_no", "file_type")
    ) == [
        (1, "double"),
        (3, "bigint"),
        (4, "bigint"),
    ]
    assert [
        (Path(row[1]).name, *row[2:])
        for row in collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/quarantine"))
    ] == [
        ("a.csv", 2, "1,too few", "bad_shape"),
        ("a.csv", 3, '2,"a"b,4,5', "bad_shape"),
        ("c.csv", 0, '"a"b', "no_header"),
        ("c.csv", 1, "1", "no_header"),
    ]


def test_each_layout_is_published_to_separate_table_with_escaped_name(spark, tmp_path):
    rows = [
        ("../up", "f", 0, "late;header", 9),
        ("../up", "f", 0, "a;b", 1),
        *[("../up", "f", 1, "1,5;4.0", 2)] * 2,
    ]
    rows += [("", "f", 0, "a", 3), ("", "f", -1, "ignored", 4)]
    publish_inferred(
        infer_types(create_local_df(spark, rows, RECORD_SCHEMA), {"../up": ";"}),
        str(tmp_path),
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/table_..%2Fup"))
        == [("1,5", 4.0)] * 2
    )
    assert spark.read.parquet(f"{tmp_path}/table_").dtypes == [("a", "double")]
