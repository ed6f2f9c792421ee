"""Test raw record parsing and type casting against a character-by-character reference parser."""

import datetime
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallycast.plans.leads.queries import lead_ingest
from tallycast.plans.loans.queries import loan_ingest
from tallycast.plans.sales.queries import sales_ingest
from tallycast.sources import ingest
from tallycast.sources.schemas import CSV_RECORDS, DAILY_SALES, LEADS, LOANS
from tallycast.sources.tables import read_table, table_path
from tests.support import get_final_plan, collect_sorted_tuples

NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a #N/A #NA <NA> NULL null None NaN nan -NaN -nan".split(),
}
NULL_TOKENS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def split(body: str, separator: str) -> list[str] | None:
    fields, state = [[]], "start"
    for char in body:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1].append(char)
        elif char == separator:
            fields.append([])
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1].append(char)
            state = "plain"
    return None if state == "quoted" else ["".join(field) for field in fields]


def read(text: str, dtype: str):
    if text in NULL_TOKENS or dtype == "string":
        return None if text in NULL_TOKENS else text
    if dtype == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return datetime.date.fromisoformat(text)
    if dtype != "date" and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ):
        if dtype == "double" and math.isfinite(float(text)):
            return float(text)
        int_value = int(Decimal(text))
        limit = 2 ** (31 if dtype == "int" else 63)
        if (
            dtype != "double"
            and int_value == Decimal(text)
            and -limit <= int_value < limit
        ):
            return int_value
    raise ValueError(text)


def expected_row(body: str, table, layout) -> tuple:
    nulls = [None] * len(table.columns)
    fields = split(body, layout.separator)
    if fields is None or len(fields) != len(table.columns) + layout.numbered:
        return "bad_shape", *nulls
    try:
        row = {
            name: read(text, dtype)
            for (name, dtype), text in zip(
                table.columns.items(), fields[layout.numbered :]
            )
        }
    except ValueError:
        return "bad_value", *nulls
    return (
        ("no_key", *nulls)
        if any(row[name] is None for name in table.key)
        else ("ok", *row.values())
    )


@pytest.mark.parametrize(
    ("query", "table", "layouts"),
    [
        (lead_ingest, LEADS, ingest.LEAD_LAYOUTS),
        (sales_ingest, DAILY_SALES, ingest.SALES_LAYOUTS),
        (loan_ingest, LOANS, ingest.LOAN_LAYOUTS),
    ],
)
def test_every_record_is_parsed_or_gets_error_status(
    spark, data_dir, query, table, layouts
):
    layouts_by_name = {layout.name: layout for layout in layouts}
    expected = {
        record["record_id"]: expected_row(
            record["body"], table, layouts_by_name[record["layout"]]
        )
        for record in pq.read_table(table_path(data_dir, CSV_RECORDS)).to_pylist()
        if record["layout"] in layouts_by_name and record["record_no"]
    }
    result = query(spark, data_dir)
    assert result.dtypes == [
        ("record_id", "bigint"),
        ("status", "string"),
        *table.columns.items(),
    ]
    assert collect_sorted_tuples(result) == [
        (record_id, *row) for record_id, row in sorted(expected.items())
    ]
    assert {"ok", "bad_shape", "bad_value"} <= {row[0] for row in expected.values()}


def test_ingest_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    records = read_table(spark, awkward_dir, CSV_RECORDS)
    full_load = collect_sorted_tuples(
        ingest.ingest(records, LEADS, ingest.LEAD_LAYOUTS, f"{tmp_path}/once")
    )
    ingest.ingest(
        records.where("record_no < 100"),
        LEADS,
        ingest.LEAD_LAYOUTS,
        f"{tmp_path}/steps",
    )
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                ingest.ingest(records, LEADS, ingest.LEAD_LAYOUTS, f"{tmp_path}/steps")
            )
            == full_load
        )


def test_quarantine_keeps_raw_record_and_source_location(spark, awkward_dir, tmp_path):
    loaded = ingest.ingest_sales(
        spark, table_path(awkward_dir, CSV_RECORDS), str(tmp_path)
    )
    quarantine = spark.read.parquet(f"{tmp_path}/daily_sales_quarantine")
    rejected = read_table(spark, awkward_dir, CSV_RECORDS).join(
        loaded.where("status <> 'ok'"), "record_id"
    )
    assert quarantine.columns == [
        "record_id",
        "file_name",
        "record_no",
        "body",
        "status",
    ]
    assert collect_sorted_tuples(quarantine) == collect_sorted_tuples(
        rejected.select(quarantine.columns)
    )


def test_parsing_uses_no_shuffle_or_python_udf(spark, awkward_dir):
    plan = get_final_plan(
        ingest.parse_records(
            read_table(spark, awkward_dir, CSV_RECORDS), LOANS, ingest.LOAN_LAYOUTS
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
