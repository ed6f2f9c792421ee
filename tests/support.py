"""Helpers to compare Spark results with DuckDB and with plain Python."""

import math
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallycast.definitions import build_sql_query
from tallycast.sources.storage import exists


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(query).to_arrow_table()


@cache
def defined_table(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, build_sql_query(name))


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    return defined_table(data_dir, name).to_pandas()


def load_wide_datamart(data_dir: str) -> pd.DataFrame:
    return run_reference_query(data_dir, "lead_datamart").pivot(
        index="id", columns="variable", values="value"
    )


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index, verify_integrity=True).sort_index() if index else pdf


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def is_stored(table: DataFrame) -> bool:
    """Return whether all of the DataFrame's input files still exist."""
    return all(exists(table.sparkSession, file) for file in table.inputFiles())


def forbid_calls(monkeypatch, module, *names: str) -> None:
    """Fail the test if any of the module's named functions is called."""
    for name in names:
        monkeypatch.setattr(
            module, name, Mock(side_effect=AssertionError(f"{name} must not run"))
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Count the rows output by Parquet scans under `directory`. AQE must be disabled."""
    (fresh_df := df.select("*")).collect()
    leaves = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    matching_scans = [
        scan
        for scan in scans
        if directory in scan.relation().location().rootPaths().toString()
    ]
    assert matching_scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [
        (field.name, _normalize_type_name(field.type)) for field in actual_table.schema
    ] == [(field.name, _normalize_type_name(field.type)) for field in expected.schema]
    assert actual_table.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    for name in actual_table.column_names:
        if actual_table[name].equals(expected[name]):
            continue
        for row, (actual_value, expected_value) in enumerate(
            zip(actual_table[name].to_pylist(), expected[name].to_pylist())
        ):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                is_match = math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=tolerance
                )
            else:
                is_match = actual_value == expected_value
            assert (
                is_match
            ), f"{name}: {actual_table.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_normalize_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
