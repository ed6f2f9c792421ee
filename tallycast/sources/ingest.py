"""Load raw delimited records into typed tables, quarantining invalid records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.parsing import split_fields, strict_cast, nullify_missing
from tallycast.functions.sql import alias_expressions, literal
from tallycast.session import run_concurrently
from tallycast.sources.schemas import CSV_RECORDS, DAILY_SALES, LEADS, LOANS, TableSpec
from tallycast.sources.storage import exists, materialize
from tallycast.sources.tables import read_input


@dataclass(frozen=True)
class CsvLayout:
    """A CSV input format for a table. If ``numbered`` is set, each record starts with a row number."""

    name: str
    separator: str
    numbered: bool = False


LEAD_LAYOUTS = (CsvLayout("leads", ";"), CsvLayout("leads_validation", ","))
SALES_LAYOUTS = (CsvLayout("sales_work", ","), CsvLayout("sales_production", ";"))
LOAN_LAYOUTS = (
    CsvLayout("loans", ","),
    CsvLayout("loans_validation", ",", numbered=True),
)

_LINEAGE_COLUMNS = ("record_id", "file_name", "record_no")


def parse_records(
    records: DataFrame, table: TableSpec, layouts: Sequence[CsvLayout]
) -> DataFrame:
    """Parse the non-header records of the given layouts into typed columns, without a shuffle.

    ``status`` is the first match among ``bad_shape`` (wrong field count or quoting), ``bad_value`` (unparseable
    number or date), ``no_key`` and ``ok``. Valid records populate the table's columns; invalid ones keep ``body``.
    """
    layout_cases = " ".join(
        f"WHEN {literal(layout.name)} THEN {_split_fields_expr(layout, table)}"
        for layout in layouts
    )
    positions = {name: position for position, name in enumerate(table.columns)}
    value_exprs = {
        name: f"get(fields, {position})" for name, position in positions.items()
    }

    # Cast all fields of the same type together, so that each cast expression appears only once in the query plan.
    cast_exprs, failure_conditions = {}, []
    for data_type in sorted(set(table.columns.values()) - {"string"}):
        type_positions = literal([positions[name] for name in table.of_type(data_type)])
        cast_exprs[f"{data_type}s"] = (
            f"transform(transform({type_positions}, place -> get(fields, place)), t -> {strict_cast('t', data_type)})"
        )
        cast_failed = f"zip_with({data_type}s, {type_positions}, (value, place) -> value IS NULL AND fields[place] IS NOT NULL)"
        failure_conditions.append(f"array_contains({cast_failed}, true)")
        value_exprs |= {
            name: f"{data_type}s[{i}]"
            for i, name in enumerate(table.of_type(data_type))
        }

    status_expr = f"""CASE WHEN fields IS NULL OR size(fields) <> {len(positions)} THEN 'bad_shape'
        WHEN {" OR ".join(failure_conditions) or "false"} THEN 'bad_value'
        WHEN {" OR ".join(f"{value_exprs[name]} IS NULL" for name in table.key)} THEN 'no_key'
        ELSE 'ok' END AS status"""
    output_exprs = {"body": "IF(status = 'ok', NULL, body)"}
    output_exprs |= {
        name: f"IF(status = 'ok', {expr}, NULL)" for name, expr in value_exprs.items()
    }
    return (
        records.where("record_no <> 0")
        .where(records["layout"].isin([layout.name for layout in layouts]))
        .selectExpr(
            "*",
            f"transform(CASE layout {layout_cases} END, t -> {nullify_missing('t')}) AS fields",
        )
        .selectExpr("*", *alias_expressions(cast_exprs))
        .selectExpr("*", status_expr)
        .selectExpr(*_LINEAGE_COLUMNS, "status", *alias_expressions(output_exprs))
    )


def ingest(
    records: DataFrame, table: TableSpec, layouts: Sequence[CsvLayout], output_dir: str
) -> DataFrame:
    """Append new records to ``<table>`` or ``<table>_quarantine`` under ``output_dir``.

    Each table skips record ids that it already contains, so reruns are idempotent, even after a failure between
    the two writes. Returns the status and typed columns of all records loaded so far.
    """
    parsed_df = materialize(parse_records(records, table, layouts))
    valid_df = parsed_df.where("status = 'ok'").select("record_id", *table.columns)
    invalid_df = parsed_df.where("status <> 'ok'").select(
        *_LINEAGE_COLUMNS, "body", "status"
    )
    loaded_df, quarantined_df = run_concurrently(
        records.sparkSession,
        lambda: _append_new_records(valid_df, f"{output_dir}/{table.name}"),
        lambda: _append_new_records(
            invalid_df, f"{output_dir}/{table.name}_quarantine"
        ),
    )
    return loaded_df.selectExpr(
        "record_id", "'ok' AS status", *table.columns
    ).unionByName(
        quarantined_df.select("record_id", "status"), allowMissingColumns=True
    )


def ingest_leads(spark: SparkSession, records_path: str, output_dir: str) -> DataFrame:
    """Load raw lead records into a typed table and quarantine invalid ones."""
    return ingest(
        read_input(spark, records_path, CSV_RECORDS), LEADS, LEAD_LAYOUTS, output_dir
    )


def ingest_sales(spark: SparkSession, records_path: str, output_dir: str) -> DataFrame:
    """Load raw daily sales records into a typed table and quarantine invalid ones."""
    return ingest(
        read_input(spark, records_path, CSV_RECORDS),
        DAILY_SALES,
        SALES_LAYOUTS,
        output_dir,
    )


def ingest_loans(spark: SparkSession, records_path: str, output_dir: str) -> DataFrame:
    """Load raw loan records into a typed table and quarantine invalid ones."""
    return ingest(
        read_input(spark, records_path, CSV_RECORDS), LOANS, LOAN_LAYOUTS, output_dir
    )


def _split_fields_expr(layout: CsvLayout, table: TableSpec) -> str:
    fields = split_fields("body", layout.separator)
    # Keeping one extra field is enough to detect records with too many fields.
    return (
        f"slice({fields}, 2, {len(table.columns) + 1})" if layout.numbered else fields
    )


def _append_new_records(df: DataFrame, path: str) -> DataFrame:
    reader = df.sparkSession.read.schema(df.schema)
    if exists(df.sparkSession, path):
        df = df.join(reader.parquet(path), "record_id", "left_anti")
    df.write.mode("append").parquet(path)
    return reader.parquet(path)
