"""Load delimited files without a declared schema, inferring column types from all values.

Types widen from ``bigint`` to ``double`` to ``string``, and a column gets the widest type that any of its values
requires. This supports partial aggregation before the shuffle, and the result does not depend on sampling or
record order.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.parsing import (
    INFERRED_TYPES,
    MISSING_TOKENS,
    infer_type_index,
    split_fields,
    nullify_missing,
)
from tallycast.functions.sql import alias_expressions, literal, is_in
from tallycast.operators.bounded import collect_bounded
from tallycast.operators.encoding import column_names
from tallycast.operators.relational import (
    first_per_group,
    broadcast_or_salted_join,
    aggregate_by,
)
from tallycast.session import run_concurrently
from tallycast.sources.delimited import get_missing_tokens
from tallycast.sources.records import read_records
from tallycast.sources.schemas import CSV_RECORDS
from tallycast.sources.storage import get_first_file_name, materialize, write_table
from tallycast.sources.tables import read_input

MAX_LAYOUTS = 10_000
MAX_COLUMNS = 100_000

_MAX_CONCURRENT_WRITES = 8
_FILE_KEY_SQL = "struct(layout, file_name) AS file"
_COLUMN_KEY_SQL = "struct(layout, variable) AS column"


@dataclass(frozen=True)
class InferenceResult:
    """The column profile and parsed records produced by schema inference.

    ``profile`` has one row per file and header field: ``layout``, ``file_name``, ``column_no`` (1-based), ``variable``,
    ``n_rows`` (valid records in the file), ``n_null``, ``file_type`` and ``layout_type`` (the type across all files of
    the layout). All-null columns are typed as ``double``, and unnamed columns are called ``Unnamed: <position>``.
    """

    profile: DataFrame
    records: DataFrame

    def table(self, layout: str) -> DataFrame:
        """Return the layout's valid records, cast to the inferred types.

        Columns are matched across files by name, and are null for files that lack them. Duplicate header names get the
        suffixes ``.1``, ``.2`` and so on, and names that are ambiguous to Spark are resolved by ``column_names``.
        """
        layout_filter = f"layout = {literal(layout)}"
        occurrence_expr = "row_number() OVER (PARTITION BY file_name, variable ORDER BY column_no) - 1 AS repeat"
        fields = self.profile.where(layout_filter).selectExpr(
            "*", _FILE_KEY_SQL, occurrence_expr
        )
        distinct_fields = aggregate_by(
            fields, ["variable", "repeat", "layout_type"], first="min(column_no)"
        )
        columns = collect_bounded(
            distinct_fields.orderBy("first", "variable"),
            MAX_COLUMNS,
            f"columns in layout {layout}",
        )

        position_map = "map_from_entries(collect_list(struct(concat(repeat, ':', variable), column_no - 1)))"
        column_keys = literal(
            [f"{column.repeat}:{column.variable}" for column in columns]
        )
        positions = aggregate_by(fields, ["file"], named=position_map)
        positions = positions.selectExpr(
            "file",
            f"transform({column_keys}, name -> try_element_at(named, name)) AS places",
        )
        valid_df = self.records.where(f"{layout_filter} AND status = 'ok'").selectExpr(
            _FILE_KEY_SQL, "fields"
        )
        names = _make_unique_column_names([column.variable for column in columns])
        cast_exprs = [
            f"CAST(get(fields, places[{i}]) AS {column.layout_type})"
            for i, column in enumerate(columns)
        ]
        return broadcast_or_salted_join(valid_df, positions, "file").selectExpr(
            *alias_expressions(dict(zip(names, cast_exprs)))
        )

    def quarantine(self) -> DataFrame:
        """Return malformed records with their ``status``: ``bad_shape``, or ``no_header`` for an entire file."""
        return self.records.where("status <> 'ok'").select(
            "layout", "file_name", "record_no", "body", "status"
        )


def infer_types(
    records: DataFrame,
    separators: Mapping[str, str],
    default_separator: str = ",",
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> InferenceResult:
    """Infer column types from records with ``layout``, ``file_name``, ``record_no``, ``record_id`` and ``body``.

    Layouts not listed in ``separators`` use ``default_separator``. Record 0 of each file is its header, with ties
    broken by the smallest ``record_id``. Empty fields and ``missing_tokens`` are treated as null.
    """
    layouts_by_sep = {
        sep: [name for name in separators if separators[name] == sep]
        for sep in separators.values()
    }
    cases = " ".join(
        f"WHEN {is_in('layout', layouts_by_sep[sep])} THEN {split_fields('body', sep)}"
        for sep in layouts_by_sep
    )
    split_df = records.selectExpr(
        "*",
        _FILE_KEY_SQL,
        f"CASE {cases} WHEN true THEN {split_fields('body', default_separator)} END AS fields",
    )
    header_records = first_per_group(
        split_df.where("record_no = 0"), ["layout", "file_name"], "record_id"
    )
    names_expr = "transform(fields, (name, place) -> IF(name = '', concat('Unnamed: ', place), name)) AS names"
    headers = materialize(
        header_records.where("fields IS NOT NULL").selectExpr("file", names_expr)
    )

    value_expr = nullify_missing("t", ["", *missing_tokens])
    status_expr = "CASE WHEN width IS NULL THEN 'no_header' WHEN array_size(fields) = width THEN 'ok' ELSE 'bad_shape' END"
    validated_df = broadcast_or_salted_join(
        split_df, headers.selectExpr("file", "size(names) AS width"), "file", "left"
    )
    validated_df = validated_df.where(
        "record_no > 0 OR record_no = 0 AND width IS NULL"
    ).selectExpr("*", f"{status_expr} AS status")
    parsed_df = validated_df.selectExpr(
        *("layout", "file_name", "record_no", "status"),
        "IF(status = 'ok', NULL, body) AS body",
        f"IF(status = 'ok', transform(fields, t -> {value_expr}), NULL) AS fields",
    )
    parsed_df = materialize(parsed_df)
    return InferenceResult(materialize(_profile_columns(headers, parsed_df)), parsed_df)


def _profile_columns(headers: DataFrame, parsed_df: DataFrame) -> DataFrame:
    values = parsed_df.selectExpr(
        "layout", "file_name", "posexplode(fields) AS (place, value)"
    )
    names = headers.selectExpr("file.*", "posexplode(names) AS (place, variable)")
    column_stats = aggregate_by(
        values,
        ["layout", "file_name", "place"],
        n_rows="count(*)",
        n_null="count_if(value IS NULL)",
        needed=f"max({infer_type_index('value')})",
    )
    per_file = materialize(
        names.join(column_stats, ["layout", "file_name", "place"], "left")
    ).selectExpr("*", _COLUMN_KEY_SQL)
    types = literal(INFERRED_TYPES)
    return broadcast_or_salted_join(
        per_file, aggregate_by(per_file, ["column"], widest="max(needed)"), "column"
    ).selectExpr(
        *("layout", "file_name", "place + 1 AS column_no", "variable"),
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("n_rows", "n_null")
        ),
        f"coalesce(get({types}, needed), 'double') AS file_type",
        f"coalesce(get({types}, widest), 'double') AS layout_type",
    )


def _make_unique_column_names(variables: list[str]) -> list[str]:
    used_names = set(variables)
    next_suffix = Counter()
    names = []
    for variable in variables:
        name = variable
        while (
            next_suffix[variable]
            and (name := f"{variable}.{next_suffix[variable]}") in used_names
        ):
            next_suffix[variable] += 1
        next_suffix[variable] += 1
        used_names.add(name)
        names.append(name)
    return list(column_names(names).values())


def infer_types_from_files(
    spark: SparkSession, path: str, separator: str, layout: str = "files"
) -> InferenceResult:
    """Infer column types for a directory of files with headers, treated as a single layout.

    Large files are split across tasks, even if they contain multiline records.
    """
    if not get_first_file_name(spark, path):
        raise FileNotFoundError(f"no files at {path}")
    bom = literal("\ufeff")
    records = read_records(spark, path, separator).selectExpr(
        *(
            f"{literal(layout)} AS layout",
            "file_name",
            "record_no",
            "record_no AS record_id",
        ),
        f"IF(record_no = 0, trim(LEADING {bom} FROM body), body) AS body",
    )
    return infer_types(records, {}, separator, get_missing_tokens(spark, path))


def read_inferred(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read the valid records of files with headers, inferring the type of every column."""
    return infer_types_from_files(spark, path, separator, "files").table("files")


def publish_inferred(inference: InferenceResult, output_dir: str) -> DataFrame:
    """Write ``table_<layout>`` for each layout, plus ``quarantine`` and ``profile``, and return the profile."""

    def write_layout(layout: str) -> None:
        write_table(
            inference.table(layout), f"{output_dir}/table_{quote(layout, safe='')}"
        )

    layouts = collect_bounded(
        inference.profile.select("layout").distinct(), MAX_LAYOUTS, "layouts"
    )
    writes = [partial(write_layout, layout) for (layout,) in layouts]
    writes.append(
        partial(write_table, inference.quarantine(), f"{output_dir}/quarantine")
    )
    for batch in batched(writes, _MAX_CONCURRENT_WRITES):
        run_concurrently(inference.profile.sparkSession, *batch)
    return write_table(inference.profile, f"{output_dir}/profile")


def ingest_undeclared_records(
    spark: SparkSession,
    records_path: str,
    output_dir: str,
    semicolons: tuple[str, ...] = ("leads", "sales_production"),
) -> DataFrame:
    """Load raw records of any layout into tables with inferred schemas, and profile every file.

    Layouts listed in ``semicolons`` are semicolon-separated; all others are comma-separated.
    """
    records = read_input(spark, records_path, CSV_RECORDS)
    return publish_inferred(
        infer_types(records, dict.fromkeys(semicolons, ";")), output_dir
    )


def ingest_undeclared_files(
    spark: SparkSession, input_dir: str, output_dir: str, separator: str = ","
) -> DataFrame:
    """Load a directory of files with headers into one table with an inferred schema, and profile every file."""
    return publish_inferred(
        infer_types_from_files(spark, input_dir, separator), output_dir
    )
