"""Read and write delimited text files with a header row."""

import csv
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallycast.functions.parsing import (
    MISSING_TOKENS,
    split_fields,
    strict_cast,
    nullify_missing,
)
from tallycast.functions.sql import alias_expressions, literal, quoted
from tallycast.sources.records import read_records
from tallycast.sources.schemas import TableSpec
from tallycast.sources.storage import exists, publish, write_text_file

MISSING_TOKENS_CONF_KEY = "spark.tallycast.csv.missing"

_EXACT_NULLS_MARKER_FILE = "_ONLY_EMPTY_IS_MISSING"
_NON_FINITE_PATTERN = literal(r"(?i)\A[+-]?(?:inf|infinity|nan)\z")
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# With a nullValue that never occurs in the data, unquoted empty fields are read as null and quoted ones as "".
_NULL_SENTINEL = "\ufffe"
_STRICT_READ_OPTIONS = {"nullValue": _NULL_SENTINEL, "mode": "FAILFAST"}


def read_delimited(
    spark: SparkSession, path: str, table: TableSpec, multiline: bool | None = None
) -> DataFrame:
    """Read delimited files that share a header, using the schema declared by ``table``.

    The separator (comma or semicolon) and column positions are detected from the header. Accents in column names
    are ignored, as are undeclared columns such as a leading row number. Malformed records fail the job; use
    ``sources.ingest`` to quarantine them instead.

    Large files are always split across tasks. ``multiline`` indicates that fields contain line breaks, in which case
    ``read_records`` finds the record boundaries first. By default it is detected with a parallel scan of the raw
    lines. NaN, infinity and the tokens from ``get_missing_tokens`` are read as null.
    """
    lines = spark.read.text(path)
    first_line = lines.first()
    if first_line is None:
        raise ValueError(f"no header in {path}")
    separator = max(",;", key=first_line.value.count)
    raw_header = next(
        csv.reader([first_line.value.removeprefix("\ufeff")], delimiter=separator)
    )
    header = [_strip_accents(name) for name in raw_header]
    table.require_columns(header, path)
    if multiline is None:
        multiline = not lines.where(
            """contains(value, '"') AND regexp_count(value, '"') % 2 = 1"""
        ).isEmpty()
    missing_tokens = get_missing_tokens(spark, path)

    if multiline:
        fields = _read_multiline_fields(spark, path, separator, raw_header)
    else:
        fields = _read_single_line_fields(
            spark, path, separator, first_line.value, raw_header
        )
    fields = fields.toDF(*(f"field_{i}" for i in range(len(header))))
    string_exprs = {
        name: (
            nullify_missing(f"field_{header.index(name)}", missing_tokens)
            if name in header
            else "string(NULL)"
        )
        for name in table.columns
    }
    cast_exprs = {
        name: _cast_or_fail(name, data_type)
        for name, data_type in table.columns.items()
    }
    return fields.selectExpr(*alias_expressions(string_exprs)).selectExpr(
        *alias_expressions(cast_exprs)
    )


def _read_single_line_fields(
    spark: SparkSession, path: str, separator: str, header_line: str, names: list[str]
) -> DataFrame:
    # Spark validates each file's header against the schema, and parses an empty name like any other empty field.
    empty_name = "" if '""' in header_line else _NULL_SENTINEL
    schema = StructType(
        [StructField(name or empty_name, StringType()) for name in names]
    )
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        enforceSchema=False,
        **_CSV_DIALECT_OPTIONS,
        **_STRICT_READ_OPTIONS,
    )


def _read_multiline_fields(
    spark: SparkSession, path: str, separator: str, names: list[str]
) -> DataFrame:
    header_matches = f"{split_fields('body', separator)} <=> {literal(names)}"
    error_expr = "raise_error(concat('CSV header does not conform to that of the first file: ', file_name))"
    records = read_records(spark, path, separator).where("body <> ''")
    schema = ", ".join(f"field_{i} string" for i in range(len(names)))
    fields = F.from_csv(
        "body", schema, {"sep": separator} | _CSV_DIALECT_OPTIONS | _STRICT_READ_OPTIONS
    )
    data_df = records.where(
        f"CASE WHEN record_no > 0 THEN true WHEN {header_matches} THEN false ELSE {error_expr} END"
    )
    return data_df.select(fields.alias("fields")).select("fields.*")


def get_missing_tokens(spark: SparkSession, path: str) -> Sequence[str]:
    """Return the strings to treat as null, in addition to empty fields.

    Uses the comma-separated ``spark.tallycast.csv.missing`` setting if present, and ``MISSING_TOKENS`` otherwise.
    Output of ``write_delimited`` has no default tokens, so that values such as the job title ``N/A`` are preserved.
    """
    if (configured := spark.conf.get(MISSING_TOKENS_CONF_KEY, None)) is not None:
        return configured.split(",")
    return () if exists(spark, f"{path}/{_EXACT_NULLS_MARKER_FILE}") else MISSING_TOKENS


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Publish ``df`` as one file per partition, each with a header, preserving quotes, whitespace and line breaks."""

    def write(output_dir: str) -> None:
        df.write.options(
            sep=separator, timestampFormat=_TIMESTAMP_FORMAT, **_CSV_DIALECT_OPTIONS
        ).csv(output_dir)
        write_text_file(df.sparkSession, f"{output_dir}/{_EXACT_NULLS_MARKER_FILE}", "")

    publish(df.sparkSession, path, write)


def _strip_accents(name: str) -> str:
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()


def _cast_or_fail(name: str, data_type: str) -> str:
    column = quoted(name)
    if data_type in ("string", "timestamp"):
        return f"CAST({column} AS {data_type})"
    error_expr = f"raise_error(concat('cannot read ', {column}, ' as {data_type} in column {name}'))"
    return f"coalesce({strict_cast(column, data_type)}, IF({column} IS NULL OR {column} RLIKE {_NON_FINITE_PATTERN}, NULL, {error_expr}))"
