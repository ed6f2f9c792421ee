"""Readers for the declared tables. NaN and infinity are treated as missing and converted to null for every job.

Jobs that filter on amounts pass ``raw=True`` instead, and nullify non-finite values after filtering.
"""

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.numeric import finite
from tallycast.functions.sql import alias_expressions
from tallycast.operators.cleaning import nullify_non_finite
from tallycast.sources.delimited import read_delimited
from tallycast.sources.schemas import TableSpec
from tallycast.sources.storage import get_first_file_name, materialize


def table_path(data_dir: str, table: TableSpec) -> str:
    """Return the table's Parquet path within a data directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: TableSpec, raw: bool = False
) -> DataFrame:
    """Read a Parquet table from a data directory, assuming it matches the declared schema."""
    source_df = spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
    return source_df if raw else nullify_non_finite(source_df)


def read_input(
    spark: SparkSession, path: str, table: TableSpec, raw: bool = False
) -> DataFrame:
    """Read a job's input into the declared schema, from ``.csv`` files (optionally compressed) or else Parquet.

    CSV files need a header and are parsed once, into a scratch table. Missing required columns and fractional
    values in integer columns raise an error.
    """
    file_name = get_first_file_name(spark, path)
    if not file_name:
        raise FileNotFoundError(f"no {table.name} input at {path}")
    if "csv" in file_name.lower().split(".")[-2:]:
        return materialize(read_delimited(spark, path, table))
    source_df = spark.read.parquet(path)
    source_types = dict(source_df.dtypes)
    table.require_columns(source_types, path)
    cast_exprs = {
        name: _cast_to_declared_type(name, source_types.get(name), dtype)
        for name, dtype in table.columns.items()
    }
    typed_df = source_df.selectExpr(*alias_expressions(cast_exprs))
    return typed_df if raw else nullify_non_finite(typed_df)


def _cast_to_declared_type(
    name: str, source_type: str | None, declared_type: str
) -> str:
    if source_type is None:
        return f"CAST(NULL AS {declared_type})"
    if source_type == declared_type:
        return name
    expr = finite(name) if source_type in ("double", "float") else name
    if declared_type in ("int", "bigint"):
        expr = f"IF({expr} % 1 <> 0, raise_error('a fraction in whole-number column {name}'), {expr})"
    return f"CAST({expr} AS {declared_type})"
