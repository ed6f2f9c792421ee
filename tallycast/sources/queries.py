"""Queries over the raw files in a data directory. Intermediate output goes to the session's scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.sources.inference import ingest_undeclared_records
from tallycast.sources.schemas import CSV_RECORDS
from tallycast.sources.storage import new_scratch_path
from tallycast.sources.tables import table_path


def csv_infer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files as typed tables and return the row count, null count and inferred type per file and column."""
    return ingest_undeclared_records(
        spark, table_path(data_dir, CSV_RECORDS), new_scratch_path(spark, "inferred")
    )
