"""Streaming quotes and hourly totals for loan applications."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.relational import aggregate_by
from tallycast.plans.loans.models import load_predictor
from tallycast.plans.loans.quotes import FIGURES, IS_VALID, with_quotes
from tallycast.sources.keyed_table import KeyedTable
from tallycast.sources.schemas import LOAN_APPLICATIONS, MODEL_TERMS
from tallycast.sources.storage import new_scratch_path
from tallycast.sources.tables import table_path
from tallycast.streaming.arrivals import (
    FILES_PER_BATCH,
    deduplicate_stream,
    for_each_batch,
    read_file_stream,
    replay,
    run_streams,
)

_KEY = "application_id"
_UTC_HOUR = "timestamp_seconds(unix_seconds(submitted_at) - pmod(unix_seconds(submitted_at), 3600))"


def quote_arriving_applications(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    keep_running: bool = False,
) -> DataFrame:
    """Append quotes for valid applications to ``quotes`` and invalid applications to ``quarantine``, exactly once."""
    applications_df = read_file_stream(
        spark, input_dir, LOAN_APPLICATIONS, files_per_batch
    )
    valid_df = deduplicate_stream(applications_df.where(IS_VALID), _KEY)
    outputs = {
        "quotes": with_quotes(valid_df, load_predictor(spark, model_path)).select(
            _KEY, "submitted_at", *FIGURES
        ),
        "quarantine": deduplicate_stream(
            applications_df.where(f"NOT {IS_VALID}"), _KEY
        ),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        for name, df in outputs.items()
    }
    run_streams(spark, writers, output_dir, keep_running)
    return spark.read.schema(outputs["quotes"].schema).parquet(f"{output_dir}/quotes")


def total_arriving_applications(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert application counts, requested principal, expected loss and commission by UTC hour to ``hourly_totals``."""
    applications_df = deduplicate_stream(
        read_file_stream(spark, input_dir, LOAN_APPLICATIONS, files_per_batch), _KEY
    )
    quoted_df = with_quotes(
        applications_df, load_predictor(spark, model_path)
    ).selectExpr("*", f"{_UTC_HOUR} AS hour_start")
    hourly_df = aggregate_by(
        quoted_df,
        ["hour_start"],
        n_applications="count(*)",
        n_valid="count_if(is_valid)",
        **{
            name: f"sum(IF(is_valid, {name}, 0))"
            for name in ("principal", "kpi_el", "commission")
        },
    )
    totals_table = KeyedTable(spark, f"{output_dir}/hourly_totals", ["hour_start"])
    run_streams(
        spark,
        {"hourly_totals": for_each_batch(hourly_df, totals_table.upsert, "update")},
        output_dir,
        keep_running,
    )
    return totals_table.read()


def loan_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the applications in ``data_dir`` in several micro-batches and return the quotes."""
    input_dir, files_per_batch = replay(spark, data_dir, LOAN_APPLICATIONS)
    model_path = table_path(data_dir, MODEL_TERMS)
    return quote_arriving_applications(
        spark,
        input_dir,
        model_path,
        new_scratch_path(spark, "quote-stream"),
        files_per_batch,
    )


def quote_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the applications in ``data_dir`` in several micro-batches and return the final hourly totals."""
    input_dir, files_per_batch = replay(spark, data_dir, LOAN_APPLICATIONS)
    model_path = table_path(data_dir, MODEL_TERMS)
    return total_arriving_applications(
        spark,
        input_dir,
        model_path,
        new_scratch_path(spark, "hourly-stream"),
        files_per_batch,
    )
