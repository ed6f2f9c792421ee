"""Tests that streaming jobs recover correctly from a failure between a batch write and its checkpoint commit."""

import pytest
from pyspark.errors import StreamingQueryException

from tallycast.sources.keyed_table import KeyedTable
from tallycast.sources.schemas import (
    DAILY_SALES,
    LEADS,
    LOAN_APPLICATIONS,
    MODEL_TERMS,
    SALES_RESTATEMENTS,
)
from tallycast.sources.storage import materialize
from tallycast.sources.tables import table_path
from tallycast.streaming.arrivals import deduplicate_stream, for_each_batch, run_streams
from tallycast.streaming.leads import score_arriving_leads
from tallycast.streaming.quotes import (
    quote_arriving_applications,
    total_arriving_applications,
)
from tallycast.streaming.sales import merge_arriving_corrections, track_stock_outs
from tests.support import assert_same_rows, defined_table, is_stored


class FileStreamSimulator:
    """Simulate a file stream by splitting a table into three files.

    Rows are split in descending order of `order`, so those that take precedence can be delivered early or late.
    """

    def __init__(self, spark, data_dir, table_spec, order, tmp_path):
        self.rows = spark.read.parquet(table_path(data_dir, table_spec))
        self.thirds = self.rows.selectExpr(
            "*", f"ntile(3) OVER (ORDER BY {order} DESC) AS third"
        )
        self.folder = f"{tmp_path}/in"
        self.output = f"{tmp_path}/out"

    def deliver(self, *chunk_ids):
        for chunk_id in chunk_ids:
            self.thirds.where(f"third = {chunk_id}").drop("third").coalesce(
                1
            ).write.mode("append").parquet(self.folder)


def run_with_restart(source, monkeypatch, job):
    original_upsert, calls = KeyedTable.upsert, []

    def fail_after_second_upsert(table, df):
        calls.append(original_upsert(table, df))
        if len(calls) == 2:
            raise RuntimeError("stopped")

    source.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after_second_upsert)
        job()
    source.deliver(3, 1)
    return job()


def test_lead_scores_are_correct_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = FileStreamSimulator(spark, awkward_dir, LEADS, "id", tmp_path)
    terms_path = table_path(awkward_dir, MODEL_TERMS)
    result_df = run_with_restart(
        source,
        monkeypatch,
        lambda: score_arriving_leads(
            spark, source.folder, terms_path, source.output, 1
        ),
    )
    assert_same_rows(result_df, defined_table(awkward_dir, "lead_score"))


def test_hourly_totals_use_utc_regardless_of_session_time_zone(
    spark, awkward_dir, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    source = FileStreamSimulator(
        spark, awkward_dir, LOAN_APPLICATIONS, "application_id", tmp_path
    )
    terms_path = table_path(awkward_dir, MODEL_TERMS)
    result_df = run_with_restart(
        source,
        monkeypatch,
        lambda: total_arriving_applications(
            spark, source.folder, terms_path, source.output, 1
        ),
    )
    assert_same_rows(result_df, defined_table(awkward_dir, "hourly_quote_totals"))


def test_sales_corrections_are_upserted_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = FileStreamSimulator(
        spark,
        awkward_dir,
        SALES_RESTATEMENTS,
        "struct(received_at, restatement_id)",
        tmp_path,
    )
    history_path = table_path(awkward_dir, DAILY_SALES)
    result_df = run_with_restart(
        source,
        monkeypatch,
        lambda: merge_arriving_corrections(
            spark, history_path, source.folder, source.output, 1
        ),
    )
    assert_same_rows(
        result_df.drop("restatement_id"), defined_table(awkward_dir, "sales_upsert")
    )


def test_stock_out_alerts_are_correct_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = FileStreamSimulator(
        spark, awkward_dir, DAILY_SALES, "xxhash64(date, store_id, item_id)", tmp_path
    )
    result_df = run_with_restart(
        source,
        monkeypatch,
        lambda: track_stock_outs(spark, source.folder, source.output, 1),
    )
    assert_same_rows(result_df, defined_table(awkward_dir, "stock_out_alerts"))


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    spark.range(0, 30_000, 1, 1).selectExpr(
        "IF(id % 1000 = 0, id, 7) AS key"
    ).write.parquet(f"{tmp_path}/in")
    stream_df = deduplicate_stream(
        spark.readStream.schema("key bigint").parquet(f"{tmp_path}/in"), "key"
    )
    query = (
        stream_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/state")
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 31 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_each_application_is_quoted_or_quarantined_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSimulator(
        spark, awkward_dir, LOAN_APPLICATIONS, "application_id", tmp_path
    )
    for chunk_ids in [(1, 2), (3, 1), ()]:
        source.deliver(*chunk_ids)
        quotes_df = quote_arriving_applications(
            spark, source.folder, table_path(awkward_dir, MODEL_TERMS), source.output, 1
        )
    assert_same_rows(quotes_df, defined_table(awkward_dir, "valid_quotes"))
    processed_ids_df = quotes_df.select("application_id").union(
        spark.read.parquet(f"{source.output}/quarantine").select("application_id")
    )
    assert sorted(processed_ids_df.collect()) == sorted(
        source.rows.select("application_id").distinct().collect()
    )
    assert (
        not spark.streams.active
        and spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_materialized_tables_are_cleaned_up_after_each_batch(spark, tmp_path):
    spark.range(6, numPartitions=3).write.parquet(f"{tmp_path}/in")
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    materialized_dfs, stored_counts = [], []

    def materialize_batch(batch_df):
        materialized_dfs.append(materialize(batch_df))
        stored_counts.append(sum(map(is_stored, materialized_dfs)))

    run_streams(
        spark,
        {"stored": for_each_batch(stream_df, materialize_batch)},
        f"{tmp_path}/out",
        keep_running=False,
    )
    assert stored_counts == [1, 1, 1] and not any(map(is_stored, materialized_dfs))
