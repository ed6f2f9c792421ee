"""Streaming jobs that merge restatements into the sales history and track stock-outs."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.demand import STOCK_OUT_DAYS
from tallycast.operators.relational import aggregate_by, top_n_per_group
from tallycast.plans.sales.history import DAY_KEY, SERIES_KEY
from tallycast.plans.sales.jobs import load_or_init_history
from tallycast.sources.keyed_table import KeyedTable
from tallycast.sources.schemas import DAILY_SALES, SALES_RESTATEMENTS
from tallycast.sources.storage import materialize, new_scratch_path
from tallycast.sources.tables import table_path
from tallycast.streaming.arrivals import (
    FILES_PER_BATCH,
    for_each_batch,
    read_file_stream,
    replay,
    run_streams,
)

_MAX_ALERT_DAYS = max(STOCK_OUT_DAYS)
_STORE_BUCKET = "pmod(xxhash64(store_id), 64)"


def merge_arriving_corrections(
    spark: SparkSession,
    history_path: str,
    input_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    keep_running: bool = False,
) -> DataFrame:
    """Merge incoming restatements into ``sales_history``, initializing it from ``history_path`` on the first run."""
    history_table = load_or_init_history(spark, history_path, store_dir)
    restatements_df = read_file_stream(
        spark, input_dir, SALES_RESTATEMENTS, files_per_batch
    )
    run_streams(
        spark,
        {"sales_history": for_each_batch(restatements_df, history_table.merge)},
        store_dir,
        keep_running,
    )
    return history_table.read()


def track_stock_outs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert each series' current count of consecutive zero-sales days into ``stock_alerts``.

    Each row stores the latest 15 days of a series. Reports are merged by set union, so late, duplicate and
    replayed reports are handled correctly. Each batch looks up only its own series, pruning partitions by store.
    """
    alerts_table = KeyedTable(
        spark, f"{output_dir}/stock_alerts", SERIES_KEY, partition=_STORE_BUCKET
    )

    def upsert_alerts(batch_df: DataFrame) -> None:
        latest_df = _collect_latest_days(batch_df)
        if alerts_table.exists():
            latest_df = materialize(latest_df)
            existing_df = alerts_table.read(latest_df.select(*SERIES_KEY)).selectExpr(
                *SERIES_KEY, "latest_days AS known_days"
            )
            merge_expr = "sort_array(array_union(latest_days, coalesce(known_days, latest_days)), false)"
            latest_df = latest_df.join(existing_df, SERIES_KEY, "left").selectExpr(
                *SERIES_KEY,
                f"slice({merge_expr}, 1, {_MAX_ALERT_DAYS}) AS merged_days",
                "known_days",
            )
            latest_df = latest_df.where("NOT merged_days <=> known_days").selectExpr(
                *SERIES_KEY, "merged_days AS latest_days"
            )
        alerts_table.upsert(_add_alert_columns(latest_df))

    reports_df = read_file_stream(
        spark, input_dir, DAILY_SALES, files_per_batch
    ).select(*DAY_KEY, "sales")
    run_streams(
        spark,
        {"stock_alerts": for_each_batch(reports_df, upsert_alerts)},
        output_dir,
        keep_running,
    )
    return alerts_table.read().drop("latest_days")


def _collect_latest_days(reports_df: DataFrame) -> DataFrame:
    recent_df = top_n_per_group(
        reports_df.distinct(), SERIES_KEY, "date DESC", _MAX_ALERT_DAYS
    )
    return aggregate_by(
        recent_df,
        SERIES_KEY,
        latest_days="sort_array(collect_list(struct(date, sales <=> 0 AS is_zero)), false)",
    )


def _add_alert_columns(latest_df: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN zero_days >= {days} THEN {days}"
        for days in sorted(STOCK_OUT_DAYS, reverse=True)
    )
    return latest_df.selectExpr(
        *SERIES_KEY,
        "latest_days[0].date AS last_date",
        "int(array_position(array_append(latest_days.is_zero, false), false) - 1) AS zero_days",
        f"CASE {when_clauses} ELSE 0 END AS alert",
        "latest_days",
    )


def sales_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the restatements in ``data_dir`` in several micro-batches and return the merged sales history."""
    input_dir, files_per_batch = replay(spark, data_dir, SALES_RESTATEMENTS)
    history_path = table_path(data_dir, DAILY_SALES)
    merged_df = merge_arriving_corrections(
        spark,
        history_path,
        input_dir,
        new_scratch_path(spark, "sales-stream"),
        files_per_batch,
    )
    return merged_df.select(*DAY_KEY, "sell_price", "sales", "restatement_id")


def stock_out_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily sales in ``data_dir`` in several micro-batches and return the final stock-out alerts."""
    input_dir, files_per_batch = replay(spark, data_dir, DAILY_SALES)
    return track_stock_outs(
        spark, input_dir, new_scratch_path(spark, "alert-stream"), files_per_batch
    )
