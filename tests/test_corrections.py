"""Tests that stored history and features are independent of correction order and that jobs are idempotent."""

import shutil
from collections import Counter
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallycast.operators.relational import with_columns
from tallycast.operators.skipping import covering_predicate, semi_join
from tallycast.plans.sales import jobs
from tallycast.plans.sales.history import clean_sales, build_demand_features
from tallycast.sources.schemas import DAILY_SALES, FORECAST_INPUT, SERIES_TERMS
from tallycast.sources.tables import read_table, table_path
from tallycast.streaming.sales import merge_arriving_corrections
from tests.support import get_final_plan, collect_sorted_tuples


def test_forecast_write_back_is_idempotent(spark, awkward_dir, tmp_path):
    paths = (
        table_path(awkward_dir, FORECAST_INPUT),
        table_path(awkward_dir, SERIES_TERMS),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        jobs.write_back(spark, *paths)
    ) == collect_sorted_tuples(jobs.write_back(spark, *paths))


def make_two_year_history(spark):
    return spark.range(730).selectExpr(
        *(
            "DATE '2021-01-01' + int(id) AS date",
            "explode(array('north', 'south')) AS store_id",
            "'x' AS item_id",
        ),
        *(
            "'' AS event_name_1",
            "1 AS month",
            "1 AS wday",
            "'' AS weekday",
            "2D AS sell_price",
            "id AS sales",
        ),
    )


def make_restatement(history_df, date: str, restatement_id: int):
    overrides = {
        "sales": f"{5000 + restatement_id}L",
        "restatement_id": f"{restatement_id}L",
        "received_at": f"timestamp({restatement_id})",
    }
    return with_columns(
        history_df.where(f"store_id = 'north' AND date = '{date}'"), overrides
    )


@pytest.mark.parametrize(
    ("wanted", "extra"),
    [("false", 0), ("id % 500 = 7", 0), ("id DIV 300 IN (2, 9)", 2100)],
)
def test_covering_predicate_matches_all_keys_with_bounded_false_positives(
    spark, wanted, extra
):
    item_expr = """format_string("item's %04d", id DIV 3) AS item"""
    df = spark.range(6000).selectExpr("id", item_expr, "nullif(id % 3, 2) AS store")
    keys_df = df.where(wanted)
    matched_ids = {
        row.id
        for row in df.where(
            covering_predicate(keys_df, ["item", "store"], max_ranges=16)
        ).collect()
    }
    required_ids = {row.id for row in keys_df.where("store IS NOT NULL").collect()}
    assert required_ids <= matched_ids and len(matched_ids - required_ids) <= extra


def test_micro_batches_do_not_rewrite_unaffected_month_partitions(spark, tmp_path):
    history_df = make_two_year_history(spark)
    history_df.write.parquet(f"{tmp_path}/history")
    corrections_df = reduce(
        DataFrame.union,
        (
            make_restatement(history_df, f"2022-{11 + n % 2}-{1 + n // 2:02}", n)
            for n in range(40)
        ),
    )
    corrections_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/in"
    )
    merged_df = merge_arriving_corrections(
        spark, f"{tmp_path}/history", f"{tmp_path}/in", str(tmp_path), 1
    )
    assert merged_df.count() == 1460 and merged_df.where("sales >= 5000").count() == 40
    write_counts = Counter(
        partition.name
        for partition in tmp_path.glob("sales_history/*-snapshot/rows/part=*")
    )
    assert [
        write_counts.pop(partition) for partition in ("part=202211", "part=202212")
    ] == [3, 3]
    assert list(write_counts.values()) == [1] * 22


@pytest.mark.parametrize("limit", [8, 2])
def test_semi_join_prefilters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, settings, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(1000).selectExpr("id % 10 AS item", "id DIV 10 AS day")
    keys_df = df.where("item IN (2, 7) AND day BETWEEN 25 AND 34")
    result_df = semi_join(
        df, keys_df, ["item"], max_broadcast=limit, partition="day DIV 30"
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        keys_df
    ) and "BroadcastHashJoin" in get_final_plan(result_df)
