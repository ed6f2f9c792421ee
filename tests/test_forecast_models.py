"""Per-series models: accuracy against the naive baseline, no future leakage, and consistent forecasts across jobs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tallycast.operators.relational import with_columns
from tallycast.plans.sales import jobs, queries
from tallycast.plans.sales.history import (
    DAY_KEY,
    SERIES_KEY,
    clean_recent_sales,
    clean_sales,
    get_boundary_dates,
    build_demand_features,
)
from tallycast.sources.delimited import write_delimited
from tallycast.sources.schemas import DAILY_SALES, FORECAST_INPUT
from tallycast.sources.tables import read_table, table_path
from tests.support import (
    run_reference_query,
    forbid_calls,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    write_delimited(read_table(spark, small_dir, DAILY_SALES), f"{output_dir}/history")
    return output_dir, to_pandas(
        jobs.train(spark, f"{output_dir}/history", output_dir), SERIES_KEY
    )


def compute_naive_errors(data_dir: str) -> pd.DataFrame:
    features = run_reference_query(data_dir, "sales_features").sort_values("date")
    abs_errors = (
        (features["sales"] - features["sales_lag_1"])
        .abs()
        .groupby([features[key] for key in SERIES_KEY])
    )
    return abs_errors.agg(
        n_rows="size", naive_mae=lambda errors: errors.tail(40).mean()
    ).query("n_rows > 40")


def test_trains_every_series_with_enough_history(spark, data_dir):
    models = to_pandas(queries.forecast_train(spark, data_dir), SERIES_KEY)
    expected = compute_naive_errors(data_dir)
    pd.testing.assert_frame_equal(models[expected.columns], expected)
    assert models["n_features"].between(80, 81).all() and (
        models[["cv_mae", "train_mae"]] >= 0
    ).all(axis=None)


def test_models_beat_naive_baseline_and_skipped_series_are_reported(
    spark, small_dir, trained
):
    output_dir, models = trained
    assert models["cv_mae"].sum() < 0.9 * models["naive_mae"].sum()
    skipped = collect_sorted_tuples(spark.read.parquet(f"{output_dir}/skipped_series"))
    all_series = (
        run_reference_query(small_dir, "sales_series_catalog")
        .set_index(SERIES_KEY)
        .index
    )
    assert skipped and skipped == sorted(all_series.difference(models.index))


def test_refresh_reuses_models_and_tracks_recent_sales(
    spark, small_dir, trained, tmp_path, monkeypatch
):
    model_dir, models = trained
    sales = read_table(spark, small_dir, FORECAST_INPUT)
    start_date = get_boundary_dates(sales, 8)[0]
    forbid_calls(monkeypatch, jobs, "train")
    forecast = to_pandas(
        jobs.refresh(
            spark,
            f"{model_dir}/history",
            table_path(small_dir, FORECAST_INPUT),
            model_dir,
        ),
        DAY_KEY,
    )

    reference = run_reference_query(small_dir, "forecast_recursive").set_index(DAY_KEY)
    expected = reference[reference.index.droplevel("date").isin(models.index)]
    assert (
        forecast.loc[expected.index, "step"].equals(expected["step"])
        and (forecast["prediction"] >= 0).all()
    )
    predicted = forecast.groupby(SERIES_KEY)["prediction"].mean()
    recent = (
        to_pandas(sales.where(sales["date"] < start_date).distinct())
        .groupby(SERIES_KEY)["sales"]
        .mean()[predicted.index]
    )
    assert ((predicted - recent).abs() <= 1 + recent / 2).mean() >= 0.85

    write_delimited(
        with_columns(sales, {"sales": f"IF(date >= '{start_date}', 999, sales)"}),
        f"{tmp_path}/input",
        separator=";",
    )
    assert to_pandas(
        jobs.forecast(spark, f"{tmp_path}/input", model_dir, str(tmp_path)), DAY_KEY
    ).equals(forecast)
    next_day = to_pandas(
        jobs.forecast_next_day(spark, f"{tmp_path}/input", model_dir, str(tmp_path)),
        DAY_KEY,
    )
    assert next_day["prediction"].equals(forecast["prediction"][forecast["step"] == 1])


def test_refresh_handles_edge_case_series_and_unseen_holidays(spark, awkward_dir):
    forecast = to_pandas(queries.forecast_refresh(spark, awkward_dir), DAY_KEY)
    assert (forecast["prediction"] >= 0).all() and set(forecast["step"]) == set(
        range(1, 9)
    )
    assert forecast.xs("NEVER_SOLD", level="item_id")["prediction"].tolist() == [0] * 8
    assert set(forecast.index.droplevel("date")) <= set(
        compute_naive_errors(awkward_dir).index
    )


def test_retraining_replaces_only_retrained_series(spark, awkward_dir, tmp_path):
    before = to_pandas(
        jobs.train(spark, table_path(awkward_dir, DAILY_SALES), str(tmp_path)),
        SERIES_KEY,
    )["baseline"]
    doubled = with_columns(
        read_table(spark, awkward_dir, DAILY_SALES).where("store_id = 'AA_0'"),
        {"sales": "2 * sales"},
    )
    doubled.write.parquet(f"{tmp_path}/doubled")
    jobs.train(spark, f"{tmp_path}/doubled", str(tmp_path))
    after = to_pandas(jobs.get_model_store(spark, str(tmp_path)).read(), SERIES_KEY)[
        "baseline"
    ]
    assert after.equals(
        before * np.where(before.index.get_level_values("store_id") == "AA_0", 2, 1)
    )


def make_trending_features(spark, change_day: int = 700):
    """Build features for four synthetic series whose mean sales grow from 5 to 200.

    Sales, prices and events are altered from `change_day` onward.
    """
    day = np.tile(np.arange(700), 4)
    is_altered = day >= change_day
    sales = np.random.default_rng(0).poisson(5 + 195 * day / 699)
    sales = np.where(is_altered, day % 9, sales)
    days = pa.table(
        {
            "day": day,
            "store": np.arange(4).repeat(700),
            "later": is_altered,
            "sales": sales,
        }
    )
    history = spark.createDataFrame(days).selectExpr(
        *(
            "DATE '2021-01-01' + int(day) AS date",
            "string(store) AS store_id",
            "'x' AS item_id",
        ),
        *(
            "IF(later, 'Fair', NULL) AS event_name_1",
            "month(date) AS month",
            "dayofweek(date) AS wday",
        ),
        *("dayname(date) AS weekday", "IF(later, 9D, 2D) AS sell_price", "sales"),
    )
    return build_demand_features(clean_sales(history))


def test_evaluation_beats_naive_baseline_on_holdout(spark, small_dir, tmp_path):
    result = to_pandas(
        jobs.evaluate(spark, table_path(small_dir, DAILY_SALES), str(tmp_path)), DAY_KEY
    )
    features = run_reference_query(small_dir, "sales_features")
    start_date = sorted(set(run_reference_query(small_dir, "sales_days")["date"]))[-8]
    n_train = (
        (features["date"] < start_date)
        .groupby([features[key] for key in SERIES_KEY])
        .transform("sum")
    )
    expected = (
        features[(features["date"] >= start_date) & (n_train > 40)]
        .set_index(DAY_KEY)
        .sort_index()
    )
    assert result["sales"].equals(expected["sales"]) and result["naive"].equals(
        expected["sales_lag_1"]
    )

    abs_errors = (result["sales"] - result["prediction"]).abs()
    assert abs_errors.mean() < (result["sales"] - result["naive"]).abs().mean()
    reported = to_pandas(spark.read.parquet(f"{tmp_path}/errors"), "period")[
        "mae"
    ].to_dict()
    assert reported == pytest.approx(
        {"all": abs_errors.mean(), "first_date": abs_errors[start_date].mean()}
    )


def test_evaluation_does_not_leak_same_day_or_future_sales(
    spark, awkward_dir, tmp_path
):
    history = read_table(spark, awkward_dir, DAILY_SALES)
    change_date = get_boundary_dates(history, 4)[0]
    with_columns(
        history, {"sales": f"IF(date >= '{change_date}', sales + 500, sales)"}
    ).write.parquet(f"{tmp_path}/other")
    original = to_pandas(queries.forecast_evaluate(spark, awkward_dir), DAY_KEY)[
        "prediction"
    ]
    altered = to_pandas(
        jobs.evaluate(spark, f"{tmp_path}/other", str(tmp_path)), DAY_KEY
    )["prediction"]
    assert len(original) and altered.loc[:change_date].equals(
        original.loc[:change_date]
    )


def test_horizon_errors_match_production_forecast_errors(spark, awkward_dir, tmp_path):
    history_path = table_path(awkward_dir, DAILY_SALES)
    mae = to_pandas(
        jobs.evaluate_horizon(spark, history_path, str(tmp_path)),
        ["breakdown", "member"],
    )["mae"]
    forecast = to_pandas(
        jobs.forecast(spark, history_path, str(tmp_path), str(tmp_path)), DAY_KEY
    )["prediction"]
    abs_errors = (
        (
            run_reference_query(awkward_dir, "sales_days").set_index(DAY_KEY)["sales"]
            - forecast
        )
        .abs()
        .dropna()
    )
    assert mae["all", "all"] == pytest.approx(abs_errors.mean())
    assert mae["store"].to_dict() == pytest.approx(
        abs_errors.groupby("store_id").mean().to_dict()
    )
    assert mae["store", "AA"] < 2.5


def test_recent_sales_lookback_spans_long_gap_and_stays_bounded(spark):
    days = spark.range(1000).selectExpr(
        "DATE '2021-01-01' + int(id) AS date",
        "explode(array('steady', 'paused', 'ended')) AS store_id",
        *(
            "'x' AS item_id",
            "'' AS event_name_1",
            "1 AS month",
            "1 AS wday",
            "'' AS weekday",
        ),
        *("IF(id < 200, 2D, NULL) AS sell_price", "id AS sales"),
    )
    sales = days.where(
        "CASE store_id WHEN 'paused' THEN sales < 500 OR sales > 985 WHEN 'ended' THEN sales < 9 ELSE true END"
    )
    start_date = get_boundary_dates(sales, 8)[0]
    recent = clean_recent_sales(sales, start_date)
    expected, actual = (
        build_demand_features(df).where(f"date >= '{start_date}'")
        for df in (clean_sales(sales), recent)
    )
    assert len(collect_sorted_tuples(expected)) == 16 and collect_sorted_tuples(
        actual
    ) == collect_sorted_tuples(expected)
    assert 494 - 64 < recent.selectExpr("min(sales)").first()[0] <= 494
