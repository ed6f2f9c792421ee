"""Retail queries over a data directory. Intermediate output is written to the session's scratch directory."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tallycast.operators.timeseries import numpy_statistic, median, rolling
from tallycast.plans.sales import demand, encoders, history, jobs
from tallycast.plans.sales.history import DAY_KEY, PANEL, SERIES_KEY
from tallycast.sources.ingest import ingest_sales
from tallycast.sources.schemas import (
    CSV_RECORDS,
    DAILY_SALES,
    FORECAST_INPUT,
    SALES_RESTATEMENTS,
    SERIES_TERMS,
)
from tallycast.sources.storage import new_scratch_path, write_table
from tallycast.sources.tables import read_table, table_path


def _load_features(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return history.build_demand_features(
        history.clean_sales(read_table(spark, data_dir, DAILY_SALES), spread=spread)
    )


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw sales records and return each with its typed values or its rejection reason."""
    return ingest_sales(
        spark,
        table_path(data_dir, CSV_RECORDS),
        new_scratch_path(spark, "sales-ingest"),
    )


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales history, label non-event days and impute missing prices."""
    return history.clean_sales(read_table(spark, data_dir, DAILY_SALES))


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lags, rolling statistics and stock-out flags used to forecast daily sales."""
    return _load_features(spark, data_dir)


def sales_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and missing data counts for each store and item."""
    return history.series_catalog(read_table(spark, data_dir, DAILY_SALES))


def sales_stock_out_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a series has had 3, 7 or 15 consecutive rows of zero sales."""
    return history.stock_out_flags(read_table(spark, data_dir, DAILY_SALES))


def sales_stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock-out with its start date, end date and length."""
    return history.stock_out_spells(read_table(spark, data_dir, DAILY_SALES))


def sales_stock_out_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit sales each series lost to stock-outs."""
    return history.stock_out_losses(read_table(spark, data_dir, DAILY_SALES))


def sales_rolling_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling median of sales over windows of 2 to 7 rows, a statistic robust to one-day spikes."""
    daily_df = history.daily_units(read_table(spark, data_dir, DAILY_SALES))
    return rolling(daily_df, PANEL, "sales", median, range(2, 8)).drop("sales")


def sales_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling standard deviation of sales over 7 and 14 rows, used to size safety stock."""
    daily_df = history.daily_units(read_table(spark, data_dir, DAILY_SALES))
    return rolling(daily_df, PANEL, "sales", numpy_statistic(np.std), [7, 14]).drop(
        "sales"
    )


def sales_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's mean sales by price and their non-increasing fit, for non-event days and each holiday."""
    return demand.demand_curves(read_table(spark, data_dir, DAILY_SALES))


def sales_smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with each series' exponentially smoothed sales to date."""
    return demand.smoothed_demand(read_table(spark, data_dir, DAILY_SALES))


def sales_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' smoothed mean sales by month, weekday and holiday."""
    return encoders.calendar_means(_load_features(spark, data_dir))


def sales_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the per-series encoders, then apply them to the forecast input's calendar columns."""
    encoders_df = write_table(
        encoders.fit_encoders(_load_features(spark, data_dir)),
        new_scratch_path(spark, "series-encoders"),
    )
    return encoders.encode_calendar(
        read_table(spark, data_dir, FORECAST_INPUT), encoders_df
    )


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the history table and return it with each row's source."""
    paths = table_path(data_dir, DAILY_SALES), table_path(data_dir, SALES_RESTATEMENTS)
    return jobs.merge_corrections(
        spark, *paths, new_scratch_path(spark, "sales-history")
    ).drop("restatement_id")


def sales_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted, updated or deleted by the corrections."""
    paths = table_path(data_dir, DAILY_SALES), table_path(data_dir, SALES_RESTATEMENTS)
    changes_df = jobs.refresh_features(
        spark, *paths, new_scratch_path(spark, "sales-features")
    )
    return changes_df.select(
        *DAY_KEY, "outcome", "sales", "sales_lag_1", "sales_mean_15", "sell_price_lag_1"
    )


def forecast_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per series and return its row count, feature count and error metrics."""
    trained_df = jobs.train(
        spark,
        table_path(data_dir, DAILY_SALES),
        new_scratch_path(spark, "forecast-models"),
    )
    return trained_df.select(
        *SERIES_KEY, "n_rows", "n_features", "cv_mae", "naive_mae", "train_mae"
    )


def forecast_retrain_weak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only the series whose saved rule is missing or underperforms, and return their training metrics."""
    history_path = table_path(data_dir, DAILY_SALES)
    review_dir = new_scratch_path(spark, "forecast-review")
    jobs.review_models(
        spark, history_path, table_path(data_dir, SERIES_TERMS), review_dir
    )
    trained_df = jobs.train_listed(
        spark, history_path, f"{review_dir}/weak_series", review_dir
    )
    return trained_df.select(
        *SERIES_KEY, "n_rows", "n_features", "cv_mae", "naive_mae", "train_mae"
    )


def forecast_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts and actual sales for a holdout of the last eight days."""
    return jobs.evaluate(
        spark,
        table_path(data_dir, DAILY_SALES),
        new_scratch_path(spark, "forecast-evaluation"),
    )


def forecast_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained models' multi-step forecast error on an eight-day holdout, by store, item and date."""
    return jobs.evaluate_horizon(
        spark,
        table_path(data_dir, DAILY_SALES),
        new_scratch_path(spark, "forecast-horizon"),
    )


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next eight days' unit sales with the saved rules, feeding each prediction into the next day."""
    paths = table_path(data_dir, FORECAST_INPUT), table_path(data_dir, SERIES_TERMS)
    return jobs.forecast(spark, *paths, new_scratch_path(spark, "forecast"))


def forecast_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production table after upserting the forecast and deleting the eight oldest days."""
    paths = table_path(data_dir, FORECAST_INPUT), table_path(data_dir, SERIES_TERMS)
    production_df = jobs.write_back(
        spark, *paths, new_scratch_path(spark, "production")
    )
    return production_df.select(*DAY_KEY, "event_name_1", "sales", "is_forecast")


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the full history and forecast the next eight days' unit sales."""
    paths = table_path(data_dir, DAILY_SALES), table_path(data_dir, FORECAST_INPUT)
    return jobs.refresh(spark, *paths, new_scratch_path(spark, "forecast-refresh"))
