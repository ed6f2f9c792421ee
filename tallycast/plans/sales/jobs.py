"""Retail jobs that read input paths and write to output directories. Inputs are Parquet or delimited with a header."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.sql import literal
from tallycast.operators.evaluation import absolute_error
from tallycast.operators.relational import aggregate_by
from tallycast.operators.skipping import semi_join
from tallycast.plans.sales import demand, forecasting
from tallycast.plans.sales.corrections import FeatureStore, SalesHistory
from tallycast.plans.sales.forecasting import HORIZON, SeriesModels
from tallycast.plans.sales.history import (
    DAY_KEY,
    SERIES_KEY,
    clean_recent_sales,
    clean_sales,
    get_boundary_dates,
    build_demand_features,
    price_summary,
    parse_series_labels,
)
from tallycast.plans.sales.training import ModelSearch, train_models
from tallycast.session import run_concurrently
from tallycast.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tallycast.sources.models import read_model_terms
from tallycast.sources.schemas import (
    DAILY_SALES,
    FORECAST_INPUT,
    SALES_RESTATEMENTS,
    SERIES_LABELS,
    SERIES_TERMS,
)
from tallycast.sources.storage import exists, materialize, write_table
from tallycast.sources.tables import read_input


def get_model_store(spark: SparkSession, model_dir: str) -> KeyedTable:
    """Return the table of trained models in ``model_dir``, keyed by series."""
    return KeyedTable(spark, f"{model_dir}/series_models", SERIES_KEY)


def load_models(spark: SparkSession, model_path: str) -> SeriesModels:
    """Load models from a training output directory or from a table of planner-defined rules."""
    model_store = get_model_store(spark, model_path)
    if exists(spark, model_store.path):
        return forecasting.tree_models(model_store.read())
    return forecasting.rule_models(read_model_terms(spark, model_path, SERIES_TERMS))


def train(
    spark: SparkSession,
    history_path: str,
    model_dir: str,
    search: ModelSearch = ModelSearch(),
) -> DataFrame:
    """Train and upsert a model for each series in the history, using the best hyperparameters found for it.

    Existing models for other series are kept. Series with too little history are written to ``skipped_series``.
    """
    history_df = read_input(spark, history_path, DAILY_SALES)
    summary_df = materialize(price_summary(history_df))
    features_df = build_demand_features(
        clean_sales(history_df, summary_df, spread=True)
    )
    trained_df = get_model_store(spark, model_dir).upsert(
        train_models(features_df, search)
    )
    write_table(
        summary_df.select(*SERIES_KEY)
        .distinct()
        .join(trained_df, SERIES_KEY, "left_anti"),
        f"{model_dir}/skipped_series",
    )
    return trained_df


def review_models(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    output_dir: str,
    max_ratio: float = forecasting.MAX_ERROR_RATIO,
) -> DataFrame:
    """Write ``weak_series``: labels of series whose model is missing or barely beats the naive previous-day baseline."""
    features_df = build_demand_features(
        clean_sales(read_input(spark, history_path, DAILY_SALES))
    )
    weak_series_df = forecasting.weak_series(
        features_df, load_models(spark, model_path), max_ratio
    )
    return write_table(weak_series_df, f"{output_dir}/weak_series")


def train_listed(
    spark: SparkSession,
    history_path: str,
    labels_path: str,
    model_dir: str,
    search: ModelSearch = ModelSearch(),
) -> DataFrame:
    """Train and upsert models only for the series listed in the labels table's ``productf`` column.

    The models match those from a full training run. Only the listed items are read, but across all stores, because
    price imputation uses the item's modal price. Files sorted by item benefit from data skipping.
    """
    series_df = materialize(
        parse_series_labels(read_input(spark, labels_path, SERIES_LABELS))
    )
    history_df = semi_join(
        read_input(spark, history_path, DAILY_SALES), series_df.select("item_id")
    )
    # The item range filters already prune the scan. Adding series range filters costs more per row than it saves.
    listed_sales_df = semi_join(history_df, series_df, sorted_by=())
    clean_df = clean_sales(
        listed_sales_df, materialize(price_summary(history_df)), spread=True
    )
    return get_model_store(spark, model_dir).upsert(
        train_models(build_demand_features(clean_df), search)
    )


def forecast_next_day(
    spark: SparkSession, input_path: str, model_path: str, output_dir: str
) -> DataFrame:
    """Forecast one day with the saved models and write the result to ``next_day``."""
    predictions_df = forecasting.next_day(
        read_input(spark, input_path, FORECAST_INPUT), load_models(spark, model_path)
    )
    return write_table(predictions_df, f"{output_dir}/next_day")


def forecast(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast the last ``horizon`` days of the input with the saved models and write the result to ``forecast``."""
    models = load_models(spark, model_path)
    predictions_df = forecasting.recursive_forecast(
        read_input(spark, input_path, FORECAST_INPUT), models, horizon
    )
    return write_table(predictions_df, f"{output_dir}/forecast")


def refresh(
    spark: SparkSession,
    history_path: str,
    input_path: str,
    run_dir: str,
    search: ModelSearch = ModelSearch(),
) -> DataFrame:
    """Retrain every series, then forecast. Rerunning with the same ``run_dir`` reuses the saved models."""
    if not get_model_store(spark, run_dir).exists():
        train(spark, history_path, run_dir, search)
    return forecast(spark, input_path, run_dir, run_dir)


def write_back(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Upsert the forecast into ``production_sales`` and delete the oldest ``horizon`` days.

    The first run initializes the table from the input. New rows and deletes are applied in a single upsert, and the
    expired dates are derived from the input, so the job is idempotent.
    """
    sales_df = read_input(spark, input_path, FORECAST_INPUT)
    table = KeyedTable(spark, f"{output_dir}/production_sales", DAY_KEY)
    if not table.exists():
        table.replace(sales_df.distinct().selectExpr("*", "false AS is_forecast"))
    predictions_df = forecasting.recursive_forecast(
        sales_df, load_models(spark, model_path), horizon
    )
    is_expired = f"date <= {literal(max(get_boundary_dates(sales_df, horizon, latest=False), default=None))}"
    current_df = forecasting.with_forecast(
        sales_df.where(f"NOT {is_expired}"), predictions_df
    )
    tombstones_df = (
        table.read()
        .where(is_expired)
        .selectExpr(*DAY_KEY, f"true AS {TOMBSTONE_COLUMN}")
    )
    table.upsert(current_df.unionByName(tombstones_df, allowMissingColumns=True))
    return table.read()


def evaluate(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    days: int = HORIZON,
    search: ModelSearch = ModelSearch(),
) -> DataFrame:
    """Train with the last ``days`` days held out, then evaluate one-day-ahead forecasts on the holdout.

    Writes the models, ``predictions`` with the actual and previous-day sales, and ``errors`` for the first
    holdout day and for the whole holdout period.
    """
    history_df = read_input(spark, history_path, DAILY_SALES)
    holdout_start, summary_df = _train_with_holdout(
        history_df, days, output_dir, search
    )
    features_df = build_demand_features(
        clean_recent_sales(history_df, holdout_start, summary_df)
    ).where(f"date >= {literal(holdout_start)}")
    predictions_df = forecasting.one_day_ahead(
        features_df, load_models(spark, output_dir)
    )
    comparison_df = write_table(
        predictions_df.selectExpr(
            *DAY_KEY, "sales", "sales_lag_1 AS naive", "prediction"
        ),
        f"{output_dir}/predictions",
    )
    period_expr = f"explode(IF(date = {literal(holdout_start)}, array('all', 'first_date'), array('all'))) AS period"
    errors_df = aggregate_by(
        comparison_df.selectExpr("*", period_expr),
        ["period"],
        n="count(*)",
        mae=forecasting.MAE,
        naive_mae=f"avg({absolute_error('sales', 'naive')})",
    )
    write_table(errors_df, f"{output_dir}/errors")
    return comparison_df


def evaluate_horizon(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    horizon: int = HORIZON,
    search: ModelSearch = ModelSearch(),
) -> DataFrame:
    """Train with the last ``horizon`` days held out, then backtest a multi-step forecast as run in production.

    Writes the models and ``horizon_errors``: the mean absolute error overall and by store, item and date.
    """
    history_df = read_input(spark, history_path, DAILY_SALES)
    _, summary_df = _train_with_holdout(history_df, horizon, output_dir, search)
    predictions_df = forecasting.replay(
        history_df,
        load_models(spark, output_dir),
        folds=1,
        horizon=horizon,
        summary=summary_df,
    )
    return write_table(
        forecasting.error_breakdown(predictions_df), f"{output_dir}/horizon_errors"
    )


def _train_with_holdout(
    history_df: DataFrame, days: int, model_dir: str, search: ModelSearch
) -> tuple[datetime.date | None, DataFrame]:
    """Train and save the models, then return the holdout start date and the full history's price summary."""
    spark = history_df.sparkSession
    holdout_dates, summary_df = run_concurrently(
        spark,
        lambda: get_boundary_dates(history_df, days),
        lambda: materialize(price_summary(history_df)),
    )
    holdout_start = min(holdout_dates, default=None)
    train_df = clean_sales(
        history_df.where(f"date < {literal(holdout_start)}"), summary_df, spread=True
    )
    get_model_store(spark, model_dir).replace(
        train_models(build_demand_features(train_df), search)
    )
    return holdout_start, summary_df


def fit_demand_curves(
    spark: SparkSession, history_path: str, output_dir: str
) -> DataFrame:
    """Write ``demand_curves``: each item's sales by price, for non-event days and for each holiday."""
    curves_df = demand.demand_curves(read_input(spark, history_path, DAILY_SALES))
    return write_table(curves_df, f"{output_dir}/demand_curves")


def smooth_demand(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    alpha: float = demand.SMOOTHING_ALPHA,
) -> DataFrame:
    """Write ``smoothed_demand``: each series' exponentially smoothed sales, with weight ``alpha`` on the latest day."""
    smoothed_df = demand.smoothed_demand(
        read_input(spark, history_path, DAILY_SALES), alpha
    )
    return write_table(smoothed_df, f"{output_dir}/smoothed_demand")


def merge_corrections(
    spark: SparkSession, history_path: str, restatements_path: str, store_dir: str
) -> DataFrame:
    """Merge restatements into the ``sales_history`` table, initializing it from ``history_path`` on the first run."""
    history_table = load_or_init_history(spark, history_path, store_dir)
    history_table.merge(read_input(spark, restatements_path, SALES_RESTATEMENTS))
    return history_table.read()


def refresh_features(
    spark: SparkSession, history_path: str, restatements_path: str, store_dir: str
) -> DataFrame:
    """Merge restatements into the history table and refresh the ``features`` table to match."""
    history_table = load_or_init_history(spark, history_path, store_dir)
    feature_store = FeatureStore(spark, store_dir)
    if not feature_store.exists():
        feature_store.build(history_table)
    history_table.merge(read_input(spark, restatements_path, SALES_RESTATEMENTS))
    return feature_store.refresh(history_table)


def load_or_init_history(
    spark: SparkSession, history_path: str, store_dir: str
) -> SalesHistory:
    """Return the history table in ``store_dir``, initializing it from ``history_path`` if it does not exist."""
    history_table = SalesHistory(spark, f"{store_dir}/sales_history")
    if not history_table.exists():
        history_table.start_from(read_input(spark, history_path, DAILY_SALES))
    return history_table
