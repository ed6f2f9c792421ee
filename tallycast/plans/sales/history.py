"""Clean the daily sales history and build the demand features used for forecasting."""

import datetime

from pyspark.sql import DataFrame

from tallycast.functions.demand import (
    NO_EVENT_LABEL,
    PRICE_LAGS,
    SALES_LAGS,
    STOCK_OUT_DAYS,
    demand_features,
    format_series_name,
    split_series_name,
)
from tallycast.functions.sql import alias_expressions, literal, identifier_list
from tallycast.operators.cleaning import compute_group_modes
from tallycast.operators.relational import (
    with_columns,
    top_n_rows,
    salted_join,
    aggregate_by,
)
from tallycast.operators.timeseries import (
    Panel,
    all_not_null,
    deduplicate_panel,
    zero_run_flags,
    zero_runs,
)
from tallycast.session import run_concurrently
from tallycast.sources.schemas import DAILY_SALES
from tallycast.sources.storage import materialize

SERIES_KEY = ["store_id", "item_id"]
DAY_KEY = list(DAILY_SALES.key)
PANEL = Panel(tuple(SERIES_KEY), "date")
CALENDAR_COLUMNS = ["month", "wday", "weekday", "event_name_1"]

LAGGED_SALES = PANEL.lags("sales", SALES_LAGS)
LAGGED_PRICES = PANEL.lags("sell_price", PRICE_LAGS)
DEMAND_FEATURES = demand_features(
    "event_name_1", list(LAGGED_SALES), list(LAGGED_PRICES)
)

# Aggregate dates into bitmaps, 64 days per word, to count distinct days without shuffling the raw rows.
_DAY_BITMAP_WORD = "shiftright(unix_date(date), 6) AS word"
_DAY_BITMASK = "shiftleft(1L, unix_date(date) & 63)"


def daily_units(sales_df: DataFrame) -> DataFrame:
    """Return the units sold, deduplicated to one row per date, store and item."""
    return deduplicate_panel(sales_df.select(*DAY_KEY, "sales"), PANEL)


def get_boundary_dates(
    sales_df: DataFrame, count: int, latest: bool = True
) -> list[datetime.date]:
    """Return the last ``count`` distinct dates, or the first if ``latest`` is false, in ascending order."""
    if count < 1:
        raise ValueError("the number of days must be at least 1")
    dates_df = top_n_rows(sales_df.select("date").distinct(), count, descending=latest)
    return sorted(row.date for row in dates_df.collect() if row.date)


def parse_series_labels(labels_df: DataFrame) -> DataFrame:
    """Split each ``productf`` label into all candidate store and item pairs. Join to a table to keep the valid ones."""
    split_positions_expr = "filter(sequence(0, length(productf)), width -> substr(productf, width + 1, 1) = '_')"
    splits_df = labels_df.selectExpr(
        "productf", f"explode({split_positions_expr}) AS width"
    )
    return splits_df.selectExpr(
        *alias_expressions(split_series_name("productf", "width"))
    ).distinct()


def price_summary(sales_df: DataFrame) -> DataFrame:
    """Count the distinct days and the rows for each series and price, including null prices."""
    bitmaps_df = aggregate_by(
        sales_df.selectExpr("*", _DAY_BITMAP_WORD),
        [*SERIES_KEY, "sell_price", "word"],
        days=f"bit_or({_DAY_BITMASK})",
        n_rows="count(*)",
    )
    return aggregate_by(
        bitmaps_df,
        [*SERIES_KEY, "sell_price"],
        n_days="sum(bit_count(days))",
        n_rows="sum(n_rows)",
    )


def get_modal_prices(summary_df: DataFrame) -> DataFrame:
    """Return each item's most frequent price across all stores, given a price summary."""
    return compute_group_modes(
        summary_df, ["item_id"], "sell_price", weight="n_days"
    ).withColumnRenamed("mode", "usual_price")


def get_imputed_prices(summary_df: DataFrame) -> DataFrame:
    """Return the series that have any null price, each with its item's modal price."""
    missing_price_df = summary_df.where("sell_price IS NULL").select(*SERIES_KEY)
    return salted_join(
        missing_price_df,
        get_modal_prices(summary_df),
        "item_id",
        "left",
        spread_by=["store_id"],
    )


def clean_sales(
    sales_df: DataFrame, summary_df: DataFrame | None = None, spread: bool = False
) -> DataFrame:
    """Deduplicate the sales, label non-event days and impute missing prices with the item's modal price.

    Modal prices are joined to the series that need them first, and then to the daily rows. That join shares a single
    shuffle with all window functions and is not skewed by items sold in every store. ``summary_df`` is an optional
    materialized price summary covering the items. ``spread`` partitions across all cores for expensive per-series work.
    """
    summary_df = _ensure_price_summary(sales_df, summary_df)
    series_sizes_df = aggregate_by(summary_df, SERIES_KEY, n="sum(n_rows)")
    deduplicated_df = deduplicate_panel(
        sales_df.select(*DAILY_SALES.columns), PANEL, series_sizes_df, spread
    )
    fill_exprs = {
        "event_name_1": f"coalesce(event_name_1, {literal(NO_EVENT_LABEL)})",
        "sell_price": "coalesce(sell_price, usual_price)",
    }
    # A shuffle hash join preserves date order, and its build side has at most one row per series in the partition.
    joined_df = deduplicated_df.join(
        get_imputed_prices(summary_df).hint("shuffle_hash"), SERIES_KEY, "left"
    )
    return with_columns(joined_df, fill_exprs).select(*DAILY_SALES.columns)


def clean_recent_sales(
    sales_df: DataFrame,
    start_date: datetime.date | None,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Clean the sales from ``start_date`` onward, plus the lookback their features require.

    Lags are row-based, so a series with missing dates needs a longer lookback. The earliest date any series needs is
    pushed down to the scan, so older data is not shuffled. Modal prices are still computed over the full history.
    """
    day_counts_df = aggregate_by(
        sales_df.selectExpr(
            "*", _DAY_BITMAP_WORD, f"date < {literal(start_date)} AS is_earlier"
        ),
        [*SERIES_KEY, "word"],
        earlier_days=f"bit_count(bit_or(IF(is_earlier, {_DAY_BITMASK}, 0L)))",
        has_recent="max(NOT is_earlier)",
    )
    desc_window = (
        f"OVER (PARTITION BY {identifier_list(SERIES_KEY)} ORDER BY word DESC)"
    )
    needed_expr = f"max(has_recent) {desc_window} AND sum(earlier_days) {desc_window} - earlier_days < {SALES_LAGS} AS needed"
    lookback_df = (
        day_counts_df.selectExpr("word", needed_expr)
        .where("needed")
        .selectExpr("date_from_unix_date(64 * min(word))")
    )
    (lookback_start,), summary_df = run_concurrently(
        sales_df.sparkSession,
        lookback_df.first,
        lambda: _ensure_price_summary(sales_df, summary_df),
    )
    return clean_sales(
        sales_df.where(f"date >= {literal(lookback_start)}"), summary_df, spread=True
    )


def _ensure_price_summary(
    sales_df: DataFrame, summary_df: DataFrame | None
) -> DataFrame:
    return materialize(price_summary(sales_df)) if summary_df is None else summary_df


def with_lag_features(clean_df: DataFrame) -> DataFrame:
    """Add the sales and price lags, and a ``has_history`` flag for rows whose features can be computed.

    After cleaning, a series' price is either always or never null.
    """
    lagged_df = with_columns(clean_df, LAGGED_SALES | LAGGED_PRICES)
    return lagged_df.selectExpr(
        "*", f"{all_not_null(['sell_price', *LAGGED_SALES])} AS has_history"
    )


def build_demand_features(clean_df: DataFrame, require_sales: bool = True) -> DataFrame:
    """Build the 68 demand features for each day that has a price and 15 preceding rows with non-null sales.

    Same-day price and stock-out flags would leak the target, so only their lags are included. Training requires
    the current day's sales; pass ``require_sales=False`` for inference.
    """
    lagged_df = with_lag_features(clean_df)
    return build_features_from_lags(
        lagged_df.where(
            "has_history AND sales IS NOT NULL" if require_sales else "has_history"
        )
    )


def build_features_from_lags(lagged_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the feature table, plus any ``extra_cols``, from rows that have the calendar, sales and all lag columns."""
    return lagged_df.selectExpr(
        *DAY_KEY,
        f"{format_series_name(*SERIES_KEY)} AS productf",
        *("event_name_1", "month", "wday", "weekday", "sales"),
        *alias_expressions(DEMAND_FEATURES),
        *extra_cols,
    )


def series_catalog(sales_df: DataFrame) -> DataFrame:
    """Profile each series: date range, missing days (which shift its lags), duplicate rows and days with null sales."""
    word_stats_df = aggregate_by(
        sales_df.selectExpr("*", _DAY_BITMAP_WORD),
        [*SERIES_KEY, "word"],
        earliest="min(date)",
        latest="max(date)",
        days=f"bit_count(bit_or({_DAY_BITMASK}))",
        unreported=f"bit_count(bit_or(IF(sales IS NULL, {_DAY_BITMASK}, 0L)))",
        n_rows="count(*)",
    )
    series_stats_df = aggregate_by(
        word_stats_df,
        SERIES_KEY,
        first_date="min(earliest)",
        last_date="max(latest)",
        n_days="sum(days)",
        missing_days="datediff(max(latest), min(earliest)) + 1 - sum(days)",
        repeated_rows="sum(n_rows - days)",
        null_sales_days="sum(unreported)",
    )
    return series_stats_df.selectExpr(
        *SERIES_KEY,
        f"{format_series_name(*SERIES_KEY)} AS productf",
        "* EXCEPT (store_id, item_id)",
    )


def stock_out_flags(sales_df: DataFrame) -> DataFrame:
    """Flag the days that complete 3, 7 or 15 consecutive rows of zero sales, which suggests a stock-out."""
    return zero_run_flags(
        daily_units(sales_df), PANEL, "sales", STOCK_OUT_DAYS, "stock_out"
    ).drop("sales")


def stock_out_spells(sales_df: DataFrame) -> DataFrame:
    """Return one row per stock-out with its start and end dates, its length and whether it is ongoing."""
    zero_runs_df = zero_runs(daily_units(sales_df), PANEL, "sales", min(STOCK_OUT_DAYS))
    return zero_runs_df.withColumnsRenamed(
        {"first": "start_date", "last": "end_date", "length": "n_days"}
    )


def stock_out_losses(sales_df: DataFrame) -> DataFrame:
    """Count each affected series' stock-out days and estimate the lost units from its mean in-stock sales."""
    min_run_length = min(STOCK_OUT_DAYS)
    flagged_df = zero_run_flags(
        daily_units(sales_df), PANEL, "sales", [min_run_length], "completes"
    )
    lookahead_window = PANEL.over(
        f"ROWS BETWEEN CURRENT ROW AND {min_run_length - 1} FOLLOWING"
    )
    totals_df = aggregate_by(
        flagged_df.selectExpr(
            "*", f"max(completes_{min_run_length}) {lookahead_window} = 1 AS is_out"
        ),
        SERIES_KEY,
        days_out="count_if(is_out)",
        usual_units="avg(IF(is_out, NULL, sales))",
    )
    return totals_df.where("days_out > 0").selectExpr(
        "*", "days_out * usual_units AS lost_units"
    )
