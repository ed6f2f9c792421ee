"""Demand analysis for planners: price-demand curves and exponentially smoothed sales."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallycast.operators.grouped import (
    apply_per_group,
    exponential_smoothing,
    transform_per_group,
)
from tallycast.plans.sales.history import DAY_KEY, SERIES_KEY, daily_units

SMOOTHING_ALPHA = 0.3


def demand_curves(sales_df: DataFrame) -> DataFrame:
    """Fit a demand curve per item and event (null on non-event days). Each price gets ``n``, its day count across
    all stores, ``mean_sales``, and ``fitted_sales``, the closest fit that is non-increasing in price.

    Days with the same price and sales are pre-aggregated, so an item sold in every store does not create a large group.
    """
    daily_df = (
        sales_df.select(*DAY_KEY, "event_name_1", "sell_price", "sales")
        .distinct()
        .drop("date", "store_id")
    )
    output_schema = (
        "sell_price double, n bigint, mean_sales double, fitted_sales double"
    )
    return apply_per_group(
        daily_df,
        ["item_id", "event_name_1"],
        demand_curve,
        output_schema,
        ["sell_price"],
        count_as="days",
    )


def demand_curve(days: pd.DataFrame) -> pd.DataFrame:
    """Fit one group's curve from rows of ``sell_price`` (ascending), ``sales`` and their day count, ``days``."""
    valid_pdf = days.dropna()
    prices, start_indices = np.unique(valid_pdf["sell_price"], return_index=True)
    n = np.add.reduceat(valid_pdf["days"].to_numpy(), start_indices)
    totals = np.add.reduceat(
        valid_pdf["days"].to_numpy() * valid_pdf["sales"].to_numpy(float), start_indices
    )
    curve = {
        "sell_price": prices,
        "n": n,
        "mean_sales": totals / n,
        "fitted_sales": fit_decreasing_isotonic(totals, n),
    }
    return pd.DataFrame(curve)


def fit_decreasing_isotonic(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-increasing weighted least-squares fit to ``totals / weights`` (pool adjacent violators)."""
    blocks: list[tuple[float, float, int]] = []
    for total, weight in zip(totals.tolist(), weights.tolist()):
        size = 1
        while blocks and blocks[-1][0] / blocks[-1][1] < total / weight:
            total, weight, size = (
                current + previous
                for current, previous in zip((total, weight, size), blocks.pop())
            )
        blocks.append((total, weight, size))
    return np.array(
        [total / weight for total, weight, size in blocks for _ in range(size)]
    )


def smoothed_demand(sales_df: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Return one row per date, store and item with ``sales`` and the series' exponentially smoothed sales to date."""
    daily_df = daily_units(sales_df)
    return transform_per_group(
        daily_df,
        SERIES_KEY,
        ["date"],
        exponential_smoothing(alpha),
        ["sales"],
        "sales_smoothed double",
    )
