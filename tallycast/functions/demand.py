"""SQL expressions for lag and rolling-window demand features per store, item and day."""

from collections.abc import Sequence
from itertools import accumulate

from tallycast.functions.sql import literal

NO_EVENT_LABEL = "No_event"
SALES_LAGS = 15
PRICE_LAGS = 7
STOCK_OUT_DAYS = (3, 7, 15)


def format_series_name(store: str, item: str) -> str:
    """Build the series name that identifies a store-item pair in reports."""
    return f"concat({store}, '_', {item})"


def split_series_name(name: str, store_width: int | str = 4) -> dict[str, str]:
    """Split a series name into store and item ids.

    Both ids contain underscores, so the split uses ``store_width``, given as an integer or a SQL expression.
    """
    return {
        "store_id": f"left({name}, {store_width})",
        "item_id": f"substr({name}, {store_width} + 2)",
    }


def forecast_to_units(forecast: str) -> str:
    """Convert a forecast to units to stock by rounding down and clamping at zero."""
    return f"greatest(floor({forecast}), 0L)"


def demand_features(
    event: str, sales_lags: Sequence[str], price_lags: Sequence[str]
) -> dict[str, str]:
    """Map feature names to expressions, given the day's event and the lagged sales and prices (most recent first).

    Training passes window lags and the recursive forecast passes its running state, so both compute the same
    features. All sales lags must be non-null.
    """
    rolling_mins = list(accumulate(sales_lags, lambda acc, x: f"least({acc}, {x})"))
    rolling_maxes = list(accumulate(sales_lags, lambda acc, x: f"greatest({acc}, {x})"))
    rolling_sums = accumulate(
        (f"double({units})" for units in sales_lags), lambda acc, x: f"({acc} + {x})"
    )
    rolling_means = [
        f"{sum_expr} / {days}" for days, sum_expr in enumerate(rolling_sums, 1)
    ]

    features = {"festive": f"IF({event} = {literal(NO_EVENT_LABEL)}, 0, 1)"}
    features |= {
        f"sell_price_lag_{lag}": price for lag, price in enumerate(price_lags, 1)
    }
    # The bitwise OR of integers is 0 only if all of them are 0.
    features |= {
        f"stock_out_{n}_lag_1": f"int(({' | '.join(sales_lags[:n])}) = 0)"
        for n in STOCK_OUT_DAYS
    }
    features |= {f"sales_lag_{lag}": units for lag, units in enumerate(sales_lags, 1)}
    for stat, exprs in (
        ("min", rolling_mins),
        ("mean", rolling_means),
        ("max", rolling_maxes),
    ):
        features |= {
            f"sales_{stat}_{days}": expr for days, expr in enumerate(exprs[1:], 2)
        }
    return features
