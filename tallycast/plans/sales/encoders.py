"""Per-series encoders for month, weekday and holiday."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallycast.functions.demand import NO_EVENT_LABEL
from tallycast.functions.sql import alias_expressions, array
from tallycast.operators.cleaning import fill_missing
from tallycast.operators.encoding import target_encoding
from tallycast.operators.relational import aggregate_by
from tallycast.plans.sales.history import CALENDAR_COLUMNS, DAY_KEY, SERIES_KEY

ENCODED_COLUMNS = [f"{column}_encoded" for column in CALENDAR_COLUMNS]


def calendar_means(features_df: DataFrame) -> DataFrame:
    """Return the smoothed mean sales (target encoding), one row per series and observed calendar category."""
    return target_encoding(
        features_df, SERIES_KEY, CALENDAR_COLUMNS, "sales"
    ).withColumnRenamed("group_mean", "series_mean")


def fit_encoders(features_df: DataFrame) -> DataFrame:
    """Return one row per series with ``series_mean`` and ``level_means``, a map of ``<variable>_<category>`` to mean."""
    return aggregate_by(
        calendar_means(features_df),
        SERIES_KEY,
        series_mean="min(series_mean)",
        level_means="map_from_entries(sort_array(collect_list(struct(concat(variable, '_', category), encoded))))",
    )


def level_names(calendar_exprs: Mapping[str, str]) -> list[str]:
    """Build SQL expressions for a day's four category level names from its calendar column expressions."""
    return [
        f"concat('{column}_', {calendar_exprs[column]})" for column in CALENDAR_COLUMNS
    ]


def encoded_means(calendar_exprs: Mapping[str, str]) -> dict[str, str]:
    """Build SQL expressions for the four target-encoded columns. Unseen categories fall back to the series mean."""
    mean_exprs = (
        f"coalesce(try_element_at(level_means, {level}), series_mean)"
        for level in level_names(calendar_exprs)
    )
    return dict(zip(ENCODED_COLUMNS, mean_exprs))


def encode_calendar(sales_df: DataFrame, encoders_df: DataFrame) -> DataFrame:
    """Return each day's target-encoded columns and active one-hot levels. Series without encoders are dropped."""
    calendar_df = fill_missing(
        sales_df.select(*DAY_KEY, *CALENDAR_COLUMNS).distinct(),
        {"event_name_1": NO_EVENT_LABEL},
    )
    calendar_exprs = {column: column for column in CALENDAR_COLUMNS}
    known_levels_expr = f"filter({array(level_names(calendar_exprs))}, level -> map_contains_key(level_means, level))"
    return calendar_df.join(encoders_df, SERIES_KEY).selectExpr(
        *DAY_KEY,
        *alias_expressions(encoded_means(calendar_exprs)),
        f"{known_levels_expr} AS hot_levels",
    )
