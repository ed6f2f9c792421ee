"""Lags, rolling statistics, zero runs and cross-validation folds over many time series.

Window frames count rows, not days. All operators on a panel share the same partitioning and ordering, so any number of
them costs one shuffle and one sort. With one row per series and date, a window partition's size is bounded by the
number of dates.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.sql import array, identifier_list, quoted, total
from tallycast.operators.blocks import as_numpy
from tallycast.operators.bounded import create_local_df
from tallycast.operators.relational import with_columns, aggregate_by
from tallycast.session import get_parallelism

SKEWED_SERIES_ROW_THRESHOLD = 20_000
_MAX_CROWDED_SERIES = 10_000

Statistic = Callable[[Sequence[str]], str | Column]


@dataclass(frozen=True)
class Panel:
    """The key columns that identify a series and the time column that orders its rows."""

    keys: tuple[str, ...]
    order: str

    def over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {identifier_list(self.keys)} ORDER BY {quoted(self.order)} {frame})"

    def lags(self, column: str, count: int) -> dict[str, str]:
        """Return SQL expressions for lags 1 to ``count``, keyed by the column name ``<column>_lag_<n>``."""
        return {
            f"{column}_lag_{lag}": f"lag({quoted(column)}, {lag}) {self.over()}"
            for lag in range(1, count + 1)
        }


def all_not_null(values: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all of the values are non-null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def deduplicate_panel(
    rows: DataFrame,
    panel: Panel,
    row_counts: DataFrame | None = None,
    spread: bool = False,
) -> DataFrame:
    """Keep one row per series and time, assuming that rows sharing both are exact duplicates.

    Duplicates are adjacent in the panel's window, so dropping them there needs no extra shuffle.
    ``spread`` repartitions explicitly so that small partitions are not coalesced, for expensive per-series work.
    """
    rows = _deduplicate_skewed_series(rows, panel, row_counts)
    if spread:
        rows = rows.repartition(get_parallelism(rows.sparkSession), *panel.keys)
    time_col = quoted(panel.order)
    flagged_df = rows.selectExpr(
        "*", f"lag({time_col}) {panel.over()} <=> {time_col} AS _is_copy"
    )
    return flagged_df.where("NOT _is_copy").drop("_is_copy")


def _deduplicate_skewed_series(
    rows: DataFrame, panel: Panel, row_counts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate any series with more rows than a plausible date range allows, so that it cannot overload one task.

    The aggregation combines map-side before its shuffle, and all other rows bypass it. ``row_counts`` optionally
    supplies the precomputed row count of each series in column ``n``.
    """
    keys = list(panel.keys)
    row_counts = (
        aggregate_by(rows, keys, n="count(*)") if row_counts is None else row_counts
    )
    skewed_df = row_counts.where(f"n > {SKEWED_SERIES_ROW_THRESHOLD}").select(*keys)
    skewed_keys = skewed_df.take(_MAX_CROWDED_SERIES + 1)
    if not skewed_keys:
        return rows
    if len(skewed_keys) > _MAX_CROWDED_SERIES:
        return rows.distinct()
    keys_df = F.broadcast(
        create_local_df(rows.sparkSession, skewed_keys, skewed_df.schema.toDDL())
    )
    deduped_df = rows.join(keys_df, keys, "left_anti").unionByName(
        rows.join(keys_df, keys, "left_semi").distinct()
    )
    return deduped_df.selectExpr(*map(quoted, rows.columns))


def rolling(
    rows: DataFrame,
    panel: Panel,
    column: str,
    statistic: Statistic,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Append ``<column>_<statistic name>_<size>`` for each window size, computed over that many preceding rows.

    ``statistic`` receives SQL expressions for the lagged values, oldest first, and returns SQL or a Column. The result
    is null if any of those values is null.
    """
    lags = {
        f"_{name}": expr for name, expr in panel.lags(column, max(window_sizes)).items()
    }
    rolling_cols = {}
    for size in window_sizes:
        values = [quoted(name) for name in reversed(list(lags)[:size])]
        result = statistic(values)
        result = F.expr(result) if isinstance(result, str) else result
        rolling_cols[f"{column}_{statistic.__name__}_{size}"] = F.when(
            F.expr(all_not_null(values)), result
        )
    return with_columns(rows, lags).withColumns(rolling_cols).drop(*lags)


def mean(values: Sequence[str]) -> str:
    """Return SQL for the mean, for use as a ``rolling`` statistic."""
    return f"{total([f'double({value})' for value in values])} / {len(values)}"


def median(values: Sequence[str]) -> str:
    """Return SQL for the exact median, for use as a ``rolling`` statistic."""
    middle_indices = sorted({(len(values) - 1) // 2, len(values) // 2})
    return mean([f"sort_array({array(values)})[{index}]" for index in middle_indices])


def numpy_statistic(reducer: Callable) -> Statistic:
    """Wrap a reducer that takes ``axis``, such as ``np.std``, as a ``rolling`` statistic called once per batch."""

    @F.arrow_udf("double")
    def reduce_frames(frames: pa.Array) -> pa.Array:
        return pa.array(reducer(as_numpy(frames), axis=1).astype(float))

    @wraps(reducer)
    def statistic(values: Sequence[str]) -> Column:
        return reduce_frames(F.expr(array(f"double({value})" for value in values)))

    return statistic


def zero_run_flags(
    rows: DataFrame, panel: Panel, column: str, lengths: Iterable[int], prefix: str
) -> DataFrame:
    """Append a ``<prefix>_<n>`` flag that is 1 if the column is exactly 0 in this row and the n - 1 preceding rows."""
    zero_counts = {
        n: f"count_if({quoted(column)} = 0) {panel.over(f'ROWS {n - 1} PRECEDING')}"
        for n in lengths
    }
    return with_columns(
        rows,
        {f"{prefix}_{n}": f"int({count} = {n})" for n, count in zero_counts.items()},
    )


def zero_runs(rows: DataFrame, panel: Panel, column: str, min_length: int) -> DataFrame:
    """Return one row per maximal run of zeros, with its ``first`` and ``last`` time, ``length`` and ``is_open`` flag.

    The input is filtered to run boundaries, so the last row of a run can look up the first with a single lag.
    """
    value_col = quoted(column)
    time_col = quoted(panel.order)
    boundaries_df = rows.selectExpr(
        *panel.keys,
        time_col,
        f"row_number() {panel.over()} AS position",
        f"{value_col} <=> 0 AND NOT lag({value_col}) {panel.over()} <=> 0 AS begins",
        f"{value_col} <=> 0 AND NOT lead({value_col}) {panel.over()} <=> 0 AS ends",
        f"lead({time_col}) {panel.over()} IS NULL AS is_open",
    ).where("begins OR ends")
    runs_df = boundaries_df.selectExpr(
        "*",
        f"IF(begins, {time_col}, lag({time_col}) {panel.over()}) AS first",
        f"1L + IF(begins, 0, position - lag(position) {panel.over()}) AS length",
    )
    return runs_df.where(f"ends AND length >= {min_length}").selectExpr(
        *panel.keys, "first", f"{time_col} AS last", "length", "is_open"
    )


@dataclass(frozen=True)
class ExpandingFolds:
    """Expanding-window cross-validation over the last ``count`` test blocks, each trained on all earlier rows."""

    count: int = 5
    test_rows: int = 8

    @property
    def held_rows(self) -> int:
        """The total number of test rows across all folds. A series must be longer than this."""
        return self.count * self.test_rows

    def train_sizes(self, n: int) -> range:
        """Return the training set size of each fold for a series of n rows."""
        return range(n - self.held_rows, n, self.test_rows)

    def table(self, rows: DataFrame, panel: Panel) -> DataFrame:
        """Return one row per series and fold with its train and test time ranges. Too-short series are skipped."""
        time_col = quoted(panel.order)
        candidates_df = rows.selectExpr(
            *panel.keys,
            f"row_number() {panel.over()} - 1L AS n_train",
            f"first({time_col}) {panel.over('ROWS UNBOUNDED PRECEDING')} AS train_start",
            f"lag({time_col}) {panel.over()} AS train_end",
            f"{time_col} AS test_start",
            f"lead({time_col}, {self.test_rows - 1}) {panel.over()} AS test_end",
            f"count(*) {panel.over('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')} AS n",
        )
        offset = f"(n_train - n + {self.held_rows})"
        folds_df = candidates_df.where(
            f"n > {self.held_rows} AND {offset} >= 0 AND {offset} % {self.test_rows} = 0"
        )
        return folds_df.selectExpr(
            *panel.keys,
            f"int({offset} DIV {self.test_rows}) AS fold",
            *("n_train", "train_start", "train_end", "test_start", "test_end"),
        )
