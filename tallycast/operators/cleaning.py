"""Missing value imputation, rare category grouping, recoding, clamping and outlier detection."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tallycast.functions.numeric import clamp, finite
from tallycast.functions.sql import array, literal, map_lookup, is_in, quoted
from tallycast.operators.bounded import create_local_df
from tallycast.operators.quantiles import order_statistics
from tallycast.operators.relational import (
    with_columns,
    unpivot_variables,
    map_columns,
    aggregate_by,
    top_n_per_group,
)
from tallycast.operators.stages import Stage, declare_param
from tallycast.session import run_concurrently


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column.

    This blocks predicate pushdown on those columns, so apply filters first where pushdown matters.
    """
    return map_columns(
        df, [name for name, dtype in df.dtypes if dtype == "double"], finite
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null, NaN and infinite values in each given column with a constant."""
    dtypes = dict(df.dtypes)
    value_exprs = {
        name: finite(quoted(name)) if dtypes[name] == "double" else quoted(name)
        for name in fill_values
    }
    return with_columns(
        df,
        {
            name: f"coalesce({value_exprs[name]}, {literal(fill)})"
            for name, fill in fill_values.items()
        },
    )


def recode(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace values in each given column using its mapping, leaving unmapped values unchanged."""
    return with_columns(
        df,
        {
            name: map_lookup(quoted(name), mapping, quoted(name))
            for name, mapping in mappings.items()
        },
    )


def clamp_columns(df: DataFrame, limits: Mapping[str, Sequence[float]]) -> DataFrame:
    """Clamp each given column to its lower and upper limits."""
    return with_columns(
        df, {name: clamp(quoted(name), *bounds) for name, bounds in limits.items()}
    )


def compute_group_modes(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return each group's most frequent non-null value as ``mode``, breaking ties by the smallest value.

    Values are pre-aggregated into counts, so no task has to hold all the rows of a large group.
    """
    value_expr = quoted(column)
    counts_df = aggregate_by(
        df, [*group_cols, column], _count=f"sum(IF({value_expr} IS NULL, 0, {weight}))"
    )
    return aggregate_by(
        counts_df,
        group_cols,
        mode=f"min_by({value_expr}, struct(-_count, {value_expr}))",
    )


class Cleaner(Stage, Estimator):
    """Learns imputation values and frequent categories, so that later batches are cleaned consistently."""

    constants = declare_param(
        "constants", "text columns, each with the text that fills its gaps"
    )
    modes = declare_param(
        "modes", "text columns to fill with their most frequent value"
    )
    medians = declare_param(
        "medians",
        "number columns to fill with their exact median, truncated for integers",
    )
    grouped = declare_param(
        "grouped", "text columns whose rare values are merged after filling"
    )
    minShare = declare_param(
        "minShare", "share of a column's non-null values under which a value is rare"
    )
    rareLabel = declare_param("rareLabel", "what rare values become")
    limits = declare_param(
        "limits", "number columns, each with the bounds to clamp it to after filling"
    )
    defaults = {
        "constants": {},
        "modes": [],
        "medians": [],
        "grouped": [],
        "minShare": 0.05,
        "rareLabel": "OTROS",
        "limits": {},
    }

    def _fit(self, dataset: DataFrame) -> "CleanerModel":
        text_stats, numeric_stats = run_concurrently(
            dataset.sparkSession,
            lambda: self._learn_text(dataset),
            lambda: self._learn_numbers(dataset),
        )
        return CleanerModel(
            learned=text_stats | numeric_stats,
            rareLabel=self["rareLabel"],
            limits=self["limits"],
        )

    def _learn_numbers(self, df: DataFrame) -> dict[str, dict]:
        if not self["medians"]:
            return {}
        row_count_key = object()
        variables = {
            name: finite(f"double({quoted(name)})") for name in self["medians"]
        } | {row_count_key: "0"}
        order_stats = order_statistics(
            df,
            variables,
            lambda name, n: [] if name is row_count_key else [(n - 1) // 2, n // 2],
        )
        n_rows = order_stats.pop(row_count_key).n
        learned = {}
        for name, stats in order_stats.items():
            median = (
                sum(middle.value / len(stats.at) for middle in stats.at.values())
                if stats.n
                else None
            )
            if stats.n and isinstance(df.schema[name].dataType, IntegralType):
                median = math.trunc(median)
            learned[name] = {
                "n_missing": n_rows - stats.n,
                "fill": median,
                "extremes": stats.extremes,
            }
        return learned

    def _learn_text(self, df: DataFrame) -> dict[str, dict]:
        columns = list(
            dict.fromkeys([*self["grouped"], *self["constants"], *self["modes"]])
        )
        if not columns:
            return {}
        n_rows, top_value_counts = self._leading_values(df, columns)
        learned = {}
        for name in columns:
            counts = top_value_counts[name]
            n_missing = counts.pop(None, 0)
            fill = self["constants"].get(name)
            if name in self["modes"]:
                fill = min(
                    counts, key=lambda value: (-counts[value], value), default=None
                )
            learned[name] = {"n_missing": n_missing, "fill": fill}
            if name in self["grouped"]:
                n_non_null = n_rows if fill is not None else n_rows - n_missing
                if fill is not None and n_missing:
                    counts[fill] += n_missing
                min_count = Fraction(str(self["minShare"])) * n_non_null
                frequent_values = sorted(
                    value for value, count in counts.items() if count >= min_count
                )
                learned[name] |= {
                    "kept": frequent_values,
                    "n_rare": n_non_null
                    - sum(counts[value] for value in frequent_values),
                }
        return learned

    def _leading_values(
        self, df: DataFrame, columns: list[str]
    ) -> tuple[int, dict[str, Counter]]:
        """Return the row count and, per column, the counts of null, the fill constant and the most frequent values.

        At most ``1 / minShare`` values can be frequent, which bounds the result size regardless of cardinality.
        An extra always-null slot provides the row count in the same pass.
        """
        values_df = df.selectExpr(
            f"posexplode({array([*map(quoted, columns), 'NULL'])}) AS (slot, value)"
        )
        fill_expr = (
            f"get({literal([self['constants'].get(name) for name in columns])}, slot)"
        )
        top_values_df = top_n_per_group(
            aggregate_by(values_df, ["slot", "value"], n="count(*)"),
            ["slot"],
            f"(value IS NULL OR value <=> {fill_expr}) DESC, n DESC, value",
            math.ceil(1 / self["minShare"]) + 2,
        )
        counts = defaultdict(Counter)
        for row in top_values_df.collect():
            counts[row.slot][row.value] = row.n
        return counts[len(columns)][None], {
            name: counts[slot] for slot, name in enumerate(columns)
        }


class CleanerModel(Stage, Model):
    """Applies the fitted imputation, rare category grouping and clamping in a single projection."""

    learned = declare_param(
        "learned",
        "per column: fill and n_missing, with kept and n_rare or with extremes",
    )
    rareLabel = declare_param("rareLabel", "what values outside the kept ones become")
    limits = declare_param(
        "limits", "number columns, each with the bounds to clamp it to after filling"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(dataset.dtypes)
        cleaned_exprs = {}
        for name, stats in self["learned"].items():
            value_expr = (
                finite(quoted(name)) if dtypes[name] == "double" else quoted(name)
            )
            fill = stats["fill"]
            if "kept" in stats:
                fill = (
                    fill if fill is None or fill in stats["kept"] else self["rareLabel"]
                )
                value_expr = f"IF(NOT {is_in(value_expr, stats['kept'])}, {literal(self['rareLabel'])}, {value_expr})"
            cleaned_exprs[name] = f"coalesce({value_expr}, {literal(fill)})"
        for name, bounds in self["limits"].items():
            cleaned_exprs[name] = clamp(cleaned_exprs.get(name, quoted(name)), *bounds)
        return with_columns(dataset, cleaned_exprs)

    def levels(self, name: str) -> list[str]:
        """Return the sorted categories of a grouped column in the cleaned training data."""
        stats = self["learned"][name]
        return sorted(
            {*stats["kept"], *([self["rareLabel"]] if stats["n_rare"] else [])}
        )

    def extremes(self, name: str) -> list[float]:
        """Return the min and max of a numeric column in the cleaned training data, or zeros if it has no values."""
        lower, upper = self["limits"].get(name, (-math.inf, math.inf))
        return [
            float(min(max(value, lower), upper))
            for value in self["learned"][name]["extremes"] or (0, 0)
        ]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per column."""
        rows = [
            (
                name,
                stats["n_missing"],
                stats["fill"] if isinstance(stats["fill"], str) else None,
                (
                    float(stats["fill"])
                    if isinstance(stats["fill"], int | float)
                    else None
                ),
                stats.get("kept"),
                stats.get("n_rare"),
            )
            for name, stats in self["learned"].items()
        ]
        return create_local_df(
            spark,
            rows,
            "variable string, n_missing bigint, fill_text string, fill_number double, "
            "kept_levels array<string>, n_rare bigint",
        )


def find_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    num_stddevs: float = 4,
    fill: float | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Find values strictly more than ``num_stddevs`` population standard deviations from their column's mean.

    Returns one row per outlier, with the ``keep`` columns and the limits. Null and non-finite values are imputed
    with ``fill``, or ignored if it is None. ``prepare`` may deduplicate rows. The limits are applied as a simple
    filter on the raw input, so on a stored table they are pushed down to the scan and the second pass only
    processes rows that contain an outlier.
    """
    variables = {
        name: f"coalesce(double({quoted(name)}), {literal(fill)})" for name in columns
    }
    moments_df = aggregate_by(
        unpivot_variables(prepare(nullify_non_finite(df)), variables),
        ["variable"],
        mean="avg(value)",
        reach=f"{num_stddevs} * stddev_pop(value)",
        varies="min(value) < max(value)",
    )
    limits = {
        row.variable: (row.mean - row.reach, row.mean + row.reach)
        for row in moments_df.where("varies").collect()
    }
    predicates = [
        (
            f"{quoted(name)} < {literal(lower)} OR {quoted(name)} > {literal(upper)}"
            if fill is None or lower <= fill <= upper
            else "true"
        )
        for name, (lower, upper) in limits.items()
    ]
    limit_exprs = {
        column: map_lookup(
            "variable",
            {name: bounds[index] for name, bounds in limits.items()},
            "double(NULL)",
        )
        for index, column in enumerate(("lower_limit", "upper_limit"))
    }
    candidates_df = unpivot_variables(
        prepare(nullify_non_finite(df.where(" OR ".join(predicates) or "false"))),
        variables,
        keep,
    )
    outliers_df = with_columns(candidates_df, limit_exprs).where(
        "value < lower_limit OR value > upper_limit"
    )
    return outliers_df.select("variable", *keep, "value", *limit_exprs)
