"""Exact quantiles without a global sort and without collecting a column's values in a single task.

Spark's ``percentile`` holds every distinct value in one aggregation buffer. Instead, a quantile sketch first
brackets each target position; a second scan counts the values outside the brackets and collects only those
inside. Brackets (about 0.3% of the rows each) that are still too large to collect are searched recursively.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallycast.functions.sql import array, double_array, literal, total
from tallycast.operators.relational import coalesce_by_size, aggregate_by

_QUANTILE_GRID_SIZE = 1000
_SKETCH_ACCURACY = 10 * _QUANTILE_GRID_SIZE
_BRACKET_SHARE = 3.5 / _QUANTILE_GRID_SIZE
MAX_COLLECTED_VALUES = 1_000_000


@dataclass(frozen=True)
class RankedValue:
    """The value at a sorted position, with the counts of smaller and equal values."""

    value: float
    below: int
    equal: int


@dataclass
class OrderStatistics:
    """A variable's non-null count, its min and max, and its values at the requested zero-based positions."""

    n: int = 0
    extremes: tuple[float, float] | None = None
    at: dict[int, RankedValue] = field(default_factory=dict)


def order_statistics(
    df: DataFrame,
    variables: Mapping[Hashable, str],
    get_positions: Callable[[Hashable, int], Iterable[int]],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> dict[Hashable, OrderStatistics]:
    """Compute exact order statistics for multiple variables (name to numeric SQL expression) at once.

    ``get_positions`` takes a variable's name and non-null count, and returns the ascending-order positions to find.
    """
    names = list(variables)
    values_expr = array(f"double({expr})" for expr in variables.values())
    values_df = df.selectExpr(f"posexplode({values_expr}) AS (slot, value)").where(
        "value IS NOT NULL"
    )
    sketch_expr = f"percentile_approx(value, {evenly_spaced_probabilities(_QUANTILE_GRID_SIZE)}, {_SKETCH_ACCURACY})"
    sketches_df = aggregate_by(
        coalesce_by_size(values_df),
        ["slot"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
        grid=sketch_expr,
    )

    result = {name: OrderStatistics() for name in names}
    target_positions = {}
    brackets = {}
    bracketed_rows = 0
    for slot, n, low, high, grid in sketches_df.collect():
        result[names[slot]] = OrderStatistics(n, (low, high))
        if positions := set(get_positions(names[slot], n)):
            target_positions[slot], brackets[slot] = positions, _compute_brackets(
                positions, n, grid
            )
            bracketed_rows += int(_BRACKET_SHARE * n) * len(brackets[slot])
    if not target_positions:
        return result

    intervals = _count_by_interval(
        values_df, len(names), brackets, itemize=bracketed_rows <= max_collected
    ).toArrow()
    unresolved = defaultdict(list)
    for slot, positions in target_positions.items():
        for position, interval in _locate_positions(
            intervals.filter(pc.field("slot") == slot), positions
        ):
            if interval.low == interval.high:
                result[names[slot]].at[position] = RankedValue(
                    interval.low, interval.below, interval.n
                )
            else:
                unresolved[names[slot], interval].append(position - interval.below)
    if not unresolved:
        return result

    restricted_exprs = {
        (name, interval): interval.restrict(variables[name])
        for name, interval in unresolved
    }
    for (name, interval), stats in order_statistics(
        df, restricted_exprs, lambda key, _: unresolved[key], max_collected
    ).items():
        for position, ranked in stats.at.items():
            result[name].at[interval.below + position] = RankedValue(
                ranked.value, interval.below + ranked.below, ranked.equal
            )
    return result


def exact_quantiles(
    df: DataFrame, variables: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each variable's quantiles, linearly interpolated at position ``p * (n - 1)``; None if it has no values."""

    def get_adjacent_positions(_, n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, p: float) -> float | None:
        if not stats.n:
            return None
        position = p * (stats.n - 1)
        low = stats.at[math.floor(position)].value
        high = stats.at[math.ceil(position)].value
        return low if low == high else low * (1 - position % 1) + high * (position % 1)

    stats_by_name = order_statistics(df, variables, get_adjacent_positions)
    return {
        name: [interpolate(stats, p) for p in probabilities]
        for name, stats in stats_by_name.items()
    }


def quantile_bucket(
    df: DataFrame, value_expr: str, probabilities: Sequence[Fraction]
) -> str:
    """Return SQL for a row's zero-based bucket, using the given quantiles as inclusive upper bounds.

    Unlike with ``ntile``, tied values always fall in the same bucket: the lowest one that matches.
    """

    def get_cut_positions(_, n: int) -> list[int]:
        return [math.floor(p * (n - 1)) for p in probabilities if n]

    stats = order_statistics(df, {value_expr: value_expr}, get_cut_positions)[
        value_expr
    ]
    indicators = [
        f"int({value_expr} > {literal(stats.at[position].value)})"
        for position in get_cut_positions(value_expr, stats.n)
    ]
    return f"int({total(indicators)})"


def evenly_spaced_probabilities(steps: int) -> str:
    """Return a SQL array literal of evenly spaced values from 0 to 1."""
    return double_array(step / steps for step in range(steps + 1))


@dataclass(frozen=True)
class _ValueInterval:
    """A closed interval of a variable's values, with the counts of values inside and below it."""

    low: float
    high: float
    n: int
    below: int

    def restrict(self, expr: str) -> str:
        return f"IF({expr} BETWEEN {literal(self.low)} AND {literal(self.high)}, {expr}, NULL)"


def _compute_brackets(
    positions: Iterable[int], n: int, grid: Sequence[float]
) -> list[tuple[float, float]]:
    """Return the grid values bracketing each position, padded by one step on each side to allow for sketch error."""
    grid_indices = {(position + 1) * _QUANTILE_GRID_SIZE // n for position in positions}
    return sorted(
        {
            (grid[max(i - 1, 0)], grid[min(i + 2, _QUANTILE_GRID_SIZE)])
            for i in grid_indices
        }
    )


def _locate_positions(
    intervals: pa.Table, positions: Iterable[int]
) -> Iterator[tuple[int, _ValueInterval]]:
    """Yield each position with the interval that contains it."""
    sorted_intervals = intervals.sort_by("low")
    cumulative_counts = np.cumsum(sorted_intervals["n"].to_numpy())
    for position in positions:
        index = np.searchsorted(cumulative_counts, position, side="right")
        low, high, n = (
            sorted_intervals[column][index].as_py() for column in ("low", "high", "n")
        )
        yield position, _ValueInterval(low, high, n, int(cumulative_counts[index]) - n)


def _count_by_interval(
    values_df: DataFrame, num_slots: int, brackets: Mapping[int, list], itemize: bool
) -> DataFrame:
    """Count the values at and between bracket endpoints; ``itemize`` counts each distinct value inside a bracket."""
    max_brackets = max(map(len, brackets.values()))
    padding = [(math.inf, math.inf)] * max_brackets
    endpoints = [
        [
            end
            for pair in (brackets.get(slot, []) + padding)[:max_brackets]
            for end in pair
        ]
        for slot in range(num_slots)
    ]
    interval_id_expr = total(
        [f"signum(value - ends[{i}])" for i in range(2 * max_brackets)]
    )
    in_bracket_expr = " OR ".join(
        f"(value > ends[{2 * i}] AND value < ends[{2 * i + 1}])"
        for i in range(max_brackets)
    )
    binned_df = values_df.selectExpr(
        "*", f"{literal(endpoints)}[slot] AS ends"
    ).selectExpr(
        "slot",
        "value",
        f"{interval_id_expr} AS side",
        f"IF({itemize} AND ({in_bracket_expr}), value, NULL) AS item",
    )
    counts_df = aggregate_by(
        binned_df,
        ["slot", "side", "item"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
    )
    return counts_df.drop("side", "item")
