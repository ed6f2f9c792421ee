"""Data drift relative to a baseline, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallycast.functions.sql import literal, quoted, total
from tallycast.operators.quantiles import order_statistics
from tallycast.operators.relational import (
    broadcast_or_salted_join,
    unpivot_variables,
    aggregate_by,
)
from tallycast.session import run_concurrently
from tallycast.sources.storage import materialize

MIN_SHARE = 0.0001


def population_stability_index(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_bins: int = 10,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return the row count ``n`` and ``psi`` for each ``period_col`` value in ``current_df`` and each ``variable``.

    PSI sums ``(a - b) * ln(a / b)`` over the bins, where ``a`` and ``b`` are a bin's shares of the period and of the
    materialized baseline, each floored at ``min_share``. Under 0.1 is commonly read as stable, and over 0.25 as drift.
    Numeric columns are binned at the baseline's exact quantiles, categorical columns get one bin per value, and null
    has its own bin. Rows with a null period are excluded, and an empty baseline returns no rows.
    """

    def get_cut_positions(_, n: int) -> list[int]:
        return [cut * (n - 1) // num_bins for cut in range(1, num_bins) if n]

    order_stats = (
        order_statistics(
            baseline_df,
            {name: quoted(name) for name in numeric_cols},
            get_cut_positions,
        )
        if numeric_cols
        else {}
    )
    bin_exprs = {name: f"string({quoted(name)})" for name in categorical_cols}
    for name, stats in order_stats.items():
        bin_edges = [
            literal(stats.at[position].value)
            for position in get_cut_positions(name, stats.n)
        ]
        bin_index = total([f"int({quoted(name)} > {edge})" for edge in bin_edges])
        bin_exprs[name] = f"IF({quoted(name)} IS NULL, NULL, string({bin_index}))"

    def count_by_bin(df: DataFrame, *keys: str) -> DataFrame:
        binned_df = unpivot_variables(df, bin_exprs, keys).selectExpr(
            *keys, "struct(variable, value) AS bin"
        )
        return materialize(aggregate_by(binned_df, [*keys, "bin"], in_bin="count(*)"))

    with_period_df = current_df.selectExpr("*", f"{quoted(period_col)} AS _period")
    baseline_count, expected_df, actual_df = run_concurrently(
        baseline_df.sparkSession,
        baseline_df.count,
        lambda: count_by_bin(baseline_df),
        lambda: count_by_bin(with_period_df, "_period"),
    )
    # Baseline bins at or below min_share are equivalent to empty ones, which bounds the bins needed per variable.
    share_floor = literal(float(min_share))
    expected_df = expected_df.selectExpr(
        "bin", f"in_bin / {max(baseline_count, 1)} AS usual"
    ).where(f"usual > {share_floor}")
    empty_psi_df = aggregate_by(
        expected_df.select("bin.variable", "usual"),
        ["variable"],
        start=f"sum({_psi_term(share_floor, 'usual')})",
    )

    # Start from the PSI of a period with all bins empty, then replace the term of each bin that has rows.
    period_counts_df = aggregate_by(
        actual_df, ["_period"], n=f"sum(in_bin) DIV {len(bin_exprs)}"
    )
    shares_df = broadcast_or_salted_join(
        broadcast_or_salted_join(actual_df, period_counts_df, "_period"),
        expected_df,
        "bin",
        "left",
    ).selectExpr(
        "_period",
        "bin.variable",
        "n",
        f"greatest(in_bin / n, {share_floor}) AS a",
        f"coalesce(usual, {share_floor}) AS b",
    )
    deltas_df = aggregate_by(
        shares_df,
        ["_period", "variable", "n"],
        change=f"sum({_psi_term('a', 'b')} - {_psi_term(share_floor, 'b')})",
    )
    joined_df = broadcast_or_salted_join(
        deltas_df, empty_psi_df, "variable", "left"
    ).where(literal(baseline_count > 0))
    psi = "greatest(coalesce(start, 0D) + change, 0D) AS psi"
    return joined_df.selectExpr(
        f"_period AS {quoted(period_col)}", "variable", "n", psi
    )


def _psi_term(actual: str, expected: str) -> str:
    return f"({actual} - {expected}) * ln({actual} / {expected})"
