"""Deterministic random splits that depend only on row keys and a seed, never on row order or partitioning."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tallycast.functions.numeric import uniform_draw
from tallycast.functions.sql import literal, total
from tallycast.operators.quantiles import order_statistics

DEFAULT_SEED = 42
HOLDOUT_SHARE = 0.3
_MAX_TIE_BREAK_ATTEMPTS = 3


def stable_split(
    rows: DataFrame,
    keys: Sequence[str],
    share: float = HOLDOUT_SHARE,
    split_names: tuple[str, str] = ("train", "test"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign about ``share`` of the keys to the second split. Assignments stay the same as the table grows."""
    return _with_split_column(
        rows, f"{uniform_draw(keys, seed, 'split')} < {literal(share)}", split_names
    )


def exact_split(
    rows: DataFrame,
    keys: Sequence[str],
    share: float = HOLDOUT_SHARE,
    rounding: Callable[[Fraction], int] = math.ceil,
    split_names: tuple[str, str] = ("train", "validation"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign exactly ``rounding(share * n)`` of the n materialized rows to the second split. Keys must be unique."""
    return _with_split_column(
        rows, exact_holdout_predicate(rows, keys, share, rounding, seed), split_names
    )


def exact_holdout_predicate(
    rows: DataFrame,
    keys: Sequence[str],
    share: float = HOLDOUT_SHARE,
    rounding: Callable[[Fraction], int] = math.ceil,
    seed: int = DEFAULT_SEED,
) -> str:
    """Return a SQL predicate on the key columns that matches exactly ``rounding(share * n)`` of the n unique keys.

    The keys with the lowest random draws are held out using a threshold, which avoids a sort. The input is scanned
    more than once, so pass a materialized DataFrame.
    """
    return _exact_sample_predicate(
        rows,
        keys,
        lambda n: rounding(Fraction(str(share)) * n),
        seed,
        _MAX_TIE_BREAK_ATTEMPTS,
    )


def assign_stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    positive: str,
    folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column that assigns rows evenly to folds, stratified by the ``positive`` predicate."""
    draw = uniform_draw(keys, seed, "fold")

    def get_boundary_ranks(_, n: int) -> list[int]:
        return [n * fold // folds for fold in range(1, folds)]

    strata = {
        "positive": f"IF({positive}, {draw}, NULL)",
        "other": f"IF({positive}, NULL, {draw})",
    }
    fold_exprs = {}
    for stratum, stats in order_statistics(rows, strata, get_boundary_ranks).items():
        thresholds = [
            stats.at[rank].value
            for rank in get_boundary_ranks(stratum, stats.n)
            if stats.n
        ]
        fold_exprs[stratum] = total(
            [f"int({draw} >= {literal(threshold)})" for threshold in thresholds]
        )
    return rows.selectExpr(
        "*",
        f"int(IF({positive}, {fold_exprs['positive']}, {fold_exprs['other']})) AS fold",
    )


def _with_split_column(
    rows: DataFrame, is_holdout: str, split_names: tuple[str, str]
) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"IF({is_holdout}, {literal(split_names[1])}, {literal(split_names[0])}) AS split",
    )


def _exact_sample_predicate(
    rows: DataFrame,
    keys: Sequence[str],
    size: Callable[[int], int],
    seed: int,
    retries: int,
) -> str:
    """Return a SQL predicate that matches exactly ``size(n)`` rows. Ties at the threshold are broken by reseeding."""
    draw = uniform_draw(keys, seed, "split")
    stats = order_statistics(
        rows, {"draw": draw}, lambda _, n: [size(n) - 1] if size(n) else []
    )["draw"]
    if not stats.at:
        return "false"
    [cutoff] = stats.at.values()
    threshold = literal(cutoff.value)
    n_remaining = size(stats.n) - cutoff.below
    if n_remaining == cutoff.equal:
        return f"{draw} <= {threshold}"
    if not retries:
        raise ValueError(
            f"an exact split needs unique keys, but {', '.join(keys)} repeat"
        )
    is_tied = f"{draw} = {threshold}"
    tie_breaker = _exact_sample_predicate(
        rows.where(is_tied), keys, lambda _: n_remaining, seed + 1, retries - 1
    )
    return f"({draw} < {threshold} OR ({is_tied} AND {tie_breaker}))"
