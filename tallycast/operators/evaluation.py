"""Exact classification and regression metrics, computed from tables of labels and scores."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import SCORE_DECIMALS, round_half_even
from tallycast.functions.sql import literal, identifier_list
from tallycast.operators.ordering import add_running_totals
from tallycast.operators.relational import aggregate_by

_SCORE_BUCKET_SIZE = 10 ** (SCORE_DECIMALS // 2)


def absolute_error(actual: str, predicted: str) -> str:
    """Return SQL for the per-row absolute error, whose mean is the MAE."""
    return f"abs(double({actual}) - {predicted})"


def relative_error(actual: str, predicted: str) -> str:
    """Return SQL for the per-row relative error, whose mean is the MAPE. The divisor is at least machine epsilon."""
    return f"{absolute_error(actual, predicted)} / greatest(abs({actual}), {literal(sys.float_info.epsilon)})"


def roc_auc(
    df: DataFrame, probability: str, positive: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``n_positive`` and the exact ``auc`` per group. Ties count half; single-class groups get null.

    Probabilities are compared at eight decimal places, giving 10,000 buckets of 10,000 possible scores. Pairs are
    counted within each bucket and then across buckets, which bounds window partitions regardless of group size.
    """
    quantized_df = df.selectExpr(
        *by,
        f"bigint(rint({probability} * 1e{SCORE_DECIMALS})) AS _tick",
        f"{positive} AS _hit",
    )
    score_counts_df = aggregate_by(
        quantized_df,
        [*by, "_tick"],
        hits="count_if(_hit)",
        misses="count_if(_hit IS NOT TRUE)",
    )
    with_ties_df = score_counts_df.selectExpr(
        "*", "0.5D * hits * misses AS wins", f"_tick DIV {_SCORE_BUCKET_SIZE} AS _band"
    )
    buckets_df = _count_concordant_pairs(with_ties_df, [*by, "_band"], "_tick")
    return _count_concordant_pairs(buckets_df, by, "_band").selectExpr(
        *by,
        "hits + misses AS n",
        "hits AS n_positive",
        "try_divide(wins, double(hits) * misses) AS auc",
    )


def _count_concordant_pairs(
    counts_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Sum each group's counts, adding the pairs in which a positive outscores a negative from a lower-ranked row."""
    lower_negatives = f"sum(misses) OVER (PARTITION BY {identifier_list(by)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING) - misses"
    cumulative_df = counts_df.selectExpr("*", f"{lower_negatives} AS lower_misses")
    return aggregate_by(
        cumulative_df,
        by,
        hits="sum(hits)",
        misses="sum(misses)",
        wins="sum(wins + double(hits) * lower_misses)",
    )


def overall_auc(df: DataFrame, probability: str, positive: str) -> float | None:
    """Return the AUC over all rows."""
    row = roc_auc(
        df.selectExpr("*", "explode(array(0)) AS _all"), probability, positive, ["_all"]
    ).first()
    return row and row.auc


def roc_curve(df: DataFrame, probability: str, positive: str) -> DataFrame:
    """Return true and false positive counts and rates at every distinct threshold, from highest to lowest."""
    scored_df = df.selectExpr(
        f"{round_half_even(probability, SCORE_DECIMALS)} AS threshold",
        f"{positive} AS _hit",
    )
    score_counts_df = aggregate_by(
        scored_df,
        ["threshold"],
        hits="count_if(_hit)",
        misses="count_if(_hit IS NOT TRUE)",
    )
    running_total_exprs = {
        "point_no": "1",
        "true_positives": "hits",
        "false_positives": "misses",
    }
    return add_running_totals(
        score_counts_df, [F.desc("threshold")], running_total_exprs
    ).selectExpr(
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives_total) AS tpr",
        "try_divide(false_positives, false_positives_total) AS fpr",
    )


def gain_and_lift(
    df: DataFrame, key: str, probability: str, positive: str
) -> DataFrame:
    """Return the cumulative share contacted, gain and lift per row, ranked by descending score and then by key."""
    scored_df = df.selectExpr(
        key,
        f"{round_half_even(probability, SCORE_DECIMALS)} AS _score",
        f"IF({positive}, 1, 0) AS _hit",
    )
    ranked_df = add_running_totals(
        scored_df, [F.desc("_score"), F.asc(key)], {"place": "1", "positives": "_hit"}
    )
    return ranked_df.selectExpr(
        key,
        "place",
        "positives",
        "place / place_total AS contacted",
        "try_divide(positives, positives_total) AS gain",
        "gain / contacted AS lift",
    )
