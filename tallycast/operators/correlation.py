"""Pearson correlation of all pairs of variables in one pass."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from tallycast.operators.blocks import sum_over_blocks
from tallycast.operators.bounded import create_local_df
from tallycast.operators.encoding import feature_array
from tallycast.operators.relational import aggregate_by

CORRELATION_DECIMALS = 8


def correlation_matrix(df: DataFrame, variables: Mapping[str, str]) -> np.ndarray:
    """Compute the correlation matrix over pairwise complete rows, with NaN where either variable is constant.

    Values are shifted by those of the first row before summing. This preserves precision for variables far from
    zero and makes the sums exactly zero for constants.
    """
    points = df.selectExpr(f"{feature_array(variables.values())} AS point")
    num_vars = len(variables)
    shift = np.nan_to_num(
        np.array((points.first() or [[0] * num_vars])[0], dtype=float)
    )

    def compute_moments(block: np.ndarray) -> np.ndarray:
        present = np.isfinite(block)
        values = np.where(present, block - shift, 0)
        present = present.astype(float)
        return np.stack(
            [
                present.T @ present,
                values.T @ present,
                (values**2).T @ present,
                values.T @ values,
            ]
        )

    n, sums, squares, products = sum_over_blocks(
        points, compute_moments, (4, num_vars, num_vars)
    )
    scaled_variance = n * squares - sums**2
    scaled_variance[scaled_variance <= 1e-13 * n * squares] = np.nan
    return np.clip(
        (n * products - sums * sums.T) / np.sqrt(scaled_variance * scaled_variance.T),
        -1,
        1,
    )


def absolute_correlations(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Return the absolute correlation of every ordered pair, including self-pairs; null if either is constant."""
    return create_local_df(
        df.sparkSession,
        _correlation_pairs(df, variables),
        "var1 string, var2 string, abs_corr double",
    )


def strong_correlations(
    df: DataFrame,
    variables: Mapping[str, str],
    lower_bound: float = 0.3,
    upper_bound: float = 1.0,
) -> DataFrame:
    """Return the distinct pairs whose absolute correlation is strictly between the bounds, strongest first."""
    strong_pairs = [
        (var1, var2, abs_corr)
        for var1, var2, abs_corr in _correlation_pairs(df, variables)
        if var1 < var2 and abs_corr is not None and lower_bound < abs_corr < upper_bound
    ]
    strong_pairs.sort(key=lambda pair: (-pair[2], pair[0], pair[1]))
    ranked_pairs = [(*pair, rank) for rank, pair in enumerate(strong_pairs, 1)]
    return create_local_df(
        df.sparkSession,
        ranked_pairs,
        "var1 string, var2 string, abs_corr double, place int",
    )


def correlation_degree(pairs_df: DataFrame) -> DataFrame:
    """Count the pairs each variable appears in, both overall and as ``var1``."""
    exploded_df = pairs_df.selectExpr(
        "posexplode(array(var1, var2)) AS (side, variable)"
    )
    return aggregate_by(
        exploded_df, ["variable"], n_pairs="count(*)", n_as_var1="count_if(side = 0)"
    )


def _correlation_pairs(
    df: DataFrame, variables: Mapping[str, str]
) -> list[tuple[str, str, float | None]]:
    abs_corr_matrix = np.abs(correlation_matrix(df, variables)).round(
        CORRELATION_DECIMALS
    )
    return [
        (var1, var2, None if np.isnan(abs_corr) else float(abs_corr))
        for var1, row in zip(variables, abs_corr_matrix)
        for var2, abs_corr in zip(variables, row)
    ]
