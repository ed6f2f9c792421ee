"""Gaussian kernel density estimation from a single binned aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.sql import literal, quoted
from tallycast.operators.bounded import create_local_df
from tallycast.operators.relational import unpivot_variables, aggregate_by

_BINS_PER_BANDWIDTH = 32
_KERNEL_RADIUS_IN_BANDWIDTHS = 6


def density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 1000
) -> DataFrame:
    """Estimate the density of each non-constant column on a grid extending half its range past its min and max.

    The bandwidth follows Scott's rule. Values are grouped into bins much narrower than the bandwidth, and each bin
    acts as one kernel centered on its mean and widened by its variance, which is exact to second order. A bin
    contributes only to nearby grid points, so the cost after aggregation barely grows with the table size.
    """
    values_df = unpivot_variables(
        df, {name: f"double({quoted(name)})" for name in columns}
    ).where("value IS NOT NULL")
    stats_df = aggregate_by(
        values_df,
        ["variable"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
        std="stddev_samp(value)",
    )
    grid_params_df = stats_df.where("low < high").selectExpr(
        "variable",
        "n",
        "low - (high - low) / 2 AS origin",
        f"2 * (high - low) / {num_points - 1} AS step",
        "std * pow(n, -0.2D) AS bandwidth",
    )
    grids_df = create_local_df(
        df.sparkSession, grid_params_df.collect(), grid_params_df.schema.toDDL()
    )

    # From here on, distances are measured in bandwidths from the grid origin.
    scaled_df = values_df.join(F.broadcast(grids_df), "variable").selectExpr(
        "variable",
        "(value - origin) / bandwidth AS z",
        f"floor(z * {_BINS_PER_BANDWIDTH}) AS bin",
    )
    bins_df = aggregate_by(
        scaled_df,
        ["variable", "bin"],
        weight="count(*)",
        centre="avg(z)",
        variance="1 + var_pop(z)",
    )
    first_point = f"greatest(floor((centre - {_KERNEL_RADIUS_IN_BANDWIDTHS}) * bandwidth / step), 0)"
    last_point = f"least(ceil((centre + {_KERNEL_RADIUS_IN_BANDWIDTHS}) * bandwidth / step), {num_points - 1})"
    kernel = "exp(-pow(point_no * step / bandwidth - centre, 2) / (2 * variance)) / sqrt(variance)"
    contributions_df = (
        bins_df.join(F.broadcast(grids_df), "variable")
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
        )
        .selectExpr("variable", "point_no", f"weight * {kernel} AS mass")
    )
    zero_fill_df = grids_df.selectExpr(
        "variable", f"explode(sequence(0, {num_points - 1})) AS point_no", "0D AS mass"
    )
    masses_df = aggregate_by(
        contributions_df.unionByName(zero_fill_df),
        ["variable", "point_no"],
        mass="sum(mass)",
    )
    return masses_df.join(F.broadcast(grids_df), "variable").selectExpr(
        "variable",
        "point_no",
        "origin + point_no * step AS x",
        f"mass / (n * bandwidth * {literal(math.sqrt(2 * math.pi))}) AS density",
    )
