"""Clustering quality metrics: inertia, Calinski-Harabasz, Davies-Bouldin and silhouette.

The input has one row per clustering and member, with columns ``clustering`` (a numeric id that distinguishes
clusterings evaluated together), ``label`` and ``point``. A clustering may have any number of clusters, because
they are kept in DataFrames and sent to tasks in blocks of bounded size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import uniform_draw
from tallycast.functions.sql import total
from tallycast.operators.blocks import (
    as_numpy,
    fold_over_blocks,
    split_into_chunks,
    sum_over_blocks,
    iter_table_blocks,
)
from tallycast.operators.clustering import (
    compute_centroids,
    cluster_sums,
    squared_distance,
)
from tallycast.operators.relational import (
    coalesce_by_size,
    broadcast_or_salted_join,
    aggregate_by,
    num_partitions_for_rows,
    top_n_per_group,
)
from tallycast.operators.splitting import DEFAULT_SEED
from tallycast.sources.storage import materialize

CELLS_PER_CLUSTER = 256
_CANDIDATES_PER_CLUSTER = 1_000
_CLUSTER_KEYS = ["clustering", "label"]
_ZERO_DISTANCE_TOLERANCE = 1e-12
_NEAR_DISTANCE_THRESHOLD = 1e-3


@dataclass(frozen=True)
class ClusterMetrics:
    """Size and quality metrics of one clustering. Undefined metrics are None."""

    n: int = 0
    k: int = 0
    inertia: float = 0.0
    calinski: float | None = None
    davies: float | None = None


def compute_cluster_metrics(
    members_df: DataFrame, n_dims: int
) -> dict[int, ClusterMetrics]:
    """Compute the metrics of each clustering, with one scan for the centroids and one for the distances to them."""
    keyed_df = members_df.selectExpr("struct(clustering, label) AS cluster", "point")
    centroids_df = materialize(compute_centroids(keyed_df, ["cluster"], n_dims))
    sq_dist_expr = squared_distance("point", "centroid", n_dims)
    distances_df = broadcast_or_salted_join(
        keyed_df, centroids_df, "cluster"
    ).selectExpr("cluster", f"{sq_dist_expr} AS squared")
    dispersion_df = aggregate_by(
        distances_df, ["cluster"], inertia="sum(squared)", radius="avg(sqrt(squared))"
    )
    clusters_df = centroids_df.join(dispersion_df, "cluster").selectExpr(
        "cluster.*", "* EXCEPT (cluster)"
    )
    clusters_df = materialize(
        clusters_df.repartition(num_partitions_for_rows(centroids_df.count()))
    )
    ratios_df = fold_over_blocks(
        clusters_df,
        "0D",
        map(
            _max_davies_bouldin_ratio,
            iter_table_blocks(clusters_df, _CLUSTER_KEYS, "centroid"),
        ),
    )
    coord_exprs = [f"centroid[{dim}]" for dim in range(n_dims)]
    between_ss_expr = total(
        [
            f"(sum(n * pow({coord}, 2)) - pow(sum(n * {coord}), 2) / sum(n))"
            for coord in coord_exprs
        ]
    )
    metrics_df = aggregate_by(
        ratios_df,
        ["clustering"],
        members="sum(n)",
        k="count(*)",
        within="sum(inertia)",
        calinski=f"try_divide(greatest({between_ss_expr}, 0) * (sum(n) - count(*)), sum(inertia) * (count(*) - 1))",
        davies="IF(count(*) > 1, avg(state), NULL)",
    )
    return {
        clustering: ClusterMetrics(*metrics)
        for clustering, *metrics in metrics_df.collect()
    }


def _max_davies_bouldin_ratio(block: pa.Table) -> Column:
    """Update each cluster's running maximum of summed radii over centroid distance, against the block's clusters."""
    block_clusterings, block_centroids, block_radii = (
        as_numpy(block[name]) for name in ("clustering", "centroid", "radius")
    )

    @F.arrow_udf("double")
    def compute_max_ratio(
        clusterings: pa.Array, centroids: pa.Array, radii: pa.Array
    ) -> pa.Array:
        clusterings, centroids, radii = map(as_numpy, (clusterings, centroids, radii))
        max_ratios = np.empty(len(radii))
        for indices in split_into_chunks(np.arange(len(radii)), block_centroids.size):
            sq_dists = np.sum(centroids[indices] ** 2, axis=1)[:, None] + np.sum(
                block_centroids**2, axis=1
            )
            sq_dists -= 2 * centroids[indices] @ block_centroids.T
            # The dot-product expansion loses precision for small distances, so recompute those from the differences.
            chunk_idx, block_idx = np.nonzero(sq_dists < _NEAR_DISTANCE_THRESHOLD)
            sq_dists[chunk_idx, block_idx] = np.sum(
                (centroids[indices[chunk_idx]] - block_centroids[block_idx]) ** 2,
                axis=1,
            )
            is_valid_pair = (sq_dists > _ZERO_DISTANCE_TOLERANCE**2) & (
                clusterings[indices, None] == block_clusterings
            )
            max_ratios[indices] = np.max(
                (radii[indices, None] + block_radii)
                / np.where(is_valid_pair, np.sqrt(sq_dists), np.inf),
                axis=1,
            )
        return pa.array(max_ratios)

    return F.greatest("state", compute_max_ratio("clustering", "centroid", "radius"))


def compute_cluster_silhouettes(
    members_df: DataFrame,
    key: str,
    max_cells: int = CELLS_PER_CLUSTER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the size ``n`` and mean Euclidean ``silhouette`` (Rousseeuw 1987) per ``clustering`` and ``label``.

    The exact silhouette needs all pairwise distances. To avoid that, each cluster is divided into small cells around
    anchors chosen by farthest-point sampling, and the distance to a cell's members is approximated by their root
    mean square distance. Every member is scored and assigned to a cell, and clusters of at most ``max_cells``
    members are exact. The silhouette is null if there is only one cluster.
    """

    def select_anchors(candidates: pa.Table) -> pa.Table:
        anchors = _sample_farthest_points(
            np.unique(as_numpy(candidates["point"]), axis=0), max_cells
        )
        cluster_key = {name: candidates[name][:1] for name in _CLUSTER_KEYS}
        return pa.table(
            cluster_key | {"cells": [len(anchors)], "anchors": [anchors.ravel()]}
        )

    sample_df = top_n_per_group(
        coalesce_by_size(members_df),
        _CLUSTER_KEYS,
        uniform_draw([key], seed, "cells"),
        _CANDIDATES_PER_CLUSTER,
    )
    anchors_schema = "clustering int, label int, cells bigint, anchors array<double>"
    anchors_df = materialize(
        sample_df.groupBy(*_CLUSTER_KEYS).applyInArrow(select_anchors, anchors_schema)
    )
    points_df = members_df.select(*_CLUSTER_KEYS, "point")
    blocks = iter_table_blocks(anchors_df, _CLUSTER_KEYS, "anchors")
    steps = (
        _mean_distances(block, _compute_cell_stats(points_df, block))
        for block in blocks
    )
    folded_df = fold_over_blocks(
        points_df, "struct(0D AS within, double('inf') AS nearest)", steps
    )
    distances_df = folded_df.select(*_CLUSTER_KEYS, "state.*")
    silhouette_expr = (
        f"(nearest - within) / greatest(nearest, within, {_ZERO_DISTANCE_TOLERANCE})"
    )
    mean_expr = f"IF(min(nearest) = double('inf'), NULL, IF(count(*) = 1, 0D, avg({silhouette_expr})))"
    return materialize(
        aggregate_by(distances_df, _CLUSTER_KEYS, n="count(*)", silhouette=mean_expr)
    )


def compute_overall_silhouettes(silhouettes_df: DataFrame) -> dict[int, float | None]:
    """Return each clustering's overall silhouette as the size-weighted mean of its per-cluster silhouettes."""
    return dict(
        aggregate_by(
            silhouettes_df, ["clustering"], overall="sum(n * silhouette) / sum(n)"
        ).collect()
    )


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` points, each the farthest from those already selected, to keep the cells compact."""
    selected_indices = []
    min_sq_dists = np.full(len(points), np.inf)
    while len(selected_indices) < count and min_sq_dists.max() > 0:
        selected_indices.append(min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, np.sum((points - points[selected_indices[-1]]) ** 2, axis=1)
        )
    return points[selected_indices]


def _compute_cell_stats(points_df: DataFrame, block: pa.Table) -> np.ndarray:
    """Compute the count, sum of squared norms and coordinate sums for each cell of the block's clusters."""
    offsets = np.append(0, as_numpy(block["cells"]).cumsum())
    anchors = (
        block["anchors"].combine_chunks().flatten().to_numpy().reshape(offsets[-1], -1)
    )
    cell_ranges = dict(
        zip(
            zip(*block.select(_CLUSTER_KEYS).to_pydict().values()),
            pairwise(offsets.tolist()),
        )
    )
    shape = len(anchors), anchors.shape[1] + 2

    def compute_batch_stats(
        clusterings: np.ndarray, labels: np.ndarray, coordinates: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros(shape)
        order = np.lexsort([labels, clusterings])
        for indices in np.split(
            order,
            np.flatnonzero(np.diff(labels[order]) | np.diff(clusterings[order])) + 1,
        ):
            if cell_range := cell_ranges.get(
                (clusterings[indices[0]], labels[indices[0]])
            ):
                sums[slice(*cell_range)] = cluster_sums(
                    coordinates[indices], [anchors[slice(*cell_range)]]
                )
        return sums

    return sum_over_blocks(points_df, compute_batch_stats, shape)


def _mean_distances(block: pa.Table, cell_stats: np.ndarray) -> Column:
    """Update each member's mean intra-cluster (``within``) and nearest-cluster (``nearest``) distance for a block."""
    block_clusterings, block_labels, cell_counts = (
        as_numpy(block[name]) for name in (*_CLUSTER_KEYS, "cells")
    )

    @F.arrow_udf("struct<within: double, nearest: double>")
    def update_distances(
        state: pa.Array, clusterings: pa.Array, labels: pa.Array, points: pa.Array
    ) -> pa.Array:
        within, nearest = (as_numpy(field).copy() for field in state.flatten())
        clusterings, labels, points = map(as_numpy, (clusterings, labels, points))
        augmented_points = np.column_stack(
            [np.sum(points**2, axis=1), np.ones(len(points)), -2 * points]
        )
        for clustering in np.unique(block_clusterings):
            mask = block_clusterings == clustering
            sums = cell_stats[mask.repeat(cell_counts)]
            offsets = cell_counts[mask].cumsum() - cell_counts[mask]
            cluster_sizes = np.add.reduceat(sums[:, 0], offsets)
            cell_means = (sums / np.maximum(sums[:, :1], 1)).T
            for indices in split_into_chunks(
                np.flatnonzero(clusterings == clustering), len(sums)
            ):
                sq_dists = augmented_points[indices] @ cell_means
                sq_dists[sq_dists < _ZERO_DISTANCE_TOLERANCE] = 0
                dist_sums = np.add.reduceat(
                    np.sqrt(sq_dists, out=sq_dists) * sums[:, 0], offsets, axis=1
                )
                is_own_cluster = labels[indices, None] == block_labels[mask]
                within[indices] += (dist_sums * is_own_cluster) @ (
                    1 / np.maximum(cluster_sizes - 1, 1)
                )
                nearest[indices] = np.minimum(
                    nearest[indices],
                    np.where(is_own_cluster, np.inf, dist_sums / cluster_sizes).min(
                        axis=1
                    ),
                )
        return pa.StructArray.from_arrays([within, nearest], ["within", "nearest"])

    return update_distances("state", *_CLUSTER_KEYS, "point")
