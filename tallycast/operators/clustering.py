"""K-means over a ``point`` column (an array of doubles), with multiple initializations sharing each scan.

MLlib runs one initialization at a time, each taking dozens of passes. Here every pass updates the centroids of all
initializations and all values of k, so ten runs for each of four k need no more scans than the slowest run.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import uniform_draw
from tallycast.functions.sql import array, total
from tallycast.operators.blocks import (
    matrix_to_list_array,
    as_numpy,
    count_table_blocks,
    fold_over_blocks,
    split_into_chunks,
    sum_over_blocks,
    iter_table_blocks,
)
from tallycast.operators.bounded import create_local_df
from tallycast.operators.relational import with_columns, aggregate_by, top_n_per_group
from tallycast.operators.splitting import DEFAULT_SEED
from tallycast.operators.stages import Stage, declare_param
from tallycast.sources.storage import materialize

log = logging.getLogger(__name__)

_SEEDING_ROUNDS = 3
_CANDIDATES_PER_ROUND = 96
_ZERO_DISTANCE_TOLERANCE = 1e-12


@dataclass
class ClusteringResult:
    """The centroids of one run, with the cluster sizes and inertia (sum of squared distances) of its last iteration."""

    centroids: np.ndarray
    sizes: np.ndarray | None = None
    inertia: float = np.inf


def nearest_centroid_indices(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    squared_norms = np.sum(centroids**2, axis=1)
    doubled_centroids = 2 * centroids.T
    # Round so that ties go to the first centroid instead of being decided by floating-point error.
    return np.concatenate(
        [
            (squared_norms - chunk @ doubled_centroids).round(12).argmin(axis=1)
            for chunk in split_into_chunks(points, len(squared_norms))
        ]
    )


def cluster_sums(
    points: np.ndarray,
    candidates: Sequence[np.ndarray],
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the point count, sum of squared norms and coordinate sums for every cluster of each candidate."""
    point_stats = (
        np.vstack([np.ones(len(points)), np.sum(points**2, axis=1), points.T]) * weights
    )
    assignments = (
        (nearest_centroid_indices(points, centroids), len(centroids))
        for centroids in candidates
    )
    return np.hstack(
        [
            [np.bincount(indices, stat, count) for stat in point_stats]
            for indices, count in assignments
        ]
    ).T


def compute_centroids(points: DataFrame, by: Sequence[str], num_dims: int) -> DataFrame:
    """Return the ``by`` columns, row count ``n`` and ``centroid`` of each group of ``num_dims``-dimensional points."""
    # Clamp to the min and max so that the mean of identical values is exactly that value.
    centroid = array(
        f"greatest(min(point[{i}]), least(max(point[{i}]), avg(point[{i}])))"
        for i in range(num_dims)
    )
    return aggregate_by(points, by, n="count(*)", centroid=centroid)


def squared_distance(left: str, right: str, num_dims: int) -> str:
    """Return SQL for the squared Euclidean distance between two arrays of length ``num_dims``."""
    return total(
        [f"pow({left}[{axis}] - {right}[{axis}], 2)" for axis in range(num_dims)]
    )


def nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct of the ``label`` of and ``distance`` to the centroid nearest ``point``. Ties take the lowest label."""
    if not centroids:
        return F.expr("struct(int(NULL) AS label, double(NULL) AS distance)")
    labels = np.array(sorted(centroids), dtype=np.int32)
    matrix = np.array([centroids[label] for label in labels], dtype=float)

    @F.arrow_udf("struct<label: int, distance: double>")
    def nearest(column: pa.Array) -> pa.Array:
        points = as_numpy(column)
        indices = nearest_centroid_indices(points, matrix)
        distances = np.linalg.norm(points - matrix[indices], axis=1)
        return pa.StructArray.from_arrays(
            [labels[indices], distances], ["label", "distance"]
        )

    return nearest("point")


def assign_nearest(
    points: DataFrame, centroids: Mapping[int, Sequence[float]], label_col: str
) -> DataFrame:
    """Append the label of each point's nearest centroid as ``label_col``, and the ``distance`` to it."""
    nearest_df = points.withColumn("_nearest", nearest_centroid(centroids))
    return nearest_df.selectExpr(
        "* EXCEPT (_nearest)", f"_nearest.label AS {label_col}", "_nearest.distance"
    )


def assign_nearest_from_table(
    points: DataFrame, centroids: DataFrame, label_col: str
) -> DataFrame:
    """Like ``assign_nearest``, but read a materialized ``(label, centroid)`` table of any size, block by block."""

    def update_nearest(block: pa.Table) -> Column:
        nearest = nearest_centroid(
            dict(zip(block["label"].to_pylist(), as_numpy(block["centroid"])))
        )
        return F.least(
            "state",
            F.struct(
                F.round(nearest["distance"], 12).alias("rounded"),
                nearest.alias("found"),
            ),
        )

    initial_state = "CAST(NULL AS struct<rounded: double, found: struct<label: int, distance: double>>)"
    folded_df = fold_over_blocks(
        points,
        initial_state,
        map(update_nearest, iter_table_blocks(centroids, ["label"], "centroid")),
    )
    return folded_df.selectExpr(
        "* EXCEPT (state)", f"state.found.label AS {label_col}", "state.found.distance"
    )


def run_lloyd(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    tolerance: float = 1e-4,
    max_iter: int = 300,
) -> list[ClusteringResult]:
    """Run Lloyd's algorithm on all points from each initialization, until no centroid moves more than ``tolerance``.

    Empty clusters keep their centroid. The points are scanned once per iteration, so pass a materialized table.
    """
    point_df = points.select("point")

    def compute_sums(candidates: list[np.ndarray]) -> np.ndarray:
        shape = (sum(map(len, candidates)), candidates[0].shape[1] + 2)
        return sum_over_blocks(
            point_df, lambda block: cluster_sums(block, candidates), shape
        )

    return _iterate_lloyd(compute_sums, starts, tolerance, max_iter)


def run_lloyd_from_table(
    points: DataFrame,
    centroids: DataFrame,
    num_dims: int,
    tolerance: float = 1e-4,
    max_iter: int = 300,
) -> DataFrame:
    """Like ``run_lloyd`` for one run, taking and returning a materialized ``(label, centroid)`` table of any size."""
    if count_table_blocks(centroids, "centroid") == 1:
        [block] = iter_table_blocks(centroids, ["label"], "centroid")
        [run] = run_lloyd(points, [as_numpy(block["centroid"])], tolerance, max_iter)
        centroid_rows = zip(block["label"].to_pylist(), run.centroids)
        return create_local_df(
            points.sparkSession, centroid_rows, "label int, centroid array<double>"
        )
    for _ in range(max_iter):
        means_df = compute_centroids(
            assign_nearest_from_table(points.select("point"), centroids, "label"),
            ["label"],
            num_dims,
        )
        updated_df = centroids.selectExpr("label", "centroid AS earlier").join(
            means_df, "label", "left"
        )
        centroids = materialize(
            with_columns(updated_df, {"centroid": "coalesce(centroid, earlier)"})
        )
        if centroids.where(
            f"sqrt({squared_distance('centroid', 'earlier', num_dims)}) > {tolerance}"
        ).isEmpty():
            break
    else:
        log.warning("k-means still moves after %d steps", max_iter)
    return centroids


def kmeans(
    points: DataFrame,
    key: str,
    ks: Sequence[int],
    starts: int = 10,
    tolerance: float = 1e-3,
    seed: int = DEFAULT_SEED,
) -> dict[int, dict[int, np.ndarray]]:
    """Return the centroids of the best of ``starts`` runs for each k, labeled by descending cluster size.

    Each run is initialized independently from all points with scalable k-means++ (Bahmani et al. 2012): a few scans
    sample candidates, one more weights each by the number of points nearest to it, and the weighted candidates are
    clustered. Every run is then iterated to convergence and evaluated on all points.
    """
    pools = _sample_init_candidates(
        points, key, starts, max(_CANDIDATES_PER_ROUND, 2 * max(ks)), seed
    )
    if not pools:
        return {k: {} for k in ks}
    weighted_pools = run_lloyd(points, pools, tolerance=np.inf)
    rng = np.random.default_rng(seed)

    def init_centroids(pool: ClusteringResult, k: int) -> np.ndarray:
        seeds = _kmeans_plus_plus(pool.centroids.round(10), pool.sizes, k, rng)
        return _iterate_lloyd(
            partial(cluster_sums, pool.centroids, weights=pool.sizes),
            [seeds],
            tolerance,
            300,
        )[0].centroids

    runs = run_lloyd(
        points,
        [init_centroids(pool, k) for k in ks for pool in weighted_pools],
        tolerance,
    )

    centroids_by_k = {}
    for i, k in enumerate(ks):
        best_run = min(runs[i * starts : (i + 1) * starts], key=lambda run: run.inertia)
        # The last digits of floating-point sums depend on row order, so round for reproducibility.
        clusters = [
            (-size, *centroid)
            for size, centroid in zip(best_run.sizes, best_run.centroids.round(10))
            if size
        ]
        centroids_by_k[k] = {
            label: np.array(cluster[1:])
            for label, cluster in enumerate(sorted(clusters))
        }
    return centroids_by_k


class KMeansClusterer(Stage, Estimator):
    """Clusters the rows by their ``features`` array."""

    k = declare_param("k", "the number of clusters")
    keyCol = declare_param("keyCol", "the column that tells the rows apart")
    outputCol = declare_param(
        "outputCol", "the column for the number of the nearest cluster"
    )

    def _fit(self, dataset: DataFrame) -> "CentroidModel":
        points = materialize(dataset.selectExpr(self["keyCol"], "features AS point"))
        [centroids] = kmeans(points, self["keyCol"], [self["k"]]).values()
        return CentroidModel(
            centroids=[centroid.tolist() for centroid in centroids.values()],
            outputCol=self["outputCol"],
        )


class CentroidModel(Stage, Model):
    """Appends the nearest cluster and the ``distance`` to its centroid."""

    centroids = declare_param(
        "centroids", "the coordinates of each cluster, from the largest down"
    )
    outputCol = declare_param(
        "outputCol", "the column for the number of the nearest cluster"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        points = with_columns(dataset, {"point": "features"})
        return assign_nearest(
            points, dict(enumerate(self["centroids"])), self["outputCol"]
        ).drop("point")


def _iterate_lloyd(
    compute_sums: Callable[[list[np.ndarray]], np.ndarray],
    starts: Sequence[np.ndarray],
    tolerance: float,
    max_iter: int,
) -> list[ClusteringResult]:
    runs = [ClusteringResult(centroids) for centroids in starts]
    active_runs = runs
    for _ in range(max_iter):
        if not active_runs:
            break
        candidates = [run.centroids for run in active_runs]
        sums_per_run = np.split(
            compute_sums(candidates),
            np.cumsum([len(centroids) for centroids in candidates]),
        )
        active_runs = [
            run
            for run, sums in zip(active_runs, sums_per_run)
            if _update_centroids(run, sums) > tolerance
        ]
    if active_runs:
        log.warning(
            "%d of %d k-means runs still move after %d steps",
            len(active_runs),
            len(runs),
            max_iter,
        )
    return runs


def _update_centroids(run: ClusteringResult, sums: np.ndarray) -> float:
    """Update the centroids to their cluster means and return the largest centroid shift."""
    sizes, previous = sums[:, :1], run.centroids
    run.centroids = np.where(sizes > 0, sums[:, 2:] / np.maximum(sizes, 1), previous)
    run.sizes = sizes.ravel()
    run.inertia = sums[:, 1].sum() - np.sum(sizes * run.centroids**2)
    return np.linalg.norm(run.centroids - previous, axis=1).max()


def _sample_init_candidates(
    points: DataFrame, key: str, starts: int, samples_per_round: int, seed: int
) -> list[np.ndarray]:
    """Sample distinct points for each run in rounds, weighted by squared distance to the run's earlier candidates.

    Uses weighted reservoir sampling: each point's sort key (``clock``) is an exponential random variate divided by
    its weight, and the points with the smallest keys are selected.
    """
    pools: list[np.ndarray] = []
    for round_index in range(_SEEDING_ROUNDS):
        draws = array(
            uniform_draw([key], seed, f"seeding {round_index} {run_id}")
            for run_id in range(starts)
        )
        batch_samples_df = points.selectExpr("point", f"{draws} AS draws").mapInArrow(
            partial(_weighted_sample_batches, pools=pools, count=samples_per_round),
            "start bigint, clock double, point array<double>",
        )
        samples = top_n_per_group(
            batch_samples_df, ["start"], "clock", samples_per_round
        ).toArrow()
        if not len(samples):
            break
        run_ids, sampled_points = as_numpy(samples["start"]), as_numpy(samples["point"])
        pools = [
            np.unique(
                np.vstack([*pools[i : i + 1], sampled_points[run_ids == i]]), axis=0
            )
            for i in range(starts)
        ]
    return pools


def _weighted_sample_batches(
    batches: Iterator[pa.RecordBatch], pools: list[np.ndarray], count: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points, draws = map(as_numpy, batch.columns)
        for run_id, exp_draws in enumerate(-np.log1p(-draws.T)):
            weights = np.ones(len(points))
            if pools:
                weights = np.sum(
                    (
                        points
                        - pools[run_id][nearest_centroid_indices(points, pools[run_id])]
                    )
                    ** 2,
                    axis=1,
                )
            eligible = np.flatnonzero(weights > _ZERO_DISTANCE_TOLERANCE)
            selected = eligible[
                np.argsort(exp_draws[eligible] / weights[eligible])[:count]
            ]
            columns = (
                np.full(len(selected), run_id),
                exp_draws[selected] / weights[selected],
                matrix_to_list_array(points[selected]),
            )
            yield pa.record_batch(dict(zip(["start", "clock", "point"], columns)))


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii 2007), adding the sampled candidate with the lowest inertia each step."""
    squared_norms = np.sum(points**2, axis=1)
    seed_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dists = np.sum((points - points[seed_indices[0]]) ** 2, axis=1)
    while len(seed_indices) < k and min_sq_dists @ weights > 0:
        candidates = rng.choice(
            len(points),
            size=2 + int(np.log(k)),
            p=min_sq_dists * weights / (min_sq_dists @ weights),
        )
        sq_dists = (
            squared_norms
            + squared_norms[candidates, None]
            - 2 * points[candidates] @ points.T
        ).round(12)
        new_min_sq_dists = np.clip(sq_dists, 0, min_sq_dists)
        best_index = (new_min_sq_dists @ weights).argmin()
        seed_indices.append(candidates[best_index])
        min_sq_dists = new_min_sq_dists[best_index]
    return points[seed_indices]
