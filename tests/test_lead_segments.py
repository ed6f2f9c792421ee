"""Test clustering and cluster quality metrics against pairwise and single-node reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from tallycast.plans.leads import queries
from tests import brute_force
from tests.support import run_reference_query, to_pandas, collect_sorted_tuples


def load_points_and_segments(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return feature vectors for all leads and existing segment labels for the leads that have one."""
    long_pdf = run_reference_query(data_dir, "segment_points")
    points = long_pdf.pivot(index="id", columns="variable", values="value").drop(
        columns="compra"
    )
    return points, long_pdf.dropna(subset="segmento").groupby("id")[
        "segmento"
    ].first().astype(int)


def test_segmentation_converges_with_near_optimal_inertia(spark, data_dir):
    result = to_pandas(queries.lead_segment(spark, data_dir), "id")
    points, _ = load_points_and_segments(data_dir)
    is_train = result["split"] == "train"
    assert result.index.equals(points.index) and (~is_train).sum() == math.ceil(
        3 * len(points) / 10
    )
    centroids = points[is_train].groupby(result["segmento"]).mean()
    assert centroids.index.tolist() == list(range(6))
    distances = brute_force.pairwise_distances(points.to_numpy(), centroids.to_numpy())
    assert result["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(distances)), result["segmento"]], abs=0.005
    )
    assert result["distance"].to_numpy() == pytest.approx(
        distances.min(axis=1), abs=0.005
    )
    assert (result["distance"][is_train] ** 2).sum() <= 1.05 * brute_force.best_inertia(
        points[is_train].to_numpy(), 6
    )


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir, settings):
    expected = collect_sorted_tuples(queries.lead_segment(spark, awkward_dir))
    settings(
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert collect_sorted_tuples(queries.lead_segment(spark, awkward_dir)) == expected


def test_k_sweep_metrics_are_consistent_and_near_optimal(spark, small_dir):
    sweep = to_pandas(queries.segment_sweep(spark, small_dir), "k")
    points = load_points_and_segments(small_dir)[0].to_numpy()
    k = sweep.index.to_numpy()
    n = len(points) - math.ceil(3 * len(points) / 10)
    assert (
        k.tolist() == [3, 4, 5, 6]
        and (sweep["n"] == n).all()
        and sweep["elbow"].is_monotonic_decreasing
    )
    total_sum_squares = (
        sweep["elbow"] * (1 + sweep["calinski"] * (k - 1) / (n - k))
    ).to_numpy()
    assert total_sum_squares == pytest.approx(total_sum_squares[0], rel=1e-9)
    best_mean_inertia = np.array(
        [brute_force.best_inertia(points, n_clusters) for n_clusters in k]
    ) / len(points)
    assert sweep["elbow"].to_numpy() / n == pytest.approx(best_mean_inertia, rel=0.07)
    assert sweep["silhouette"].between(0, 1).all() and (sweep["davies"] > 0).all()


def test_silhouettes_match_pairwise_reference(spark, data_dir):
    result = to_pandas(queries.segment_silhouette(spark, data_dir), "segmento")
    points, segments = load_points_and_segments(data_dir)
    exact = brute_force.silhouette_scores(
        points.loc[segments.index].to_numpy(), segments.to_numpy()
    )
    assert result["n"].to_dict() == exact.groupby(level=0).size().to_dict()
    assert result["silhouette"].to_numpy() == pytest.approx(
        exact.groupby(level=0).mean().to_numpy(), abs=0.004
    )
    assert result["overall"].to_numpy() == pytest.approx(
        np.average(result["silhouette"], weights=result["n"])
    )


def test_refinement_matches_lloyds_algorithm(spark, data_dir):
    result = to_pandas(queries.segment_refine(spark, data_dir), "id")
    points, segments = load_points_and_segments(data_dir)
    init_centroids = points.loc[segments.index].groupby(segments).mean()
    distances = brute_force.pairwise_distances(
        points.to_numpy(),
        brute_force.fit_lloyd_kmeans(points.to_numpy(), init_centroids.to_numpy()),
    )
    assert result.index.equals(points.index)
    assert (
        result["segmento"].tolist()
        == init_centroids.index[distances.argmin(axis=1)].tolist()
    )
    assert result["distance"].to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


def test_stability_splits_profiles_into_train_and_validation(spark, data_dir):
    key_cols = ["variable", "segmento"]
    result = to_pandas(queries.segment_stability(spark, data_dir), key_cols)
    profile = (
        run_reference_query(data_dir, "segment_profile")
        .set_index(key_cols)
        .sort_index()
    )
    pd.testing.assert_frame_equal(result[["n", "media"]], profile)
    assert (result["n_train"] + result["n_validation"] == result["n"]).all()
    assert result.loc["compra", "n_validation"].sum() == math.ceil(
        3 * result.loc["compra", "n"].sum() / 10
    )
    weighted_sum = sum(
        result[f"n_{split}"] * result[f"media_{split}"].fillna(0)
        for split in ("train", "validation")
    )
    assert (weighted_sum / result["n"]).to_numpy() == pytest.approx(
        result["media"].to_numpy()
    )
    assert result["media_validation"].isna().equals(result["n_validation"] == 0)
    assert (
        (result["n_validation"] - 0.3 * result["n"]).abs() <= 2 * np.sqrt(result["n"])
    ).all()
    assert not (
        (result["media_validation"] - result["media"]).abs()
        > 2.5 / np.sqrt(result["n_validation"])
    ).any()
