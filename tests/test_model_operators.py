"""Test estimators, scorecards and metrics against reference implementations and synthetic data with known signals."""

import numpy as np
import pyarrow as pa
import pytest

from tallycast.operators import cluster_quality, clustering
from tallycast.operators.blocks import matrix_to_list_array
from tallycast.operators.bounded import create_local_df
from tallycast.operators.evaluation import gain_and_lift, overall_auc, roc_curve
from tallycast.operators.importance import permutation_importance
from tallycast.operators.scorecard import Scorecards
from tallycast.operators.small_trees import TreeSettings, fit_trees
from tallycast.operators.splitting import assign_stratified_folds
from tallycast.sources.schemas import LEADS, MODEL_TERMS
from tallycast.sources.tables import read_table
from tests import brute_force
from tests.support import to_pandas, collect_sorted_tuples


@pytest.fixture(scope="module")
def planted(spark):
    """Generate labeled data with three collinear one-hot features, two informative numeric features and one of noise."""
    rng = np.random.default_rng(5)
    x = np.column_stack([np.eye(3)[rng.integers(3, size=900)], rng.random((900, 3))])
    y = (rng.random(900) < brute_force.sigmoid(x @ [1, 0, -1, 4, -2, 0] - 1)).astype(
        int
    )
    return (
        x,
        y,
        spark.createDataFrame(
            pa.table(
                {"id": np.arange(900), "features": matrix_to_list_array(x), "y": y}
            )
        ),
    )


def make_cluster_members(spark, points, labels):
    rows = [
        (i, 0, int(label), list(map(float, point)))
        for i, (point, label) in enumerate(zip(points, labels))
    ]
    return create_local_df(
        spark, rows, "id int, clustering int, label int, point array<double>"
    )


@pytest.mark.parametrize("offset", [-1, -11])
def test_permutation_importance_matches_mean_over_many_permutations(planted, offset):
    x, y, df = planted
    weights = np.array([1, 0, -1, 4, -2, 0])
    feature_indices = dict(zip("abcdef", range(6)))
    auc, auc_drops = permutation_importance(
        df,
        "id",
        "y = 1",
        feature_indices,
        lambda block: block @ weights + offset,
        repeats=40,
    )
    assert (
        auc == pytest.approx(brute_force.auc(y, x @ weights), abs=1e-4)
        and auc_drops["b"] == auc_drops["f"] == 0
    )
    rng = np.random.default_rng(0)
    for column, name in enumerate("abcdef"):
        permuted_scores = [
            x @ weights
            + weights[column] * (rng.permutation(x[:, column]) - x[:, column])
            for _ in range(100)
        ]
        assert auc_drops[name] == pytest.approx(
            auc - np.mean([brute_force.auc(y, scores) for scores in permuted_scores]),
            abs=0.008,
        )


def test_permutation_importance_distinguishes_scores_absent_from_baseline(spark):
    df = spark.range(20_000).selectExpr(
        "id", "array_repeat(double(id % 2), 2) AS features"
    )
    auc, auc_drops = permutation_importance(
        df, "id", "id % 2 = 1", {"major": 0, "minor": 1}, lambda x: x @ [2, 1]
    )
    assert auc == 1 and auc_drops == pytest.approx(
        {"major": 0.25, "minor": 0}, abs=0.01
    )


def test_auc_counts_tied_scores_as_half(spark):
    df = create_local_df(
        spark,
        [(1, 0, 0.1), (2, 0, 0.5), (3, 1, 0.5), (4, 1, 0.9)],
        "id int, y int, p double",
    )
    assert overall_auc(df, "p", "y = 1") == 0.875
    assert collect_sorted_tuples(roc_curve(df, "p", "y = 1").select("tpr", "fpr")) == [
        (0.5, 0),
        (1, 0.5),
        (1, 1),
    ]


def test_auc_and_gain_are_null_for_single_class(spark):
    df = create_local_df(spark, [(1, 0, 0.1), (2, 0, 0.5)], "id int, y int, p double")
    assert overall_auc(df, "p", "y = 1") is None
    assert collect_sorted_tuples(gain_and_lift(df, "id", "p", "y = 1")) == [
        (1, 2, 0, 1.0, None, None),
        (2, 1, 0, 0.5, None, None),
    ]


def test_scorecard_join_fallback_matches_inlined_sums(spark, awkward_dir):
    leads = read_table(spark, awkward_dir, LEADS).distinct()
    terms = read_table(spark, awkward_dir, MODEL_TERMS)
    models = ["lead", "retired", "absent"]
    fields = ["fuente", "ocupacion", "visitas_total", "tiempo_en_site_total"]
    inline, joined = (
        to_pandas(Scorecards(terms, models, fields, limit).with_sums(leads), "id")
        for limit in (1000, 3)
    )
    assert joined.columns.equals(inline.columns) and (joined["absent"] == 0).all()
    assert joined[models].to_numpy() == pytest.approx(
        inline[models].to_numpy(), abs=1e-12
    )


def test_kmeans_recovers_synthetic_clusters_largest_first(spark):
    true_centroids = np.array([[0, 0], [5, 5], [0, 9]])
    labels = np.repeat([0, 1, 2], [6000, 3000, 40])
    points = true_centroids[labels] + np.random.default_rng(1).normal(
        0, 0.1, (len(labels), 2)
    )
    centroids = clustering.kmeans(
        make_cluster_members(spark, points, labels), "id", [3]
    )[3]
    assert np.array(list(centroids.values())) == pytest.approx(true_centroids, abs=0.05)


def test_kmeans_finds_rare_points_and_caps_k_at_distinct_count(spark):
    points = spark.range(100_000).selectExpr(
        "id", "array(IF(id < 2, id + 1D, 0D)) AS point"
    )
    centroids = clustering.kmeans(points, "id", [6], starts=2)[6]
    assert [centroid.item() for centroid in centroids.values()] == [0, 1, 2]


def test_kmeans_finds_small_outlier_cluster_with_single_init(spark):
    x_expr = "IF(id < 3, 1000D, xxhash64(id) / 9e18)"
    points = spark.range(200_000).selectExpr(
        "id", f"array({x_expr}, xxhash64(id, 1) / 9e18) AS point"
    )
    centroids = clustering.kmeans(points, "id", [3], starts=1, tolerance=0.02)[3]
    assert centroids[2][0] == 1000


def test_ties_resolve_to_lowest_label_and_empty_clusters_keep_centroids(spark):
    points = make_cluster_members(spark, [[0], [1], [2]], [0, 0, 0])
    assigned = clustering.assign_nearest(points, {7: [0.0], 3: [2.0]}, "nearest")
    assert collect_sorted_tuples(assigned.select("id", "nearest", "distance")) == [
        (0, 7, 0),
        (1, 3, 1),
        (2, 3, 0),
    ]
    [run] = clustering.run_lloyd(points, [np.array([[0.0], [2.0], [50.0]])])
    assert run.centroids.ravel().tolist() == [0.5, 2, 50] and run.inertia == 0.5


def test_degenerate_clusterings_have_null_or_zero_quality_metrics(spark):
    single_cluster = make_cluster_members(spark, [[0.0], [2.0]], [4, 4])
    assert cluster_quality.compute_cluster_metrics(single_cluster, 1) == {
        0: cluster_quality.ClusterMetrics(2, 1, 2.0, None, None)
    }
    assert collect_sorted_tuples(
        cluster_quality.compute_cluster_silhouettes(single_cluster, "id")
    ) == [(0, 4, 2, None)]
    identical_points = make_cluster_members(spark, [[0.1]] * 10, [0] * 3 + [1] * 7)
    assert cluster_quality.compute_cluster_metrics(identical_points, 1) == {
        0: cluster_quality.ClusterMetrics(10, 2, 0.0, None, 0.0)
    }
    assert collect_sorted_tuples(
        cluster_quality.compute_cluster_silhouettes(identical_points, "id")
    ) == [(0, 0, 3, 0.0), (0, 1, 7, 0.0)]


def test_trees_learn_interaction_from_allowed_features_only():
    rng = np.random.default_rng(4)
    flags = rng.integers(2, size=(400, 3)).astype(float)
    target = 3 + 10 * flags[:, 0] + 6 * flags.prod(axis=1)
    settings = TreeSettings(learning_rate=0.5, depth=3)
    for n_train in (300, 400):
        fit = fit_trees(
            np.column_stack([flags, target]), np.arange(3), target[:n_train], settings
        )
        assert fit.predictions == pytest.approx(target, abs=1e-3)
        assert all(3 not in tree["inputs"] for tree in fit.trees)


def test_unlabeled_rows_do_not_affect_tree_fit():
    rng = np.random.default_rng(6)
    features = rng.random((200, 4))
    target = rng.poisson(5, 120).astype(float)
    settings = TreeSettings(max_bins=16)
    subset_fit, full_fit = (
        fit_trees(features[:n_rows], np.arange(4), target, settings)
        for n_rows in (130, 200)
    )
    assert (full_fit.predictions[:130] == subset_fit.predictions).all()
    assert (
        fit_trees(features, np.arange(4), target[:1], TreeSettings()).predictions
        == target[0]
    ).all()


def test_tree_matches_exhaustive_split_search():
    rng = np.random.default_rng(7)
    features = np.column_stack(
        [rng.random(200), rng.integers(5, size=200), np.ones(200)]
    )
    target = rng.normal(size=200) + 9 * (features[:, 0] > 0.94)

    def fit_predict_reference(mask: np.ndarray, depth: int) -> np.ndarray:
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in features.T
            for threshold in set(column[mask])
        ]
        valid_splits = [
            split for split in splits if min(child.sum() for child in split) >= 5
        ]
        if not depth or not valid_splits:
            return mask * target[mask].mean()
        best_split = min(
            valid_splits,
            key=lambda split: sum(target[child].var() * child.sum() for child in split),
        )
        return sum(fit_predict_reference(child, depth - 1) for child in best_split)

    fit = fit_trees(
        features,
        np.arange(3),
        target,
        TreeSettings(learning_rate=1, n_trees=1, depth=4, min_leaf=5),
    )
    assert fit.predictions == pytest.approx(
        fit_predict_reference(np.ones(200, bool), 4)
    )
