"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(is_positive) - n_pos)
    )


def logistic_objective(x, y, model, l1=0.0, l2=0.0) -> float:
    margins = x @ model[:-1] + model[-1]
    penalty = l1 * np.abs(model[:-1]).sum() + l2 * (model[:-1] ** 2).sum() / 2
    return np.sum(np.logaddexp(0, margins) - y * margins) + penalty


def fit_logistic_regression(x, y, l1=0.0, l2=0.0, steps=4000) -> np.ndarray:
    """Fit coefficients and an intercept using accelerated proximal gradient descent on centred features."""
    feature_means = x.mean(axis=0)
    design = np.column_stack([x - feature_means, np.ones(len(x))])
    penalty_mask = np.append(np.ones(x.shape[1]), 0)
    preconditioner = (design**2).sum(axis=0) + 1
    step_size = 1 / (
        np.linalg.norm(design / np.sqrt(preconditioner), 2) ** 2 * preconditioner / 4
        + l2
    )
    model = lookahead = np.zeros(design.shape[1])
    for step in range(steps):
        updated = lookahead - step_size * (
            design.T @ (sigmoid(design @ lookahead) - y) + l2 * penalty_mask * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        model, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - model
        )
    return np.append(model[:-1], model[-1] - feature_means @ model[:-1])


def logistic_scores(x, model):
    return sigmoid(x @ model[:-1] + model[-1])


def pairwise_distances(points, others) -> np.ndarray:
    return np.column_stack([np.linalg.norm(points - other, axis=1) for other in others])


def fit_lloyd_kmeans(points, centroids, tolerance=1e-4) -> np.ndarray:
    for _ in range(300):
        assignments = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[assignments == i].mean(axis=0) if i in assignments else old
                for i, old in enumerate(centroids)
            ]
        )
        centroids, shift = (
            new_centroids,
            np.linalg.norm(new_centroids - centroids, axis=1).max(),
        )
        if shift <= tolerance:
            break
    return centroids


def best_inertia(points, k, n_init=10) -> float:
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(n_init):
        seeds = [rng.choice(points)]
        while len(seeds) < k:
            sq_distances = pairwise_distances(points, seeds).min(axis=1) ** 2
            seeds.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        inertias.append(
            np.sum(
                pairwise_distances(
                    points, fit_lloyd_kmeans(points, np.array(seeds))
                ).min(axis=1)
                ** 2
            )
        )
    return min(inertias)


def silhouette_scores(points, labels) -> pd.Series:
    """Return the silhouette coefficient of each point, indexed by cluster label."""
    unique_labels, codes, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = []
    for point, code in zip(points, codes):
        distance_sums = np.bincount(codes, np.linalg.norm(points - point, axis=1))
        intra = distance_sums[code] / max(sizes[code] - 1, 1)
        inter = np.delete(distance_sums / sizes, code).min()
        scores.append(
            (inter - intra) / max(intra, inter)
            if sizes[code] > 1 and max(intra, inter)
            else 0.0
        )
    return pd.Series(scores, index=unique_labels[codes])


def assign_tiers(scores) -> np.ndarray:
    sorted_scores = np.sort(scores)
    last_idx = len(scores) - 1
    return np.select(
        [
            scores <= sorted_scores[7 * last_idx // 10],
            scores <= sorted_scores[8 * last_idx // 10],
        ],
        ["Cold", "Medium"],
        "Hot",
    )


def find_early_stopping_round(scores, patience=10, tolerance=1e-7) -> int | None:
    for round_idx in range(patience, len(scores)):
        if all(
            scores[round_idx - patience] - scores[round_idx - lag] <= tolerance
            for lag in range(patience)
        ):
            return round_idx
    return None


def leaf_wise_rounds(
    x,
    y,
    x_eval,
    num_rounds,
    num_leaves=31,
    min_leaf_size=100,
    max_depth=20,
    learning_rate=0.1,
) -> np.ndarray:
    """Boost leaf-wise (best-first) trees and return predictions for `x_eval` after each round, starting at round 0."""
    x_all = np.vstack([x, x_eval])
    bin_edges = np.quantile(x, np.arange(1, 256) / 256, axis=0)
    bins = np.column_stack(list(map(np.searchsorted, bin_edges.T, x_all.T)))
    predictions = [np.full(len(x_all), y.mean())]

    def find_best_split(rows, depth) -> tuple:
        train_rows = rows[rows < len(y)]
        residuals = y[train_rows] - predictions[-1][train_rows]
        flat_bins = (bins[train_rows] + 256 * np.arange(x.shape[1])).ravel()
        left_n, left_sum = (
            np.bincount(flat_bins, weights, 256 * x.shape[1])
            .reshape(-1, 256)
            .cumsum(axis=1)
            for weights in (None, residuals.repeat(x.shape[1]))
        )
        is_allowed = (np.minimum(left_n, len(train_rows) - left_n) >= min_leaf_size) & (
            depth < max_depth
        )
        size_product = np.where(is_allowed, left_n * (len(train_rows) - left_n), np.inf)
        gains = (
            (left_sum - left_n * residuals.mean()) ** 2 * len(train_rows) / size_product
        )
        feature, split_bin = divmod(gains.argmax(), 256)
        return (
            gains.max(),
            bins[rows, feature] <= split_bin,
            depth,
            rows,
            residuals.mean(),
        )

    for _ in range(num_rounds):
        leaves = [find_best_split(np.arange(len(x_all)), 0)]
        update = np.zeros(len(x_all))
        while len(leaves) < num_leaves and leaves[-1][0] > 0:
            _, left_mask, depth, rows, _ = leaves.pop()
            leaves += [
                find_best_split(child_rows, depth + 1)
                for child_rows in (rows[left_mask], rows[~left_mask])
            ]
            leaves.sort(key=lambda leaf: leaf[0])
        for *_, rows, value in leaves:
            update[rows] = learning_rate * value
        predictions.append(predictions[-1] + update)
    return np.array(predictions)[:, len(y) :]
