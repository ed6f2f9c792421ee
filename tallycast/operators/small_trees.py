"""Gradient-boosted regression trees for one short series, trained within a task and scored as a column expression.

MLlib distributes a single model across the cluster, whereas forecasting needs millions of models of about a thousand
rows each.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

TREES_TYPE = "array<struct<inputs: array<int>, thresholds: array<double>, leaves: array<double>>>"

_MAX_CACHED_SPLITS = 256
_MAX_CACHED_NODE_SIZES = 1024
_SHORT_SEGMENT_LENGTH = 8


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble hyperparameters. Daily sales are noisy, so a few dozen shallow trees forecast them best."""

    learning_rate: float = 0.1
    n_trees: int = 40
    depth: int = 2
    min_leaf: int = 10
    max_bins: int = 255


@dataclass(frozen=True)
class EnsembleFit:
    """A fitted ensemble and its predictions for all rows. Each array in ``parts`` has one row per tree."""

    predictions: np.ndarray
    baseline: float
    parts: dict[str, np.ndarray]

    @property
    def trees(self) -> list[dict]:
        """The trees in their storage format, one dict per tree."""
        return [dict(zip(self.parts, tree)) for tree in zip(*self.parts.values())]


def ensemble_prediction_sql(baseline: str, trees: str, depth: str, inputs: str) -> str:
    """Return SQL that evaluates a stored ensemble on a feature array. Node i has children 2i + 1 and 2i + 2."""
    child = f"2 * node + 1 + int({inputs}[tree.inputs[node]] > tree.thresholds[node])"
    leaf = f"aggregate(array_repeat(0, {depth}), 0, (node, level) -> {child}) - size(tree.inputs)"
    return f"aggregate({trees}, {baseline}, (so_far, tree) -> so_far + tree.leaves[{leaf}])"


def fit_trees(
    features: np.ndarray,
    feature_ids: np.ndarray,
    target: np.ndarray,
    settings: TreeSettings,
) -> EnsembleFit:
    """Fit an ensemble with squared error loss on the ``feature_ids`` columns of the first ``len(target)`` rows.

    The remaining rows are only predicted and do not affect the split thresholds.
    """
    return fit_binned(
        Bins(features[: len(target)], feature_ids, settings),
        features[len(target) :],
        target,
        settings,
    )


def fit_binned(
    bins: "Bins", test_features: np.ndarray, target: np.ndarray, settings: TreeSettings
) -> EnsembleFit:
    """Fit an ensemble on binned training rows, and predict both those rows and ``test_features``.

    The bins can be reused across fits with different learning rates, tree counts and depths.
    """
    baseline = float(target.mean())
    n_internal = 2**settings.depth - 1
    residuals = target - baseline
    splits = np.zeros((settings.n_trees, n_internal), np.intp)
    leaves = np.zeros((settings.n_trees, n_internal + 1))
    for tree_splits, tree_leaves in zip(splits, leaves):
        queue = [
            (
                0,
                bins.root,
                bins.sums_at_root(residuals) if bins.root.can_split else None,
            )
        ]
        for node_id, node, sums in queue:
            if (
                sums is not None
                and node.can_split
                and (split_id := node.best_split(sums))
            ):
                tree_splits[node_id], split = split_id, bins.fork(node, split_id)
                can_grow = 2 * node_id + 1 < n_internal and (
                    split.left.can_split or split.right.can_split
                )
                left_sums, right_sums = (
                    bins.divided(node, split, sums, residuals)
                    if can_grow
                    else (None, None)
                )
                queue += (2 * node_id + 1, split.left, left_sums), (
                    2 * node_id + 2,
                    split.right,
                    right_sums,
                )
                continue
            # Split 0 sends every row right, so follow the right children down to the leaf level.
            while node_id < n_internal:
                node_id = 2 * node_id + 2
            errors = residuals[node.rows]
            tree_leaves[node_id - n_internal] = value = (
                settings.learning_rate
                * float(np.add.reduce(errors))
                / max(len(errors), 1)
            )
            errors -= value
            residuals[node.rows] = errors
    arrays = {
        "inputs": bins.inputs[splits],
        "thresholds": bins.thresholds[splits],
        "leaves": leaves,
    }
    predictions = np.append(
        target - residuals,
        baseline + _sum_leaf_values(*arrays.values(), test_features, settings.depth),
    )
    return EnsembleFit(predictions, baseline, arrays)


def _sum_leaf_values(
    split_features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
    features: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return each row's leaf values summed over all trees."""
    tree, row = np.indices((len(leaves), len(features)))
    node = np.zeros_like(row)
    for _ in range(depth):
        node = (
            2 * node
            + 1
            + (features[row, split_features[tree, node]] > thresholds[tree, node])
        )
    return leaves[tree, node - split_features.shape[1]].sum(axis=0)


@lru_cache(_MAX_CACHED_NODE_SIZES)
def _gain_factors(n: int, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the right child's fraction of the n rows and the gain weight, both indexed by the right child's size.

    The weight is 0 if either child would be too small.
    """
    right_counts = np.arange(n + 1.0)
    weights = np.zeros(n + 1)
    valid = slice(max(min_leaf, 1), n + 1 - max(min_leaf, 1))
    weights[valid] = 1 / (right_counts * right_counts[::-1])[valid]
    return right_counts / max(n, 1), weights


class _Node:
    """A tree node with its ``rows`` and, once needed, the row ``counts`` to the right of each candidate split."""

    __slots__ = "rows", "can_split", "counts", "_shares", "_weights"

    def __init__(self, rows: np.ndarray, min_leaf: int):
        self.rows = rows
        self.can_split = len(rows) >= 2 * min_leaf

    def count(self, counts: np.ndarray, min_leaf: int) -> None:
        fractions, weights = _gain_factors(len(self.rows), min_leaf)
        self.counts = counts
        self._shares, self._weights = fractions.take(counts, mode="wrap"), weights.take(
            counts, mode="wrap"
        )

    def best_split(self, right_sums: np.ndarray) -> int:
        """Return the index of the split that most reduces the squared error, or 0 if no split is valid.

        ``right_sums`` holds the sum of the residuals to the right of each candidate split.
        """
        gains = self._shares * right_sums[0]
        gains -= right_sums
        gains *= gains
        gains *= self._weights
        return int(gains.argmax())


class _Split:
    """The two children of a split. ``slots`` lazily caches the bin indices of the smaller child's rows."""

    __slots__ = "left", "right", "smaller", "slots"

    def __init__(self, left: _Node, right: _Node):
        self.left = left
        self.right = right
        self.slots = None
        self.smaller = left if len(left.rows) <= len(right.rows) else right

    def shared(
        self, totals: np.ndarray, smaller: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right child totals, given the totals of the parent and of the smaller child."""
        return (
            (smaller, totals - smaller)
            if self.smaller is self.left
            else (totals - smaller, smaller)
        )


class _SegmentReducer:
    """Computes repeated sums of changing values over fixed, non-empty segments of a row index array.

    The per-segment overhead of ``reduceat`` exceeds the cost of adding a few rows, and most segments are short. Short
    segments are instead summed in vectorized layers: the first row of each, the second of all that have one, and so on.
    """

    def __init__(self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        size_order = np.argsort(
            sizes.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        starts, sizes, self._places = (
            starts[size_order],
            sizes[size_order],
            np.empty_like(size_order),
        )
        self._places[size_order] = np.arange(len(sizes))
        *layer_starts, n_short = sizes.searchsorted(
            np.arange(_SHORT_SEGMENT_LENGTH + 1), "right"
        )
        layers = [
            starts[first:n_short] + step for step, first in enumerate(layer_starts)
        ]
        long_sizes = sizes[n_short:]
        self._long_starts = long_sizes.cumsum() - long_sizes
        long_indices = (starts[n_short:] - self._long_starts).repeat(long_sizes)
        long_indices += np.arange(len(long_indices))

        self._rows = np.concatenate(
            [rows.take(idx, mode="wrap") for idx in (*layers, long_indices)],
            dtype=np.intp,
        )
        self._gathered = np.empty(len(self._rows))
        self._short, second, *rest, self._long = np.split(
            self._gathered, np.cumsum([len(layer) for layer in layers])
        )
        # Add the first row last to match the floating-point rounding of reduceat.
        steps = [*((second, layer) for layer in rest), (self._short, second)]
        self._steps = [
            (totals[-len(layer) :], layer) for totals, layer in steps if len(layer)
        ]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over the rows of each segment."""
        values.take(self._rows, out=self._gathered, mode="wrap")
        for totals, layer in self._steps:
            totals += layer
        sums_by_size = np.concatenate(
            [self._short, np.add.reduceat(self._long, self._long_starts)]
        )
        return sums_by_size.take(self._places, mode="wrap")


@dataclass(frozen=True)
class ColumnOrder:
    """The stable sort order (``rows``) and dense ``ranks`` of each column.

    Any prefix of the rows can be binned from these small integers without comparing the feature values again.
    """

    rows: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> "ColumnOrder":
        rows = np.argsort(columns, kind="stable")
        n = columns.shape[1]
        flat_idx = rows + np.arange(0, columns.size, n)[:, None]
        dtype = np.min_scalar_type(n)
        sorted_values = columns.take(flat_idx)
        ranks = np.zeros(columns.shape, dtype)
        ranks.ravel()[flat_idx[:, 1:]] = (
            sorted_values[:, 1:] > sorted_values[:, :-1]
        ).cumsum(axis=1, dtype=dtype)
        return cls(rows.astype(dtype), ranks)

    def extended(self, selected: np.ndarray, new_columns: np.ndarray) -> "ColumnOrder":
        """Return the order of the ``selected`` existing columns, followed by that of ``new_columns``."""
        added = self.of(new_columns)
        return ColumnOrder(
            np.vstack([self.rows[selected], added.rows]),
            np.vstack([self.ranks[selected], added.ranks]),
        )


class Bins:
    """Histogram bins of all features, flattened onto one axis. Each bin represents the split at its lower edge.

    A feature gets one bin per distinct value, or per quantile if it has too many values. Edges that would produce too
    small a leaf are dropped. A feature's first bin has no edge and sends every row right. ``order`` is the sort order
    of the ``feature_ids`` columns, and may also cover rows beyond the training set.
    """

    def __init__(
        self,
        features: np.ndarray,
        feature_ids: np.ndarray,
        settings: TreeSettings,
        order: ColumnOrder | None = None,
    ):
        order = order or ColumnOrder.of(np.ascontiguousarray(features.T[feature_ids]))
        n = len(features)
        rows = order.rows[order.rows < n].reshape(-1, n)
        n_distinct = order.ranks.max(axis=1).astype(np.intp) + 1
        value_ids = order.ranks[:, :n] + (n_distinct.cumsum() - n_distinct)[:, None]
        value_counts = np.bincount(value_ids.ravel())
        observed = np.flatnonzero(value_counts)
        starts = (value_counts.cumsum() - value_counts)[observed]
        column, position = np.divmod(starts, n)
        is_bin_start = (np.bincount(column) <= settings.max_bins)[column]
        is_bin_start[1:] |= np.diff(position * settings.max_bins // n) > 0
        is_bin_start = is_bin_start & (
            np.minimum(position, n - position) >= settings.min_leaf
        ) | (position == 0)

        column = column[is_bin_start]
        position = position[is_bin_start]
        starts = starts[is_bin_start]
        self.inputs = feature_ids[column].astype(np.int32)
        lower = features[rows.take(starts - 1), self.inputs]
        upper = features[rows.take(starts), self.inputs]
        self.thresholds = np.where(
            position > 0,
            np.minimum(lower / 2 + upper / 2, np.nextafter(upper, lower)),
            -np.inf,
        )
        self.root = _Node(np.arange(n), settings.min_leaf)
        if self.root.can_split:
            self.root.count(n - position, settings.min_leaf)
        self._columns = features.T
        self._min_leaf = settings.min_leaf
        self._widths = np.bincount(column)
        self._forks = {}
        self._column_ends = self._widths.cumsum() - 1

        value_to_bin = np.empty(len(value_counts), np.min_scalar_type(len(starts)))
        value_to_bin[observed] = is_bin_start.cumsum() - 1
        self._of_rows = np.ascontiguousarray(
            value_to_bin.take(value_ids, mode="wrap").T
        )
        # A feature's first bin often holds most rows but is never right of a real split, so use one placeholder row.
        self._members = _SegmentReducer(
            rows.ravel(),
            starts,
            np.where(position > 0, np.diff(starts, append=rows.size), 1),
        )

    def sums_at_root(self, residuals: np.ndarray) -> np.ndarray:
        """Return the root node's residual sum to the right of each split. The first entry is the overall total."""
        sums = self._to_the_right(self._members.sums(residuals))
        sums[0] = np.add.reduce(residuals)
        return sums

    def fork(self, node: _Node, split_id: int) -> _Split:
        """Partition a node's rows into two children. Results are LRU-cached because later trees repeat many splits."""
        if (split := self._forks.pop((node, split_id), None)) is None:
            rows = node.rows
            values = self._columns[self.inputs.item(split_id)]
            is_root = node is self.root
            goes_right = (values if is_root else values[rows]) > self.thresholds[
                split_id
            ]
            [left], [right] = (~goes_right).nonzero(), goes_right.nonzero()
            if not is_root:
                left, right = rows[left], rows[right]
            split = _Split(_Node(left, self._min_leaf), _Node(right, self._min_leaf))
            if len(self._forks) >= _MAX_CACHED_SPLITS:
                del self._forks[next(iter(self._forks))]
        self._forks[node, split_id] = split
        return split

    def divided(
        self, node: _Node, split: _Split, sums: np.ndarray, residuals: np.ndarray
    ) -> tuple:
        """Return both children's residual sums, computing the larger child's by histogram subtraction."""
        rows = split.smaller.rows
        if split.slots is None:
            split.slots = self._of_rows.take(rows, axis=0).ravel().astype(np.intp)
            smaller_counts = self._to_the_right(
                np.bincount(split.slots, None, len(sums))
            )
            for child, counts in zip(
                (split.left, split.right), split.shared(node.counts, smaller_counts)
            ):
                if child.can_split:
                    child.count(counts, self._min_leaf)
        weights = residuals[rows].repeat(len(self._widths))
        return split.shared(
            sums, self._to_the_right(np.bincount(split.slots, weights, len(sums)))
        )

    def _to_the_right(self, histogram: np.ndarray) -> np.ndarray:
        cumulative = np.add.accumulate(histogram)
        totals = cumulative[self._column_ends].repeat(self._widths)
        totals -= cumulative
        totals += histogram
        return totals
