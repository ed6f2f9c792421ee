"""Tests that sharing sort orders and bins across candidates and folds yields the same trees as independent fits."""

import numpy as np
import pytest

from tallycast.operators import small_trees
from tallycast.operators.small_trees import Bins, ColumnOrder, TreeSettings, fit_trees


def test_gain_factors_are_cached_by_node_size_across_fits():
    rng = np.random.default_rng(2)
    features = rng.random((200, 3))
    target = rng.normal(size=200)
    first_fit = fit_trees(features, np.arange(3), target, TreeSettings(depth=4))
    cache_misses = small_trees._gain_factors.cache_info().misses
    second_fit = fit_trees(features, np.arange(3), target, TreeSettings(depth=4))
    assert (
        small_trees._gain_factors.cache_info().misses == cache_misses
        and (second_fit.predictions == first_fit.predictions).all()
    )


@pytest.mark.parametrize(
    ("rows", "total"), [(1, 9), (200, 255), (255, 255), (255, 256), (260, 300)]
)
def test_prefix_bins_from_shared_ranks_match_independent_binning(rows, total):
    rng = np.random.default_rng(3)
    settings = TreeSettings(min_leaf=4, max_bins=16)
    features = np.column_stack(
        [
            rng.random(total),
            rng.poisson(2, total),
            np.arange(total) // 15,
            np.ones(total),
        ]
    )
    bins = Bins(features[:rows], np.arange(4), settings, ColumnOrder.of(features.T))
    expected_edges = []
    for feature_index, column in enumerate(features[:rows].T):
        values, counts_below = np.unique(np.sort(column), return_index=True)
        bin_ids = counts_below if len(values) <= 16 else counts_below * 16 // rows
        is_edge = (np.diff(bin_ids) > 0) & (
            np.minimum(counts_below, rows - counts_below) >= 4
        )[1:]
        expected_edges += [
            (feature_index, edge)
            for edge in [-np.inf, *((values[:-1] + values[1:]) / 2)[is_edge]]
        ]
    assert list(zip(bins.inputs, bins.thresholds)) == expected_edges
    residuals = rng.normal(size=rows)
    is_split = np.isfinite(bins.thresholds)
    expected_sums = residuals @ (features[:rows, bins.inputs] > bins.thresholds)
    assert bins.sums_at_root(residuals)[is_split] == pytest.approx(
        expected_sums[is_split]
    )


@pytest.mark.parametrize(
    "sizes",
    [[1], [1, 1, 1], [8, 2, 1, 3], [9, 300], [*range(20, 0, -1), 130, *range(1, 20)]],
)
def test_segment_sums_exactly_match_per_segment_reduction(sizes):
    rng, sizes = np.random.default_rng(4), np.array(sizes)
    starts = (sizes + 2).cumsum() - sizes
    row_indices = rng.integers(500, size=(sizes + 2).sum(), dtype=np.uint16)
    reducer = small_trees._SegmentReducer(row_indices, starts, sizes)
    for values in rng.normal(size=(3, 500)) * 10.0 ** rng.integers(-6, 6, 500):
        expected = [
            np.add.reduceat(values[row_indices[start:end]], [0])[0]
            for start, end in zip(starts, starts + sizes)
        ]
        assert reducer.sums(values).tolist() == expected
