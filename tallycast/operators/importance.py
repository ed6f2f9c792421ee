"""Permutation importance: the drop in a classifier's AUC when one of its features is permuted."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import SCORE_DECIMALS, uniform_draw
from tallycast.operators.blocks import as_numpy, expit, sum_over_blocks
from tallycast.operators.evaluation import overall_auc
from tallycast.operators.quantiles import evenly_spaced_probabilities
from tallycast.operators.relational import coalesce_by_size, num_partitions_for_rows
from tallycast.operators.splitting import DEFAULT_SEED
from tallycast.session import run_concurrently
from tallycast.sources.storage import materialize

_SCORE_QUANTILES = 500
_LOG_ODDS_GRID = np.linspace(-10, 10, 1001)

LogOddsFunction = Callable[[np.ndarray], np.ndarray]


def permutation_importance(
    df: DataFrame,
    key: str,
    positive_expr: str,
    feature_indices: Mapping[str, int],
    log_odds: LogOddsFunction,
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> tuple[float | None, dict[str, float | None]]:
    """Return the exact baseline AUC and the mean AUC drop per feature (given as name to index in ``features``).

    Rows are randomly repartitioned once, so permuting a feature within a block is as good as permuting it
    globally. Each trial keeps only a fine-grained score histogram, whose binning error is far below the
    permutation's sampling noise. All trials therefore share one shuffle and one scan, whereas exact AUCs
    would require a shuffle per feature and repeat.
    """

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(_predict_probabilities(log_odds, as_numpy(features)))

    labeled_df = df.selectExpr(
        "features",
        f"({positive_expr}) IS TRUE AS hit",
        f"{uniform_draw([key], seed, 'deal')} AS draw",
    )
    scored_df = materialize(labeled_df.withColumn("score", score("features")))
    quantiles_expr = f"percentile_approx(score, {evenly_spaced_probabilities(_SCORE_QUANTILES)}) AS quantiles"
    sketch_df = coalesce_by_size(scored_df).selectExpr("count(*) AS n", quantiles_expr)
    auc, score_stats = run_concurrently(
        df.sparkSession, lambda: overall_auc(scored_df, "score", "hit"), sketch_df.first
    )
    if auc is None:
        return None, dict.fromkeys(feature_indices)

    # Give each quantile its own bin so that heavily tied scores are not merged with neighboring ones. The fixed
    # grid covers score ranges that only occur after permutation.
    bin_edges = np.unique(
        np.hstack(
            [
                score_stats.quantiles,
                np.nextafter(score_stats.quantiles, np.inf),
                expit(_LOG_ODDS_GRID),
            ]
        )
    )
    trials = _PermutationTrials(
        log_odds, np.repeat(list(feature_indices.values()), repeats), bin_edges
    )
    num_partitions = num_partitions_for_rows(score_stats.n)
    shuffled_df = scored_df.repartition(num_partitions, "draw").sortWithinPartitions(
        "draw"
    )
    negatives, positives = np.moveaxis(
        sum_over_blocks(shuffled_df, trials.histograms, trials.shape, num_partitions),
        2,
        0,
    )
    aucs = np.sum(positives * (negatives.cumsum(axis=1) - negatives / 2), axis=1) / (
        positives.sum(axis=1) * negatives.sum(axis=1)
    )
    auc_drops = (aucs[0] - aucs[1:]).reshape(len(feature_indices), repeats).mean(axis=1)
    return auc, dict(zip(feature_indices, auc_drops.tolist()))


def sort_by_importance(importances: Mapping[str, float | None]) -> list[str]:
    """Return feature names in descending order of importance, breaking ties by name."""
    return sorted(importances, key=lambda name: (-(importances[name] or 0), name))


def _predict_probabilities(
    log_odds: LogOddsFunction, features: np.ndarray
) -> np.ndarray:
    return expit(log_odds(features)).round(SCORE_DECIMALS)


@dataclass(frozen=True)
class _PermutationTrials:
    """An unpermuted baseline trial, followed by one trial per feature index in ``shuffled_places``."""

    log_odds: LogOddsFunction
    shuffled_places: np.ndarray
    edges: np.ndarray

    @property
    def shape(self) -> tuple[int, int, int]:
        return 1 + len(self.shuffled_places), len(self.edges) + 1, 2

    def histograms(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Count a block's negatives and positives per trial and bin, rescoring only rows whose value changed."""
        baseline_cells = self._cells(scores, labels)
        counts = np.repeat(self._counts(baseline_cells)[None], self.shape[0], axis=0)
        rng = np.random.default_rng(int(draws[0] * 2**53))
        columns = np.ascontiguousarray(features.T)
        for trial, feature_idx in enumerate(self.shuffled_places, 1):
            # Rows are already in random order, so a circular shift by any offset is a random permutation.
            permuted_values = np.roll(
                columns[feature_idx], rng.integers(1, max(len(labels), 2))
            )
            changed_idx = np.flatnonzero(permuted_values != columns[feature_idx])
            permuted_features = columns.take(changed_idx, axis=1)
            permuted_features[feature_idx] = permuted_values[changed_idx]
            permuted_cells = self._cells(
                _predict_probabilities(self.log_odds, permuted_features.T),
                labels[changed_idx],
            )
            counts[trial] += self._counts(permuted_cells) - self._counts(
                baseline_cells[changed_idx]
            )
        return counts

    def _cells(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return 2 * np.searchsorted(self.edges, scores, "right") + labels

    def _counts(self, cells: np.ndarray) -> np.ndarray:
        return np.bincount(cells, minlength=2 * self.shape[1]).reshape(-1, 2)
