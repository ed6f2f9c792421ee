"""Cross-validated grid search over logistic regression penalties."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark.sql import DataFrame

from tallycast.operators.evaluation import roc_auc
from tallycast.operators.logistic import Penalty, fit_logistic, probabilities
from tallycast.operators.splitting import DEFAULT_SEED, assign_stratified_folds


@dataclass(frozen=True)
class CrossValidationResult:
    """A candidate's AUC across folds, its 1-based rank, and its coefficients after refitting on all rows."""

    penalty: Penalty
    mean_auc: float | None
    std_auc: float | None
    rank: int
    coefficients: list[float]


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    positive: str,
    grid: Sequence[Penalty],
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> list[CrossValidationResult]:
    """Evaluate every candidate on the same stratified folds, using the ``features`` array. Tied means share a rank.

    All fold models and refits are trained in shared scans, and one more scan scores every row with every candidate.
    """
    folds_df = assign_stratified_folds(df, keys, positive, num_folds, seed)
    train_filters = [*(f"fold <> {fold}" for fold in range(num_folds)), "true"]
    models = fit_logistic(
        folds_df,
        positive,
        [(penalty, train_filter) for train_filter in train_filters for penalty in grid],
    )
    fold_models = models[: -len(grid)]
    refit_models = models[-len(grid) :]

    scored_df = folds_df.withColumn(
        "scores", probabilities(folds_df["features"], fold_models)
    ).selectExpr(
        "fold",
        f"{positive} AS positive",
        f"posexplode(slice(scores, fold * {len(grid)} + 1, {len(grid)})) AS (candidate, score)",
    )
    aucs_by_candidate = [[] for _ in grid]
    for row in (
        roc_auc(scored_df, "score", "positive", ["candidate", "fold"])
        .where("auc IS NOT NULL")
        .collect()
    ):
        aucs_by_candidate[row.candidate].append(row.auc)
    mean_aucs = [
        fmean(fold_aucs) if fold_aucs else None for fold_aucs in aucs_by_candidate
    ]
    return [
        CrossValidationResult(
            penalty,
            mean_auc,
            pstdev(fold_aucs) if fold_aucs else None,
            1 + sum(other > mean_auc for other in mean_aucs if fold_aucs),
            coefficients.tolist(),
        )
        for penalty, fold_aucs, mean_auc, coefficients in zip(
            grid, aucs_by_candidate, mean_aucs, refit_models
        )
    ]
