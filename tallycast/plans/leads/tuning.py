"""Tune the lead classifier's penalty with cross-validation and evaluate the best model on a holdout set."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallycast.operators.bounded import create_local_df
from tallycast.operators.evaluation import overall_auc
from tallycast.operators.grid_search import cross_validate
from tallycast.operators.logistic import Penalty, coefficient_table, probabilities
from tallycast.operators.splitting import exact_split
from tallycast.plans.leads.preparation import (
    CONVERTED_CONDITION,
    assemble_features,
    get_predictor_expressions,
)
from tallycast.plans.leads.selection import REDUNDANT_VARIABLES
from tallycast.sources.storage import materialize

PENALTY_GRID = (
    *(
        Penalty(kind, c)
        for kind in ("l1", "l2", "elasticnet")
        for c in (0.25, 0.5, 0.75, 1.0)
    ),
    Penalty("none"),
)


@dataclass(frozen=True)
class TuningResult:
    """Metrics for every candidate, plus the best penalty with its coefficients and holdout scores."""

    results: DataFrame
    winner: Penalty
    coefficients: DataFrame
    held_out: DataFrame


def tune(
    datamart: DataFrame,
    predictors: Sequence[str] | None = None,
    grid: Sequence[Penalty] = PENALTY_GRID,
) -> TuningResult:
    """Cross-validate the grid on 70% of the leads. ``predictors`` defaults to all non-redundant variables."""
    spark = datamart.sparkSession
    feature_names = (
        [
            name
            for name in get_predictor_expressions(datamart)
            if name not in REDUNDANT_VARIABLES
        ]
        if predictors is None
        else predictors
    )
    split_df = exact_split(assemble_features(datamart, feature_names), ["id"])

    trials = cross_validate(
        split_df.where("split = 'train'"), ["id"], CONVERTED_CONDITION, grid
    )
    best_trial = min(trials, key=lambda trial: trial.rank)
    score_col = probabilities(
        split_df["features"], np.array([best_trial.coefficients])
    )[0].alias("scoring")
    holdout_df = materialize(
        split_df.where("split = 'validation'").select("id", "compra", score_col)
    )
    validation_auc = overall_auc(holdout_df, "scoring", CONVERTED_CONDITION)

    rows = [
        (
            *astuple(trial.penalty),
            trial.mean_auc,
            trial.std_auc,
            trial.rank,
            validation_auc if trial is best_trial else None,
        )
        for trial in trials
    ]
    results = create_local_df(
        spark,
        rows,
        "penalty string, c double, mean_auc double, std_auc double, auc_rank int, validation_auc double",
    )
    return TuningResult(
        results,
        best_trial.penalty,
        coefficient_table(spark, feature_names, best_trial.coefficients),
        holdout_df,
    )
