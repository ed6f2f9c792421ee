"""Grid search over tree depth and boosting rounds for the EAD and LGD models, scored on a validation set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from tallycast.operators.evaluation import absolute_error
from tallycast.plans.loans.models import CreditSettings, recipe, training_table
from tallycast.plans.loans.preparation import TARGETS
from tallycast.session import run_concurrently
from tallycast.sources.storage import materialize

TUNED_MODELS = ("ead", "lgd")


@dataclass(frozen=True)
class TreeParamGrid:
    """Tree depths and boosting round counts for each model. Every combination is evaluated."""

    ead_depths: Sequence[int] = (2, 4)
    ead_rounds: Sequence[int] = (10, 50, 200)
    lgd_depths: Sequence[int] = (2, 5)
    lgd_rounds: Sequence[int] = (10, 50, 200)

    def __post_init__(self):
        if not all(values and min(values) > 0 for values in vars(self).values()):
            raise ValueError(
                "each model needs at least one depth and one number of rounds, all positive"
            )


class CandidateResult(NamedTuple):
    """A candidate's hyperparameters and MAEs. ``validation_mae`` is None if no validation loan has the target."""

    model: str
    depth: int
    rounds: int
    train_mae: float
    validation_mae: float | None

    @property
    def settings(self) -> CreditSettings:
        return _build_candidate_settings(self.model, self.depth, self.rounds)


def evaluate_candidates(
    train_df: DataFrame, validation_df: DataFrame, param_grid: TreeParamGrid
) -> list[CandidateResult]:
    """Evaluate every candidate in the grid on the same materialized, labelled loans.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once. The fits run concurrently.
    """
    encoder_model = recipe("ead").getStages()[0].fit(train_df)
    splits = (
        training_table(encoder_model.transform(train_df)),
        materialize(
            encoder_model.transform(validation_df).select("features", *TARGETS)
        ),
    )

    def evaluate_depth(model_name: str, depth: int) -> list[CandidateResult]:
        rounds = sorted(set(getattr(param_grid, f"{model_name}_rounds")))
        target_col = f"target_{model_name}"
        settings = _build_candidate_settings(model_name, depth, rounds[-1])
        fit_df, holdout_df = (df.where(f"{target_col} IS NOT NULL") for df in splits)
        rare_category_model, tree_model = (
            Pipeline(stages=recipe(model_name, settings).getStages()[1:])
            .fit(fit_df)
            .stages
        )
        mae_exprs = [
            f"avg({absolute_error(target_col, f'by_round[{i}]')})"
            for i in range(len(rounds))
        ]
        prediction_dfs = [
            tree_model.with_rounds(
                rare_category_model.transform(df), "by_round", rounds
            )
            for df in (fit_df, holdout_df)
        ]
        mae_rows = [df.selectExpr(*mae_exprs).first() for df in prediction_dfs]
        return [
            CandidateResult(model_name, depth, *values)
            for values in zip(rounds, *mae_rows)
        ]

    fit_args = [
        (model_name, depth)
        for model_name in TUNED_MODELS
        for depth in sorted(set(getattr(param_grid, f"{model_name}_depths")))
    ]
    return sum(
        run_concurrently(
            train_df.sparkSession,
            *(partial(evaluate_depth, *args) for args in fit_args),
        ),
        [],
    )


def select_best_candidates(results: Sequence[CandidateResult]) -> list[CandidateResult]:
    """Return each model's candidate with the lowest validation MAE, breaking ties by fewer rounds, then lower depth."""
    ranked = sorted(
        results,
        key=lambda result: (result.validation_mae or 0, result.rounds, result.depth),
    )
    return [
        next(result for result in ranked if result.model == model_name)
        for model_name in TUNED_MODELS
    ]


def _build_candidate_settings(
    model_name: str, depth: int, rounds: int
) -> CreditSettings:
    return replace(
        CreditSettings(stop_early=False),
        **{f"{model_name}_depth": depth, f"{model_name}_trees": rounds},
    )
