"""Train the EAD and LGD models with early stopping on a validation set."""

import math
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from tallycast.functions.sql import literal
from tallycast.operators.splitting import exact_holdout_predicate
from tallycast.plans.loans.models import HELD_BACK_SHARE, training_table
from tallycast.plans.loans.preparation import LOAN_KEY
from tallycast.sources.storage import materialize


class EarlyStoppingResult(NamedTuple):
    """A fitted model with its encoders, its score per boosting round (from round 0) and its predictions."""

    model: PipelineModel
    scores: list[float]
    predictions: DataFrame


def fit_with_early_stopping(
    labelled_df: DataFrame, model_name: str, pipeline: Pipeline
) -> EarlyStoppingResult:
    """Fit a pipeline that has an early stopping metric on the materialized loans with a non-null target.

    Exactly 10% of those loans, rounded up, are marked ``validation`` in ``split`` and excluded from fitting both the
    encoders and the trees. Only they get ``round_predictions``, from which other metrics can be computed later.
    """
    with_target_df = labelled_df.where(f"target_{model_name} IS NOT NULL")
    loans_df = training_table(
        with_target_df,
        exact_holdout_predicate(with_target_df, LOAN_KEY, HELD_BACK_SHARE, math.ceil),
    )
    encoder, rare_category_stage, estimator = pipeline.getStages()
    encoder_model = encoder.fit(loans_df.where("NOT held_back"))
    features_df = materialize(
        encoder_model.transform(loans_df).select(
            *LOAN_KEY, "features", f"target_{model_name}", "held_back"
        )
    )
    rare_category_model = rare_category_stage.fit(features_df.where("NOT held_back"))
    encoded_df = rare_category_model.transform(features_df)
    tree_model = estimator.fit(encoded_df)

    train_df = tree_model.transform(encoded_df.where("NOT held_back"))
    validation_df = tree_model.with_rounds(
        encoded_df.where("held_back"), "round_predictions"
    )
    predictions_df = train_df.unionByName(
        validation_df, allowMissingColumns=True
    ).selectExpr(
        f"{literal(model_name)} AS model_name",
        *LOAN_KEY,
        "IF(held_back, 'validation', 'train') AS split",
        f"target_{model_name} AS target",
        f"{len(tree_model['trees'])} AS n_rounds",
        f"coalesce({model_name}, element_at(round_predictions, -1)) AS prediction",
        "round_predictions",
    )
    return EarlyStoppingResult(
        PipelineModel([encoder_model, rare_category_model, tree_model]),
        tree_model["scores"],
        predictions_df,
    )
