"""Gradient-boosted trees on the datamart, used as a challenger to the linear model and for feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallycast.operators.boosting import (
    boosted_log_odds,
    fit_boosted_classifier,
    with_boosted_probability,
)
from tallycast.operators.encoding import is_selected
from tallycast.operators.importance import sort_by_importance, permutation_importance
from tallycast.operators.splitting import exact_split
from tallycast.plans.leads.preparation import (
    CONVERTED_CONDITION,
    assemble_features,
    get_predictor_expressions,
)

NUM_TOP_VARIABLES = 21

# Excluded by default because each is strongly correlated with a retained variable.
REDUNDANT_VARIABLES = (
    "origen_API",
    "origen_Landing Page Submission",
    "fuente_Direct Traffic",
    "paginas_vistas_visita_mms",
    "ult_actividad_Email Opened",
)


def score_with_boosted_trees(datamart: DataFrame) -> DataFrame:
    """Fit boosted trees on 70% of the leads and score all of them, tagging each with its ``split``."""
    split_df = exact_split(assemble_features(datamart), ["id"])
    model = fit_boosted_classifier(
        split_df.where("split = 'train'"), ["id"], CONVERTED_CONDITION
    )
    return with_boosted_probability(split_df, model, "scoring")


def variable_importance(
    datamart: DataFrame,
) -> tuple[float | None, dict[str, float | None]]:
    """Fit boosted trees and return their training AUC and each variable's permutation importance."""
    examples = assemble_features(datamart)
    model = fit_boosted_classifier(examples, ["id"], CONVERTED_CONDITION)
    feature_names = list(get_predictor_expressions(datamart))
    gains = model.featureImportances.toArray()
    used_feature_indices = {
        name: index for index, name in enumerate(feature_names) if gains[index] > 0
    }
    auc, auc_drops = permutation_importance(
        examples,
        "id",
        CONVERTED_CONDITION,
        used_feature_indices,
        boosted_log_odds(model),
    )
    return auc, dict.fromkeys(feature_names, 0.0) | auc_drops


def select_top_variables(
    importances: dict[str, float | None],
    top: int = NUM_TOP_VARIABLES,
    exclude: Sequence[str] = REDUNDANT_VARIABLES,
) -> list[str]:
    """Take the ``top`` most important variables, then drop any that match ``exclude``."""
    return [
        name
        for name in sort_by_importance(importances)[:top]
        if is_selected(name, ["*"], exclude)
    ]
