"""Lead scoring: the training pipeline, scorers for fitted models and manual scorecards, and ranking metrics."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.numeric import sigmoid
from tallycast.operators.bounded import create_local_df
from tallycast.operators.cleaning import clamp_columns
from tallycast.operators.evaluation import roc_auc
from tallycast.operators.importance import sort_by_importance, permutation_importance
from tallycast.operators.logistic import LogisticClassifier, coefficient_table
from tallycast.operators.relational import aggregate_by
from tallycast.operators.scorecard import Scorecards
from tallycast.operators.stages import with_prediction
from tallycast.plans.leads.preparation import (
    CONVERTED_CONDITION,
    CATEGORICAL_COLUMNS,
    CLAMP_BOUNDS,
    NUMERIC_COLUMNS,
    build_cleaner,
    build_encoder,
)
from tallycast.sources.models import has_model, load_model, read_model_terms
from tallycast.sources.schemas import MODEL_TERMS

# Pages per visit is excluded because it is highly correlated with the number of visits.
PREDICTORS = [
    name
    for name in CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
    if name != "paginas_vistas_visita"
]

# Appends ``scoring``, the conversion probability, to raw leads.
Scorer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters: ``penalty`` (l1, l2, elasticnet or none), inverse regularization strength ``c``, ``solver``."""

    penalty: str = "l1"
    c: float = 1.0
    solver: str = "auto"


def build_scoring_pipeline(
    settings: ClassifierSettings = ClassifierSettings(),
    columns: list[str] = PREDICTORS,
    keep: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
) -> Pipeline:
    """Build a cleaning, encoding and sparse logistic regression pipeline, to be fitted on contactable leads."""
    classifier = LogisticClassifier(
        labelCol="compra", outputCol="scoring", **asdict(settings)
    )
    return Pipeline(
        stages=[
            build_cleaner(columns),
            build_encoder(columns, keep, exclude),
            classifier,
        ]
    )


def make_pipeline_scorer(model: PipelineModel) -> Scorer:
    """Create a scorer from a fitted pipeline. It includes the fitted cleaner, so scores never depend on the batch."""
    return lambda leads: with_prediction(leads, model.transform, "scoring")


def make_scorecard_scorer(terms: DataFrame) -> Scorer:
    """Create a scorer from the manually defined ``lead`` scorecard. Inputs are used raw, except visits are clamped."""
    scorecard = Scorecards(terms, ["lead"], PREDICTORS)

    def predict(leads: DataFrame) -> DataFrame:
        return scorecard.with_sums(_clamp_predictors(leads)).selectExpr(
            "*", f"{sigmoid('`lead`')} AS scoring"
        )

    return lambda leads: with_prediction(leads, predict, "scoring")


def load_scorer(spark: SparkSession, model_path: str) -> Scorer:
    """Load a scorer from either a saved model directory or a table of scorecard terms."""
    if has_model(spark, model_path):
        return make_pipeline_scorer(load_model(spark, model_path))
    return make_scorecard_scorer(read_model_terms(spark, model_path, MODEL_TERMS))


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the coefficient of each encoded variable in a fitted pipeline, largest first."""
    *_, encoder_model, classifier = model.stages
    return coefficient_table(
        spark, list(encoder_model.variables()), classifier["coefficients"]
    )


def auc_by_segment(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the exact AUC for each segment and for all leads (cohort ``all``)."""
    cohorts = scored.join(segments.dropDuplicates(["id"]), "id", "left").selectExpr(
        "scoring",
        "compra",
        "explode(IF(segmento IS NULL, array('all'), array('all', string(segmento)))) AS cohort",
    )
    fallback_row = scored.sparkSession.sql("SELECT 'all', 0L, 0L, double(NULL)")
    metrics = roc_auc(cohorts, "scoring", CONVERTED_CONDITION, ["cohort"]).union(
        fallback_row
    )
    return aggregate_by(
        metrics,
        ["cohort"],
        n_leads="max(n)",
        n_buyers="max(n_positive)",
        auc="max(auc)",
    )


def predictor_importance(leads: DataFrame, terms: DataFrame) -> DataFrame:
    """Rank the raw predictors by permutation importance: the drop in the scorecard's AUC when each is shuffled.

    A scorecard is additive, so shuffling a predictor is equivalent to shuffling its contribution to the score.
    """
    contributions = Scorecards(terms, ["lead"], PREDICTORS).with_parts(
        _clamp_predictors(leads)
    )
    examples = contributions.selectExpr("id", "compra", "`lead` AS features")
    feature_indices = {name: index for index, name in enumerate(PREDICTORS)}
    auc, auc_drops = permutation_importance(
        examples,
        "id",
        CONVERTED_CONDITION,
        feature_indices,
        lambda features: features.sum(axis=1),
    )
    ranked = [
        (name, auc, auc_drops[name], rank)
        for rank, name in enumerate(sort_by_importance(auc_drops))
    ]
    return create_local_df(
        leads.sparkSession,
        ranked,
        "variable string, auc double, importancia_per double, ranking_per int",
    )


def _clamp_predictors(leads: DataFrame) -> DataFrame:
    return clamp_columns(
        leads, {name: CLAMP_BOUNDS[name] for name in PREDICTORS if name in CLAMP_BOUNDS}
    )
