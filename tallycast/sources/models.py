"""Save and load unfitted pipelines, fitted models and manually specified model terms."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.cleaning import CleanerModel
from tallycast.operators.encoding import Encoder
from tallycast.session import run_concurrently
from tallycast.sources.schemas import TableSpec
from tallycast.sources.storage import is_complete, mark_complete, publish
from tallycast.sources.tables import read_input


def read_model_terms(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read manually specified model terms from a model path that has no trained model."""
    try:
        return read_input(spark, path, table)
    except (FileNotFoundError, AnalysisException) as exc:
        raise FileNotFoundError(
            f"no model at {path}: train one there, or point to a {table.name} table"
        ) from exc


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a fully saved, fitted model."""
    return is_complete(spark, f"{model_dir}/model")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the fitted pipeline, including its cleaning, encoding and model stages."""
    if not has_model(spark, model_dir):
        raise FileNotFoundError(f"no completely saved model at {model_dir}")
    return PipelineModel.load(f"{model_dir}/model")


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Publish the fitted pipeline, replacing any previous model in ``model_dir``."""

    def save(path: str) -> None:
        model.save(path)
        mark_complete(spark, path)

    publish(spark, f"{model_dir}/model", save)


def save_unfitted_pipeline(
    spark: SparkSession, pipeline: Pipeline, model_dir: str
) -> None:
    """Save the unfitted pipeline so that later runs retrain with identical parameters."""
    publish(spark, f"{model_dir}/recipe", pipeline.save)


def load_recipe(model_dir: str) -> Pipeline:
    """Load the unfitted pipeline saved in ``model_dir``."""
    return Pipeline.load(f"{model_dir}/recipe")


def train_saved_pipeline(df: DataFrame, model_dir: str) -> None:
    """Fit the pipeline saved in ``model_dir`` on the materialized ``df`` and save the model alongside it."""
    train_saved_pipelines(df, {model_dir: "true"})


def train_saved_pipelines(
    df: DataFrame,
    train_filters: Mapping[str, str],
    materialize_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Fit saved pipelines concurrently. ``train_filters`` maps each model directory to a SQL filter for its rows.

    Leading stages shared by all pipelines are fitted once, on all rows, and included in every saved model.
    Their output is passed through ``materialize_fn`` once, before the remaining stages read it.
    """
    spark = df.sparkSession
    stage_lists = [
        pipeline.getStages()
        for pipeline in run_concurrently(
            spark, *(partial(load_recipe, path) for path in train_filters)
        )
    ]
    n_shared = 0
    while all(
        len(stages) > n_shared + 1
        and _is_same_stage(stages[n_shared], stage_lists[0][n_shared])
        for stages in stage_lists
    ):
        n_shared += 1
    shared_stages = _fit_stages([], stage_lists[0][:n_shared], df)
    prepared_df = materialize_fn(PipelineModel(shared_stages).transform(df))

    def train(model_dir: str, stages: Sequence[Estimator | Transformer]) -> None:
        fitted_stages = _fit_stages(
            shared_stages,
            stages[n_shared:],
            prepared_df.where(train_filters[model_dir]),
        )
        save_model(spark, PipelineModel(fitted_stages), model_dir)

    run_concurrently(
        spark, *(partial(train, *args) for args in zip(train_filters, stage_lists))
    )


def _is_same_stage(
    left: Estimator | Transformer, right: Estimator | Transformer
) -> bool:
    left_params, right_params = (
        {param.name: value for param, value in stage.extractParamMap().items()}
        for stage in (left, right)
    )
    return type(left) is type(right) and left_params == right_params


def _fit_stages(
    fitted: list[Transformer], stages: Sequence[Estimator | Transformer], df: DataFrame
) -> list:
    """Return ``fitted`` extended with ``stages`` fitted on ``df``, which must be the output of ``fitted``.

    An encoder that directly follows a compatible cleaner derives its state from that cleaner.
    """
    n_applied = len(fitted)
    for stage in stages:
        previous = fitted[-1] if fitted else None
        if (
            isinstance(stage, Encoder)
            and isinstance(previous, CleanerModel)
            and stage.follows_from(previous)
        ):
            stage = stage.fit_after(previous)
        elif isinstance(stage, Estimator):
            stage = stage.fit(PipelineModel(fitted[n_applied:]).transform(df))
        fitted = [*fitted, stage]
    return fitted
