"""Lead jobs that read input paths and write output directories. Inputs are Parquet or delimited files with a header."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.bounded import create_local_df
from tallycast.operators.evaluation import gain_and_lift, roc_auc, roc_curve
from tallycast.operators.importance import sort_by_importance
from tallycast.operators.splitting import exact_holdout_predicate, exact_split
from tallycast.operators.stages import with_prediction
from tallycast.plans.leads import scoring, segmentation, selection, tuning
from tallycast.plans.leads.dashboard import build_dashboard
from tallycast.plans.leads.preparation import (
    CONVERTED_CONDITION,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    get_contactable_leads,
    build_datamart,
    encode_contactable,
    encoded_blocks,
    get_predictor_expressions,
    get_source_columns,
)
from tallycast.plans.leads.scoring import ClassifierSettings
from tallycast.plans.leads.segmentation import (
    SEGMENT_VARIABLES,
    DEFAULT_NUM_SEGMENTS,
    Points,
)
from tallycast.session import run_concurrently
from tallycast.sources.delimited import write_delimited
from tallycast.sources.feature_blocks import FeatureBlocks, num_buckets_for_keys
from tallycast.sources.models import (
    has_model,
    load_model,
    save_unfitted_pipeline,
    train_saved_pipeline,
    train_saved_pipelines,
)
from tallycast.sources.schemas import LEAD_SEGMENTS, LEADS
from tallycast.sources.storage import (
    is_complete,
    materialize,
    load_or_build_stage,
    write_table,
)
from tallycast.sources.tables import read_input

log = logging.getLogger(__name__)

# Later splits of the remaining leads use the default seed and must be independent of the holdout split.
_HOLDOUT_SEED = 7
_MODEL_INPUTS = ["id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "compra"]

FEATURE_BLOCKS = ("label", "levels", "numbers", "segment")


def build_feature_blocks(
    spark: SparkSession,
    leads_path: str,
    segments_path: str,
    blocks_dir: str,
    rebuild: Sequence[str] = (),
) -> DataFrame:
    """Write the label, categorical features, numeric features and segment as four tables, and return them joined on id.

    Only blocks that are missing from ``blocks_dir`` or named in ``rebuild`` are built. The ``missing_blocks`` column
    lists the blocks that have no row for a lead.
    """
    if unknown_blocks := [name for name in rebuild if name not in FEATURE_BLOCKS]:
        raise ValueError(f"there is no block {', '.join(unknown_blocks)}")
    leads_df = read_input(spark, leads_path, LEADS)
    segments_df = read_input(spark, segments_path, LEAD_SEGMENTS)
    blocks = FeatureBlocks(
        spark, blocks_dir, ["id"], num_buckets_for_keys(spark, leads_df.count())
    )
    blocks_to_build = [
        name for name in FEATURE_BLOCKS if name in rebuild or not blocks.has(name)
    ]
    block_dfs = {
        "label": leads_df.select("id", "compra").distinct(),
        "segment": segments_df.distinct(),
    }
    if not set(blocks_to_build) <= set(block_dfs):
        block_dfs |= encoded_blocks(leads_df)
    if blocks_to_build:
        run_concurrently(
            spark,
            *(partial(blocks.store, name, block_dfs[name]) for name in blocks_to_build),
        )
    return blocks.join(FEATURE_BLOCKS)


def prepare(
    spark: SparkSession,
    leads_path: str,
    run_dir: str,
    top: int = selection.NUM_TOP_VARIABLES,
    exclude: Sequence[str] = selection.REDUNDANT_VARIABLES,
) -> DataFrame:
    """Hold out 30% of the leads, encode the rest, and select the variables that predict a purchase.

    Writes the ``validation`` files, the ``datamart``, the ``selected`` table, ``selected_variables`` and the
    ``ranking``, and returns the ranking. Rerunning with the same ``run_dir`` resumes from the saved datamart.
    """

    def split_and_encode() -> DataFrame:
        leads_df = read_input(spark, leads_path, LEADS)
        ids_df = materialize(leads_df.select("id").distinct())
        is_holdout = exact_holdout_predicate(
            ids_df, ["id"], rounding=round, seed=_HOLDOUT_SEED
        )
        *_, encoded_df = run_concurrently(
            spark,
            lambda: write_delimited(
                leads_df.where(is_holdout).distinct(), f"{run_dir}/validation"
            ),
            lambda: write_table(
                ids_df.where(is_holdout).selectExpr("count(*) AS n_reserved"),
                f"{run_dir}/reservation",
            ),
            lambda: build_datamart(leads_df.where(f"NOT {is_holdout}")),
        )
        return encoded_df

    datamart_df = load_or_build_stage(spark, f"{run_dir}/datamart", split_and_encode)
    n_holdout = spark.read.parquet(f"{run_dir}/reservation").first().n_reserved
    auc, importances = selection.variable_importance(datamart_df)
    top_variables = selection.select_top_variables(importances, top, exclude)
    exprs = get_predictor_expressions(datamart_df)
    selected_df = datamart_df.selectExpr(
        "id", *(exprs[name] for name in top_variables), "compra"
    )
    manifest_df = create_local_df(
        spark, enumerate(top_variables), "position int, variable string"
    )
    ranking_df = create_local_df(
        spark,
        [
            (name, importances[name], rank, name in top_variables, n_holdout, auc)
            for rank, name in enumerate(sort_by_importance(importances))
        ],
        "variable string, importancia_per double, ranking_per int, selected boolean, n_reserved bigint, auc double",
    )
    return run_concurrently(
        spark,
        lambda: write_table(ranking_df, f"{run_dir}/ranking"),
        lambda: write_table(selected_df, f"{run_dir}/selected"),
        lambda: write_table(manifest_df, f"{run_dir}/selected_variables"),
    )[0]


def selected_variables(spark: SparkSession, prepared_dir: str) -> list[str]:
    """Return the variable names selected by ``prepare``, in descending order of importance."""
    return [
        row.variable
        for row in sorted(
            spark.read.parquet(f"{prepared_dir}/selected_variables").collect()
        )
    ]


def tune(spark: SparkSession, prepared_dir: str, output_dir: str) -> DataFrame:
    """Tune the classifier's regularization using the datamart and variables saved by ``prepare``."""
    datamart_df = spark.read.parquet(f"{prepared_dir}/datamart")
    return write_tuning_results(
        tuning.tune(datamart_df, selected_variables(spark, prepared_dir)), output_dir
    )


def write_tuning_results(result: tuning.TuningResult, output_dir: str) -> DataFrame:
    """Write and return all ``candidates``. Also write the best model's ``coefficients``, ``gain_lift`` and ``roc``."""
    log.info(
        "best lead classifier: penalty %s, c = %s", result.winner.kind, result.winner.c
    )
    coefficients_df = result.coefficients.selectExpr(
        "*", f"'{result.winner.kind}' AS penalty", f"{result.winner.c}D AS c"
    )
    return run_concurrently(
        result.results.sparkSession,
        lambda: write_table(result.results, f"{output_dir}/candidates"),
        lambda: write_table(coefficients_df, f"{output_dir}/coefficients"),
        lambda: write_table(
            gain_and_lift(result.held_out, "id", "scoring", CONVERTED_CONDITION),
            f"{output_dir}/gain_lift",
        ),
        lambda: write_table(
            roc_curve(result.held_out, "scoring", CONVERTED_CONDITION),
            f"{output_dir}/roc",
        ),
    )[0]


def segment(
    spark: SparkSession,
    leads_path: str,
    output_dir: str,
    k: int = DEFAULT_NUM_SEGMENTS,
    keep: Sequence[str] = SEGMENT_VARIABLES,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Cluster the leads, and write their ``segments``, the ``profiles`` and the pivoted validation ``matrix``.

    ``keep`` and ``exclude`` list datamart variables. A trailing ``*`` matches by prefix; unknown names are ignored.
    """
    datamart_df = build_datamart(
        read_input(spark, leads_path, LEADS), get_source_columns(keep)
    )
    return _fit_and_write_segments(Points.of(datamart_df, keep, exclude), output_dir, k)


def _fit_and_write_segments(
    points: Points, output_dir: str, k: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    segments = segmentation.fit_segments(points, k).stored()
    profiles_df = write_table(
        segmentation.profile(segments, by=["split"]), f"{output_dir}/profiles"
    )
    write_table(
        segmentation.pivot_segment_profiles(
            profiles_df.where("split = 'validation'"), "S", k
        ),
        f"{output_dir}/matrix",
    )
    return write_table(
        segments.rows.select("id", "split", "segmento", "distance"),
        f"{output_dir}/segments",
    )


def train(
    spark: SparkSession,
    leads_path: str,
    model_dir: str,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train the lead model, save the unfitted pipeline (``recipe``) and fitted ``model``, and score the input leads."""
    save_unfitted_pipeline(spark, scoring.build_scoring_pipeline(settings), model_dir)
    return retrain(spark, leads_path, model_dir)


def retrain(spark: SparkSession, leads_path: str, model_dir: str) -> DataFrame:
    """Fit the pipeline saved in ``model_dir`` on new leads, and score them with the newly saved model."""
    leads_df = materialize(
        get_contactable_leads(read_input(spark, leads_path, LEADS)).select(
            *_MODEL_INPUTS
        )
    )
    train_saved_pipeline(leads_df, model_dir)
    return scoring.load_scorer(spark, model_dir)(leads_df).select(
        "id", "compra", "scoring"
    )


def evaluate(
    spark: SparkSession,
    leads_path: str,
    output_dir: str,
    classifier_keep: Sequence[str] = ("*",),
    classifier_exclude: Sequence[str] = selection.REDUNDANT_VARIABLES,
    segment_keep: Sequence[str] = SEGMENT_VARIABLES,
    segment_exclude: Sequence[str] = (),
    k: int = DEFAULT_NUM_SEGMENTS,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Fit the cleaner, classifier and clustering on 70% of the leads, and apply the saved models to all raw leads.

    The ``*_keep`` and ``*_exclude`` arguments select each model's datamart variables. A trailing ``*`` matches by
    prefix; unknown names are ignored. Writes the ``classifier``, the ``clustering``, the ``predictions`` and the
    ``metrics`` for the held-out 30%.
    """
    leads_df = materialize(
        get_contactable_leads(read_input(spark, leads_path, LEADS)).select(
            *_MODEL_INPUTS
        )
    )
    split_df = exact_split(leads_df, ["id"], rounding=round)
    classifier_dir = f"{output_dir}/classifier"
    clustering_dir = f"{output_dir}/clustering"
    save_unfitted_pipeline(
        spark,
        scoring.build_scoring_pipeline(
            settings,
            CATEGORICAL_COLUMNS + NUMERIC_COLUMNS,
            classifier_keep,
            classifier_exclude,
        ),
        classifier_dir,
    )
    save_unfitted_pipeline(
        spark,
        segmentation.build_segmentation_pipeline(k, segment_keep, segment_exclude),
        clustering_dir,
    )
    train_saved_pipelines(
        split_df.where("split = 'train'"),
        {classifier_dir: "true", clustering_dir: "true"},
    )

    scored_df = scoring.load_scorer(spark, classifier_dir)(split_df)
    segmented_df = with_prediction(
        scored_df, load_model(spark, clustering_dir).transform, "segmento", "distance"
    )
    predictions_df = write_table(
        segmented_df.drop(*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS),
        f"{output_dir}/predictions",
    )
    write_table(
        roc_auc(
            predictions_df.where("split = 'validation'"),
            "scoring",
            CONVERTED_CONDITION,
            ["split"],
        ),
        f"{output_dir}/metrics",
    )
    return predictions_df


def score_contactable_leads(
    spark: SparkSession, leads_path: str, model_path: str
) -> DataFrame:
    """Return the contactable leads with a ``scoring`` column, using a trained model or a table of scorecard terms."""
    return scoring.load_scorer(spark, model_path)(
        get_contactable_leads(read_input(spark, leads_path, LEADS))
    )


def score(
    spark: SparkSession, leads_path: str, model_path: str, output_dir: str
) -> DataFrame:
    """Score every contactable lead with a saved model and write the ``scores``."""
    return write_table(
        score_contactable_leads(spark, leads_path, model_path).select("id", "scoring"),
        f"{output_dir}/scores",
    )


def publish_dashboard(
    spark: SparkSession,
    leads_path: str,
    segments_path: str,
    model_path: str,
    output_dir: str,
) -> DataFrame:
    """Overwrite the ``dashboard`` files with the cleaned leads and their score, segment and tier."""
    return _publish_dashboard(
        score_contactable_leads(spark, leads_path, model_path),
        segments_path,
        output_dir,
    )


def _publish_dashboard(
    scored_df: DataFrame, segments_path: str, output_dir: str
) -> DataFrame:
    dashboard_df = build_dashboard(
        scored_df, read_input(scored_df.sparkSession, segments_path, LEAD_SEGMENTS)
    )
    write_delimited(dashboard_df, f"{output_dir}/dashboard")
    return dashboard_df


def refresh(spark: SparkSession, leads_path: str, run_dir: str) -> DataFrame:
    """Retrain, re-segment and publish the dashboard. Rerunning with the same ``run_dir`` skips completed stages."""
    leads_df = load_or_build_stage(
        spark,
        f"{run_dir}/contactable",
        lambda: get_contactable_leads(read_input(spark, leads_path, LEADS)),
    )

    def train_if_needed() -> None:
        if not has_model(spark, run_dir):
            save_unfitted_pipeline(spark, scoring.build_scoring_pipeline(), run_dir)
            train_saved_pipeline(leads_df, run_dir)

    def segment_if_needed() -> None:
        if not is_complete(spark, f"{run_dir}/segments"):
            _fit_and_write_segments(
                Points.of(
                    load_or_build_stage(
                        spark,
                        f"{run_dir}/datamart",
                        lambda: encode_contactable(leads_df),
                    )
                ),
                run_dir,
            )

    run_concurrently(spark, train_if_needed, segment_if_needed)
    return _publish_dashboard(
        scoring.load_scorer(spark, run_dir)(leads_df), f"{run_dir}/segments", run_dir
    )
