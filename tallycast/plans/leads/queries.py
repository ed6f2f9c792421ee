"""Lead queries over a data directory. Any output they write goes to the session's scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import correlation, evaluation
from tallycast.operators.cleaning import CleanerModel
from tallycast.operators.encoding import get_variable_expressions
from tallycast.operators.relational import unpivot_variables
from tallycast.operators.splitting import stable_split
from tallycast.plans.leads import (
    dashboard,
    jobs,
    preparation,
    scoring,
    segmentation,
    selection,
    tuning,
)
from tallycast.plans.leads.preparation import CONVERTED_CONDITION
from tallycast.plans.leads.segmentation import Points
from tallycast.sources.ingest import ingest_leads
from tallycast.sources.schemas import CSV_RECORDS, LEAD_SEGMENTS, LEADS, MODEL_TERMS
from tallycast.sources.storage import materialize, new_scratch_path, write_table
from tallycast.sources.tables import read_table, table_path


def _load_contactable_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.get_contactable_leads(read_table(spark, data_dir, LEADS))


def _load_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.build_datamart(read_table(spark, data_dir, LEADS))


def _load_scored_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.score_contactable_leads(
        spark, table_path(data_dir, LEADS), table_path(data_dir, MODEL_TERMS)
    )


def _load_tiered_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.assign_tiers(
        _load_scored_leads(spark, data_dir), read_table(spark, data_dir, LEAD_SEGMENTS)
    )


def _load_points(spark: SparkSession, data_dir: str) -> Points:
    columns = preparation.get_source_columns(segmentation.SEGMENT_VARIABLES)
    return Points.of(
        preparation.build_datamart(read_table(spark, data_dir, LEADS), columns)
    )


def _load_segmented_points(spark: SparkSession, data_dir: str) -> Points:
    return _load_points(spark, data_dir).with_segments(
        read_table(spark, data_dir, LEAD_SEGMENTS)
    )


def lead_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lead records and return each with its typed values or its rejection reason."""
    return ingest_leads(
        spark, table_path(data_dir, CSV_RECORDS), new_scratch_path(spark, "lead-ingest")
    )


def lead_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contactable leads with nulls imputed, rare categories grouped and outliers clamped."""
    return preparation.clean_leads(read_table(spark, data_dir, LEADS))


def lead_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads excluded from scoring, with the exclusion reason."""
    return preparation.get_excluded_leads(read_table(spark, data_dir, LEADS))


def lead_cleaning_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's fill value and frequent categories, as saved for cleaning later batches."""
    path = new_scratch_path(spark, "lead-cleaning")
    preparation.build_cleaner().fit(
        materialize(_load_contactable_leads(spark, data_dir))
    ).save(path)
    return CleanerModel.load(path).report(spark)


def lead_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datamart, then read it back and unpivot it to one row per lead and variable."""
    datamart = write_table(
        _load_datamart(spark, data_dir), new_scratch_path(spark, "lead-datamart")
    )
    return unpivot_variables(
        datamart,
        {
            name: f"double({sql})"
            for name, sql in get_variable_expressions(datamart, ["id"]).items()
        },
        ["id"],
    )


def lead_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lead's label, features and segment from separately stored blocks, and report its missing blocks."""
    paths = table_path(data_dir, LEADS), table_path(data_dir, LEAD_SEGMENTS)
    return jobs.build_feature_blocks(
        spark, *paths, new_scratch_path(spark, "lead-blocks")
    )


def lead_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lead ids 70/30 deterministically, so a lead's assignment never changes."""
    return stable_split(
        read_table(spark, data_dir, LEADS).select("id", "compra").distinct(), ["id"]
    )


def lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every pair of datamart variables."""
    datamart = _load_datamart(spark, data_dir)
    return correlation.absolute_correlations(
        datamart, get_variable_expressions(datamart, ["id"])
    )


def lead_strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly correlated pairs of datamart variables, strongest first."""
    datamart = _load_datamart(spark, data_dir)
    return correlation.strong_correlations(
        datamart, get_variable_expressions(datamart, ["id"])
    )


def lead_correlation_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variable's strong correlations to help identify redundant variables."""
    return correlation.correlation_degree(lead_strong_correlations(spark, data_dir))


def lead_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the working set's variables by permutation importance and flag the selected ones."""
    return jobs.prepare(
        spark, table_path(data_dir, LEADS), new_scratch_path(spark, "lead-preparation")
    )


def lead_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and holdout leads with gradient-boosted trees."""
    return selection.score_with_boosted_trees(_load_datamart(spark, data_dir))


def lead_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC of thirteen penalty settings and the holdout AUC of the best one."""
    return jobs.write_tuning_results(
        tuning.tune(_load_datamart(spark, data_dir)),
        new_scratch_path(spark, "lead-tuning"),
    )


def lead_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then score every contactable lead."""
    return jobs.train(
        spark, table_path(data_dir, LEADS), new_scratch_path(spark, "lead-model")
    )


def lead_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment every contactable lead, with the cleaner and models fitted on only 70% of the leads."""
    return jobs.evaluate(
        spark, table_path(data_dir, LEADS), new_scratch_path(spark, "lead-evaluation")
    )


def lead_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lead model and return its coefficients, largest first."""
    leads = materialize(
        _load_contactable_leads(spark, data_dir).select(*scoring.PREDICTORS, "compra")
    )
    return scoring.coefficients(spark, scoring.build_scoring_pipeline().fit(leads))


def lead_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contactable lead's conversion probability with the stored scorecard."""
    return _load_scored_leads(spark, data_dir).select("id", "scoring")


def lead_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's permutation importance (AUC drop) for the stored scorecard."""
    return scoring.predictor_importance(
        _load_contactable_leads(spark, data_dir),
        read_table(spark, data_dir, MODEL_TERMS),
    )


def lead_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored scorecard's exact AUC, overall and per segment."""
    return scoring.auc_by_segment(
        _load_scored_leads(spark, data_dir), read_table(spark, data_dir, LEAD_SEGMENTS)
    )


def lead_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored scorecard's true and false positive rates at every score threshold."""
    return evaluation.roc_curve(
        _load_scored_leads(spark, data_dir), "scoring", CONVERTED_CONDITION
    )


def lead_gain_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative gain and lift from contacting leads in score order."""
    gains = evaluation.gain_and_lift(
        _load_scored_leads(spark, data_dir), "id", "scoring", CONVERTED_CONDITION
    )
    return gains.withColumnRenamed("positives", "buyers")


def lead_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard rows: cleaned leads with score, segment and tier."""
    paths = (
        table_path(data_dir, table) for table in (LEADS, LEAD_SEGMENTS, MODEL_TERMS)
    )
    return jobs.publish_dashboard(
        spark, *paths, new_scratch_path(spark, "lead-dashboard")
    )


def lead_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 leads in each segment."""
    return dashboard.build_call_list(_load_tiered_leads(spark, data_dir))


def lead_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual conversion by segment and tier (Cold, Medium, Hot)."""
    return dashboard.build_tier_report(_load_tiered_leads(spark, data_dir))


def lead_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored lead a tier using approximate score thresholds."""
    return dashboard.approximate_tiers(_load_scored_leads(spark, data_dir))


def lead_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model, segments and dashboard, and return each lead's score, segment and tier."""
    refreshed = jobs.refresh(
        spark, table_path(data_dir, LEADS), new_scratch_path(spark, "lead-refresh")
    )
    return refreshed.select("id", "compra", "scoring", "segmento", "lead_category")


def lead_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the leads into six new segments and return each lead's assignment."""
    return jobs.segment(
        spark, table_path(data_dir, LEADS), new_scratch_path(spark, "lead-segments")
    )


def segment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four cluster quality metrics for each k from 3 to 6."""
    return segmentation.sweep_cluster_counts(_load_points(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variable means and conversion rate of each existing segment."""
    return segmentation.profile(_load_segmented_points(spark, data_dir).members())


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the existing segments' means to one column per segment."""
    return segmentation.pivot_segment_profiles(segment_profile(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the existing segments' means between the training and holdout leads."""
    return segmentation.compute_segment_stability(
        _load_segmented_points(spark, data_dir).members()
    )


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compactness and separation metrics for the existing segments."""
    return segmentation.compute_segment_quality(
        _load_segmented_points(spark, data_dir).members()
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each existing segment."""
    return segmentation.compute_segment_silhouette(
        _load_segmented_points(spark, data_dir).members()
    )


def segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest existing segment centroid for every lead, including unassigned leads."""
    return segmentation.assign_nearest_segments(
        _load_segmented_points(spark, data_dir).stored()
    )


def segment_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the existing segments with k-means and return each lead's new assignment."""
    return segmentation.refine_segments(
        _load_segmented_points(spark, data_dir).stored()
    )
