"""Streaming lead scoring."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.relational import aggregate_by
from tallycast.plans.leads.preparation import form_fingerprint, apply_contact_exclusions
from tallycast.plans.leads.scoring import load_scorer
from tallycast.sources.keyed_table import KeyedTable
from tallycast.sources.schemas import LEADS, MODEL_TERMS
from tallycast.sources.storage import new_scratch_path
from tallycast.sources.tables import table_path
from tallycast.streaming.arrivals import (
    FILES_PER_BATCH,
    for_each_batch,
    read_file_stream,
    replay,
    run_streams,
)


def score_arriving_leads(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    keep_running: bool = False,
) -> DataFrame:
    """Score incoming leads and upsert them into ``lead_scores``, keeping the smallest id per distinct form.

    The table is keyed by form fingerprint rather than id, so a late-arriving smaller id replaces the existing row.
    """
    leads_df = apply_contact_exclusions(
        read_file_stream(spark, input_dir, LEADS, files_per_batch)
    )
    scored_df = load_scorer(spark, model_path)(
        leads_df.selectExpr("*", f"{form_fingerprint(leads_df)} AS form")
    )
    deduplicated_df = aggregate_by(
        scored_df, ["form"], id="min(id)", scoring="min(scoring)"
    )
    scores_table = KeyedTable(spark, f"{output_dir}/lead_scores", ["form"])
    run_streams(
        spark,
        {"lead_scores": for_each_batch(deduplicated_df, scores_table.upsert, "update")},
        output_dir,
        keep_running,
    )
    return scores_table.read().drop("form")


def lead_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the leads in ``data_dir`` in several micro-batches and return the final scores."""
    input_dir, files_per_batch = replay(spark, data_dir, LEADS)
    model_path = table_path(data_dir, MODEL_TERMS)
    return score_arriving_leads(
        spark,
        input_dir,
        model_path,
        new_scratch_path(spark, "lead-stream"),
        files_per_batch,
    )
