"""Sales dashboard tables: Cold, Medium and Hot lead tiers, call lists and conversion rates by tier."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tallycast.functions.numeric import SCORE_DECIMALS, round_half_even
from tallycast.functions.sql import literal
from tallycast.operators.quantiles import quantile_bucket
from tallycast.operators.relational import (
    with_columns,
    coalesce_by_size,
    aggregate_by,
    top_n_per_group,
)
from tallycast.plans.leads.preparation import CONVERTED_CONDITION, build_cleaner
from tallycast.session import run_concurrently
from tallycast.sources.storage import materialize

# Tier labels, and the score quantiles that form the upper bounds of the first two tiers.
TIERS = ("Cold", "Medium", "Hot")
TIER_QUANTILES = (Fraction(7, 10), Fraction(8, 10))

_FILL_UNKNOWN_COLUMNS = ["fuente", "ult_actividad"]


def build_dashboard(scored_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return the scored leads that appear in the segment table, cleaned for display, with their segment and tier.

    The cleaner is fitted on all scored leads, but tier thresholds are computed only from those in the segment table.
    """
    joined_df = materialize(_with_segments(scored_df, segments_df))
    cleaner, tiers_df = run_concurrently(
        scored_df.sparkSession,
        lambda: build_cleaner(labelled=_FILL_UNKNOWN_COLUMNS).fit(joined_df),
        lambda: _with_tiers(joined_df),
    )
    return cleaner.transform(tiers_df)


def assign_tiers(scored_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return only the id, label, score, segment and tier of the dashboard's leads. These columns need no cleaning."""
    return _with_tiers(
        materialize(
            _with_segments(scored_df.select("id", "compra", "scoring"), segments_df)
        )
    )


def approximate_tiers(scored_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Assign tiers using approximate quantiles, and include the thresholds in the output.

    A single sketch estimates both thresholds with a rank error of at most ``n / accuracy``.
    """
    rounded_df = materialize(_round_scores(scored_df.select("id", "scoring")))
    quantiles = literal([float(quantile) for quantile in TIER_QUANTILES])
    thresholds_df = coalesce_by_size(rounded_df).selectExpr(
        f"percentile_approx(scoring, {quantiles}, {accuracy})"
    )
    thresholds = thresholds_df.first()[0] or (None, None)
    cold_max, medium_max = (f"double({literal(threshold)})" for threshold in thresholds)
    tier_expr = (
        f"{literal(TIERS)}[int(scoring > {cold_max}) + int(scoring > {medium_max})]"
    )
    return with_columns(
        rounded_df,
        {"cold_cut": cold_max, "medium_cut": medium_max, "lead_category": tier_expr},
    )


def build_call_list(tiers_df: DataFrame, per_segment: int = 100) -> DataFrame:
    """Return the top-scoring leads of each segment, ranked by call priority."""
    segmented_df = coalesce_by_size(tiers_df.where("segmento IS NOT NULL"))
    top_leads_df = top_n_per_group(
        segmented_df, ["segmento"], "scoring DESC, id", per_segment
    )
    return top_leads_df.select("segmento", "place", "id", "scoring", "lead_category")


def build_tier_report(tiers_df: DataFrame) -> DataFrame:
    """Return the actual and predicted conversion rates for each segment and tier."""
    return aggregate_by(
        tiers_df,
        ["segmento", "lead_category"],
        n_leads="count(*)",
        n_buyers=f"count_if({CONVERTED_CONDITION})",
        conversion=f"count_if({CONVERTED_CONDITION}) / count(*)",
        mean_scoring="avg(scoring)",
    )


def _round_scores(scored_df: DataFrame) -> DataFrame:
    return with_columns(
        scored_df, {"scoring": round_half_even("scoring", SCORE_DECIMALS)}
    )


def _with_segments(scored_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    return _round_scores(scored_df).join(
        segments_df.dropDuplicates(["id"]).selectExpr("*", "true AS listed"),
        "id",
        "left",
    )


def _with_tiers(joined_df: DataFrame) -> DataFrame:
    matched_df = joined_df.where("listed").drop("listed")
    return with_columns(
        matched_df,
        {
            "lead_category": f"{literal(TIERS)}[{quantile_bucket(matched_df, 'scoring', TIER_QUANTILES)}]"
        },
    )
