"""Test that trained lead models reach the same optimum or accuracy as reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from tallycast.plans.leads import queries
from tallycast.plans.leads.scoring import PREDICTORS, load_scorer
from tallycast.plans.leads.selection import REDUNDANT_VARIABLES
from tallycast.sources.schemas import MODEL_TERMS
from tallycast.sources.tables import table_path
from tests import brute_force
from tests.support import (
    run_reference_query,
    defined_table,
    to_pandas,
    load_wide_datamart,
)


def load_features_and_labels(
    data_dir: str, exclude_cols=("paginas_vistas_visita_mms",)
) -> tuple[pd.DataFrame, np.ndarray]:
    datamart = load_wide_datamart(data_dir)
    return (
        datamart.drop(columns=["compra", *exclude_cols], errors="ignore"),
        datamart["compra"].to_numpy(),
    )


def reference_scores(data_dir: str) -> pd.Series:
    x, y = load_features_and_labels(data_dir)
    return brute_force.logistic_scores(
        x, brute_force.fit_logistic_regression(x.to_numpy(), y, l1=1)
    )


def test_trained_model_scores_match_exact_optimum(spark, data_dir):
    scored = to_pandas(queries.lead_train(spark, data_dir), "id")
    expected = reference_scores(data_dir)
    assert scored.index.equals(expected.index)
    assert (scored["scoring"] - expected).abs().mean() < 5e-4
    assert scored["compra"].equals(
        run_reference_query(data_dir, "lead_clean")
        .set_index("id")["compra"]
        .sort_index()
    )


def test_coefficients_minimize_regularized_loss(spark, data_dir):
    result = to_pandas(queries.lead_coefficients(spark, data_dir), "variable")
    x, y = load_features_and_labels(data_dir)
    assert set(result.index) == {*x.columns, "intercept"}
    coefficients = result.loc[[*x.columns, "intercept"], "coefficient"].to_numpy()
    min_loss = brute_force.logistic_objective(
        x.to_numpy(),
        y,
        brute_force.fit_logistic_regression(x.to_numpy(), y, l1=1),
        l1=1,
    )
    assert (
        brute_force.logistic_objective(x.to_numpy(), y, coefficients, l1=1)
        <= min_loss * 1.0001
    )
    ranked = (
        result.drop(index="intercept")
        .reset_index()
        .sort_values(["coefficient", "variable"], ascending=[False, True])
    )
    assert ranked["place"].tolist() == list(range(1, len(ranked) + 1))
    assert (ranked["coefficient"] == 0).any() and math.isnan(
        result.at["intercept", "place"]
    )


def test_boosted_trees_validation_auc_is_comparable_to_linear_model(spark, small_dir):
    scored = to_pandas(queries.lead_boosted_classifier(spark, small_dir), "id")
    holdout = scored[scored["split"] == "validation"]
    linear_scores = reference_scores(small_dir)
    assert scored.index.equals(linear_scores.index) and len(holdout) == math.ceil(
        3 * len(scored) / 10
    )
    assert scored["scoring"].between(0, 1).all()
    linear_auc = brute_force.auc(holdout["compra"], linear_scores[holdout.index])
    assert brute_force.auc(holdout["compra"], holdout["scoring"]) > linear_auc - 0.02
    assert holdout["scoring"].mean() == pytest.approx(
        holdout["compra"].mean(), abs=0.03
    )


def test_tuning_ranks_all_candidates_and_validates_best(spark, small_dir):
    results = to_pandas(queries.lead_tune(spark, small_dir))
    grid = {
        (penalty, c)
        for penalty in ("l1", "l2", "elasticnet")
        for c in (0.25, 0.5, 0.75, 1)
    } | {("none", 0)}
    assert sorted(zip(results["penalty"], results["c"])) == sorted(grid)
    assert (
        results["auc_rank"].tolist()
        == results["mean_auc"].rank(method="min", ascending=False).tolist()
    )
    [best] = results.dropna(subset="validation_auc").itertuples()
    x, y = load_features_and_labels(small_dir, REDUNDANT_VARIABLES)
    full_data_auc = brute_force.auc(
        y,
        brute_force.logistic_scores(
            x, brute_force.fit_logistic_regression(x.to_numpy(), y, l1=1)
        ),
    )
    assert best.auc_rank == 1 and best.validation_auc == pytest.approx(
        full_data_auc, abs=0.03
    )
    assert results["mean_auc"].to_numpy() == pytest.approx(full_data_auc, abs=0.03)
    assert results["std_auc"].between(0, 0.05, inclusive="neither").all()


def test_permutation_importance_matches_explicit_permutations(spark, data_dir):
    result = to_pandas(queries.lead_permutation_importance(spark, data_dir), "variable")
    leads = defined_table(data_dir, "contactable_leads")
    score = load_scorer(spark, table_path(data_dir, MODEL_TERMS))
    base_auc = (
        run_reference_query(data_dir, "lead_roc_auc")
        .set_index("cohort")
        .at["all", "auc"]
    )
    assert sorted(result.index) == sorted(PREDICTORS) and result[
        "auc"
    ].to_numpy() == pytest.approx(base_auc, abs=1e-9)

    rng = np.random.default_rng(0)
    replicated = leads.select([*PREDICTORS, "compra"]).take(
        np.tile(np.arange(len(leads)), 1 + 10_000 // len(leads))
    )
    for i, name in enumerate(PREDICTORS):
        permuted = replicated.set_column(
            i, name, replicated[name].take(rng.permutation(len(replicated)))
        )
        scored = to_pandas(
            score(spark.createDataFrame(permuted)).select("compra", "scoring")
        )
        auc_drop = base_auc - brute_force.auc(
            scored["compra"] == 1, scored["scoring"].round(8)
        )
        assert result.at[name, "importancia_per"] == pytest.approx(
            auc_drop, abs=0.002 + 1 / math.sqrt(len(leads))
        )
    ranked = result.reset_index().sort_values(
        ["importancia_per", "variable"], ascending=[False, True]
    )
    assert ranked["ranking_per"].tolist() == list(range(10))


def test_approximate_tier_thresholds_are_near_exact_percentiles(spark, data_dir):
    result = to_pandas(queries.lead_tiers_approx(spark, data_dir), "id")
    scores, n = result["scoring"], len(result)
    assert scores.to_numpy() == pytest.approx(
        run_reference_query(data_dir, "lead_outcomes").sort_values("id")["scoring"],
        abs=1e-12,
    )
    [(cold, medium)] = set(zip(result["cold_cut"], result["medium_cut"]))
    for threshold, quantile in ((cold, 0.7), (medium, 0.8)):
        assert (scores == threshold).any()
        assert (
            (scores < threshold).sum() - 0.001 * n
            <= quantile * n
            <= (scores <= threshold).sum() + 0.001 * n + 1
        )
    assert (
        result["lead_category"]
        == np.select([scores <= cold, scores <= medium], ["Cold", "Medium"], "Hot")
    ).all()


def test_deterministic_split_is_uniform_across_labels_and_ids(spark, data_dir):
    split = to_pandas(queries.lead_train_test_split(spark, data_dir), "id")
    assert split.index.tolist() == sorted(
        run_reference_query(data_dir, "lead_verdicts")["id"]
    )
    half = len(split) // 2
    for subset in [
        split,
        split[:half],
        split[half:],
        *(group for _, group in split.groupby("compra")),
    ]:
        assert abs(
            (subset["split"] == "test").sum() - 0.3 * len(subset)
        ) <= 2 * math.sqrt(len(subset))
