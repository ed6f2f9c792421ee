"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallycast.plans.leads import queries as leads
from tallycast.plans.loans import queries as loans
from tallycast.plans.sales import queries as sales
from tests.support import get_final_plan

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 2000,
}


@pytest.mark.parametrize(
    "query",
    [
        leads.lead_exclusions,
        leads.lead_feature_blocks,
        leads.lead_roc_auc,
        leads.lead_gain_lift,
        leads.lead_call_list,
        loans.loan_value_counts,
        loans.loan_density_curves,
        sales.sales_rolling_custom,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, tiny_dir, settings, query
):
    settings(LARGE_SCALE_CONF)
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow",
        get_final_plan(query(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_features,
        sales.sales_target_encoding,
        sales.sales_smoothed_demand,
    ],
)
def test_sales_history_is_shuffled_and_sorted_once(spark, tiny_dir, settings, query):
    settings(LARGE_SCALE_CONF)
    plan_above_scan, _ = get_final_plan(query(spark, tiny_dir)).split(
        "daily_sales.parquet"
    )
    assert (
        plan_above_scan.count("Exchange") == 1
        and len(re.findall(r"Sort \[.*date#", plan_above_scan)) == 1
    )


def test_lead_scoring_scans_and_shuffles_once_and_pushes_down_opt_out_filter(
    spark, tiny_dir, settings
):
    settings(LARGE_SCALE_CONF)
    plan = get_final_plan(leads.lead_score(spark, tiny_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "Not(EqualNullSafe(no_llamar,Yes))" in plan


def test_upsert_reads_unchanged_rows_without_shuffle(spark, tiny_dir, settings):
    settings(LARGE_SCALE_CONF)
    plan_above_first_scan = get_final_plan(sales.sales_upsert(spark, tiny_dir)).split(
        "FileScan"
    )[0]
    assert (
        "LeftAnti" in plan_above_first_scan and "Exchange" not in plan_above_first_scan
    )


def test_scan_prunes_unused_columns(spark, tiny_dir, settings):
    settings(LARGE_SCALE_CONF)
    plan = get_final_plan(sales.sales_stock_out_flags(spark, tiny_dir))
    assert (
        "ReadSchema: struct<date:date,store_id:string,item_id:string,sales:bigint>"
        in plan
    )


def test_call_list_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*100, Partial",
        get_final_plan(leads.lead_call_list(spark, small_dir)),
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (loans.loan_clean, "GreaterThan(ingresos,300000.0)"),
        (loans.loan_income_cap_rejects, "GreaterThan(ingresos,300000.0)"),
        (loans.loan_default_rate, "GreaterThan(ingresos,300000.0)"),
        (loans.loan_outliers, "GreaterThan(dti,"),
        (loans.loan_outlier_counts, "LessThan(principal,"),
    ],
)
def test_numeric_range_filters_are_pushed_down(
    spark, tiny_dir, settings, query, pushed
):
    settings(LARGE_SCALE_CONF)
    assert pushed in " ".join(
        re.findall(r"PushedFilters: \[.*?\]", get_final_plan(query(spark, tiny_dir)))
    )
