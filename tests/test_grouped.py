"""Test per-group user-defined functions against pandas and plain Python reference implementations."""

import math
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycast.operators import grouped
from tallycast.operators.bounded import create_local_df
from tallycast.operators.grouped import (
    apply_per_group,
    exponential_smoothing,
    transform_per_group,
)
from tallycast.operators.relational import top_n_per_group
from tallycast.plans.sales.demand import fit_decreasing_isotonic
from tests.support import get_final_plan, to_pandas, collect_sorted_tuples

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}
KEYS = ["the.shop", "kind"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    shops = ["a"] * 6 + ["A", "", None, "null"]
    kinds = [2**60, 2**60 + 1, None]
    values = [None, 0, -3, 7, 250]
    records = [
        (rng.choice(shops), rng.choice(kinds), day, rng.choice(values))
        for day in range(900)
    ]
    return create_local_df(
        spark, records, "`the.shop` string, kind bigint, day int, units bigint"
    ).repartition(5)


def group_rows_by_key(df) -> dict[tuple, list]:
    groups = {}
    for row in sorted(df.collect(), key=lambda row: row.day):
        groups.setdefault(row[:2], []).append(row)
    return groups


def test_apply_per_group_matches_pandas_including_null_keys(rows, settings):
    def filter_new_highs(group: pd.DataFrame) -> pd.DataFrame:
        is_new_high = group["units"] > group["units"].fillna(0).cummax().shift()
        return group[is_new_high].assign(size=len(group), ignored="extra")

    settings(SMALL_BATCH_CONF)
    result = apply_per_group(
        rows,
        KEYS,
        filter_new_highs,
        "size bigint, day int, units bigint",
        order_by=["day"],
    )
    pdf = pd.DataFrame(rows.collect(), columns=rows.columns, dtype=object).astype(
        {"units": float}
    )
    pdf["key"] = list(zip(pdf["the.shop"], pdf["kind"]))
    reference = (
        pdf.sort_values("day").groupby(pdf["key"].map(repr)).apply(filter_new_highs)
    )
    expected = [
        (*row.key, row.size, row.day, row.units) for row in reference.itertuples()
    ]
    assert sorted(map(tuple, result.collect()), key=lambda row: row[3]) == sorted(
        expected, key=lambda row: row[3]
    )
    assert {row[0] for row in expected} > {
        None,
        "null",
        "",
    } and "UDTF" in get_final_plan(result)


def test_large_group_is_passed_as_distinct_rows_with_counts(spark):
    def summarize(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seen": [len(group)], "total": [group["n"].sum()]})

    key_expr = "IF(id < 9, double('nan'), IF(id % 2 = 0, 0D, -0D)) AS key"
    skewed_df = spark.range(2_000_000).selectExpr(key_expr, "id % 3 AS x")
    result = apply_per_group(
        skewed_df, ["key"], summarize, "seen int, total bigint", count_as="n"
    )
    assert collect_sorted_tuples(result.drop("key")) == [(3, 9), (3, 1_999_991)]


def test_skewed_group_is_pre_aggregated_by_combiner(spark):
    def get_top_three(batch: pd.DataFrame) -> pd.DataFrame:
        assert len(batch) <= 11_000
        return batch.nlargest(3, "amount")

    skewed_df = spark.range(1_500_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 400) AS key", "id", "xxhash64(id) AS amount"
    )
    result = apply_per_group(
        skewed_df,
        ["key"],
        get_top_three,
        "id bigint, amount bigint",
        combine=get_top_three,
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        top_n_per_group(skewed_df, ["key"], "amount DESC", 3).drop("place")
    )


@pytest.mark.parametrize(
    "combine",
    [
        lambda batch: batch.groupby("_group", as_index=False).sum(),
        lambda batch: batch.dropna(),
        lambda batch: batch[::-1],
    ],
    ids=["subtotals", "some rows", "all rows"],
)
def test_combiner_preserves_result_and_input_order(
    rows, settings, monkeypatch, combine
):
    def compute_cumulative_units(group: pd.DataFrame) -> pd.DataFrame:
        assert group["_group"].is_monotonic_increasing
        totals = group.groupby("_group")["units"].sum()
        return totals[totals != 0].cumsum().reset_index()

    settings(SMALL_BATCH_CONF)
    monkeypatch.setattr(grouped, "_FEW_ROWS", 4)
    weekdays = rows.selectExpr("day % 7 AS _group", "`the.shop`", "units", "kind")
    apply = partial(
        apply_per_group,
        weekdays,
        KEYS,
        compute_cumulative_units,
        "_group int, units bigint",
        ["_group"],
    )
    assert collect_sorted_tuples(apply(combine=combine)) == collect_sorted_tuples(
        apply()
    )


def test_exponential_smoothing_matches_reference_across_batches(rows, settings):
    settings(SMALL_BATCH_CONF)
    result = transform_per_group(
        rows, KEYS, ["day"], exponential_smoothing(0.3), ["units"], "level double"
    )
    assert collect_sorted_tuples(result.drop("level")) == collect_sorted_tuples(rows)
    for group in group_rows_by_key(result).values():
        level = None
        for row in group:
            if row.units is not None:
                level = row.units if level is None else 0.3 * row.units + 0.7 * level
            assert row.level == pytest.approx(level, abs=1e-9)


def test_transform_carries_arbitrary_state_and_respects_batch_size(rows, settings):
    def collect_trailing_days(
        batch: pd.DataFrame, state: list | None
    ) -> tuple[list, list]:
        assert len(batch) <= 16
        days = (state or []) + batch["day"].tolist()
        return [
            days[: end + 1][-20:] for end in range(len(days) - len(batch), len(days))
        ], days[-20:]

    settings(SMALL_BATCH_CONF)
    result = transform_per_group(
        rows, KEYS, ["day"], collect_trailing_days, ["day"], "units array<int>"
    )
    assert result.columns == rows.columns
    for group in group_rows_by_key(result).values():
        assert [row.units for row in group] == [
            [row.day for row in group[: n + 1]][-20:] for n in range(len(group))
        ]


def test_row_count_mismatch_raises_and_empty_input_is_accepted(rows):
    with pytest.raises(Exception, match="gave 0 values"):
        transform_per_group(
            rows, KEYS, ["day"], lambda batch, state: ([], None), ["day"], "x int"
        ).collect()
    assert to_pandas(
        apply_per_group(rows.where("day < 0"), KEYS, lambda group: group, "day int")
    ).empty


@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(1, 9)), max_size=12))
def test_decreasing_isotonic_fit_matches_min_max_formula(points):
    totals, weights = np.array(points, float).reshape(-1, 2).T
    for i, fitted in enumerate(fit_decreasing_isotonic(totals, weights)):
        ends = range(i + 1, len(points) + 1)
        max_means = (
            max(totals[start:end].sum() / weights[start:end].sum() for end in ends)
            for start in range(i + 1)
        )
        assert math.isclose(fitted, min(max_means), abs_tol=1e-12)
