"""Test the scalar SQL expressions against hand-computed values."""

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.functions import credit, demand
from tallycast.functions.numeric import (
    clamp,
    finite,
    min_max_scale,
    round_half_even,
    uniform_draw,
)
from tallycast.functions.sql import row_hash, literal, map_lookup, is_in, total


def eval_expr(spark, expr: str):
    return spark.sql(f"SELECT {expr}").first()[0]


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        (finite("double('nan')"), None),
        (finite("double('-inf')"), None),
        (clamp("-1", 0, 50), 0),
        (clamp("60", 0, 50), 50),
        (clamp("int(NULL)", 0, 50), None),
        (min_max_scale("7", 1, 3), 3.0),
        (min_max_scale("7", 5, 5), 2.0),
        (min_max_scale("0", -2, 2), 0.5),
        (round_half_even("1.015D", 2), 1.01),
        (round_half_even("0.125D", 2), 0.12),
        (is_in("'a'", []), False),
        (map_lookup("'b'", {"a": 1}, "12"), 12),
        (total([str(n) for n in range(1000)]), 499_500),
        (credit.default_flag("'Default'"), 1),
        (credit.default_flag("string(NULL)"), 0),
        (credit.exposure_at_default("600D", "1000D"), 0.6),
        (credit.exposure_at_default("600D", "0D"), None),
        (credit.loss_given_default("150D", "600D"), 0.75),
        (credit.loss_given_default("25D", "0D"), 0.0),
        (credit.loss_given_default("0D", "0D", when_repaid=1), 1.0),
        (credit.expected_loss("1000D", "0.125D", "0.5D", "0.75D"), 46.88),
        (demand.forecast_to_units("2.7D"), 2),
        (demand.forecast_to_units("-3.2D"), 0),
        (demand.forecast_to_units("1e300D"), 2**63 - 1),
    ],
    ids=lambda value: str(value)[:40],
)
def test_expression_returns_expected_value(spark, formula, expected):
    assert eval_expr(spark, formula) == expected


def test_quote_metrics_are_truncated(spark):
    metrics = credit.quote_metrics(
        "1000D", "0.125D", "0.5D", "0.75D", commission_multiple=3
    )
    assert [eval_expr(spark, expr) for expr in metrics.values()] == [
        12,
        50,
        75,
        46,
        138,
    ]


def test_series_name_splits_into_store_and_item(spark):
    parts = demand.split_series_name(demand.format_series_name("'AB_1'", "'TEA_3_090'"))
    assert [eval_expr(spark, expr) for expr in parts.values()] == ["AB_1", "TEA_3_090"]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(), max_size=20), st.lists(st.floats(allow_nan=False), max_size=20)
)
def test_literals_round_trip_through_spark(spark, texts, numbers):
    for values in (
        [*texts, "${env:HOME}", "\\'"],
        [*numbers, math.inf, 5e-324],
        [datetime.date(2024, 2, 29)],
    ):
        assert eval_expr(spark, literal(values)) == values


def test_row_hash_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [
        (None, "a", 0.0),
        ("a", None, 0.0),
        ("", "a", 0.0),
        ("", "a", -0.0),
        ("", "a", None),
    ]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    hashes = [
        bytes(row[0]) for row in df.selectExpr(row_hash(dict(df.dtypes))).collect()
    ]
    assert len(set(hashes)) == 4 and hashes[2] == hashes[3]


def test_uniform_draws_are_uncorrelated_across_purposes_and_seeds(spark):
    base, *others = (
        uniform_draw(["id"], seed, purpose)
        for seed, purpose in [(1, "a"), (1, "b"), (2, "a")]
    )
    stats = (
        spark.range(40_000)
        .selectExpr(f"avg({base})", *(f"corr({base}, {other})" for other in others))
        .first()
    )
    assert list(stats) == pytest.approx([0.5, 0, 0], abs=0.02)
