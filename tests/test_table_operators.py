"""Tests for relational, ordering, quantile, split and time-series operators against pandas and hand-computed results."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.operators import relational, splitting, timeseries
from tallycast.operators.blocks import sum_over_blocks
from tallycast.operators.bounded import collect_bounded, create_local_df
from tallycast.operators.correlation import correlation_matrix
from tallycast.operators.ordering import add_running_totals
from tallycast.operators.quantiles import RankedValue, exact_quantiles, order_statistics
from tallycast.session import get_parallelism
from tests.support import get_final_plan, to_pandas, collect_sorted_tuples

PANEL = timeseries.Panel(("series",), "day")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_series(spark, values):
    return create_local_df(
        spark,
        [("s", day, value) for day, value in enumerate(values)],
        "series string, day int, x bigint",
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_deduplicate_rows_keeps_smallest_key(spark):
    df = create_local_df(spark, [(9, None), (3, None), (5, "")], "id int, `a.b` string")
    assert collect_sorted_tuples(relational.deduplicate_rows(df, "id")) == [
        (3, None),
        (5, ""),
    ]


def test_first_per_group_and_mapped_columns(spark):
    df = create_local_df(
        spark,
        [("a", 1, 0.5), ("a", 2, 0.25), (None, 3, 1.0)],
        "k string, n int, x double",
    )
    numeric_cols, other_cols = relational.columns_by_type(df)
    assert (numeric_cols, other_cols) == (["n", "x"], ["k"])
    doubled_df = relational.map_columns(
        df, numeric_cols, lambda column: f"2 * {column}"
    )
    assert collect_sorted_tuples(
        relational.first_per_group(doubled_df, ["k"], "x")
    ) == [(None, 6, 2.0), ("a", 4, 0.5)]


def test_update_from_matches_on_all_keys_and_can_write_null(spark):
    df = create_local_df(
        spark, [(1, 1, 10), (1, 2, 20), (2, 1, 30)], "a int, b int, x int"
    )
    updates_df = create_local_df(
        spark, [(1, 2, None), (2, 1, 7), (2, 2, 8)], "a int, b int, x int"
    )
    result_df = relational.update_from(df, updates_df, ["a", "b"], "hit")
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 10, False),
        (1, 2, None, True),
        (2, 1, 7, True),
    ]


def test_duplicate_index_spreads_large_groups_across_partitions(spark):
    df = spark.range(1003).selectExpr("IF(id < 1000, NULL, id) AS x")
    indexed_df = relational.add_duplicate_index(df, chunk=64)
    assert collect_sorted_tuples(indexed_df) == [(None, n) for n in range(1000)] + [
        (n, 0) for n in range(1000, 1003)
    ]
    assert get_max_partition_rows(indexed_df) < 400


@pytest.mark.parametrize("how", ["left_anti", "left", "inner"])
def test_salted_join_spreads_skewed_keys_across_partitions(spark, settings, how):
    settings(
        NO_COALESCE_CONF
        | {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
        }
    )
    df = spark.range(6000).selectExpr("IF(id % 3 < 2, id % 3, id) AS key", "id")
    key_counts_df = relational.aggregate_by(
        df.where("key % 2 = 1"), ["key"], n="count(*)"
    )
    joined_df = relational.salted_join(df, key_counts_df, "key", how, spread_by=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(key_counts_df, "key", how)
    )
    assert get_max_partition_rows(joined_df) < 600


@pytest.mark.parametrize("limit", [2, 3])
def test_keys_are_broadcast_only_up_to_the_limit(spark, settings, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    key_filter = relational.KeyFilter(spark.range(3, 6), limit)
    df = spark.range(5)
    assert (
        collect_sorted_tuples(key_filter.touched(df)),
        collect_sorted_tuples(key_filter.untouched(df)),
    ) == ([(3,), (4,)], [(0,), (1,), (2,)])
    assert ("Broadcast" in get_final_plan(key_filter.touched(df))) == (limit == 3)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_running_totals_handle_range_boundaries_and_skewed_values(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 10 = 0, 'small', 'large') AS part",
        "IF(id % 3 = 0, 5, id % 11) AS x",
    )
    totals_df = add_running_totals(
        df, [F.desc("x"), F.asc("id")], {"place": "1", "sum": "x"}, by=["part"]
    )
    pdf = to_pandas(totals_df).sort_values(["x", "id"], ascending=[False, True])
    by_part = pdf.groupby("part")["x"]
    assert pdf["place"].equals(by_part.cumcount() + 1) and pdf["sum"].equals(
        by_part.cumsum()
    )
    assert pdf["sum_total"].equals(by_part.transform("sum"))
    assert "SinglePartition" not in get_final_plan(totals_df)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, -0.0, 1.5]) | st.floats(-1e9, 1e9),
        max_size=30,
    )
)
def test_quantiles_interpolate_like_pandas(spark, values):
    probabilities = [0, 0.25, 0.5, 0.7, 1]
    actual = exact_quantiles(
        create_local_df(spark, zip(values), "x double"), {"x": "x"}, probabilities
    )["x"]
    expected = pd.Series(values, dtype=float).quantile(probabilities)
    assert np.array(actual, dtype=float) == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )


@pytest.mark.parametrize("max_listed", [0, 10**6])
def test_order_statistics_are_exact_regardless_of_collect_limit(spark, max_listed):
    variables = {
        "spread": "xxhash64(id) / 1e6",
        "crowded": "IF(id % 3 = 0, 0.5D, sin(id))",
        "tight": "1e9 + id * 1e-6",
    }
    df = spark.range(300_000, numPartitions=16)
    ranks = [0, 1, 77_777, 150_000, 200_000, 299_999]
    actual = order_statistics(df, variables, lambda *_: ranks, max_listed)
    for name, expr in variables.items():
        values = np.sort(to_pandas(df.selectExpr(f"{expr} AS x"))["x"])
        assert actual[name].extremes == (values[0], values[-1])
        for rank in ranks:
            assert actual[name].at[rank] == RankedValue(
                values[rank],
                (values < values[rank]).sum(),
                (values == values[rank]).sum(),
            )


@pytest.mark.parametrize(
    ("n", "rounding", "held"),
    [(0, round, 0), (1, round, 0), (15, round, 4), (25, round, 8), (10, math.ceil, 3)],
)
def test_exact_split_returns_expected_validation_size(spark, n, rounding, held):
    split_df = splitting.exact_split(spark.range(n), ["id"], rounding=rounding)
    assert split_df.where("split = 'validation'").count() == held


def test_exact_split_retries_on_tied_draws(spark, monkeypatch):
    original_draw = splitting.uniform_draw

    def draw_with_initial_ties(keys, seed, purpose):
        return (
            f"floor({original_draw(keys, seed, purpose)} * 4)"
            if seed == 0
            else original_draw(keys, seed, purpose)
        )

    monkeypatch.setattr(splitting, "uniform_draw", draw_with_initial_ties)
    assert (
        splitting.exact_split(spark.range(1000), ["id"], seed=0)
        .where("split = 'validation'")
        .count()
        == 300
    )


def test_exact_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique keys"):
        splitting.exact_split(spark.range(10).selectExpr("1 AS id"), ["id"])


def test_stable_split_preserves_assignments_as_table_grows(spark):
    larger_split_df = splitting.stable_split(spark.range(5000, numPartitions=7), ["id"])
    assert collect_sorted_tuples(
        splitting.stable_split(spark.range(100), ["id"])
    ) == collect_sorted_tuples(larger_split_df.where("id < 100"))


def test_stratified_folds_are_balanced_within_each_class(spark):
    folds_df = splitting.assign_stratified_folds(
        spark.range(100), ["id"], "id < 10", folds=3
    )
    counts = to_pandas(
        folds_df.groupBy(F.expr("id < 10 AS positive"), "fold").count(),
        ["positive", "fold"],
    )["count"]
    assert counts.tolist() == [30, 30, 30, 3, 3, 4]


def test_sum_over_blocks_tree_aggregates_partial_sums(spark):
    df = spark.range(1000, numPartitions=40).selectExpr("array(double(id), 1D) AS pair")
    assert sum_over_blocks(df, lambda block: block.sum(axis=0), (2,)).tolist() == [
        499_500,
        1000,
    ]


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    variables = {
        "far": "1e12 + id % 17",
        "gappy": "IF(id % 4 = 0, NULL, id % 17 + id % 5)",
        "flat": "0.1D",
        "none": "NULL",
    }
    df = spark.range(500)
    pdf = to_pandas(
        df.selectExpr(
            *(f"double({expr}) AS {name}" for name, expr in variables.items())
        )
    )
    expected = (pdf - pdf.min()).corr().to_numpy()
    assert correlation_matrix(df, variables) == pytest.approx(expected, nan_ok=True)


def test_zero_runs_count_rows_and_end_at_null(spark):
    df = make_series(spark, [0, 0, 0, 0, 5, 0, None, 0, 0, 0])
    flags = to_pandas(timeseries.zero_run_flags(df, PANEL, "x", [3], "out"), "day")[
        "out_3"
    ]
    assert flags.tolist() == [0, 0, 1, 1, 0, 0, 0, 0, 0, 1]
    runs = collect_sorted_tuples(timeseries.zero_runs(df, PANEL, "x", min_length=1))
    assert runs == [("s", 0, 3, 4, False), ("s", 5, 5, 1, False), ("s", 7, 9, 3, True)]


@pytest.mark.parametrize("name", ["mean", "median", "std"])
def test_rolling_statistics_match_pandas(spark, name):
    statistic = (
        timeseries.numpy_statistic(np.std)
        if name == "std"
        else getattr(timeseries, name)
    )
    values = [2, 4, 9, 1, None, 3, -1, 8, 8, 0]
    actual = to_pandas(
        timeseries.rolling(make_series(spark, values), PANEL, "x", statistic, [2, 3]),
        "day",
    )
    for window_size in (2, 3):
        expected = (
            pd.Series(values, dtype=float)
            .shift()
            .rolling(window_size)
            .apply(getattr(np, name), raw=True)
        )
        assert actual[f"x_{name}_{window_size}"].to_numpy() == pytest.approx(
            expected.to_numpy(), nan_ok=True
        )


@pytest.mark.parametrize("max_listed", [0, 10])
def test_skewed_series_is_preaggregated_before_window(spark, monkeypatch, max_listed):
    monkeypatch.setattr(timeseries, "_MAX_CROWDED_SERIES", max_listed)
    df = spark.range(30_100).selectExpr(
        "IF(id < 100, 'calm', 'crowded') AS series", "id % 50 AS day"
    )
    deduplicated_df = timeseries.deduplicate_panel(df, PANEL)
    assert collect_sorted_tuples(deduplicated_df) == [
        (series, day) for series in ("calm", "crowded") for day in range(50)
    ]
    assert "HashAggregate" in get_final_plan(deduplicated_df)
    assert "HashAggregate" not in get_final_plan(
        timeseries.deduplicate_panel(df.where("series = 'calm'"), PANEL)
    )


def test_coalesce_by_size_limits_input_bytes_per_task(spark):
    df = spark.range(10_000, numPartitions=1000)
    lookup_df = F.broadcast(spark.range(100))
    assert relational.coalesce_by_size(
        df
    ).rdd.getNumPartitions() == 2 * get_parallelism(spark)
    # The two inputs total 10,100 rows of 8 bytes each.
    assert (
        relational.coalesce_by_size(
            df.join(lookup_df, "id"), max_task_bytes=160
        ).rdd.getNumPartitions()
        == 505
    )
