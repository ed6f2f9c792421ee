"""Tests that joining separately stored feature blocks matches a full outer join and needs no shuffle."""

import pytest

from tallycast.operators.bounded import create_local_df
from tallycast.plans.leads import jobs
from tallycast.sources.feature_blocks import FeatureBlocks
from tallycast.sources.schemas import LEAD_SEGMENTS, LEADS
from tallycast.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    defined_table,
    get_final_plan,
    forbid_calls,
    collect_sorted_tuples,
)

KEY = ["client", "loan"]


def make_feature_block(spark, start: int, end: int, feature_expr: str):
    return spark.range(start, end).selectExpr(
        "id DIV 3 AS client", "string(id % 3) AS loan", f"{feature_expr}"
    )


def test_blocks_with_composite_key_join_in_any_order_without_shuffle(spark, tmp_path):
    block_dfs = {
        "a": make_feature_block(spark, 0, 500, "id AS `x y`"),
        "b": make_feature_block(spark, 300, 900, "int(NULL) AS gap"),
        "none": make_feature_block(spark, 0, 0, "array(id) AS list"),
        "c": make_feature_block(spark, 850, 2000, "-id AS z"),
    }
    for name, df in block_dfs.items():
        FeatureBlocks(spark, f"{tmp_path}/it's here", KEY, buckets=5).store(name, df)
    for join_order in (["a", "b", "none", "c"], ["c", "a"], ["none", "b"]):
        joined_df, expected_df = (
            FeatureBlocks(spark, f"{tmp_path}/it's here").join(join_order),
            block_dfs[join_order[0]],
        )
        for name in join_order[1:]:
            expected_df = expected_df.join(block_dfs[name], KEY, "full")
        keys_by_block = {
            name: set(collect_sorted_tuples(block_dfs[name].select(KEY)))
            for name in join_order
        }
        assert collect_sorted_tuples(joined_df) == [
            (*row, [name for name in join_order if row[:2] not in keys_by_block[name]])
            for row in collect_sorted_tuples(expected_df)
        ]
        assert "Exchange" not in get_final_plan(joined_df)
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_store_rejects_duplicate_or_null_keys_and_preserves_existing_block(
    spark, tmp_path, ids
):
    blocks = FeatureBlocks(spark, str(tmp_path), ["id"], buckets=2)
    blocks.store("a", create_local_df(spark, [(7,)], "id int"))
    with pytest.raises(Exception, match="block a has a null or repeated key"):
        blocks.store("a", create_local_df(spark, zip(ids), "id int"))
    assert collect_sorted_tuples(blocks.read("a")) == [(7,)]


def test_invalid_usage_raises_descriptive_errors(spark, tmp_path):
    blocks = FeatureBlocks(spark, str(tmp_path), KEY, buckets=2)
    for name in "ab":
        blocks.store(name, make_feature_block(spark, 0, 3, "id AS x"))
    with pytest.raises(ValueError, match="several blocks have the columns"):
        blocks.join(["a", "b"])
    with pytest.raises(FileNotFoundError, match="no block c"):
        blocks.join(["a", "c"])
    with pytest.raises(ValueError, match="have the key client, loan"):
        FeatureBlocks(spark, str(tmp_path), ["loan"])
    with pytest.raises(ValueError, match="name must be"):
        blocks.has("../elsewhere")


def test_rebuilding_one_lead_block_leaves_others_unchanged(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    leads_path = table_path(awkward_dir, LEADS)
    jobs.build_feature_blocks(
        spark, leads_path, table_path(empty_dir, LEAD_SEGMENTS), str(tmp_path)
    )
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("[ln]*/*")
    }
    forbid_calls(monkeypatch, jobs, "encoded_blocks")
    joined_df = jobs.build_feature_blocks(
        spark,
        leads_path,
        table_path(awkward_dir, LEAD_SEGMENTS),
        str(tmp_path),
        ["segment"],
    )
    assert_same_rows(joined_df, defined_table(awkward_dir, "lead_feature_blocks"))
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("[ln]*/*")
    }
    assert "Exchange" not in get_final_plan(joined_df)
