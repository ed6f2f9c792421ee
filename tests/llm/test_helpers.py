import random

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import bloom, joins
from tallycast.llm.components import connected_components
from tallycast.llm.filtering import keep_representatives, exclude_ids
from tallycast.llm.sampling import bounded_sample
from tallycast.llm.texts import (
    plain_words,
    rolling_hashes,
    split_on_whitespace,
    iter_text_blocks,
)
from tallycast.operators import relational
from tallycast.operators.bounded import create_local_df
from tests.llm.support import reference_connected_components, add_conflicting_columns
from tests.support import get_final_plan, collect_sorted_tuples


def test_whitespace_and_plain_word_tokenization():
    text = "It's ÉTÉ—“now”\x0b42\u00a0km".encode()
    assert split_on_whitespace(text) == [
        b"it's",
        "ÉtÉ—“now”".encode(),
        "42\u00a0km".encode(),
    ]
    assert plain_words(text) == [b"it", b"s", "été".encode(), b"now", b"42", b"km"]
    assert plain_words(b"cut \xc3 short") == [b"cut", b"short"]


def test_text_blocks_preserve_order_and_never_split_texts():
    texts = [b"a" * size for size in (0, 3, 50, 0, 4, 4, 4, 0)]
    blocks = list(iter_text_blocks(pa.array(texts), 10))
    assert len(blocks) > 2 and sum(blocks, []) == texts


def test_rolling_hashes_depend_only_on_window_contents():
    hashes = rolling_hashes(np.array([7, 8, 9, 1, 7, 8, 9, 8, 7], np.uint64), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6
    assert len(rolling_hashes(np.array([7, 8], np.uint64), 5)) == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    bits = np.zeros(10_000 * 12 // 64, np.uint64)
    bloom.insert(bits, np.arange(10_000, dtype=np.uint64))
    is_member = bloom.contains(bits, np.arange(60_000, dtype=np.uint64))
    assert is_member[:10_000].all() and is_member[10_000:].mean() < 0.015


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    chain = random.Random(1).sample(range(-200, 200), 400)
    edges = list(zip(chain, chain[1:])) + [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [(leaf, 3000) for leaf in range(2000, 2200)] + [
        (5000, 5000),
        (6000, 6001),
        (6001, 6000),
        (None, 7),
    ]
    actual_df = connected_components(
        create_local_df(spark, edges, "node bigint, root bigint"), links_per_task=150
    )
    expected = reference_connected_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_joins_match_plain_join(spark, monkeypatch, how):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 5 THEN id % 50 END AS key"
    )
    lookup_df = df.where("key < 40").groupBy("key").count()
    expected = collect_sorted_tuples(df.join(lookup_df, "key", how))
    assert (
        collect_sorted_tuples(
            joins.skew_aware_join(df, lookup_df, ["key"], "count", how)
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            relational.broadcast_or_salted_join(df, lookup_df, "key", how)
        )
        == expected
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    salted_df = relational.broadcast_or_salted_join(df, lookup_df, "key", how)
    assert collect_sorted_tuples(salted_df) == expected and "_salt" in get_final_plan(
        salted_df
    )


def test_oversized_lookup_is_not_broadcast_despite_small_file_size(
    spark, monkeypatch, tmp_path
):
    spark.range(5000).selectExpr("id AS key", "1L AS count").write.parquet(
        f"{tmp_path}/side"
    )
    df = spark.range(9000).selectExpr("id AS key")
    lookup_df = spark.read.parquet(f"{tmp_path}/side")
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_final_plan(
        relational.broadcast_or_salted_join(df, lookup_df, "key")
    )
    assert "SortMergeJoin" in get_final_plan(
        joins.skew_aware_join(df, lookup_df, ["key"], "count", shuffle=True)
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(6000).selectExpr(
        "IF(id % 3 = 1, 1, id) AS id", "IF(id % 30 = 0, 'rare', 'usual') AS kind"
    )
    sample = collect_sorted_tuples(
        bounded_sample(df, "id", 100, seed=0, evenly_by="kind")
    )
    assert (
        len(set(sample)) == 100
        and 35 <= sum(kind == "rare" for _, kind in sample) <= 65
    )
    assert (
        collect_sorted_tuples(
            bounded_sample(df.repartition(5), "id", 100, seed=0, evenly_by="kind")
        )
        == sample
    )
    assert bounded_sample(df, "id", 5000, seed=0).count() == 4001


@pytest.mark.parametrize("limit", [relational.MAX_BROADCAST_BYTES, 0])
def test_id_filters_preserve_columns_and_handle_duplicate_ids(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    groups_df = create_local_df(
        spark,
        [(1, True), (1, True), (2, False), (3, True), (None, False)],
        "doc_id bigint, kept boolean",
    )
    docs = add_conflicting_columns(
        groups_df.select("doc_id"), ["key", "row", "kept", "_salt", "a.b"]
    )
    deduped_df = keep_representatives(docs, groups_df)
    assert deduped_df.columns == docs.columns and [
        row[0] for row in collect_sorted_tuples(deduped_df)
    ] == [1, 3]
    assert [
        row[0]
        for row in collect_sorted_tuples(exclude_ids(docs, groups_df.where("NOT kept")))
    ] == [1, 1, 3]
