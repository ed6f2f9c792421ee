"""Prefix trie and subtree rollup tests. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import centroid_rollup, prefix_trie
from tallycast.llm.centroid_rollup import compute_subtree_totals
from tallycast.llm.prefix_trie import build_prefix_trie
from tallycast.operators.bounded import create_local_df
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def make_forest(backtrack_steps: list[int]) -> list[tuple]:
    """Build (node, last descendant, parent, amount) rows with preorder IDs spaced three apart.

    Each backtrack step is the number of levels to go up from the previous node to reach the new node's parent.
    """
    path, parents, last_descendant = [], {}, {}
    for node, levels_up in zip(
        range(-30, 3 * len(backtrack_steps), 3), backtrack_steps
    ):
        path = path[: max(len(path) - levels_up, 0)]
        parents[node] = path[-1] if path else None
        path.append(node)
        last_descendant.update(dict.fromkeys(path, node))
    return [
        (node, last_descendant[node], parent, node * node % 17 - 5)
        for node, parent in parents.items()
    ]


def reference_totals(nodes: list[tuple]) -> list[tuple]:
    parents = {node: parent for node, _, parent, _ in nodes}
    totals = defaultdict(int)
    for node, *_, amount in nodes:
        while node is not None:
            totals[node] += amount
            node = parents[node]
    return sorted(totals.items())


def reference_conversations(
    rows: list[tuple], extra_ids: tuple = ()
) -> dict[int, tuple]:
    conversations = dict.fromkeys(extra_ids, ())
    normalized = [
        (key, -math.inf if turn is None else turn, role or "", text or "")
        for key, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    return conversations


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = {
        prefix: sum(other[:-1] == prefix for other in ids_by_prefix if other)
        for prefix in ids_by_prefix
    }
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == prefix
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        n_leaves = sum(not child_counts[other] for other in subtree)
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                child_counts[prefix],
                n_leaves,
                saved_tokens,
                digest,
            )
        )
    return sorted(nodes)


def make_chat_turns() -> list[tuple]:
    rng = random.Random(0)
    texts = ["hi", "hi", "hi", "🙂 é", "", None]
    rows = [
        (conv_id, 10 * turn, rng.choice(["user"] * 8 + [None]), rng.choice(texts))
        for conv_id in range(-5, 110)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [
        (conv_id, turn, "user", "same")
        for conv_id in range(1000, 1150)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", f"step {turn // conv_id}")
        for conv_id in (131, 140, 500)
        for turn in range(150)
    ]
    rows += [
        (200, 1, "b", "tie"),
        (200, 1, "a", "tie"),
        (200, None, "z", "first"),
        *[(201, 0, "user", "hi")] * 2,
    ]
    return rows + [
        (202, 0, "a:b", "c"),
        (203, 0, "a", "b:c"),
        (None, 0, "user", "hi"),
        (204, 0, "user", "x" * 10**6),
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, 5]), min_size=1, max_size=80))
def test_small_component_rollup_matches_reference(backtrack_steps):
    nodes = make_forest(backtrack_steps)
    node_ids, last_ids, parent_ids, amounts = map(list, zip(*nodes))
    root_ids = [
        max(root for root, _, parent, _ in nodes if parent is None and root <= node)
        for node in node_ids
    ]
    sizes = [end - start + 1 for start, end in zip(node_ids, last_ids)]
    columns = {
        "node": node_ids,
        "last": last_ids,
        "parent": pa.array(parent_ids, pa.int64()),
        "size": sizes,
        "component": root_ids,
    }
    actual = centroid_rollup._rollup_small_components(
        pa.table(columns | {"amount_0": amounts})
    )
    assert list(zip(*actual.to_pydict().values())) == reference_totals(nodes)


def test_deep_and_wide_forest_rolls_up_in_logarithmic_iterations(spark, monkeypatch):
    nodes = make_forest(
        [0] * 400 + [1] * 200 + [999] + random.Random(0).choices([0, 0, 0, 1, 3], k=300)
    )
    monkeypatch.setattr(
        centroid_rollup,
        "_regrouped",
        regroup_spy := Mock(wraps=centroid_rollup._regrouped),
    )
    nodes_df = create_local_df(
        spark, nodes, "node bigint, last bigint, parent bigint, size int"
    )
    assert collect_sorted_tuples(
        compute_subtree_totals(nodes_df, {"total": "size"}, small=64)
    ) == reference_totals(nodes)
    assert 3 <= regroup_spy.call_count - 1 <= math.ceil(math.log2(1800 / 64))


@pytest.mark.parametrize("is_large", [False, True])
def test_trie_matches_brute_force_reference(spark, monkeypatch, is_large):
    if is_large:
        for name, size in {
            "LONG_CONVERSATION": 6,
            "TURNS_PER_CHUNK": 3,
            "IDS_PER_CHUNK": 4,
        }.items():
            monkeypatch.setattr(prefix_trie, name, size)
    turns_df = add_conflicting_columns(
        create_local_df(spark, make_chat_turns(), TURN_SCHEMA).repartition(3),
        ["depth", "node", "prefix", "cost"],
    )
    extra_ids_df = create_local_df(
        spark, [(900,), (30,), (None,), (-900,)], "conv_id bigint"
    )
    trie = build_prefix_trie(
        turns_df, extra_ids_df, small_component=300 if is_large else 2048
    )
    expected = reference_trie(reference_conversations(make_chat_turns(), (900, -900)))
    assert (
        collect_sorted_tuples(trie.with_ending_digests().select(NODE_COLUMNS))
        == expected
    )


def test_conversations_round_trip_through_trie(spark):
    trie = build_prefix_trie(
        create_local_df(spark, make_chat_turns(), TURN_SCHEMA), cost="1"
    )
    nodes = {row.node: row for row in trie.with_turns().collect()}
    restored = defaultdict(tuple)
    for conv_id, node, _ in trie.endings.collect():
        while nodes[node].depth:
            restored[conv_id], node = (
                (nodes[node].role, nodes[node].text),
                *restored[conv_id],
            ), nodes[node].parent
    assert restored == reference_conversations(make_chat_turns())
    assert nodes[0].saved_tokens == sum(map(len, restored.values())) - (len(nodes) - 1)


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_prefix_trie(create_local_df(spark, [], TURN_SCHEMA))
        .with_ending_digests()
        .isEmpty()
    )
