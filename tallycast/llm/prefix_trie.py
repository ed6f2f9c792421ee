"""Build a prefix trie over conversation turns and measure the tokens saved by prefix sharing.

A prefix is identified by a 128-bit hash of its turns. Sorting conversations by their prefixes makes the members of
each node contiguous, which yields preorder node numbers without traversing the trie.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.centroid_rollup import SMALL_COMPONENT_SIZE, compute_subtree_totals
from tallycast.llm.joins import skew_aware_join
from tallycast.llm.texts import quoted_col
from tallycast.operators.ordering import add_row_numbers, add_running_totals
from tallycast.operators.relational import (
    with_columns,
    broadcast_or_salted_join,
    aggregate_by,
)
from tallycast.sources.storage import materialize

LONG_CONVERSATION = 100_000
TURNS_PER_CHUNK = 1024
IDS_PER_CHUNK = 256

_HASH_LANE_COLS = [f"lane_{lane_idx}" for lane_idx in range(4)]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, represented as three DataFrames.

    ``nodes`` has one row per distinct prefix, including the empty one: ``node`` and ``parent`` (preorder numbers),
    ``depth``, ``conv_id`` (its smallest member), ``parent_conv_id``, ``n_convs``, ``n_children``, and the subtree
    totals ``n_leaves`` and ``saved_tokens``, the cost of the turns eliminated by prefix sharing.
    ``turns`` has the ``role`` and ``text`` of each ``conv_id`` at each ``depth``.
    ``endings`` has the terminal ``node`` of each ``conv_id`` and its ``place``, which increases with id per node.
    """

    nodes: DataFrame
    turns: DataFrame
    endings: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, so shared turns appear only once."""
        return self.nodes.join(self.turns, ["conv_id", "depth"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined conversation ids ending there.

        SHA-256 is sequential, so the ids are sorted and concatenated in parallel chunks, then streamed to the hash.
        """
        chunks = self.endings.selectExpr("*", f"place DIV {IDS_PER_CHUNK} AS chunk")
        ids_expr = (
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
        )
        id_chunks = aggregate_by(chunks, ["node", "chunk"], ids=ids_expr).repartition(
            "node"
        )
        digests = id_chunks.sortWithinPartitions("node", "chunk").mapInArrow(
            _compute_node_digests, "node bigint, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").na.fill(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    cost: str = "length(text)",
    small_component: int = SMALL_COMPONENT_SIZE,
) -> PrefixTrie:
    """Build the trie from a table with one row per turn. ``conversations`` may add ids that have no turns.

    ``cost`` is a SQL expression over ``role`` and ``text`` for a turn's token count. Turns are ordered by
    ``order_col`` (nulls first), then role, then text. A null role or text is treated as empty, a duplicate row counts
    as another turn, rows with a null id are dropped, and other columns are ignored. Empty input yields no nodes.
    """
    role, text = (
        F.coalesce(quoted_col(name).cast("string"), F.lit(""))
        for name in (role_col, text_col)
    )
    rows = turns.select(quoted_col(id_col), quoted_col(order_col), role, text).toDF(
        "conv_id", "turn", "role", "text"
    )
    rows = rows.where("conv_id IS NOT NULL")
    turn_counts = rows.selectExpr("conv_id", "1 AS turns")
    if conversations is not None:
        turn_counts = turn_counts.union(
            conversations.select(quoted_col(id_col), F.lit(0)).na.drop()
        )
    lengths = materialize(aggregate_by(turn_counts, ["conv_id"], length="sum(turns)"))

    hashed_turns = materialize(
        _with_prefix_hashes(rows, lengths).selectExpr("*", f"bigint({cost}) AS cost")
    )
    roots = lengths.selectExpr(
        "conv_id",
        "0L AS depth",
        f"{_prefix_hash_expr(['0'] * len(_HASH_LANE_COLS))} AS prefix",
        "0L AS cost",
    )
    conv_prefixes = hashed_turns.drop("role", "text").unionByName(
        roots, allowMissingColumns=True
    )
    sorted_convs = materialize(_sort_in_trie_order(conv_prefixes))

    conv_prefixes = skew_aware_join(
        conv_prefixes,
        sorted_convs.select("conv_id", "start", "length"),
        ["conv_id"],
        "length",
        shuffle=True,
    )
    prefixes = aggregate_by(
        conv_prefixes,
        ["prefix", "parent_prefix", "depth", "cost"],
        node="min(start + depth)",
        last="max(start + length)",
        conv_id="min(conv_id)",
        n_convs="count(*)",
    )
    tree = materialize(_with_parent_and_child_count(materialize(prefixes)))
    metric_exprs = {
        "n_leaves": "int(n_children = 0)",
        "saved_tokens": "(n_convs - 1) * cost",
    }
    nodes = tree.join(
        compute_subtree_totals(tree, metric_exprs, small_component), "node"
    ).select(
        "node",
        "parent",
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *metric_exprs,
    )
    endings = skew_aware_join(
        sorted_convs,
        tree.select("prefix", "node", "n_convs"),
        ["prefix"],
        "n_convs",
        shuffle=True,
    )
    return PrefixTrie(
        nodes,
        hashed_turns.select("conv_id", "depth", "role", "text"),
        endings.select("conv_id", "node", "place"),
    )


def _with_prefix_hashes(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return each turn with its ``depth``, the hash of the ``prefix`` ending at it, and the parent prefix's hash.

    The hash sums the digests of each turn and its depth, so all three are running totals. Conversations too long
    for a single window partition are range-partitioned across tasks instead.
    """

    def sum_by_window(
        rows: DataFrame, order_cols: Sequence[str], sum_exprs: Mapping[str, str]
    ) -> DataFrame:
        window = f"OVER (PARTITION BY conv_id ORDER BY {', '.join(order_cols)} ROWS UNBOUNDED PRECEDING)"
        return with_columns(
            rows, {name: f"sum({expr}) {window}" for name, expr in sum_exprs.items()}
        )

    def sum_by_range(
        rows: DataFrame, order_cols: Sequence[str], sum_exprs: Mapping[str, str]
    ) -> DataFrame:
        with_row_ids = materialize(
            rows.withColumn("row", F.monotonically_increasing_id())
        )
        return add_running_totals(
            with_row_ids,
            [F.col(name) for name in (*order_cols, "row")],
            sum_exprs,
            ["conv_id"],
        )

    def hash_prefixes(rows: DataFrame, running_sum_fn) -> DataFrame:
        with_depth = running_sum_fn(rows, ["turn", "role", "text"], {"depth": "1"})
        with_digest = with_depth.selectExpr(
            "*", "sha2(concat_ws(':', depth, length(role), role, text), 256) AS digest"
        )
        lane_exprs = {
            lane: f"bigint(conv(substr(digest, {8 * n + 1}, 8), 16, 10)) - {2**31}"
            for n, lane in enumerate(_HASH_LANE_COLS)
        }
        return running_sum_fn(with_digest, ["depth"], lane_exprs).selectExpr(
            *("conv_id", "depth", "role", "text"),
            f"{_prefix_hash_expr(_HASH_LANE_COLS)} AS prefix",
            f"{_prefix_hash_expr([f'{lane} - ({expr})' for lane, expr in lane_exprs.items()])} AS parent_prefix",
        )

    long_conv_ids = lengths.where(f"length > {LONG_CONVERSATION}").select("conv_id")
    if long_conv_ids.isEmpty():
        return hash_prefixes(rows, sum_by_window)
    short_conv_rows, long_conv_rows = (
        broadcast_or_salted_join(rows, long_conv_ids, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    return hash_prefixes(short_conv_rows, sum_by_window).union(
        hash_prefixes(long_conv_rows, sum_by_range)
    )


def _prefix_hash_expr(lanes: Sequence[str]) -> str:
    return f"unhex(md5(concat_ws(':', {', '.join(lanes)})))"


def _sort_in_trie_order(conv_prefixes: DataFrame) -> DataFrame:
    """Return each conversation's ``length``, last ``prefix``, position in prefix order (``place``) and ``start``,
    the total number of prefixes in all preceding conversations.

    The sort key contains the first chunk of prefixes verbatim and replaces each later chunk with its global rank.
    """
    chunks = aggregate_by(
        conv_prefixes.selectExpr("*", f"depth DIV {TURNS_PER_CHUNK} AS chunk"),
        ["conv_id", "chunk"],
        path="sort_array(collect_list(struct(depth, prefix))).prefix",
        length="max(depth)",
    )
    chunks = materialize(chunks.selectExpr("*", "element_at(path, -1) AS prefix"))
    sort_keys = chunks.where("chunk = 0").selectExpr("*", "array(0L) AS ranks")
    tail_chunks = chunks.where("chunk > 0")
    if not tail_chunks.isEmpty():
        distinct_chunks = aggregate_by(
            tail_chunks, ["prefix", "path"], copies="count(*)"
        )
        ranks = materialize(
            add_row_numbers(distinct_chunks, [F.col("path")], "rank").drop("path")
        )
        tails = aggregate_by(
            skew_aware_join(tail_chunks.drop("path"), ranks, ["prefix"], "copies"),
            ["conv_id"],
            tail="sort_array(collect_list(struct(chunk, rank))).rank",
            final="max(struct(length, prefix))",
        )
        final_exprs = {
            name: f"coalesce(final.{name}, {name})" for name in ("length", "prefix")
        }
        sort_keys = with_columns(
            sort_keys.join(tails, "conv_id", "left"), final_exprs | {"ranks": "tail"}
        )
    order_cols = [F.col(name) for name in ("path", "ranks", "conv_id")]
    ranked = add_running_totals(
        sort_keys, order_cols, {"place": "1", "reach": "length + 1"}
    )
    return ranked.selectExpr(
        "conv_id", "length", "prefix", "place", "reach - length - 1 AS start"
    )


def _with_parent_and_child_count(prefixes: DataFrame) -> DataFrame:
    """Add each node's child count, and its parent's node number and smallest conversation id."""
    sibling_counts = aggregate_by(prefixes, ["parent_prefix"], siblings="count(*)")
    parent_lookup = prefixes.selectExpr(
        "prefix AS parent_prefix", "node AS parent", "conv_id AS parent_conv_id"
    )
    parents = materialize(sibling_counts.join(parent_lookup, "parent_prefix"))
    children = skew_aware_join(
        prefixes, parents, ["parent_prefix"], "siblings", "left", shuffle=True
    )
    child_counts = parents.selectExpr("parent AS node", "siblings AS n_children")
    nodes = children.join(child_counts.hint("merge"), "node", "left")
    return nodes.na.fill(0, ["n_children"]).drop("parent_prefix", "siblings")


def _compute_node_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[int, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    for output_rows in batched(
        ((node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))),
        10_000,
    ):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), ["node", "ends_sha256"]
        )
