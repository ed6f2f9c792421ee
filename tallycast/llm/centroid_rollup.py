"""Subtree aggregation over a forest using centroid decomposition.

Each iteration finds the centroid of every component, sums the centroid's subtree within that component, and adds the
sum to every node on the path from the centroid to the component's root. Removing the centroid leaves components of at
most half the size. Each node's amount is therefore added to each of its ancestors exactly once, in the iteration that
first separates the two. The number of iterations is logarithmic in the forest's size, regardless of depth or fan-out.
"""

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.sql import alias_expressions, quoted
from tallycast.llm.joins import skew_aware_join
from tallycast.operators.relational import with_columns, aggregate_by
from tallycast.sources.storage import materialize

SMALL_COMPONENT_SIZE = 2048

_IS_CENTROID_DESCENDANT = "node BETWEEN centroid.node AND centroid.last"
_IS_CENTROID_ANCESTOR = "centroid.node BETWEEN node AND last"


def compute_subtree_totals(
    forest: DataFrame, amounts: Mapping[str, str], small: int = SMALL_COMPONENT_SIZE
) -> DataFrame:
    """Sum each amount over the subtree of every ``node`` in a materialized forest.

    ``amounts`` maps output column names to integer SQL expressions. Nodes are numbered in preorder, with gaps allowed.
    ``parent`` is null for a root. A subtree spans the range from ``node`` to ``last``, and its size is the length of
    that range. Components larger than ``small`` are split with joins and aggregations; the rest run the same algorithm
    locally within tasks. Null amounts are treated as 0, and an empty forest returns no rows.
    """
    amount_exprs = {
        f"amount_{i}": f"coalesce(bigint({amount}), 0)"
        for i, amount in enumerate(amounts.values())
    }
    sum_exprs = {name: f"sum({name})" for name in amount_exprs}
    block_size = max(
        small, math.isqrt(forest.selectExpr("max(last) - min(node)").first()[0] or 0)
    )
    nodes = forest.selectExpr(
        "node",
        "last",
        "parent",
        "last - node + 1 AS size",
        *alias_expressions(amount_exprs),
        "0L AS component",
    )
    pending = materialize(_regrouped(nodes, "parent IS NULL", block_size))

    partial_totals, small_components = [], []
    while True:
        small_components.append(pending.where(f"whole <= {small}"))
        large_components = pending.where(f"whole > {small}")
        # Nodes whose subtree covers more than half of a component form a path from its root to the centroid.
        heavy_nodes = large_components.where("2 * size > whole")
        centroids = aggregate_by(
            heavy_nodes,
            ["component"],
            centroid="max(struct(node, last, size))",
            crowd="max(whole)",
        )
        if (centroids := materialize(centroids)).isEmpty():
            break
        with_centroid = skew_aware_join(
            large_components, centroids, ["component"], "crowd"
        )
        descendants = with_centroid.where(_IS_CENTROID_DESCENDANT)
        ancestors = with_centroid.where(_IS_CENTROID_ANCESTOR).select(
            "component", "node"
        )
        totals = materialize(
            aggregate_by(descendants, ["component", "crowd"], **sum_exprs)
        )
        partial_totals.append(
            skew_aware_join(ancestors, totals, ["component"], "crowd").select(
                "node", *amount_exprs
            )
        )

        size_updates = {
            "size": f"size - IF({_IS_CENTROID_ANCESTOR}, centroid.size, 0)",
            "whole": "whole - centroid.size",
        }
        parent_components = with_columns(
            with_centroid.where(f"NOT {_IS_CENTROID_DESCENDANT}"), size_updates
        )
        child_components = _regrouped(
            descendants.where("node <> centroid.node"),
            "parent = centroid.node",
            block_size,
        )
        pending = materialize(
            parent_components.unionByName(child_components).select(*pending.columns)
        )

    component_batches = reduce(DataFrame.union, small_components).groupBy(
        F.expr(f"component DIV {small}")
    )
    partial_totals.append(
        component_batches.applyInArrow(
            _rollup_small_components, pending.select("node", *amount_exprs).schema
        )
    )
    totals = aggregate_by(
        reduce(DataFrame.union, partial_totals), ["node"], **sum_exprs
    )
    return totals.selectExpr(
        "node",
        *(
            f"{name} AS {quoted(output_name)}"
            for name, output_name in zip(amount_exprs, amounts)
        ),
    )


def _regrouped(rows: DataFrame, is_top: str, block: int) -> DataFrame:
    """Reassign each node's ``component`` to its new root, and set ``whole`` to that root's subtree size.

    Roots are the rows matching ``is_top``, and a node belongs to the last root before it in preorder. Each root is
    replicated to every block of node ids that its subtree spans, so a window partitioned by block can forward-fill
    it, even when a node has millions of children.
    """
    nodes = with_columns(
        rows,
        {
            "top": f"IF({is_top}, struct(node, size), NULL)",
            "block": f"floor(node / {block})",
        },
    )
    spanning_roots = nodes.where(f"top IS NOT NULL AND floor(last / {block}) > block")
    spanned_blocks_expr = (
        f"explode(sequence(block + 1, floor(last / {block}))) AS block"
    )
    with_replicas = nodes.unionByName(
        spanning_roots.selectExpr("component", "node", "top", spanned_blocks_expr),
        allowMissingColumns=True,
    )
    forward_fill_expr = "last(top, true) OVER (PARTITION BY component, block ORDER BY node ROWS UNBOUNDED PRECEDING)"
    with_root = with_columns(with_replicas, {"top": forward_fill_expr}).where(
        "size IS NOT NULL"
    )
    return with_columns(with_root, {"component": "top.node", "whole": "top.size"}).drop(
        "top", "block"
    )


def _rollup_small_components(components: pa.Table) -> pa.Table:
    """Run all remaining iterations on a batch of small components. Nodes are indexed by their preorder position."""
    rows = components.sort_by("node")
    amount_cols = [name for name in rows.column_names if name.startswith("amount_")]
    node, last, size = (
        rows[name].to_numpy().copy() for name in ("node", "last", "size")
    )
    parent = rows["parent"].fill_null(0).to_numpy()
    root = np.searchsorted(node, rows["component"].to_numpy())
    amounts = np.column_stack([rows[name].to_numpy() for name in amount_cols])
    totals = np.zeros_like(amounts)
    active = np.arange(len(node))
    while len(active):
        heavy_nodes = active[2 * size[active] > size[root[active]]]
        centroid_by_root = np.zeros_like(root)
        np.maximum.at(centroid_by_root, root[heavy_nodes], heavy_nodes)
        centroid = centroid_by_root[root]
        is_descendant = (node[centroid] <= node) & (node <= last[centroid])
        is_ancestor = (node <= node[centroid]) & (node[centroid] <= last)
        descendants = active[is_descendant[active]]
        ancestors = active[is_ancestor[active]]

        subtree_sums = np.zeros_like(amounts)
        np.add.at(subtree_sums, centroid[descendants], amounts[descendants])
        totals[ancestors] += subtree_sums[centroid[ancestors]]
        size[ancestors] -= size[centroid[ancestors]]

        strict_descendants = descendants[descendants != centroid[descendants]]
        strict_descendants = strict_descendants[
            np.argsort(centroid[strict_descendants], kind="stable")
        ]
        is_child = parent[strict_descendants] == node[centroid[strict_descendants]]
        root[strict_descendants] = strict_descendants[is_child][np.cumsum(is_child) - 1]
        active = active[active != centroid[active]]
    return pa.table([node, *np.ascontiguousarray(totals.T)], ["node", *amount_cols])
