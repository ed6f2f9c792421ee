"""Connected components of an edge list, scaling to arbitrarily large components and long chains."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallycast.llm.joins import skew_aware_join
from tallycast.operators.relational import aggregate_by
from tallycast.session import get_parallelism
from tallycast.sources.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000
_HUB_PARENT_THRESHOLD = 16


class UnionFind:
    """Vectorized union-find over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (is_disjoint := self.root[src] != self.root[dst]).any():
            src = self.root[src[is_disjoint]]
            dst = self.root[dst[is_disjoint]]
            np.minimum.at(self.root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(self.root, grandparents := self.root[self.root]):
                self.root = grandparents

    def stars(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root member to its root, mapping indices to ``node_ids``."""
        members = np.flatnonzero(self.root != np.arange(len(self.root)))
        return pa.record_batch(
            {"node": node_ids[members], "root": node_ids[self.root[members]]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a ``(node, root)`` edge list to the smallest node in its component, as ``root``.

    The smallest node itself gets no row. Each iteration points every node at its parent's smallest parent (pointer
    jumping), then contracts each partition's edges into stars. The edge count never grows, and the number of
    iterations is logarithmic in the longest chain. A hub, a node with more parents than one task's share of the
    edges, is rewired first. Every iteration is materialized to shared storage.
    """
    oriented_edges = edges.where("node <> root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    current_edges = materialize(oriented_edges.distinct())
    while True:
        endpoints = current_edges.selectExpr(
            "stack(2, node, root, root, NULL) AS (node, parent)"
        )
        node_stats = aggregate_by(
            endpoints,
            ["node"],
            above="min(parent)",
            parents="count(parent)",
            children="count_if(parent IS NULL)",
        )
        unconverged = materialize(
            node_stats.where("parents > 1 OR (parents = 1 AND children > 0)")
        )
        if unconverged.isEmpty():
            return current_edges
        num_edges = current_edges.count()
        num_partitions = math.ceil(num_edges / links_per_task)
        hubs = unconverged.where(
            f"parents > {max(num_edges / max(num_partitions, get_parallelism(edges.sparkSession)), _HUB_PARENT_THRESHOLD)}"
        )
        if not hubs.isEmpty():
            current_edges = _rewire_hub_edges(current_edges, hubs)
        internal_nodes = unconverged.where("children > 0").selectExpr(
            "node AS root", "above", "children"
        )
        shortcut_edges = skew_aware_join(
            current_edges, internal_nodes, ["root"], "children", "left"
        )
        shortcut_edges = shortcut_edges.selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        current_edges = materialize(
            shortcut_edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )


def _rewire_hub_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Keep only each hub's edge to its smallest parent, and connect its other parents directly to that parent."""
    joined = skew_aware_join(
        edges, hubs.select("node", "above", "parents"), ["node"], "parents", "left"
    )
    return joined.selectExpr(
        "IF(root > above, root, node) AS node", "coalesce(above, root) AS root"
    ).distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["node"], batch["root"]]) for batch in batches]:
        node_ids, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        union_find = UnionFind(len(node_ids))
        union_find.link(*indices.reshape(2, -1))
        yield union_find.stars(node_ids)
