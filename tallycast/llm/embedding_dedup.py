"""Near-duplicate embedding detection using spherical k-means cells and blocked cosine similarity (Abbas et al., 2023).

Exact duplicates are merged first. Each distinct vector is then assigned to several nearest cells, so pairs that
straddle a cell boundary are still compared. Cells of any size are split into blocks, and each pair of blocks is one
matrix multiplication within a task. Tasks return link counts and a spanning forest, never the individual pairs.

A cell's core is the set of vectors within half the threshold angle of its centroid. These are all near-duplicates of
each other, so they are counted without being compared, and a huge group of near-duplicates costs no more than the same
number of unrelated vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.components import UnionFind, connected_components
from tallycast.llm.joins import skew_aware_join
from tallycast.llm.sampling import bounded_sample
from tallycast.llm.texts import quoted_col
from tallycast.operators.blocks import (
    matrix_to_list_array,
    as_numpy,
    split_into_chunks,
    sum_over_blocks,
)
from tallycast.operators.relational import aggregate_by, num_partitions_for_rows
from tallycast.sources.storage import materialize

MAX_CENTROID_ELEMENTS = 8_000_000
_SAMPLES_PER_CELL = 32
_KMEANS_STEPS, _THINNING_STEP = 5, 3
_NO_CORE, _CROWDED_CORE = -1, 200
_ROUNDING_TOLERANCE = 1e-12
_CELL_KEYS = ["label", "dimension", "cell"]
_CORE_KEYS = ["label", "dimension", "core"]
_VALID_ROW_PREDICATE = (
    "label IS NOT NULL AND id IS NOT NULL AND exists(vector, part -> part <> 0)"
    " AND forall(vector, part -> coalesce(abs(part) < double('inf'), false))"
)


def find_near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.93,
    probes: int = 4,
    block_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Two rows are linked if they share one of their ``probes`` nearest cells, have the same label and dimension, and
    their double-precision cosine similarity is at least ``threshold``. A row has no links if its id, label or vector
    is null, or if the vector is empty, all zeros, or contains a null or non-finite element. Different vectors must
    have different ids; a repeated row counts as an exact duplicate and gets the same result each time. Other columns
    are ignored regardless of their names, and empty input returns no rows.

    The number of cells is about the square root of the number of distinct vectors, capped at 64 MB of centroids.
    Centroids are fitted on a sample of 32 vectors per cell, and all rows are then assigned. ``block_size`` does not
    affect the result.
    """
    vectors = rows.select(
        quoted_col(id_col).alias("id"),
        quoted_col(vector_col).alias("vector"),
        (quoted_col(label_col) if label_col else F.lit(0)).alias("label"),
    )
    content_hash_expr = (
        "struct(xxhash64(0, label, vector) AS high, xxhash64(1, label, vector) AS low)"
    )
    vectors = vectors.selectExpr(
        "*", f"IF({_VALID_ROW_PREDICATE}, {content_hash_expr}, NULL) AS content"
    )
    row_hashes = materialize(vectors.select("id", "content"))
    valid_vectors = vectors.where("content IS NOT NULL").selectExpr(
        "*", "size(vector) AS dimension"
    )
    distinct_vectors = materialize(
        aggregate_by(
            valid_vectors,
            ["content", "label", "dimension", "vector"],
            node="bigint(min(id))",
            copies="count(*)",
        )
    )

    indexed_vectors = materialize(
        _assign_cells(
            distinct_vectors,
            fit_cell_centroids(distinct_vectors, threshold, seed),
            threshold,
            probes,
        )
    )
    edges = materialize(
        _compare_within_cells(indexed_vectors, threshold, block_size).union(
            _build_core_edges(indexed_vectors)
        )
    )
    degrees = aggregate_by(edges, ["node"], links="sum(links)")
    with_components = distinct_vectors.join(degrees, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    results_by_hash = materialize(
        with_components.selectExpr(
            "content", "copies", "links", "coalesce(root, node) AS root"
        )
    )
    valid_results = skew_aware_join(
        row_hashes, results_by_hash, ["content"], "copies"
    ).selectExpr(
        "id", "coalesce(links, 0) + copies - 1 AS n_links", "root AS component_id"
    )
    invalid_results = row_hashes.where("content IS NULL").selectExpr(
        "id", "0L AS n_links", "bigint(id) AS component_id"
    )
    result = valid_results.unionByName(invalid_results).selectExpr(
        "*", "coalesce(id = component_id, false) AS kept"
    )
    return result.withColumnRenamed("id", id_col)


def fit_cell_centroids(
    distinct_vectors: DataFrame, threshold: float, seed: int = 0
) -> np.ndarray:
    """Fit unit-length centroids with spherical k-means on a sample of materialized ``(node, dimension, vector)`` rows.

    Centroids whose similarity meets ``threshold`` are merged during fitting, since they would split one group of
    duplicates across cells.
    """
    count, dimension = distinct_vectors.selectExpr(
        "count(*)", "mode(dimension, true)"
    ).first()
    if not count:
        return np.ones((1, 1))
    num_cells = max(
        min(math.ceil(math.sqrt(count)), MAX_CENTROID_ELEMENTS // dimension), 1
    )
    num_partitions = num_partitions_for_rows(num_cells * _SAMPLES_PER_CELL)
    points = distinct_vectors.select(
        "node", _resize_vector("vector", dimension).alias("vector")
    )
    sample = materialize(
        bounded_sample(points, "node", num_cells * _SAMPLES_PER_CELL, seed).repartition(
            num_partitions
        )
    )
    centres = _l2_normalize(
        as_numpy(
            sample.orderBy(F.xxhash64("node")).limit(num_cells).toArrow()["vector"]
        )
    )
    for step in range(_KMEANS_STEPS):
        centres = (
            _merge_close_centroids(centres, threshold)
            if step == _THINNING_STEP
            else centres
        )
        sums = sum_over_blocks(
            sample.select("vector"),
            partial(_sum_vectors_by_cell, centres=centres),
            centres.shape,
            num_partitions,
        )
        centres = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), centres
        )
    return centres


def _merge_close_centroids(centres: np.ndarray, threshold: float) -> np.ndarray:
    keep_mask = np.ones(len(centres), bool)
    for indices in split_into_chunks(np.arange(len(centres)), len(centres)):
        for index, is_close in zip(indices, centres[indices] @ centres.T >= threshold):
            keep_mask[index] = not (is_close & keep_mask)[:index].any()
    return centres[keep_mask]


def _resize_vector(vector_col: str, dimension: int) -> Column:
    """Truncate or zero-pad a vector to ``dimension``. Used only to assign cells; similarity uses the original."""
    resized_expr = (
        f"slice(concat({vector_col}, array_repeat(0F, {dimension})), 1, {dimension})"
    )
    return F.expr(f"IF(size({vector_col}) = {dimension}, {vector_col}, {resized_expr})")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in double precision, prescaling to avoid overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _find_nearest_cells(
    unit_vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest centroids, with the nearest last."""
    count = min(count, len(centres))
    ranked = (
        np.argpartition(chunk @ centres.T, [-count, -1])
        for chunk in split_into_chunks(unit_vectors, len(centres))
    )
    return np.vstack([order[:, -count:].astype(np.int32) for order in ranked])


def _sum_vectors_by_cell(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    unit_vectors = _l2_normalize(vectors)
    sums = np.zeros_like(centres)
    np.add.at(sums, _find_nearest_cells(unit_vectors, centres, 1)[:, 0], unit_vectors)
    return sums


def _assign_cells(
    distinct_vectors: DataFrame, centres: np.ndarray, threshold: float, probes: int
) -> DataFrame:
    """Add columns for each vector's nearest ``cells`` and the ``core`` it belongs to, if any."""
    broadcast_centres = distinct_vectors.sparkSession.sparkContext.broadcast(centres)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    @F.arrow_udf("cells array<int>, core int")
    def assign_batch(vectors: pa.Array, dimensions: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize(as_numpy(vectors))
        cells = _find_nearest_cells(unit_vectors, broadcast_centres.value, probes)
        is_in_core = (
            np.sum(unit_vectors * broadcast_centres.value[cells[:, -1]], axis=1)
            >= half_angle_cosine
        )
        core = np.where(
            is_in_core & (as_numpy(dimensions) <= unit_vectors.shape[1]),
            cells[:, -1],
            _NO_CORE,
        )
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(cells), core], ["cells", "core"]
        )

    assigned = distinct_vectors.withColumn(
        "place", assign_batch(_resize_vector("vector", centres.shape[1]), "dimension")
    )
    return assigned.selectExpr("* EXCEPT (content, place)", "place.*")


def _build_core_edges(indexed_vectors: DataFrame) -> DataFrame:
    """Return a ``(node, links, root)`` row for each vector that belongs to a core."""
    core_vectors = indexed_vectors.where(F.col("core") != _NO_CORE)
    core_stats = materialize(
        aggregate_by(
            core_vectors,
            _CORE_KEYS,
            members="count(*)",
            total="sum(copies)",
            root="min(node)",
        )
    )
    return skew_aware_join(core_vectors, core_stats, _CORE_KEYS, "members").selectExpr(
        "node", "total - copies AS links", "root"
    )


def _compare_within_cells(
    indexed_vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return a ``(node, links, root)`` row for each vector and block pair in which it has links outside its core.

    If a cell is skewed by one large core, that core gets dedicated blocks at the end, which are paired only with the
    cell's other blocks. They do not need to be larger than the blocks they are paired with.
    """
    cell_members = indexed_vectors.withColumn("cell", F.explode("cells"))
    cell_stats = aggregate_by(
        aggregate_by(cell_members, [*_CELL_KEYS, "core"], n="count(*)"),
        _CELL_KEYS,
        members="sum(n)",
        crowd=f"max(IF(core <> {_NO_CORE} AND n > {min(block_size, _CROWDED_CORE)}, struct(n, core), NULL))",
    ).selectExpr(
        "*",
        f"ceil((members - coalesce(crowd.n, 0)) / {block_size}) AS others",
        f"ceil(coalesce(crowd.n, 0) / least(greatest(members - crowd.n, {_CROWDED_CORE}), {block_size})) AS crowded",
    )
    block_expr = "IF(core <=> crowd.core, others + pmod(xxhash64(node), crowded), pmod(xxhash64(node), others)) AS block"
    paired_blocks_expr = "explode(sequence(0, others + IF(core <=> crowd.core, 0, crowded) - 1)) AS partner"
    block_pairs = (
        skew_aware_join(
            cell_members,
            materialize(cell_stats.where("members > 1 AND others > 0")),
            _CELL_KEYS,
            "members",
        )
        .selectExpr(*cell_members.columns, block_expr, paired_blocks_expr)
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, threshold)

    return block_pairs.groupBy(*_CELL_KEYS, "low", "high").applyInArrow(
        compare_block_pair, "node bigint, links bigint, root bigint"
    )


def _compare_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Find links between two blocks of a cell, or within one. A pair is counted only in its lowest shared cell."""
    nodes, copies, cells, core, block = (
        as_numpy(block_pair[name])
        for name in ("node", "copies", "cells", "core", "block")
    )
    cell, low, high = (block_pair[name][0].as_py() for name in ("cell", "low", "high"))
    unit_vectors = _l2_normalize(as_numpy(block_pair["vector"]))
    left_block = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    right_vectors = unit_vectors[right].T
    earlier_cells = np.where(cells[right] < cell, cells[right], -1).T
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for left in split_into_chunks(left_block, 2 * len(right)):
        is_match = unit_vectors[left] @ right_vectors >= threshold
        if low == high:
            is_match &= left[:, None] < right
        if not is_match.any():
            continue
        is_match &= (core[left, None] != core[right]) | (core[right] == _NO_CORE)
        for left_cells in cells[left].T:
            is_match &= (left_cells[:, None, None] != earlier_cells).all(axis=1)
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        left_matches, right_matches = np.nonzero(is_match)
        union_find.link(left[left_matches], right[right_matches])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[union_find.root[has_links]],
        }
    )
