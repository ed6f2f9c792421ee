import math

import numpy as np
import pytest

from tallycast.llm.embedding_dedup import find_near_duplicate_vectors
from tallycast.operators.bounded import create_local_df
from tests.llm.support import reference_connected_components, add_conflicting_columns
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def run_dedup(spark, vectors, labels, **options):
    df = create_local_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    ).repartition(3)
    return collect_sorted_tuples(
        find_near_duplicate_vectors(df, label_col="label", **options)
    )


def reference_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, degree, roots[node], roots[node] == node)
        for node, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_dense_cell_split_into_small_blocks_counts_each_edge_once(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=8) + 0.25 * rng.normal(size=(90, 8))
    vectors = np.vstack(
        [rng.normal(size=(40, 8)), cluster, cluster[[0] * 120], 3 * cluster[:5]]
    )
    labels = rng.choice(2, len(vectors), p=[0.9, 0.1])
    assert run_dedup(
        spark, vectors, labels, probes=12, block_size=40
    ) == reference_dedup(vectors, labels)


@pytest.mark.parametrize("noise", [0.05, 0.19, 0.28])
def test_dominant_near_duplicate_cluster_retains_all_edges(spark, noise):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + noise * rng.normal(size=(700, 32))
    vectors = np.vstack([rng.normal(size=(300, 32)), cluster, cluster[:20]])
    labels = np.zeros(1020, int)
    assert run_dedup(spark, vectors, labels, block_size=100) == reference_dedup(
        vectors, labels
    )


def test_large_tight_cluster_is_counted_without_all_pairs_comparison(spark):
    embedding_expr = "transform(sequence(1, 4), axis -> IF(id < 50, 0, 30) + xxhash64(id, axis) / 9e18)"
    result_df = find_near_duplicate_vectors(
        spark.range(150_050).selectExpr(
            "id AS vec_id", f"{embedding_expr} AS embedding"
        )
    )
    assert (
        result_df.where(
            "vec_id >= 50 AND n_links BETWEEN 149999 AND 150049 AND component_id <= 50"
        ).count()
        == 150_000
    )


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [originals, originals + 0.37 * rng.normal(size=originals.shape)]
    )
    labels = np.zeros(len(vectors), int)
    actual, expected = np.array(
        [run_dedup(spark, vectors, labels), reference_dedup(vectors, labels)]
    )[:, :, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 1000


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    matched_rows = [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1.1e-200], 1),
        (31, [1e-200, 1.1e-200], 1),
    ]
    df = create_local_df(
        spark, [*unmatched_rows, *matched_rows, (None, [1.0, 1.0], 1)], VECTOR_SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(df, ["id", "vector", "cell", "kept"]), label_col="label"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, 0, None, False),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows),
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
    ]


@pytest.mark.parametrize(
    ("threshold", "links"), [(0.5, 1), (math.nextafter(0.5, 1), 0)]
)
def test_cosine_similarity_threshold_is_inclusive(spark, threshold, links):
    actual = run_dedup(
        spark,
        np.array([[1.0, 0, 0, 0], [1, 1, 1, 1]]),
        np.zeros(2, int),
        threshold=threshold,
    )
    assert [row[1] for row in actual] == [links, links]
