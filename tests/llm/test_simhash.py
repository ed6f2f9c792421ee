import random
import re
import string
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallycast.llm.simhash import (
    build_block_masks,
    group_fingerprints,
    find_near_duplicate_texts,
)
from tallycast.operators.bounded import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
)
from tests.support import collect_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_dedup(fingerprints: list[int], max_distance: int) -> list[tuple]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    roots = reference_connected_components(range(len(fingerprints)), edges)
    return [
        (node, signed(bits), roots[node], roots[node] == node)
        for node, bits in enumerate(fingerprints)
    ]


def flip_random_bits(rng: random.Random, bits: int, count: int, among: int = 64) -> int:
    return bits ^ sum(
        1 << 63 - position for position in rng.sample(range(among), count)
    )


def test_near_duplicate_detection_matches_reference(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        f"{long_text} one more",
        "a b c d",
    ]
    texts += ["spam and eggs " * 25_000, generate_text(rng, 30)]
    result_df = find_near_duplicate_texts(
        documents(spark, texts, ["id", "fingerprint", "component_id", "root"])
    )
    assert collect_sorted_tuples(result_df) == reference_dedup(
        list(map(plain_fingerprint, texts)), 3
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 4096), (3, 40), (1, 8), (0, 8)]
)
def test_grouping_handles_transitive_matches_and_skewed_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [
        flip_random_bits(rng, bits, rng.randint(0, 5)) for bits in fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(2, 9), among=20)
        for _ in range(200)
    ] + [fingerprints[1]] * 150
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 3))
    rng.shuffle(fingerprints)
    df = create_local_df(
        spark, enumerate(map(signed, fingerprints)), "id bigint, fingerprint bigint"
    ).repartition(3)
    assert collect_sorted_tuples(
        group_fingerprints(df, distance, bucket_size)
    ) == reference_dedup(fingerprints, distance)


@given(st.integers(0, 10**12), st.sets(st.integers(0, 63), max_size=6))
def test_fingerprints_within_hamming_distance_match_under_some_mask(
    count, differing_bits
):
    masks = build_block_masks(count, len(differing_bits))
    assert len(masks) <= 64 and any(
        not mask & signed(sum(1 << bit for bit in differing_bits)) for mask in masks
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    df = create_local_df(
        spark,
        [(4, 1), (4, 1), (9, 3), (None, 7), (None, -1)],
        "id bigint, fingerprint bigint",
    )
    expected = [
        (None, -1, None, False),
        (None, 7, 4, False),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (9, 3, 4, False),
    ]
    assert collect_sorted_tuples(group_fingerprints(df)) == expected
