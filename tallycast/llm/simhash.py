"""Near-duplicate text detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If fingerprints are split into ``d + m`` blocks, any two that differ in at most ``d`` bits match on ``m`` of them.
Fingerprints are therefore bucketed by every combination of ``m`` blocks, and the Hamming distance is verified within
each bucket. Oversized buckets are split recursively in the same way, on the bits that still vary within the bucket.
No near-duplicate pair is missed, bucket size per task is bounded, and each bucket emits a spanning forest rather
than all of its pairs.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tallycast.llm.joins import skew_aware_join
from tallycast.llm.texts import quoted_col, apply_text_udf, split_on_whitespace
from tallycast.operators.relational import aggregate_by
from tallycast.sources.storage import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_SPARE_KEY_BITS = 4
_MAX_TABLES = 64


def simhash_fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text column as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Repeated shingles
    count once per occurrence. A text shorter than ``shingle_words`` is treated as a single shingle, and a null text
    or one without words has fingerprint zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(split_on_whitespace(text), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return apply_text_udf(text_col, compute_fingerprints, "bigint")


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicate_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return each row's integer id, ``fingerprint``, ``component_id`` and ``kept``. See :func:`group_fingerprints`.

    Null and empty texts all have fingerprint zero and are matched like any other text. Other columns are ignored
    regardless of their names, and empty input returns no rows.
    """
    fingerprints_df = docs.select(
        quoted_col(id_col).alias("id"),
        simhash_fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(
        fingerprints_df, max_distance, bucket_size
    ).withColumnRenamed("id", id_col)


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_size: int = 4096
) -> DataFrame:
    """Cluster ``(id, fingerprint)`` rows by linking those within Hamming distance ``max_distance``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. Duplicate rows get identical results, and a row with a null id is never kept. ``bucket_size`` limits how
    many fingerprints a task compares at once and does not affect the result.
    """
    fingerprints_df = materialize(fingerprints_df.select("id", "fingerprint"))
    distinct_df = materialize(
        aggregate_by(
            fingerprints_df, ["fingerprint"], first_id="min(id)", copies="count(*)"
        )
    )
    roots_df = connected_components(
        _find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, bucket_size
        )
    )
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = materialize(
        aggregate_by(
            members_df, ["root"], component_id="min(first_id)", members="count(*)"
        )
    )
    labels_df = materialize(
        skew_aware_join(members_df, components_df, ["root"], "members").drop(
            "root", "first_id", "members"
        )
    )
    labelled_df = skew_aware_join(fingerprints_df, labels_df, ["fingerprint"], "copies")
    return labelled_df.selectExpr(
        "id",
        "fingerprint",
        "component_id",
        "coalesce(id = component_id, false) AS kept",
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return one bit mask per combination of matching blocks, wide enough that unrelated fingerprints rarely collide."""
    target_key_bits = math.log2(max(num_fingerprints, 1)) + _SPARE_KEY_BITS
    num_blocks = max_distance + 1
    while (
        64 * (1 - max_distance / num_blocks) < target_key_bits
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    masks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(combination)
        for combination in combinations(masks, num_blocks - max_distance)
    ]


def _find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return fingerprint edges that form the same connected components as the full set of near-duplicate pairs."""
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in build_block_masks(distinct_df.count(), max_distance)
        )
    )
    pending_df = distinct_df.select(
        "fingerprint", F.lit(0).alias("bucket"), masks.alias("masks")
    )
    edge_dfs = []
    while True:
        keyed_df = pending_df.selectExpr(
            "fingerprint", "bucket", "explode(masks) AS mask"
        ).selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        buckets_df = aggregate_by(
            keyed_df,
            ["bucket"],
            members="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        ).where("members > 1")
        # If at most max_distance bits vary, all members are near-duplicates and the bucket needs no splitting.
        needs_split = F.expr(
            f"members > {bucket_size} AND bit_count(varying) > {max_distance}"
        )
        buckets_df = materialize(
            buckets_df.withColumn(
                "masks",
                F.when(
                    needs_split, _split_bits_round_robin("varying", max_distance + 1)
                ),
            )
        )
        candidates_df = materialize(
            skew_aware_join(keyed_df, buckets_df, ["bucket"], "members").drop(
                "members", "varying"
            )
        )
        bucket_members_df = (
            candidates_df.where("masks IS NULL")
            .groupBy("bucket")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            bucket_members_df.mapInArrow(
                partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
            )
        )
        pending_df = candidates_df.where("masks IS NOT NULL")
        if buckets_df.where(needs_split).isEmpty():
            return reduce(DataFrame.union, edge_dfs)


def _split_bits_round_robin(bits_col: str, num_blocks: int) -> Column:
    """Distribute the set bits of a long column round-robin across ``num_blocks`` masks."""
    set_bits_sql = f"filter(sequence(0, 63), place -> getbit({bits_col}, place) = 1)"
    block_bits_sql = (
        f"filter({set_bits_sql}, (place, turn) -> turn % {num_blocks} = block)"
    )
    mask_sql = (
        f"aggregate({block_bits_sql}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask_sql})")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and yield a spanning forest of the matches.

    Each pass compares every member with the one ``offset`` positions later, vectorised over all buckets in the batch.
    """
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        unique_fingerprints, node_indices = np.unique(members, return_inverse=True)
        union_find = UnionFind(len(unique_fingerprints))
        pending_edges = []
        num_pending = 0
        bits = members.view(np.uint64)
        left_indices = np.arange(len(members))
        offset = 0
        while len(left_indices):
            offset += 1
            left_indices = left_indices[
                left_indices + offset < bucket_end[left_indices]
            ]
            match_indices = left_indices[
                np.bitwise_count(bits[left_indices] ^ bits[left_indices + offset])
                <= max_distance
            ]
            pending_edges.append(
                node_indices[np.stack([match_indices, match_indices + offset])]
            )
            num_pending += len(match_indices)
            if num_pending > len(members) or not len(left_indices):
                union_find.link(*np.hstack(pending_edges))
                pending_edges, num_pending = [], 0
        yield union_find.stars(unique_fingerprints)
