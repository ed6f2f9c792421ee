"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages.

A seed is the hash of an n-gram of ``min_match`` words, and every tile consists of shared seeds. A single scan probes
every document seed against a Bloom filter of the benchmark seeds and keeps only the positions that hit. Hits are
joined to items on the seed, and each candidate pair that could reach the threshold is tiled using only the spans that
share its seeds. A document containing thousands of items therefore has the same cost and parallelism as that many
separate documents. Document text is never shuffled, and no step before tiling introduces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.sql import literal
from tallycast.llm import bloom
from tallycast.llm.joins import skew_aware_join
from tallycast.llm.texts import (
    quoted_col,
    apply_text_udf,
    plain_words,
    rolling_hashes,
    hash_words,
)
from tallycast.llm.tiling import BARRIER_TOKEN, greedy_string_tiling
from tallycast.operators.relational import broadcast_or_salted_join, aggregate_by
from tallycast.session import get_parallelism
from tallycast.sources.storage import materialize

MAX_FILTER_WORDS = 4 << 20
_FILTER_WORDS_PER_SEED = 4
_COMMON_SEED_THRESHOLD = 16
_HITS_TYPE = pa.list_(pa.struct({"seed": pa.int64(), "places": pa.list_(pa.int64())}))
_TILES_TYPE = pa.list_(
    pa.struct({"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()})
)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the document id, ``item_id``, ``coverage`` and ``tiles`` of each pair that meets ``threshold``.

    Coverage is the fraction of the item's words covered by tiles of at least ``min_match`` words. Each tile has an
    ``item_start``, a ``doc_start`` and a ``length``, all measured in words. Case and punctuation are ignored.

    Documents and items that are null or shorter than ``min_match`` words never match. Items with identical words
    are deduplicated to the smallest id, and duplicate rows count once. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be at least 1, and the threshold above 0 and at most 1"
        )
    items = materialize(
        _deduplicate_items(benchmark, item_col, item_text_col, min_match, threshold)
    )
    seed_index = materialize(_build_seed_index(items, min_match))
    hits = materialize(
        _find_seed_hits(
            docs, id_col, text_col, _build_seed_filter(seed_index), min_match
        )
    )

    shared_seeds = broadcast_or_salted_join(
        hits.drop("places"), seed_index.where("NOT waived").drop("waived"), "seed"
    )
    candidates = aggregate_by(
        shared_seeds, ["excerpt", "item", "lacking"], reach=f"count(*) * {min_match}"
    ).where("reach >= lacking")
    candidate_seeds = broadcast_or_salted_join(
        candidates, items.select("item", "seeds"), "item"
    )
    candidate_seeds = candidate_seeds.selectExpr(
        "excerpt", "item", "explode(array_distinct(seeds)) AS seed"
    )
    candidate_hits = candidate_seeds.join(hits, ["excerpt", "seed"]).repartition(
        get_parallelism(docs.sparkSession), "excerpt", "item"
    )
    candidates = aggregate_by(
        candidate_hits,
        ["excerpt", "item", "id"],
        hits="collect_list(struct(seed, places))",
    )
    candidates = broadcast_or_salted_join(candidates, items.drop("seeds"), "item")

    @F.arrow_udf("array<struct<item_start: bigint, doc_start: bigint, length: bigint>>")
    def tile_pairs(patterns: pa.Array, hit_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_tiles(_token_hashes_to_numpy(pattern), hits.values, min_match)
                for pattern, hits in zip(patterns, hit_lists)
            ],
            _TILES_TYPE,
        )

    tiled = materialize(
        candidates.select(
            "id",
            "item_id",
            "words",
            "needed",
            tile_pairs("pattern", "hits").alias("tiles"),
        )
    )
    covered_words = F.expr(
        "aggregate(tiles.length, 0L, (total, length) -> total + length)"
    )
    return tiled.where(covered_words >= F.col("needed")).select(
        F.col("id").alias(id_col),
        "item_id",
        (covered_words / F.col("words")).alias("coverage"),
        "tiles",
    )


def build_contamination_report(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the id, ``contaminated``, ``n_items``, and highest-coverage item with its tiles for each row of ``docs``.

    Ties are broken by the smallest ``item_id``. A clean document has coverage 0 and a null item and tiles. Rows with
    the same id, including null, get the same result.
    """
    join_key = F.struct(quoted_col(id_col).alias("id")).alias("key")
    best_match_expr = "min(struct(-coverage AS negated, item_id, tiles))"
    keyed_overlaps = overlaps.select(join_key, "item_id", "coverage", "tiles")
    doc_summaries = materialize(
        aggregate_by(keyed_overlaps, ["key"], n="count(*)", best=best_match_expr)
    )
    return broadcast_or_salted_join(
        docs.select(join_key), doc_summaries, "key", "left"
    ).select(
        F.col("key.id").alias(id_col),
        F.expr("n IS NOT NULL AS contaminated"),
        F.expr("coalesce(n, 0) AS n_items"),
        "best.item_id",
        F.expr("coalesce(-best.negated, 0) AS coverage"),
        "best.tiles",
    )


def _token_hashes_to_numpy(tokens: pa.ListScalar) -> np.ndarray:
    return tokens.values.to_numpy().view(np.uint64)


def _deduplicate_items(
    benchmark: DataFrame, item_col: str, text_col: str, min_match: int, threshold: float
) -> DataFrame:
    """Return each distinct word sequence with its seeds and the number of words ``needed`` to meet the threshold."""

    def hash_texts(texts: list[bytes]) -> pa.Array:
        patterns = [hash_words(plain_words(text)) for text in texts]
        rows = [
            (pattern.view(np.int64), rolling_hashes(pattern, min_match).view(np.int64))
            for pattern in patterns
        ]
        return pa.array(
            rows,
            pa.struct({"pattern": pa.list_(pa.int64()), "seeds": pa.list_(pa.int64())}),
        )

    hashes_col = apply_text_udf(
        text_col, hash_texts, "pattern array<bigint>, seeds array<bigint>"
    )
    items = benchmark.select(
        quoted_col(item_col).alias("item_id"), hashes_col.alias("hashed")
    ).select("item_id", "hashed.*")
    return aggregate_by(items, ["pattern", "seeds"], item_id="min(item_id)").selectExpr(
        "*",
        "monotonically_increasing_id() AS item",
        "size(pattern) AS words",
        f"greatest(ceil(size(pattern) * {literal(float(threshold))} - 1e-9), 1) AS needed",
    )


def _build_seed_index(items: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index with one ``seed`` row per item and position.

    A phrase shared by many items, such as an instruction, would pair each of them with every document containing it.
    To avoid that fan-out, an item's most frequent seeds are flagged as ``waived``, provided they cover fewer words
    than ``needed``. Those words are assumed to match, and the other seeds must cover the remaining ``lacking`` words.
    """
    seeds = items.selectExpr("item", "needed", "posexplode(seeds) AS (place, seed)")
    seed_counts = materialize(aggregate_by(seeds, ["seed"], uses="count(*)"))
    item_seeds = aggregate_by(
        skew_aware_join(seeds, seed_counts, ["seed"], "uses"),
        ["item", "needed"],
        seeds="array_sort(collect_list(struct(place, seed, uses)))",
    ).selectExpr("*", "seeds.uses AS uses")
    covering_counts_expr = (
        f"slice(uses, greatest(word - {min_match - 1}, 1), least(word, {min_match}))"
    )
    word_counts_expr = f"transform(sequence(1, size(uses) + {min_match - 1}), word -> array_max({covering_counts_expr}))"
    ranked = item_seeds.selectExpr(
        "item", "needed", "seeds", f"sort_array({word_counts_expr}, false) AS word_uses"
    )
    with_cutoff = ranked.selectExpr(
        "*", f"greatest(word_uses[needed - 1], {_COMMON_SEED_THRESHOLD}) AS most_uses"
    )
    remaining_words_expr = (
        "needed - size(filter(word_uses, uses -> uses > most_uses)) AS lacking"
    )
    entries = with_cutoff.selectExpr(
        "item", "most_uses", "seeds", remaining_words_expr
    ).selectExpr("*", "inline(seeds)")
    return entries.selectExpr("seed", "item", "lacking", "uses > most_uses AS waived")


def _build_seed_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds, capped at 32 MB. Overfilling only sends more false positives to the join."""
    filter_size = min(seed_index.count() * _FILTER_WORDS_PER_SEED + 1, MAX_FILTER_WORDS)

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, bitmasks = bloom.get_bit_positions(
                batch["seed"].to_numpy().view(np.uint64), filter_size
            )
            yield pa.record_batch(
                {"word": word_indices, "bits": bitmasks.view(np.int64)}
            )

    bit_positions = seed_index.select("seed").mapInArrow(
        compute_bit_positions, "word bigint, bits bigint"
    )
    filter_words = aggregate_by(bit_positions, ["word"], bits="bit_or(bits)").toArrow()
    seed_filter = np.zeros(filter_size, np.int64)
    seed_filter[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return seed_filter.view(np.uint64)


def _find_seed_hits(
    docs: DataFrame, id_col: str, text_col: str, seed_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each document ``seed`` that passes the Bloom filter, with its word positions in ``places``.

    ``excerpt`` is a surrogate key for the document.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(texts: list[bytes]) -> pa.Array:
        hashed_docs = [hash_words(plain_words(text)) for text in texts]
        seeds = rolling_hashes(np.concatenate(hashed_docs), min_match)
        hit_positions = np.flatnonzero(bloom.contains(broadcast_filter.value, seeds))
        hits_per_doc, offset = [], 0
        for word_hashes in hashed_docs:
            start, end = np.searchsorted(
                hit_positions, [offset, offset + len(word_hashes) - min_match + 1]
            )
            positions_by_seed = defaultdict(list)
            for seed, position in zip(
                seeds.view(np.int64)[hit_positions[start:end]].tolist(),
                hit_positions[start:end].tolist(),
            ):
                positions_by_seed[seed].append(position - offset)
            hits_per_doc.append(list(positions_by_seed.items()) or None)
            offset += len(word_hashes)
        return pa.array(hits_per_doc, _HITS_TYPE)

    hits_col = apply_text_udf(
        text_col, probe_filter, "array<struct<seed: bigint, places: array<bigint>>>"
    )
    probed = materialize(
        docs.select(quoted_col(id_col).alias("id"), hits_col.alias("found"))
    )
    keyed_hits = (
        probed.where("found IS NOT NULL")
        .distinct()
        .withColumn("excerpt", F.monotonically_increasing_id())
    )
    return keyed_hits.selectExpr("id", "excerpt", "inline(found)")


def _compute_tiles(
    pattern: np.ndarray, hits: pa.StructArray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document spans covered by its seeds, reconstructed from the item's own words.

    A barrier token follows each span so that a match cannot extend into the next one.
    """
    seeds, positions = hits.flatten()
    item_seeds, first_positions = np.unique(
        rolling_hashes(pattern, min_match).view(np.int64), return_index=True
    )
    item_positions = np.repeat(
        first_positions[np.searchsorted(item_seeds, seeds)], positions.value_lengths()
    )[:, None] + np.arange(min_match)
    doc_positions = positions.flatten().to_numpy()[:, None] + np.arange(min_match + 1)
    span_positions = np.unique(doc_positions)
    text = np.full(len(span_positions), BARRIER_TOKEN, np.uint64)
    text[np.searchsorted(span_positions, doc_positions[:, :-1])] = pattern[
        item_positions
    ]
    tiles = greedy_string_tiling(pattern, text, min_match)
    return [
        (item_start, int(span_positions[text_start]), length)
        for item_start, text_start, length in tiles
    ]
