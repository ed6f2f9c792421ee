"""N-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a level on a logarithmic scale, and the n-gram is inserted once for every level up to its
own. A lookup probes successive levels until one misses, so the level can be overestimated but never
underestimated. The filter uses about two bytes per n-gram, regardless of word length.

N-grams are keyed by 64-bit hashes and partitioned into shards of bounded size, each built by one task. A model within
the broadcast limit is broadcast to the executors, whose workers share one copy, so scoring needs no shuffle. For a
larger model, the lookup keys are shuffled to the shards instead. Both strategies produce the same scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm import bloom
from tallycast.llm.shared_bytes import SharedBytes
from tallycast.llm.texts import (
    WHOLE_BATCH_BYTES,
    quoted_col,
    rolling_hashes,
    split_on_whitespace,
    iter_text_blocks,
    configure_arrow_batch_size,
    utf8_bytes,
    hash_words,
)
from tallycast.sources.storage import materialize

MAX_BROADCAST_BYTES = 512 << 20
PSEUDO_COUNT = 0.1

_SCORING_BLOCK_BYTES = 1 << 20
_BYTES_PER_WORD = 6
_MAX_LEVEL = 1000
_EOS_HASH = hash_words([b" "])
_SHARD_FIELDS = ("bits", "words", "word_counts")
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Storage and smoothing settings for n-gram counts.

    Each order interpolates its relative frequency with the lower-order probability. The interpolation weight
    grows with the context count ``c`` as ``trust * c / (c + context_prior)``.
    """

    order: int = 2
    level_ratio: float = 1.5
    bits_per_entry: int = 12
    trust: float = 0.8
    context_prior: float = 100.0
    shard_keys: int = 4_000_000

    @cached_property
    def level_floors(self) -> np.ndarray:
        """Minimum count for each quantization level, starting at level 1."""
        lower_bounds = [1]
        while lower_bounds[-1] < 1 << 52:
            lower_bounds.append(
                max(
                    lower_bounds[-1] + 1, math.ceil(lower_bounds[-1] * self.level_ratio)
                )
            )
        return np.array(lower_bounds)

    @cached_property
    def level_counts(self) -> np.ndarray:
        """Representative count for each level, starting at level 0: the geometric mean of its bounds."""
        return np.sqrt(
            [0, *(low * (high - 1.0) for low, high in pairwise(self.level_floors))]
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """Materialized table of Bloom filter shards. Each shard also stores exact word counts for the baseline score."""

    shards: DataFrame
    n_shards: int
    size_in_bytes: int
    train_tokens: int
    vocabulary_size: int
    settings: NgramSettings

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the log10 probability under
        exact unigram counts with add-0.1 smoothing. Tokens are the words plus one end-of-sequence (EOS) token, so a
        null or empty text has one token. Duplicate rows are scored separately. An empty model gives scores of 0.
        """
        texts = docs.select(
            quoted_col(id_col).alias("id"), utf8_bytes(text_col).alias("text")
        )
        scorer = _Scorer(
            self.settings,
            self.n_shards,
            self.train_tokens + PSEUDO_COUNT * (self.vocabulary_size + 1),
        )
        score_fn = (
            _score_by_broadcast
            if self.size_in_bytes <= max_broadcast_bytes
            else _score_by_shuffle
        )
        return score_fn(texts, self.shards, scorer).withColumnRenamed("id", id_col)


def fit_bloom_model(
    docs: DataFrame, text_col: str = "text", settings: NgramSettings = NgramSettings()
) -> BloomLanguageModel:
    """Count the n-grams in all texts, including duplicates, and build the filter. Null texts are treated as empty.

    Counts are pre-aggregated map-side, so even the most frequent word is shuffled only once per block of texts. Other
    columns are ignored, and an empty table produces a model with an empty vocabulary.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(utf8_bytes(text_col).alias("text"))
    expected_keys = (
        (texts.selectExpr("sum(length(text))").first()[0] or 0)
        / _BYTES_PER_WORD
        * settings.order
    )
    n_shards = max(math.ceil(expected_keys / settings.shard_keys), 8)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], WHOLE_BATCH_BYTES):
                keys, is_valid = _hash_ngrams(*_tokenize_texts(block), settings.order)
                keys, counts = np.unique(keys[is_valid], return_counts=True)
                yield _partition_by_shard(
                    n_shards, keys=keys, counts=counts.astype(np.uint32)
                )

    def build_shard_row(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [{"shard": group_key[0].as_py(), **_build_shard(batches, settings)}]
        )

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard bigint, keys binary, counts binary"
    )
    schema = "shard bigint, bits binary, words binary, word_counts binary, bytes bigint, tokens bigint, types bigint"
    shards = materialize(
        partial_counts.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_row, schema)
    )
    totals = shards.selectExpr("sum(bytes)", "sum(tokens)", "sum(types)").first()
    return BloomLanguageModel(
        shards, n_shards, *(total or 0 for total in totals), settings
    )


def _tokenize_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, with an EOS token after each text, and the token count per text."""
    hashed_texts = [hash_words(split_on_whitespace(text)) for text in texts]
    return np.concatenate(
        [part for hashes in hashed_texts for part in (hashes, _EOS_HASH)]
    ), np.array([len(hashes) + 1 for hashes in hashed_texts])


def _hash_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token and a mask of the n-grams that lie within their text.

    Both arrays have one row per order. The EOS token before a text is the context for its first word. Unigram keys
    are odd, and all other keys are even.
    """
    positions = np.arange(len(tokens)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    keys = np.empty((order, len(tokens)), np.uint64)
    keys[0] = tokens | 1
    for context_len in range(1, order):
        keys[context_len] = (
            bloom.splitmix64(
                rolling_hashes(
                    np.append(_EOS_HASH.repeat(context_len), tokens), context_len + 1
                )
            )
            << 1
        )
    return keys, positions >= np.arange(order)[:, None] - 1


def _partition_by_shard(n_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Range-partition the arrays by the sorted ``keys``, returning one row per shard with each slice as bytes."""
    shard_ids = ((columns["keys"] >> 32) * n_shards >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(shard_ids)).astype(np.int32)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.record_batch(
        {"shard": shard_ids[starts]}
        | {name: to_binary_array(values) for name, values in columns.items()}
    )


def _concat_buffers(parts: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(part.as_buffer(), dtype) for part in parts])


def _build_shard(batches: Iterator[pa.RecordBatch], settings: NgramSettings) -> dict:
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.append(keys, _concat_buffers(batch["keys"], np.uint64))
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        counts = np.append(counts, _concat_buffers(batch["counts"], np.uint32))[
            sort_indices
        ]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)

    is_unigram = keys & 1 == 1
    words = keys[is_unigram]
    word_counts = counts[is_unigram].astype(np.min_scalar_type(counts.max()))
    levels = np.searchsorted(settings.level_floors, counts, "right")
    bits = np.zeros(math.ceil(levels.sum() * settings.bits_per_entry / 64), np.uint64)
    for level in range(1, levels.max() + 1):
        bloom.insert(bits, keys + level)
        keys = keys[levels > level]
        levels = levels[levels > level]
    fields = {
        name: values.tobytes()
        for name, values in zip(_SHARD_FIELDS, (bits, words, word_counts))
    }
    return fields | {
        "bytes": sum(map(len, fields.values())),
        "tokens": int(word_counts.sum()),
        "types": len(words),
    }


def _probe_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the number of consecutive levels present in the filter for each key.

    Later iterations, which have fewer keys remaining, probe more levels at once.
    """
    levels = np.zeros(len(keys), np.intp)
    active_indices = np.arange(len(keys))
    n_probed = 0
    while len(active_indices) and n_probed < _MAX_LEVEL:
        next_levels = (
            n_probed + 1 + np.arange(n_probed**2 or 1, dtype=np.uint64)[:, None]
        )
        consecutive_hits = np.logical_and.accumulate(
            bloom.contains(bits, keys[active_indices] + next_levels)
        )
        levels[active_indices] += consecutive_hits.sum(axis=0)
        active_indices = active_indices[consecutive_hits[-1]]
        n_probed = n_probed + len(next_levels)
    return levels


@dataclass(frozen=True)
class _Scorer:
    """Scoring logic for a block of texts, shared by the broadcast and shuffle strategies."""

    settings: NgramSettings
    n_shards: int
    word_mass: float

    def questions(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """Build the lookup requests for a block of texts.

        Return the distinct keys grouped by shard and, for each order and token, the index into those keys and
        whether the n-gram lies within its text.
        """
        keys, is_valid = _hash_ngrams(tokens, lengths, self.settings.order)
        distinct_keys, key_indices = np.unique(keys, return_inverse=True)
        return (
            _partition_by_shard(self.n_shards, keys=distinct_keys),
            key_indices.reshape(keys.shape),
            is_valid,
        )

    def answer(
        self, shard: tuple[pa.Buffer, ...] | None, key_buffer: pa.Buffer
    ) -> bytes:
        """Look up two doubles per key: the filter's estimated count, and the exact count if the key is a known word."""
        keys = np.frombuffer(key_buffer, np.uint64)
        counts = np.zeros((len(keys), 2))
        if shard:
            bits, words = (np.frombuffer(part, np.uint64) for part in shard[:2])
            counts[:, 0] = self.settings.level_counts.take(
                _probe_levels(bits, keys), mode="clip"
            )
            if len(words):
                word_counts = np.frombuffer(shard[2], f"u{len(shard[2]) // len(words)}")
                unigram_indices = np.flatnonzero(keys & 1)
                vocab_indices = np.minimum(
                    np.searchsorted(words, keys[unigram_indices]), len(words) - 1
                )
                counts[unigram_indices, 1] = word_counts[vocab_indices] * (
                    words[vocab_indices] == keys[unigram_indices]
                )
        return counts.tobytes()

    def scores(
        self,
        responses: list[bytes],
        key_indices: np.ndarray,
        is_valid: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.RecordBatch:
        estimated_counts, exact_counts = (
            np.frombuffer(b"".join(responses)).reshape(-1, 2).T
        )
        counts = estimated_counts[key_indices[0]]
        exact_counts = exact_counts[key_indices[0]]
        probability = np.minimum((counts + PSEUDO_COUNT) / self.word_mass, 1)
        for ngram_indices, valid_mask in zip(key_indices[1:], is_valid[1:]):
            # The token stream ends with EOS, so np.roll wraps it around as the first token's context.
            context_counts = np.roll(counts, 1) * valid_mask
            # An n-gram cannot be more frequent than its prefix or suffix, so capping removes most false positives.
            counts = np.minimum(
                estimated_counts[ngram_indices], np.minimum(counts, context_counts)
            )
            weight = (
                self.settings.trust
                * context_counts
                / (context_counts + self.settings.context_prior)
            )
            probability += weight * (
                counts / np.maximum(context_counts, 1) - probability
            )
        token_metrics = {
            "n_known": (exact_counts > 0).astype(np.int64),
            "base_score": np.log10((exact_counts + PSEUDO_COUNT) / self.word_mass),
            "score": np.log10(probability),
        }
        sums = [
            np.add.reduceat(values, np.cumsum(lengths) - lengths)
            for values in token_metrics.values()
        ]
        return pa.record_batch([lengths, *sums], ["n_tokens", *token_metrics])


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ids, token stream and per-text token counts for each block of texts."""
    for batch in batches:
        ids = batch["id"]
        for block in iter_text_blocks(batch["text"], _SCORING_BLOCK_BYTES):
            yield ids[: len(block)], *_tokenize_texts(block)
            ids = ids[len(block) :]


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    shard_rows = shards.select("shard", *_SHARD_FIELDS).toLocalIterator()
    broadcast_shards = {
        shard_id: SharedBytes(texts.sparkSession, parts)
        for shard_id, *parts in shard_rows
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, lengths in _iter_token_blocks(batches):
            requests, key_indices, is_valid = scorer.questions(tokens, lengths)
            responses = [
                scorer.answer(
                    (
                        broadcast_shards[shard_id].parts
                        if shard_id in broadcast_shards
                        else None
                    ),
                    keys.as_buffer(),
                )
                for shard_id, keys in zip(
                    requests["shard"].to_pylist(), requests["keys"]
                )
            ]
            yield scorer.scores(responses, key_indices, is_valid, lengths).add_column(
                0, "id", ids
            )

    return texts.mapInArrow(
        score_batches, f"id {dict(texts.dtypes)['id']}, {_SCORES_SCHEMA}"
    )


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Materialize token blocks, shuffle each block's distinct keys to the shards, and join the counts back to score."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, lengths in _iter_token_blocks(batches):
            id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
            yield pa.record_batch(
                {
                    "ids": id_list,
                    "tokens": [tokens.tobytes()],
                    "lengths": [lengths.tobytes()],
                }
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, tokens, lengths in zip(
                batch["block"], batch["tokens"], batch["lengths"]
            ):
                requests, *_ = scorer.questions(
                    _concat_buffers([tokens], np.uint64),
                    _concat_buffers([lengths], np.int64),
                )
                yield requests.append_column(
                    "block", pa.repeat(block_id, len(requests))
                )

    def lookup_counts(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = (
            tuple(shard_table[name][0].as_buffer() for name in _SHARD_FIELDS)
            if len(shard_table)
            else None
        )
        responses = pa.array(
            [scorer.answer(shard, keys.as_buffer()) for keys in requests["keys"]],
            pa.binary(),
        )
        return requests.select(["block", "shard"]).append_column("answers", responses)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths = _concat_buffers(block["lengths"], np.int64)
        _, key_indices, is_valid = scorer.questions(
            _concat_buffers(block["tokens"], np.uint64), lengths
        )
        scores = scorer.scores(
            responses.sort_by("shard")["answers"].to_pylist(),
            key_indices,
            is_valid,
            lengths,
        )
        return pa.table(scores).add_column(0, "id", block["ids"][0].values)

    id_type = dict(texts.dtypes)["id"]
    blocks = texts.mapInArrow(
        to_blocks, f"ids array<{id_type}>, tokens binary, lengths binary"
    )
    blocks = materialize(
        blocks.selectExpr(
            "*", "monotonically_increasing_id() AS block", "length(tokens) DIV 8 AS n"
        )
    )
    # Salt the requests and replicate each shard to bound the number of lookup keys per task.
    n_keys = (blocks.selectExpr("sum(n)").first()[0] or 1) * scorer.settings.order
    n_replicas = math.ceil(n_keys / scorer.n_shards / scorer.settings.shard_keys)
    requests = blocks.mapInArrow(
        build_requests, "shard bigint, keys binary, block bigint"
    )
    requests = requests.withColumn(
        "copy", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
    ).groupBy("shard", "copy")
    replicated_shards = shards.selectExpr(
        "*", f"explode(sequence(0L, {n_replicas - 1}L)) AS copy"
    ).groupBy("shard", "copy")
    responses = requests.cogroup(replicated_shards).applyInArrow(
        lookup_counts, "block bigint, shard bigint, answers binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, f"id {id_type}, {_SCORES_SCHEMA}")
    )
