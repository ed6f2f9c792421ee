"""Exact frequent phrase mining using Toivonen's algorithm (1996).

Candidate phrases are mined from a sample at a lowered threshold. One full pass then counts the candidates and their
negative border: non-candidate phrases whose two longest subphrases are both candidates. If no border phrase is
frequent, no extension of one can be. Frequent border phrases are called failures, and further passes count their
extensions until no failures remain. The sample therefore affects only the cost, never the result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallycast.llm.texts import (
    quoted_col,
    iter_text_blocks,
    configure_arrow_batch_size,
    utf8_bytes,
    hash_words,
)
from tallycast.operators.relational import with_columns
from tallycast.session import get_parallelism
from tallycast.sources.storage import materialize

log = logging.getLogger(__name__)

# Phrases never cross a segment delimiter. Word delimiters only separate words within a segment.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

DEFAULT_GROUP = "und"
MAX_SET_BYTES = 32 << 20

_MIN_SHARDS = 64
_MAX_FAN_OUT = 256
_TEXT_BYTES_PER_TASK = 24 << 20
_SAFETY_MARGIN_STDDEVS = 2.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD, _WORD_END, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    (
        _PIECE_END
        if n in SEGMENT_DELIMITERS
        else _WORD_END if n in WORD_DELIMITERS else _IN_WORD
    )
    for n in range(256)
)
_PARTIAL_COUNTS_SCHEMA = "shard bigint, group binary, on_border boolean, n int, count_bytes int, size int, packed binary"
_COUNTS_SCHEMA = "group binary, phrase binary, n_words int, occurrences bigint, on_border boolean, hash bigint"


@dataclass(frozen=True)
class FrequentPhrases:
    """The result of frequent phrase mining.

    ``table`` is materialized and has columns ``group``, ``phrase``, ``n_words`` and ``occurrences``. A group's empty
    phrase holds its total word count. ``failures`` is the number of frequent border phrases found in each full pass.
    """

    table: DataFrame
    failures: list[int]


def mine_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    text_col: str = "text",
    group_col: str | None = None,
    sample_share: float = 0.1,
    look_ahead: int | None = None,
    seed: int = 0,
) -> FrequentPhrases:
    """Find the phrases of up to ``max_words`` words that occur at least ``min_count`` times within each group.

    ASCII letters are lowercased, and a phrase is a run of consecutive words in one segment, joined by spaces.
    Overlapping occurrences and duplicate rows are all counted. Null text is treated as empty, a null group becomes
    ``und``, other columns are ignored, and empty input yields no phrases.

    An expansion pass extends each failure by up to ``look_ahead`` words. Failures are rare phrases, so the default is
    ``max_words``, which finishes the expansion in one pass. Smaller values count fewer phrases but need more passes.
    """
    if min_count < 1 or max_words < 1 or not 0 <= sample_share <= 1:
        raise ValueError(
            "min_count and max_words must be positive, and sample_share between 0 and 1"
        )
    configure_arrow_batch_size(docs.sparkSession)
    group = (
        F.coalesce(quoted_col(group_col).cast("string"), F.lit(DEFAULT_GROUP))
        if group_col
        else F.lit(DEFAULT_GROUP)
    )
    texts = docs.select(
        group.cast("binary").alias("group"), utf8_bytes(text_col).alias("text")
    )
    corpus = _Corpus(
        texts,
        texts.selectExpr("sum(length(text))").first()[0] or 0,
        min_count,
        max_words,
    )

    expected_count = sample_share * min_count
    sample = replace(
        corpus,
        texts=materialize(texts.sample(float(sample_share), seed)),
        size=corpus.size * sample_share,
        min_count=max(
            1,
            round(
                expected_count
                - _SAFETY_MARGIN_STDDEVS
                * math.sqrt(expected_count * (1 - sample_share))
            ),
        ),
    )
    # With no initial candidates, the sample is mined level-wise: each pass finds phrases one word longer.
    candidates_df, _ = sample.mine(proposed=None, reach=1)
    frequent_df, failures = corpus.mine(candidates_df, reach=look_ahead or max_words)
    result_df = frequent_df.selectExpr(
        "string(group) AS group", "string(phrase) AS phrase", "n_words", "occurrences"
    )
    return FrequentPhrases(result_df, failures)


@dataclass(frozen=True)
class _Corpus:
    """The texts to mine, their total size in bytes, and the frequency and length limits for phrases."""

    texts: DataFrame
    size: float
    min_count: int
    max_words: int

    def mine(
        self, proposed: DataFrame | None, reach: int
    ) -> tuple[DataFrame, list[int]]:
        """Return all frequent phrases and the failure count per pass, extending failures by up to ``reach`` words."""
        pass_df = self._count(PhraseSet(proposed), None, reach=1)
        pass_dfs, failure_counts = [pass_df], []
        while True:
            frequent_df = reduce(DataFrame.union, pass_dfs)
            failures_df = pass_df.where(f"on_border AND n_words < {self.max_words}")
            failure_counts.append(failures_df.count())
            log.info(
                "pass %d left %d frequent phrases on the border",
                len(pass_dfs),
                failure_counts[-1],
            )
            if not failure_counts[-1]:
                return frequent_df, failure_counts
            pass_df = self._count(
                PhraseSet(frequent_df),
                PhraseSet(failures_df),
                reach,
                counted=frequent_df,
            )
            pass_dfs.append(pass_df)

    def _count(
        self,
        known: "PhraseSet",
        failed: "PhraseSet | None",
        reach: int,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Run one counting pass, sharding by phrase hash to avoid skew from common phrases or large groups."""
        num_tasks = max(
            get_parallelism(self.texts.sparkSession),
            math.ceil(self.size / _TEXT_BYTES_PER_TASK),
        )
        route = _Route.to_fill(num_tasks)
        min_count = self.min_count
        count_partition = partial(
            _compute_partial_counts,
            _CandidateBorder(known, failed, reach, self.max_words),
            route.fan_out,
        )
        shards = route.gathered(
            self.texts.mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA)
        )
        frequent_df = shards.applyInArrow(
            lambda shard: _filter_frequent_phrases(shard, min_count), _COUNTS_SCHEMA
        )
        if counted is not None:
            frequent_df = frequent_df.join(counted, ["group", "phrase"], "left_anti")
        materialized_df = materialize(frequent_df)
        for phrase_set in filter(None, (known, failed)):
            phrase_set.release()
        return materialized_df


@dataclass(frozen=True)
class _Route:
    """A multi-stage shuffle plan that routes partial counts to shards as compressed rows of many phrases each.

    On a large corpus, writing each text block directly to every shard would emit one row per phrase. Instead, a shard
    ID has ``steps`` digits in base ``fan_out``, and each shuffle assigns one digit from the phrase hash. The remaining
    digits come from the source partition ID, which keeps intermediate shards as small as the final ones.
    """

    fan_out: int
    steps: int
    tasks: int

    @classmethod
    def to_fill(cls, num_tasks: int) -> "_Route":
        """Return the plan with the fewest shuffles that has enough shards for ``num_tasks`` tasks."""
        shards_per_task = math.ceil(_MIN_SHARDS / num_tasks)
        steps = math.ceil(
            math.log2(num_tasks * shards_per_task) / math.log2(_MAX_FAN_OUT)
        )
        fan_out = math.ceil((num_tasks * shards_per_task) ** (1 / steps))
        return cls(fan_out, steps, math.ceil(fan_out**steps / shards_per_task))

    def gathered(self, counts: DataFrame) -> GroupedData:
        """Co-locate each phrase's counts in one group. The input ``shard`` must be the first digit of the shard ID."""
        source_partition = f"spark_partition_id() % {self.fan_out ** (self.steps - 1)}L"
        counts = with_columns(
            counts, {"shard": f"shard + {self.fan_out} * ({source_partition})"}
        )
        return self._grouped(reduce(self._step, range(1, self.steps), counts))

    def _step(self, counts: DataFrame, digit: int) -> DataFrame:
        return self._grouped(counts).applyInArrow(
            lambda shard: _reshard_counts(shard, self.fan_out, digit),
            _PARTIAL_COUNTS_SCHEMA,
        )

    def _grouped(self, counts: DataFrame) -> GroupedData:
        with_task_df = counts.selectExpr("*", f"int(shard % {self.tasks}) AS task")
        return with_task_df.repartitionById(self.tasks, "task").groupBy("task", "shard")


class PhraseSet:
    """A broadcast blocked Bloom filter over phrase hashes, capped at 32 MB, with one 64-bit word per block.

    False positives only cause extra phrases to be counted. Counts therefore stay exact as the filter saturates, and
    a pass gradually degrades to counting all phrases.
    """

    def __init__(self, phrases: DataFrame | None):
        self._words = None
        if phrases is None:
            return
        num_blocks = min(phrases.count() // 4 + 1, MAX_SET_BYTES // 8)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        blocks_df = phrases.groupBy(
            F.expr(f"shiftrightunsigned(hash, 18) % {num_blocks}")
        ).agg(F.expr(f"bit_or({mask_expr})"))
        indices, masks = (column.to_numpy() for column in blocks_df.toArrow().columns)
        blocks = np.zeros(num_blocks, np.uint64)
        blocks[indices] = masks.view(np.uint64)
        self._words = phrases.sparkSession.sparkContext.broadcast(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        if self._words is None:
            return np.zeros(len(hashes), bool)
        blocks = self._words.value
        masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12)),
        )
        return blocks[(hashes >> 18) % len(blocks)] & masks == masks

    def release(self) -> None:
        if self._words is not None:
            self._words.unpersist()


class _EncodedWords:
    """The words of a block of texts, in order, dictionary-encoded as IDs that are distinct across groups."""

    def __init__(self, texts: list[bytes], groups: pa.Array):
        joined = b"\n".join([b"", *texts, b""]).lower()
        byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        in_word = byte_classes == _IN_WORD
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(joined.translate(None, SEGMENT_DELIMITERS + WORD_DELIMITERS)),
        ]
        encoded_words = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()
        self.spellings = encoded_words.dictionary
        self.codes = encoded_words.indices.to_numpy()

        encoded_groups = groups.dictionary_encode()
        words_per_text = np.diff(
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        )
        self.group_names = encoded_groups.dictionary
        self.groups = np.repeat(encoded_groups.indices.to_numpy(), words_per_text)
        self.numbers = self.groups.astype(np.int64) * len(self.spellings) + self.codes
        self.hashes = (
            _hash_values(self.spellings)[self.codes]
            ^ _hash_values(self.group_names)[self.groups]
        )
        self.continues = np.ones(len(starts) + 1, bool)
        self.continues[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _PIECE_END))
        ] = False

    def phrase_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        word_hashes = (self.hashes[starts + n] for n in range(length))
        return reduce(
            lambda acc, word_hash: acc * _HASH_MULTIPLIER + word_hash, word_hashes
        )

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        words = [self.spellings.take(self.codes[starts + n]) for n in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" "))


@dataclass(frozen=True)
class _CandidateBorder:
    """Selects the phrases to count in a pass: extensions of a failure, at most ``reach`` words beyond the known set.

    On the first pass ``failed`` is None and the known phrases are counted too. Selection depends only on the phrase
    itself, so either all of its occurrences are counted or none are.
    """

    known: PhraseSet
    failed: PhraseSet | None
    reach: int
    max_words: int

    def counts(self, words: _EncodedWords) -> Iterator[pa.Table]:
        """Yield one table per phrase length with the distinct selected phrases and their counts in ``words``."""
        is_first_pass = self.failed is None
        starts = np.arange(len(words.numbers))
        phrase_ids = words.numbers
        is_counted = np.full(len(starts), is_first_pass)
        depth = np.zeros(len(starts), np.int16)
        for length in range(1, self.max_words + 1):
            hashes = words.phrase_hashes(starts, length)
            depth = np.where(
                self.known.may_hold(hashes),
                0,
                np.where(is_counted, depth + 1, self.reach),
            )
            if is_first_pass:
                phrase_ids = (
                    pa.array(phrase_ids)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
                counts = np.bincount(phrase_ids)
                selected = np.empty_like(counts)
                selected[phrase_ids] = np.arange(len(phrase_ids))
            else:
                selected = np.flatnonzero(is_counted)
                counts = np.ones_like(selected)
            table = pa.table(
                {
                    "group": words.groups[starts[selected]],
                    "phrase": words.phrases(starts[selected], length),
                    "hash": hashes[selected],
                    "on_border": depth[selected] == self.reach,
                    "count": counts,
                }
            )
            yield table if is_first_pass else _sum_counts(table)

            has_failure = (
                is_counted
                if is_first_pass
                else is_counted | self.failed.may_hold(hashes)
            )
            max_depth = np.maximum(depth[:-1], depth[1:])
            is_adjacent = (np.diff(starts) == 1) & words.continues[starts[1:]]
            extendable = np.flatnonzero(is_adjacent & (max_depth < self.reach))
            starts = starts[extendable]
            depth = max_depth[extendable]
            is_counted = has_failure[extendable] | has_failure[extendable + 1]
            if is_first_pass:
                phrase_ids = (
                    phrase_ids[extendable] * len(words.spellings)
                    + words.codes[starts + length]
                )


def _compute_partial_counts(
    border: _CandidateBorder, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for block in iter_text_blocks(batch["text"]):
            words = _EncodedWords(block, batch["group"][offset : offset + len(block)])
            offset += len(block)
            totals = [_count_words_by_group(words)] if border.failed is None else []
            counts = pa.concat_tables([*border.counts(words), *totals])
            if len(counts):
                yield _pack_by_shard(
                    counts,
                    words.group_names,
                    (counts["hash"].to_numpy() >> 20).astype(np.int64) % shards,
                )
    # Arrow's memory pool retains freed memory, which accumulates across an executor's idle workers.
    pa.default_memory_pool().release_unused()


def _count_words_by_group(words: _EncodedWords) -> pa.Table:
    num_groups = len(words.group_names)
    return pa.table(
        {
            "group": np.arange(num_groups, dtype=np.int32),
            "phrase": pa.repeat(b"", num_groups),
            "hash": _hash_values(words.group_names),
            "on_border": np.zeros(num_groups, bool),
            "count": np.bincount(words.groups, minlength=num_groups),
        }
    )


def _pack_by_shard(
    counts: pa.Table, group_names: pa.Array, shard: np.ndarray
) -> pa.RecordBatch:
    """Serialize counts into one compressed row per shard, group and ``on_border`` value.

    Each payload holds ``n`` counts followed by the newline-delimited phrases.
    """
    row_keys = (shard * len(group_names) + counts["group"].to_numpy()) * 2 + counts[
        "on_border"
    ].to_numpy()
    order = np.argsort(
        row_keys.astype(np.min_scalar_type(row_keys.max())), kind="stable"
    )
    offsets = np.flatnonzero(np.diff(row_keys[order], prepend=-1, append=-1)).astype(
        np.int32
    )
    joined_phrases = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, counts["phrase"].combine_chunks().take(order)
        ),
        b"\n",
    )
    count_bytes = 4 if pc.max(counts["count"]).as_py() < 2**31 else 8
    count_arrays = np.split(
        counts["count"].to_numpy().astype(f"<i{count_bytes}")[order], offsets[1:-1]
    )
    payloads = [
        row_counts.tobytes() + phrases
        for row_counts, phrases in zip(count_arrays, joined_phrases.to_pylist())
    ]
    first_indices = order[offsets[:-1]]
    codec = pa.Codec("zstd")
    return pa.record_batch(
        {
            "shard": shard[first_indices],
            "group": group_names.take(counts["group"].to_numpy()[first_indices]),
            "on_border": counts["on_border"].to_numpy()[first_indices],
            "n": np.diff(offsets),
            "count_bytes": np.full(len(first_indices), count_bytes, np.int32),
            "size": pa.array(map(len, payloads), pa.int32()),
            "packed": [codec.compress(payload, asbytes=True) for payload in payloads],
        }
    )


def _merge_shard_counts(shard: pa.Table) -> tuple[pa.Table, pa.Array]:
    """Unpack and sum a shard's partial counts. Return the totals and the names that their group indices refer to."""
    [batch], codec, count_arrays, joined_phrases = (
        shard.combine_chunks().to_batches(),
        pa.Codec("zstd"),
        [],
        [],
    )
    for n, count_bytes, size, packed in zip(
        *batch.select(["n", "count_bytes", "size", "packed"]).to_pydict().values()
    ):
        payload = codec.decompress(packed, size, asbytes=True)
        count_arrays.append(np.frombuffer(payload, f"<i{count_bytes}", n))
        joined_phrases.append(payload[count_arrays[-1].nbytes :])
    phrase_lists = pc.split_pattern(pa.array(joined_phrases), b"\n")
    encoded_groups = batch["group"].dictionary_encode()
    row_indices = phrase_lists.value_parent_indices()
    partial_counts = {
        "group": encoded_groups.indices.take(row_indices),
        "on_border": batch["on_border"].take(row_indices),
    }
    counts = _sum_counts(
        pa.table(
            partial_counts
            | {"phrase": phrase_lists.flatten(), "count": np.concatenate(count_arrays)}
        )
    )
    return counts, encoded_groups.dictionary


def _reshard_counts(shard: pa.Table, fan_out: int, digit: int) -> pa.Table:
    """Sum a shard's counts and repack them for the next shuffle, reassigning only the given digit of the shard ID."""
    counts, group_names = _merge_shard_counts(shard)
    shard_id = shard["shard"][0].as_py()
    stride = fan_out**digit
    new_digits = (
        (_hash_values(counts["phrase"].combine_chunks()) >> 24).astype(np.int64)
        // stride
        % fan_out
    )
    return pa.Table.from_batches(
        [
            _pack_by_shard(
                counts,
                group_names,
                shard_id + (new_digits - shard_id // stride % fan_out) * stride,
            )
        ]
    )


def _filter_frequent_phrases(shard: pa.Table, min_count: int) -> pa.Table:
    counts, group_names = _merge_shard_counts(shard)
    counts = counts.filter(pc.greater_equal(counts["count"], min_count))
    pa.default_memory_pool().release_unused()

    groups = group_names.take(counts["group"].combine_chunks())
    phrases = counts["phrase"].combine_chunks()
    words = _EncodedWords(phrases.to_pylist(), groups)
    lengths = pc.count_substring(phrases, b" ").to_numpy() + (
        pc.binary_length(phrases).to_numpy() > 0
    )
    starts = np.cumsum(lengths) - lengths
    hashes = np.zeros(len(phrases), np.uint64)
    for length in np.unique(lengths[lengths > 0]):
        hashes[lengths == length] = words.phrase_hashes(
            starts[lengths == length], length
        )
    columns = [
        groups,
        phrases,
        lengths.astype(np.int32),
        counts["count"],
        counts["on_border"],
        hashes.view("i8"),
    ]
    return pa.table(
        columns, ["group", "phrase", "n_words", "occurrences", "on_border", "hash"]
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum ``count``, which must be the last column, grouping by all other columns."""
    summed = counts.group_by(counts.column_names[:-1], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return summed.rename_columns(counts.column_names)


def _hash_values(values: pa.Array) -> np.ndarray:
    return hash_words(values.to_numpy(zero_copy_only=False))
