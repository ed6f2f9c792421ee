"""Pack documents into training sequences with vector best-fit bin packing (Panigrahy et al., 2011; Ding et al., 2024).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its squared chunk
lengths. Chunks are hash-partitioned into shards of bounded size, so every shard has the same length distribution
as the corpus. Each shard is packed in a single task, longest chunk first.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.texts import quoted_col
from tallycast.llm.tokens import ID_BYTES, token_ids
from tallycast.operators.relational import aggregate_by
from tallycast.sources.storage import materialize

PackingHeuristic = Literal["norm", "dot"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` is a fraction of the cost of a single full-length chunk.

    An unset limit defaults to the most the given chunks could need within the token limit. It still influences
    which sequence a chunk is assigned to, but never forces a new sequence.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: float | None = None

    def __post_init__(self):
        if any(
            limit is not None and limit <= 0
            for limit in (self.tokens, self.documents, self.attention)
        ):
            raise ValueError(f"every capacity must be positive: {self}")

    def limits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the token, document and attention limits of a sequence, given these chunk lengths."""
        max_documents = self.documents or np.searchsorted(
            np.cumsum(np.sort(lengths)), self.tokens, "right"
        )
        max_attention = (
            math.ceil(self.attention * self.tokens**2)
            if self.attention
            else self.tokens * lengths.max()
        )
        return np.maximum([self.tokens, max_documents, max_attention], 1.0)

    def demands(self, lengths: np.ndarray) -> np.ndarray:
        """Return a demand vector per chunk. A chunk over the attention limit is clipped to it, so it packs alone."""
        return np.minimum(
            np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1),
            self.limits(lengths),
        )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a row per chunk: document id, ``piece`` (0-based), ``start``, ``length``, ``token_ids`` (32-bit, binary).

    ``end_id`` is appended to each document's token ids, so a null or empty text yields a one-token chunk. Only
    documents over ``max_tokens`` are split, and only their first chunk may be shorter than that. Duplicate rows are
    chunked independently, other columns are ignored, and empty input returns no rows.
    """
    ids = F.concat(
        token_ids(docs.sparkSession, tokenizer_file, text_col),
        F.lit(end_id.to_bytes(ID_BYTES, "little")),
    )
    encoded = docs.select(quoted_col(id_col).alias("id"), ids.alias("ids"))
    num_tokens_expr = f"(length(ids) DIV {ID_BYTES})"
    ends_expr = f"sequence(({num_tokens_expr} - 1) % {max_tokens} + 1, {num_tokens_expr}, {max_tokens})"
    start_expr = f"greatest(stop - {max_tokens}, 0)"
    length_expr = f"least(stop, {max_tokens})"
    chunk_ids_expr = f"substring(ids, int({start_expr} * {ID_BYTES} + 1), int({length_expr} * {ID_BYTES}))"
    chunks_expr = f"transform({ends_expr}, (stop, piece) -> struct(piece, {start_expr}, {length_expr}, {chunk_ids_expr}))"
    chunks = encoded.selectExpr(
        "id", f"inline({chunks_expr}) AS (piece, start, length, token_ids)"
    )
    return chunks.withColumnRenamed("id", id_col)


def pack_pieces(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PackingHeuristic = "norm",
    shard_size: int = 8192,
) -> DataFrame:
    """Assign each chunk, by its ``length``, a ``sequence_id`` and an ``offset`` that is contiguous from 0.

    Other columns pass through, and existing columns with those two names are overwritten. Full-length chunks
    bypass the shuffle. A length that is null, negative or over capacity raises an error, and empty input returns
    no rows.
    """
    validated_length = F.when(
        F.col("length").between(0, capacity.tokens), F.col("length").cast("bigint")
    ).otherwise(
        F.raise_error(
            f"every piece must have a length of 0 to {capacity.tokens} tokens"
        )
    )
    # Each chunk starts in its own sequence. A packed sequence takes the id of its first chunk.
    initial_cols = {
        "length": validated_length,
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("bigint"),
    }
    numbered = materialize(chunks.withColumns(initial_cols))
    short_chunks = numbered.where(F.col("length") < capacity.tokens)
    num_shards = max(math.ceil(short_chunks.count() / shard_size), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        sequence_ids = shard["sequence_id"].to_numpy()
        first_chunks, offsets = pack_best_fit(
            lengths, np.lexsort([sequence_ids, -lengths]), capacity, rule
        )
        assignments = {"sequence_id": sequence_ids[first_chunks], "offset": offsets}
        return pa.table(
            {name: assignments.get(name, shard[name]) for name in shard.column_names}
        )

    # The offset column holds the shard number until the chunk is packed.
    sharded = short_chunks.withColumn(
        "offset", F.pmod(F.xxhash64("sequence_id"), F.lit(num_shards))
    )
    packed = (
        sharded.repartition(num_shards, "offset")
        .groupBy("offset")
        .applyInArrow(pack_shard, numbered.schema)
    )
    return packed.union(numbered.where(F.col("length") == capacity.tokens))


def pack_best_fit(
    lengths: np.ndarray,
    order: np.ndarray,
    capacity: SequenceCapacity,
    rule: PackingHeuristic,
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order; return for each the index of its sequence's first chunk, and its offset.

    Among sequences where the chunk fits every limit, ``norm`` minimizes the weighted norm of the residual
    capacities, and ``dot`` minimizes the weighted dot product of the residuals and the demand.
    Each dimension is weighted by the square of its total demand. Ties go to the earliest sequence.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown packing rule {rule!r}")
    demands = capacity.demands(lengths)
    limits = capacity.limits(lengths)
    load = demands.sum(axis=0) / limits
    weights = (load / load.max() / limits) ** 2
    residuals = np.empty((len(limits), len(lengths)))
    sequence_heads: list[int] = []
    first_chunks = np.empty_like(order)
    offsets = np.empty_like(order)
    for chunk_idx in order.tolist():
        demand = demands[chunk_idx]
        candidates = np.flatnonzero(residuals[0, : len(sequence_heads)] >= demand[0])
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        fits = (remaining[1] >= 0) & (remaining[2] >= 0)
        if fits.any():
            # Avoid a matrix product: it can round equal columns differently, making tie-breaking arbitrary.
            costs = (
                weights[:, None]
                * remaining
                * (remaining if rule == "norm" else demand[:, None])
            ).sum(axis=0)
            sequence_idx = candidates[np.where(fits, costs, np.inf).argmin()]
        else:
            sequence_idx = len(sequence_heads)
            sequence_heads.append(chunk_idx)
            residuals[:, sequence_idx] = limits
        first_chunks[chunk_idx], offsets[chunk_idx] = (
            sequence_heads[sequence_idx],
            capacity.tokens - residuals[0, sequence_idx],
        )
        residuals[:, sequence_idx] -= demand
    return first_chunks, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the ``token_ids`` and chunk ``lengths`` (the attention mask boundaries) of each ``sequence_id``."""
    ordered = aggregate_by(
        packed,
        ["sequence_id"],
        parts="array_sort(collect_list(struct(offset, length, token_ids)))",
    )
    concat_expr = "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more))"
    return ordered.selectExpr(
        "sequence_id", f"{concat_expr} AS token_ids", "parts.length AS lengths"
    )
