"""Block-wise aggregation of additive matrix statistics, such as gradients, Gram matrices and cluster sums."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallycast.functions.sql import identifier_list
from tallycast.sources.storage import materialize

ELEMENTS_PER_BLOCK = 2_000_000
_MAX_FAN_IN = 32
_ELEMENTS_PER_MERGE = 16_000_000
_PARTIAL_SUM_SCHEMA = "partial binary"


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_into_chunks(rows: np.ndarray, comparisons_per_row: int) -> list[np.ndarray]:
    """Split rows into chunks that each need about ``ELEMENTS_PER_BLOCK`` pairwise comparisons or fewer."""
    return np.array_split(
        rows, len(rows) * comparisons_per_row // ELEMENTS_PER_BLOCK + 1
    )


def iter_table_blocks(
    df: DataFrame, keys: Sequence[str], array_column: str
) -> Iterator[pa.Table]:
    """Yield a materialized DataFrame in blocks of about two million array elements, each sorted by key."""
    num_blocks = count_table_blocks(df, array_column)
    for block_index in range(num_blocks):
        if len(
            block := df.where(
                f"pmod(xxhash64({identifier_list(keys)}), {num_blocks}) = {block_index}"
            ).toArrow()
        ):
            yield block.sort_by([(key, "ascending") for key in keys])


def count_table_blocks(df: DataFrame, array_column: str) -> int:
    """Return the number of blocks that ``iter_table_blocks`` splits the DataFrame into."""
    return math.ceil(
        (df.selectExpr(f"sum(size({array_column}))").first()[0] or 0)
        / ELEMENTS_PER_BLOCK
    )


def fold_over_blocks(
    df: DataFrame, initial_state: str, steps: Iterable[Column]
) -> DataFrame:
    """Add a ``state`` column and update it with each step in turn. The DataFrame is materialized between steps,
    so no task holds more than one step's blocks in memory."""
    df = df.selectExpr("*", f"{initial_state} AS state")
    for step_index, step in enumerate(steps):
        df = (materialize(df) if step_index else df).withColumn("state", step)
    return df


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def sum_over_blocks(
    df: DataFrame,
    statistic: Callable[..., np.ndarray],
    shape: tuple[int, ...],
    num_partitions: int | None = None,
) -> np.ndarray:
    """Sum ``statistic`` over all rows, calling it once per Arrow batch with one NumPy array per column.

    Each task returns a single partial sum. These are merged by tree aggregation, so no task or the driver merges
    more than a few dozen. Pass either a materialized DataFrame or ``num_partitions``.
    """

    def merge_partials(partials: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return sum(
            (np.frombuffer(partial.as_buffer()).reshape(shape) for partial in partials),
            np.zeros(shape),
        )

    def make_aggregator(batch_fn: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            result = sum(
                (batch_fn(batch) for batch in batches if batch.num_rows),
                np.zeros(shape),
            )
            yield pa.record_batch({"partial": [result.tobytes()]})

        return sum_partition

    partials_df = df.mapInArrow(
        make_aggregator(lambda batch: statistic(*map(as_numpy, batch.columns))),
        _PARTIAL_SUM_SCHEMA,
    )
    num_partials = num_partitions or df.rdd.getNumPartitions()
    fan_in = min(max(_ELEMENTS_PER_MERGE // math.prod(shape), 2), _MAX_FAN_IN)
    while num_partials > fan_in:
        num_partials = math.ceil(num_partials / fan_in)
        partials_df = partials_df.repartition(num_partials).mapInArrow(
            make_aggregator(lambda batch: merge_partials(batch[0])), _PARTIAL_SUM_SCHEMA
        )
    return merge_partials(partials_df.toArrow()["partial"])
