"""Apply user-defined Python functions per group, for logic that column expressions cannot express.

Group keys are compared exactly, and null is a valid key. The functions receive pandas DataFrames, so integer columns
that contain nulls arrive as floats.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.functions.sql import quoted
from tallycast.operators.relational import aggregate_by

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_FEW_ROWS = 1000

type TableFunction = Callable[[pd.DataFrame], pd.DataFrame]

# Takes a group's next chunk and the previous state (initially None); returns one value per row and the new state.
type RunningFunction[State] = Callable[
    [pd.DataFrame, State | None], tuple[Sequence, State | None]
]


def apply_per_group(
    rows: DataFrame,
    by: Sequence[str],
    function: TableFunction,
    returns: str,
    order_by: Sequence[str] = (),
    count_as: str | None = None,
    combine: TableFunction | None = None,
) -> DataFrame:
    """Apply ``function`` to each group's non-key columns and return its output rows with the ``by`` columns prepended.

    ``returns`` is the DDL schema of the function's output, matched by column name. The function receives the whole
    group sorted by ``order_by``, nulls first, so each group must fit in a task's memory. With ``count_as``, rows are
    deduplicated before the shuffle and their counts stored in that column, so only the distinct rows need to fit.

    ``combine`` enables partial aggregation for groups of any size. It must reduce any subset of a group, in any order,
    to fewer rows with the same schema (e.g. top-N rows or subtotals) without changing the result of ``function``. It
    runs map-side and again after the shuffle, any number of times, and is skipped for small groups.
    """
    if not by:
        raise ValueError("name at least one column to group by")
    if count_as:
        rows = aggregate_by(rows, rows.columns, **{count_as: "count(*)"})
    if combine:
        rows = _combined(
            _combined(rows, by, combine).repartition(*map(quoted, by)), by, combine
        )
    output_schema = StructType.fromDDL(returns)
    result_schema = StructType(
        [*(rows.schema[name] for name in by), *output_schema]
    ).toNullable()
    arrow_output_schema = to_arrow_schema(output_schema)
    keys = list(by)
    group_key_col = "_group".ljust(max(map(len, rows.columns)) + 1, "_")

    @F.arrow_udtf(returnType=result_schema)
    class PerGroup:
        def __init__(self):
            self._batches = []

        def eval(self, batch: pa.RecordBatch) -> None:
            self._batches.append(batch)

        def terminate(self) -> Iterator[pa.Table]:
            if not self._batches:
                return
            group = pa.Table.from_batches(self._batches).drop_columns(group_key_col)
            if len(
                output := _apply_to_group(function, group, keys, arrow_output_schema)
            ):
                yield output

    table_arg = (
        rows.selectExpr("*", f"{_serialize_group_key(rows, by)} AS {group_key_col}")
        .asTable()
        .partitionBy(group_key_col)
    )
    if order_by:
        table_arg = table_arg.orderBy(*(F.col(quoted(name)) for name in order_by))
    return PerGroup(table_arg)


def transform_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    function: RunningFunction,
    inputs: Sequence[str],
    returns: str,
) -> DataFrame:
    """Append the column declared by ``returns``, computed by a stateful function over each group.

    The function receives the group's ``inputs`` columns in order, nulls first, one chunk per Arrow batch, with state
    carried between chunks. Results can therefore depend on all preceding rows while memory use stays independent of
    group size. NaN results are converted to null.
    """
    if not by or not order_by:
        raise ValueError("name at least one column to group by and one to order by")
    [output_field] = StructType.fromDDL(returns)
    passthrough_fields = [
        field
        for field in rows.schema
        if field.name.lower() != output_field.name.lower()
    ]
    result_schema = StructType([*passthrough_fields, output_field])
    output_type = to_arrow_schema(result_schema)[-1].type
    input_cols = list(inputs)
    column_names = rows.columns

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch, group_keys, bounds in _iter_batches_with_group_bounds(
            batches, column_names
        ):
            pdf = batch.select(input_cols).to_pandas()
            chunks = []
            for start, end in pairwise(bounds.tolist()):
                if current_key != (current_key := group_keys[start].as_py()):
                    state = None
                values, state = function(
                    pdf.iloc[start:end].reset_index(drop=True), state
                )
                if len(values) != end - start:
                    raise ValueError(
                        f"the function gave {len(values)} values for {end - start} rows"
                    )
                chunks.append(pa.array(values, output_type, from_pandas=True))
            yield pa.record_batch(
                [
                    *batch.select(result_schema.names[:-1]).columns,
                    pa.concat_arrays(chunks),
                ],
                result_schema.names,
            )

    return _partition_and_sort_by_group(
        rows.repartition(*map(quoted, by)), by, order_by
    ).mapInArrow(transform_partition, result_schema)


def exponential_smoothing(alpha: float) -> RunningFunction[float]:
    """Return a stateful function that computes ``alpha * value + (1 - alpha) * previous`` over one input column.

    The first non-null value initializes the level. Leading nulls stay null; later nulls repeat the previous result.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")

    def smooth(rows: pd.DataFrame, level: float | None) -> tuple[np.ndarray, float]:
        values = pd.Series(
            np.append(np.nan if level is None else level, rows.to_numpy(float))
        )
        smoothed = (
            values.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
        )
        return smoothed[1:], smoothed[-1]

    return smooth


def _apply_to_group(
    function: TableFunction, group: pa.Table, keys: list[str], output_schema: pa.Schema
) -> pa.Table:
    """Apply ``function`` to the group's non-key columns and prepend the key columns to its output."""
    output_pdf = function(group.drop_columns(keys).to_pandas())
    output_table = (
        pa.Table.from_pandas(output_pdf, output_schema, preserve_index=False)
        if len(output_pdf)
        else output_schema.empty_table()
    )
    repeated_keys = group.select(keys).take(np.zeros(len(output_table), int))
    return pa.table(
        [*repeated_keys.columns, *output_table.columns], [*keys, *output_schema.names]
    ).combine_chunks()


def _combined(rows: DataFrame, by: Sequence[str], combine: TableFunction) -> DataFrame:
    """Partially aggregate large groups within each partition, one batch at a time.

    The buffer is only combined again once it has doubled, so the cost stays linear even if ``combine`` removes few rows.
    """
    column_names = rows.columns
    keys = list(by)
    min_threshold = _FEW_ROWS

    def combine_batches(group_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        group = pa.Table.from_batches(group_batches)
        combined = _apply_to_group(
            combine, group, keys, group.drop_columns(keys).schema
        )
        return combined.select(column_names).cast(group.schema).to_batches()

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        buffer = []
        threshold = min_threshold
        for batch, group_keys, bounds in _iter_batches_with_group_bounds(
            batches, column_names
        ):
            is_small = np.diff(bounds) <= min_threshold
            # The first and last groups may span batch boundaries.
            is_small[[0, -1]] = False
            yield batch.filter(is_small.repeat(np.diff(bounds)))
            for start, end in zip(bounds[:-1][~is_small], bounds[1:][~is_small]):
                if current_key != (current_key := group_keys[start].as_py()):
                    yield from buffer
                    buffer, threshold = [], min_threshold
                buffer.append(batch[start:end])
                if sum(map(len, buffer)) > threshold:
                    buffer = combine_batches(buffer)
                    threshold = max(min_threshold, 2 * sum(map(len, buffer)))
        yield from buffer

    return _partition_and_sort_by_group(rows, by).mapInArrow(
        combine_partition, rows.schema.toNullable()
    )


def _partition_and_sort_by_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Sort each partition by group and append the serialized group key for ``_iter_batches_with_group_bounds``."""
    keyed_df = rows.sortWithinPartitions(*map(quoted, [*by, *order_by])).selectExpr(
        "*", _serialize_group_key(rows, by)
    )
    # Use positional names because Spark misparses column names containing dots when passing them to Python.
    return keyed_df.toDF(*(f"column_{i}" for i in range(len(keyed_df.columns))))


def _iter_batches_with_group_bounds(
    batches: Iterator[pa.RecordBatch], column_names: list[str]
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield each non-empty batch with its column names restored, its group keys, and its group boundary offsets."""
    for batch in filter(len, batches):
        *columns, group_keys = batch.columns
        group_ids = group_keys.dictionary_encode().indices.to_numpy()
        yield pa.record_batch(columns, column_names), group_keys, np.flatnonzero(
            np.diff(group_ids, prepend=-1, append=-1)
        )


def _serialize_group_key(rows: DataFrame, by: Sequence[str]) -> str:
    """Return SQL that serializes the group key to JSON, preserving Spark's equality in Python (NaN = NaN, -0.0 = 0.0)."""
    dtypes = dict(rows.dtypes)
    key_exprs = (
        f"{quoted(name)} + 0D" if dtypes[name] in ("float", "double") else quoted(name)
        for name in by
    )
    json_options = f"map('timestampFormat', '{_TIMESTAMP_MICROS_FORMAT}XXX', 'timestampNTZFormat', '{_TIMESTAMP_MICROS_FORMAT}')"
    return f"to_json(struct({', '.join(key_exprs)}), {json_options})"
