"""Split delimited files into records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field, so it parses its lines speculatively for
both start states. A prefix scan over each file's blocks then resolves the actual state and the number of preceding
records (Ge et al., 2019). The input is read once, and only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.parsing import ends_in_quotes
from tallycast.operators.bounded import create_local_df
from tallycast.operators.relational import broadcast_or_salted_join, aggregate_by
from tallycast.sources.storage import materialize

MAX_RECORD_BYTES = 256 << 20

_QUOTE_START_STATES = ("outside", "inside")
_LINE_SCHEMA = (
    "file string, offset bigint, line_no bigint, size int, text binary, "
    + ", ".join(
        f"record_{state} bigint, opens_{state} boolean, closes_{state} boolean"
        for state in _QUOTE_START_STATES
    )
)


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read every record as ``file_name``, ``record_no`` (0-based within its file) and ``body``.

    A record ends at an unquoted line feed, and any trailing carriage return is stripped. Quoted line breaks are
    preserved, and an empty line yields an empty record. A quote opens a quoted field only at the start of a field.
    An unterminated quote consumes the rest of its file, and raises an error if that exceeds 256 MB.
    """
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "octet_length(value) + 1 AS size",
        "binary(value) AS text",
        *(
            f"{ends_in_quotes('value', separator, state == 'inside')} AS from_{state}"
            for state in _QUOTE_START_STATES
        ),
    )
    lines = materialize(
        raw_lines.mapInArrow(_index_block_lines, _LINE_SCHEMA)
    ).selectExpr("*", "struct(file, offset) AS block")
    start_states = create_local_df(
        spark,
        _resolve_block_start_states(lines),
        "block struct<file: string, offset: bigint>, is_inside boolean, before bigint",
    )
    resolved_lines = broadcast_or_salted_join(lines, start_states, "block").selectExpr(
        "file AS file_name",
        "before + IF(is_inside, record_inside, record_outside) AS record_no",
        "IF(is_inside, opens_inside AND closes_inside, opens_outside AND closes_outside) AS is_whole",
        "offset",
        "line_no",
        "string(text) AS body",
    )
    body_expr = r"array_join(sort_array(collect_list(struct(offset, line_no, body))).body, '\n')"
    multiline_records = aggregate_by(
        resolved_lines.where("NOT is_whole"), ["file_name", "record_no"], body=body_expr
    )
    records = (
        resolved_lines.where("is_whole")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return records.selectExpr(
        "file_name",
        "record_no",
        r"IF(endswith(body, '\r'), left(body, length(body) - 1), body) AS body",
    )


def _resolve_block_start_states(lines: DataFrame) -> Iterator[tuple]:
    """Yield each block's key, whether it starts inside quotes, and the record number of its first line.

    Collects one row per block (input split) to the driver.
    """
    end_state_exprs = {
        state: f"max_by(record_{state} + int(closes_{state}), line_no) * 2 + max_by(int(NOT closes_{state}), line_no)"
        for state in _QUOTE_START_STATES
    }
    blocks = sorted(
        aggregate_by(
            lines, ["file", "offset"], size="sum(size)", **end_state_exprs
        ).collect()
    )
    for file, file_blocks in groupby(blocks, lambda block: block.file):
        is_inside, record_no, pending_bytes = 0, 0, 0
        for block in file_blocks:
            yield (file, block.offset), bool(is_inside), record_no
            n_completed, is_inside = divmod(block[_QUOTE_START_STATES[is_inside]], 2)
            record_no = record_no + n_completed
            pending_bytes = 0 if n_completed else pending_bytes + block.size
            if pending_bytes > MAX_RECORD_BYTES:
                raise ValueError(
                    f"record {record_no} of {file} opens a quote that is not closed"
                )


def _index_block_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines and, for both start states, number its records and flag their first and last lines."""
    block, line_offset, scan_states = None, 0, {}
    for lines in _split_batches_by_block(batches):
        if block != (block := (lines["file"][0], lines["offset"][0])):
            line_offset = 0
            scan_states = {
                state: (state == "inside", 0) for state in _QUOTE_START_STATES
            }
        columns = {
            "file": lines["file"],
            "offset": lines["offset"],
            "line_no": line_offset + np.arange(len(lines)),
        }
        columns |= {"size": lines["size"], "text": lines["text"]}
        transitions = [
            lines[f"from_{state}"].to_numpy(zero_copy_only=False)
            for state in _QUOTE_START_STATES
        ]
        for state, (was_inside, n_completed) in scan_states.items():
            ends_record = ~_states(*transitions, was_inside)
            columns[f"record_{state}"] = (
                n_completed + np.cumsum(ends_record) - ends_record
            )
            columns[f"opens_{state}"], columns[f"closes_{state}"] = (
                np.append(not was_inside, ends_record[:-1]),
                ends_record,
            )
            scan_states[state] = not ends_record[-1], n_completed + int(
                ends_record.sum()
            )
        line_offset += len(lines)
        yield pa.record_batch(columns)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at block boundaries, since a task may read several small files."""
    for batch in filter(len, batches):
        files = batch["file"].dictionary_encode().indices.to_numpy()
        offsets = batch["offset"].to_numpy()
        boundaries = np.flatnonzero((np.diff(files) != 0) | (np.diff(offsets) != 0)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )


def _states(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves the quote state, toggles it, or resets it to a
    fixed value, so the result follows from the parity of the toggles since the last reset.
    """
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(parity)), -1)
    )
    return parity ^ np.where(
        last_reset < 0, starts_inside, (from_outside ^ parity)[last_reset]
    )
