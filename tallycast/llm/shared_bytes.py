"""Broadcast bytes with a single copy per executor, shared by all of its Python workers."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import SparkSession

# Marks the start of the payload within the pickle. Its length keeps large payloads word-aligned.
_PAYLOAD_MARKER = b"<shared>\n"
_MARKER_SEARCH_BYTES = 64


class SharedBytes:
    """Read-only byte strings broadcast to tasks.

    Spark delivers a broadcast as a file, from which each worker normally unpickles its own copy. Here workers
    memory-map the file and share its pages. If it is unavailable, as with I/O encryption, each falls back to a copy.
    """

    def __init__(self, spark: SparkSession, parts: Sequence[bytes]):
        self._sizes = [len(part) for part in parts]
        self._broadcast = spark.sparkContext.broadcast(
            b"".join([_PAYLOAD_MARKER, *parts])
        )

    @cached_property
    def parts(self) -> tuple[pa.Buffer, ...]:
        """The byte strings as read-only buffers. For use inside tasks."""
        payload = (
            self._mapped()
            or pa.py_buffer(self._broadcast.value)[len(_PAYLOAD_MARKER) :]
        )
        return tuple(
            payload[start:end]
            for start, end in pairwise(accumulate(self._sizes, initial=0))
        )

    def _mapped(self) -> pa.Buffer | None:
        path = getattr(self._broadcast, "_path", None)
        if path is None:
            return None
        with pa.memory_map(path) as file:
            buffer = file.read_buffer()
        marker_offset = buffer[:_MARKER_SEARCH_BYTES].to_pybytes().find(_PAYLOAD_MARKER)
        return (
            buffer[marker_offset + len(_PAYLOAD_MARKER) :]
            if marker_offset >= 0
            else None
        )
