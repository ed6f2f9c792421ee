import random

import pyarrow as pa
import pytest

from tallycast.llm.shared_bytes import SharedBytes
from tests.support import collect_sorted_tuples


def read_parts_in_tasks(spark, parts: list[bytes], can_map: bool) -> list[tuple]:
    """Return the parts read by each of three tasks and whether the broadcast file was memory-mapped."""
    shared = SharedBytes(spark, parts)

    def read_parts(batches):
        if not can_map:
            shared._mapped = lambda: None
        for _ in batches:
            task_parts = [part.to_pybytes() for part in shared.parts]
            yield pa.record_batch(
                {"parts": [task_parts], "is_mapped": [shared._mapped() is not None]}
            )

    return collect_sorted_tuples(
        spark.range(3, numPartitions=3).mapInArrow(
            read_parts, "parts array<binary>, is_mapped boolean"
        )
    )


@pytest.mark.parametrize("can_map", [True, False])
@pytest.mark.parametrize("sizes", [(0,), (8, 0, 3), (1000, 24), (300_000, 0, 70_001)])
def test_tasks_read_broadcast_bytes_unchanged(spark, sizes, can_map):
    parts = [random.Random(size).randbytes(size) for size in sizes]
    assert read_parts_in_tasks(spark, parts, can_map) == [(parts, can_map)] * 3


def test_preserves_payload_containing_marker_bytes(spark):
    parts = [b"<shared>\n<shared>\n", b"rest"]
    assert read_parts_in_tasks(spark, parts, can_map=True) == [(parts, True)] * 3
