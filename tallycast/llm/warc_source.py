"""The ``warc`` data source, for reading and writing web archives as DataFrames.

Columns map to headers by name: ``target_uri`` is ``WARC-Target-URI``, and any other string column in a schema,
such as ``ip_address``, maps to its header in the same way. Predicates on header columns are pushed down and
evaluated before a record's block is read. If the schema omits ``payload`` and ``http_head``, blocks are never decoded.
Paths can be local or any URI supported by Arrow's file systems (``file``, ``hdfs``, ``s3``, ``gs``).
"""

import bisect
import io
import operator
import re
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.llm.warc_records import (
    WarcRecord,
    encode_record,
    compress_record,
    iter_records,
)
from tallycast.sources.storage import get_qualified_uri, publish

COLUMNS = {
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "content_type": "string",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "file": "string",
    "offset": "bigint",
}

_BLOCK_COLUMNS = {"http_head", "payload"}
_NON_HEADER_COLUMNS = _BLOCK_COLUMNS | {"headers", "file", "offset"}
_HEADER_NAME_OVERRIDES = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_INDEX_SUFFIX = ".offsets"
_INDEX_STEP = 1 << 18
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 18
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files at or under ``path``. Missing headers are null.

    Each task reads about ``split_bytes`` (64 MB, or less to keep all cores busy). Small files are packed into one
    partition, and a large file is split if it has the offset index created by the writer. A directory without
    archives returns an empty DataFrame.

    Spark 4.1 reuses the most recently pushed predicates for every query on a loaded Python data source. To make
    the result safe to reuse, only ``where`` is pushed down and later filters are not. A DataFrame from
    ``spark.read.format("warc")`` allows pushdown of all predicates, and must be reloaded for each query.
    """
    register(spark)
    schema = ", ".join(f"`{name}` {COLUMNS.get(name, 'string')}" for name in columns)
    options = {"min_partitions": spark.sparkContext.defaultParallelism} | options
    records_df = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(get_qualified_uri(spark, path))
        .where(where)
    )
    # Pushdown barrier: always true, but the optimizer won't push predicates past a nondeterministic filter.
    return records_df.where("spark_partition_id() >= 0")


def write_warc(df: DataFrame, path: str, **options) -> None:
    """Publish rows as WARC files of about ``file_bytes`` (1 GB), gzipped per record at ``gzip_level`` (0 disables).

    Null headers are omitted and null payloads are written as empty. A missing type defaults to ``resource``,
    a missing id to a random UUID, and a missing date to the write time.
    """
    spark = df.sparkSession
    register(spark)
    publish(
        spark,
        get_qualified_uri(spark, path),
        df.write.format("warc").options(**options).mode("append").save,
    )


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session. Spark resolves it from the calling thread's active session."""
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        split_bytes = self.options.get("split_bytes", 64 << 20)
        min_partitions = self.options.get("min_partitions", 1)
        return WarcReader(
            self.options["path"], schema, int(split_bytes), int(min_partitions)
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only appended to; write_warc replaces a folder safely"
            )
        gzip_level = self.options.get("gzip_level", 3)
        file_bytes = self.options.get("file_bytes", 1 << 30)
        return WarcWriter(self.options["path"], int(gzip_level), int(file_bytes))


class FileRange(NamedTuple):
    path: str
    size: int
    start: int
    end: int


class WarcReader(ds.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, split_bytes: int, min_partitions: int
    ):
        self._path = path
        self._schema = schema
        self._split_bytes = split_bytes
        self._min_partitions = min_partitions
        self._headers = {
            name: column_to_header_name(name).lower()
            for name in schema.names
            if name not in _NON_HEADER_COLUMNS
        }
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            predicate for predicate in filters if self._is_on_header(predicate)
        ]
        return [predicate for predicate in filters if not self._is_on_header(predicate)]

    def _is_on_header(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._is_on_header(predicate.child)
        is_supported = isinstance(
            predicate,
            (*_FILTER_OPERATORS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In),
        )
        return is_supported and predicate.attribute[0] in self._headers

    def partitions(self) -> list[ds.InputPartition]:
        file_sizes = _list_visible_files(self._path)
        archive_sizes = {
            path: size
            for path, size in sorted(file_sizes.items())
            if path.endswith((".warc", ".warc.gz"))
        }
        target_bytes = min(
            self._split_bytes,
            max(sum(archive_sizes.values()) // self._min_partitions, _INDEX_STEP),
        )
        partition_ranges = [[]]
        remaining_bytes = target_bytes
        for path, size in archive_sizes.items():
            split_size = (
                target_bytes if path + _INDEX_SUFFIX in file_sizes else max(size, 1)
            )
            for start in range(0, size, split_size):
                end = min(start + split_size, size)
                if partition_ranges[-1] and end - start > remaining_bytes:
                    partition_ranges.append([])
                    remaining_bytes = target_bytes
                partition_ranges[-1].append(FileRange(path, size, start, end))
                remaining_bytes -= end - start
        return [ds.InputPartition(ranges) for ranges in partition_ranges]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        for file_range in partition.value:
            try:
                yield from self._batches(file_range)
            except ValueError as exc:
                raise ValueError(f"{file_range.path}: {exc}") from exc

    def _batches(self, file_range: FileRange) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self._schema)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        rows, buffered_bytes = [], 0
        for record in self._records(*file_range):
            row = {
                name: record.headers.get(header)
                for name, header in self._headers.items()
            }
            row["content_length"] = record.unread
            if not all(_evaluate_filter(predicate, row) for predicate in self._filters):
                continue
            row |= {
                "headers": record.headers,
                "file": file_range.path,
                "offset": record.offset,
            }
            buffered_bytes += 1024 + needs_block * record.unread
            rows.append(row | _decode_block(record) if needs_block else row)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _records(
        self, path: str, size: int, start: int, end: int
    ) -> Iterator[WarcRecord]:
        filesystem, _ = _resolve_file_system(self._path)
        if (start, end) != (0, size):
            with filesystem.open_input_file(path + _INDEX_SUFFIX) as index_file:
                offsets = [*map(int, index_file.read().split()), size]
            start, end = (
                offsets[bisect.bisect_left(offsets, bound)] for bound in (start, end)
            )
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            yield from iter_records(file, start, end)


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down predicate with SQL three-valued logic, where comparing with null returns None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _FILTER_OPERATORS[type(predicate)](value, predicate.value)


def _decode_block(record: WarcRecord) -> dict:
    """Split an HTTP block into its head and raw payload. Any other block is returned whole as the payload."""
    block = record.read()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    head, payload = (*_HTTP_HEAD_END.split(block, maxsplit=1), b"")[:2]
    return {"http_head": head.decode(errors="replace"), "payload": payload}


@dataclass
class StagedFiles(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames only those from task attempts that Spark accepted."""

    def __init__(self, path: str, gzip_level: int, file_bytes: int):
        self._path = path
        self._gzip_level = gzip_level
        self._file_bytes = file_bytes
        self._date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, output_dir = _resolve_file_system(self._path)
        filesystem.create_dir(output_dir)
        records = self._encoded(iterator)
        staged_names = []
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}.warc{'.gz' if self._gzip_level else ''}"
            offsets, bytes_written = [0], 0
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    if bytes_written - offsets[-1] >= _INDEX_STEP:
                        offsets.append(bytes_written)
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}{_INDEX_SUFFIX}"
            ) as index_file:
                index_file.write("\n".join(map(str, offsets)).encode())
            staged_names += [name + _INDEX_SUFFIX, name]
        return StagedFiles(staged_names)

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            header_names = {
                name: column_to_header_name(name)
                for name in batch.column_names
                if name not in _NON_HEADER_COLUMNS
            }
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    head = (
                        b""
                        if row.get("http_head") is None
                        else row["http_head"].encode() + b"\r\n\r\n"
                    )
                    record = encode_record(
                        self._headers(row, header_names),
                        head + (row.get("payload") or b""),
                    )
                    yield (
                        compress_record(record, self._gzip_level)
                        if self._gzip_level
                        else record
                    )

    def _headers(
        self, row: dict, header_names: dict[str, str]
    ) -> list[tuple[str, str]]:
        """Merge the defaults, the ``headers`` map and the header columns, in increasing order of precedence."""
        headers = [("WARC-Type", "resource"), ("WARC-Date", self._date)]
        headers.append(
            ("WARC-Record-ID", row.get("record_id") or f"<{uuid.uuid4().urn}>")
        )
        headers += [
            *(row.get("headers") or ()),
            *((header, row[name]) for name, header in header_names.items()),
        ]
        headers_by_name = {
            name.lower(): (name, value) for name, value in headers if value is not None
        }
        return [
            header
            for name, header in headers_by_name.items()
            if name != "content-length"
        ]

    def commit(self, messages: list[StagedFiles | None]) -> None:
        filesystem, output_dir = _resolve_file_system(self._path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages if message for name in message.names):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")
        filesystem.open_output_stream(f"{output_dir}/_SUCCESS").close()

    def abort(self, messages: list[StagedFiles | None]) -> None:
        filesystem, output_dir = _resolve_file_system(self._path)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{output_dir}/_{name}")


def column_to_header_name(column: str) -> str:
    """Return the WARC header name that a column maps to."""
    words = (
        word.upper() if word in ("id", "ip", "uri") else word.capitalize()
        for word in column.split("_")
    )
    return _HEADER_NAME_OVERRIDES.get(column) or "-".join(["WARC", *words])


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path.rstrip("/")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path.rstrip("/")), safe="/:@")
    )


def _list_visible_files(path: str) -> dict[str, int]:
    """Return the size of each file at or under ``path``, skipping those hidden by a leading underscore or dot."""
    filesystem, root = _resolve_file_system(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        index_info = filesystem.get_file_info(root + _INDEX_SUFFIX)
        return {
            entry.path: entry.size for entry in (root_info, index_info) if entry.is_file
        }
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return {
        entry.path: entry.size
        for entry in entries
        if entry.is_file and not re.search("/[_.]", entry.path[len(root) :])
    }
