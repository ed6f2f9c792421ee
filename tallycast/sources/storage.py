"""Shared file system utilities for scratch space, published outputs and resumable stages."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import mkdtemp

from pyspark.sql import DataFrame, SparkSession

from tallycast.session import is_local

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BACKUP_DIR_NAME = "_replaced"

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, including scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker to record that all writes to the directory have finished."""
    fs, marker_path = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    fs.createNewFile(marker_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_first_file_name(spark: SparkSession, path: str) -> str:
    """Return the name of the first data file found at or under the path, or an empty string if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if file_name := (
            name
            if entry.isFile()
            else get_first_file_name(spark, entry.getPath().toString())
        ):
            return file_name
    return ""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(mkdtemp(prefix="tallycast-"))
    return sc.getCheckpointDir()


@cache
def _get_scratch_root(spark: SparkSession, parent: str) -> str:
    """Return a per-session scratch directory that is deleted when the application exits."""
    root = f"{parent.rstrip('/')}/tallycast-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_scratch_root(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` to produce the output at ``path``, replacing any existing output.

    The existing output stays readable until the new one is complete, and is then moved to the
    sibling ``_replaced`` directory. Backup retention is left to the storage owner.
    """
    log.info("writing %s", path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        write_fn(path)
        return
    backup_dir = f"{hadoop_path.getParent().toString()}/{BACKUP_DIR_NAME}"
    backup_path = f"{backup_dir}/{hadoop_path.getName()}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{backup_path}-next"
    write_fn(staging_path)
    for source, target in ((path, backup_path), (staging_path, path)):
        if not fs.rename(
            _get_fs_and_path(spark, source)[1], _get_fs_and_path(spark, target)[1]
        ):
            raise OSError(f"could not move {source} to {target}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish the rows as a Parquet table and return a DataFrame that reads from it."""
    publish(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and read them back, so they are computed only once.

    A table on shared storage survives executor loss, supports column pruning and gives the planner accurate
    size statistics. It is deleted when the application or the enclosing ``temporary_tables`` block exits.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    _temporary_paths.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables this thread materialized within the block on exit. All reads must finish before then."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        _delete_scratch_paths(spark, paths)


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` for loops that deletes each table once the next is written, and the last on exit."""
    paths: list[str] = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        paths.append(new_scratch_path(spark, "table"))
        rows.write.parquet(paths[-1])
        _delete_scratch_paths(spark, paths[-2:-1])
        return spark.read.schema(rows.schema).parquet(paths[-1])

    try:
        yield materialize_next
    finally:
        _delete_scratch_paths(spark, paths[-2:])


def _delete_scratch_paths(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def load_or_build_stage(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table at ``path``, building it unless a previous run completed it. Intermediate tables are deleted."""
    if is_complete(spark, path):
        return spark.read.parquet(path)
    with temporary_tables(spark):
        return write_table(build_fn(), path)
