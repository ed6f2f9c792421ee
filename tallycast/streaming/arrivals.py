"""Utilities for reading Parquet file streams and running streaming queries over them."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallycast.operators.cleaning import nullify_non_finite
from tallycast.session import SHUFFLE_PARTITIONS, get_parallelism
from tallycast.sources.schemas import TableSpec
from tallycast.sources.storage import new_scratch_path, temporary_tables
from tallycast.sources.tables import table_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

# Duplicates can arrive at any time, so keys are never evicted from state. RocksDB keeps that state off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession, input_dir: str, table: TableSpec, files_per_batch: int
) -> DataFrame:
    """Stream the directory's existing and new Parquet files using the table's declared schema."""
    stream_df = (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
    return nullify_non_finite(stream_df)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by ``key``, with no watermark limiting how late a duplicate can arrive.

    Spark's stateful deduplication shuffles every duplicate to the task that owns its key. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key does not stall the micro-batch.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], object], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on each micro-batch. Batches may be retried, so it must be idempotent.

    Tables it materializes are deleted after each batch, so a long-running stream does not fill the scratch space.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            batch_fn(batch_df)

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    keep_running: bool,
) -> None:
    """Run the named streams until all available input is processed or, with ``keep_running``, until stopped."""
    queries = []
    try:
        with _STREAM_START_LOCK, _temporary_conf_defaults(
            spark,
            _ROCKSDB_STATE_STORE_CONF
            | {SHUFFLE_PARTITIONS: str(get_parallelism(spark))},
        ):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{output_dir}/_checkpoints/{name}"
                )
                queries.append(
                    (
                        writer if keep_running else writer.trigger(availableNow=True)
                    ).start()
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def replay(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    num_batches: int = REPLAY_BATCHES,
) -> tuple[str, int]:
    """Return the input directory and files per batch needed to replay a stored table in several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a scratch directory.
    """
    path = table_path(data_dir, table)
    source_df = spark.read.schema(table.ddl).parquet(path)
    num_files = len(source_df.inputFiles())
    if num_files >= num_batches:
        return path, math.ceil(num_files / num_batches)
    files_per_batch = math.ceil(source_df.rdd.getNumPartitions() / num_batches) or 1
    replay_dir = new_scratch_path(spark, f"{table.name}-arrivals")
    source_df.repartition(num_batches * files_per_batch).write.parquet(replay_dir)
    return replay_dir, files_per_batch


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
