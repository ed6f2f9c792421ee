"""Merge-on-read upserts on plain Parquet, stored as a snapshot directory plus subsequent change directories."""

import json
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallycast.functions.sql import quoted
from tallycast.operators.relational import (
    MAX_BROADCAST_KEYS,
    KeyFilter,
    first_per_group,
)
from tallycast.operators.skipping import parquet_page_options, semi_join
from tallycast.sources.storage import (
    exists,
    is_complete,
    list_dir,
    mark_complete,
    read_text_file,
    write_text_file,
)

log = logging.getLogger(__name__)

VERSION_COLUMN = "_version"
TOMBSTONE_COLUMN = "_removed"

_VERSION_DIR_PATTERN = re.compile(r"[0-9]{9}-(snapshot|changes)")
_MANIFEST_FILE = "contents.json"


class KeyedTable:
    """A single-writer table with one row per key.

    An upsert writes only its own rows, so its cost is independent of table size. Directories are immutable and become
    visible only once committed, so an interrupted write leaves the previous state readable. After ``max_changes``
    upserts, the changes are compacted into a new snapshot that rewrites only the affected partitions and references
    the others in place. ``partition`` is an integer SQL expression derived from the key. Within a partition, rows are
    sorted by the key columns in ``sort_by``, so that lookups on those columns skip most of the data.

    ``resolve`` deduplicates the stored versions of changed keys to one row per key; the default is last-write-wins.
    A key has at most one version per directory, so windows partitioned by the key stay small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        partition: str | None = None,
        max_changes: int = 16,
        max_broadcast: int = MAX_BROADCAST_KEYS,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._resolve = resolve or (
            lambda versions: first_per_group(versions, keys, f"{VERSION_COLUMN} DESC")
        )
        self._partition = partition
        self._max_changes = max_changes
        self._max_broadcast = max_broadcast
        self._sort_by = list(sort_by)
        self._pages: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return bool(self._live())

    def version(self) -> int:
        """Return the table version, which increases with every committed write."""
        return _get_latest_version(self._live())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``keys``, a materialized DataFrame of some or all key columns.

        Without ``keys``, the snapshot is shuffled only if more than ``max_broadcast`` rows were written after it. With
        ``keys``, only the partitions and Parquet pages that may contain them are read.
        """
        schema, partitions = self._contents()
        if keys is None:
            return self._current(schema, partitions.values())
        if partition := (
            self._partition if set(self.keys) <= set(keys.columns) else None
        ):
            partitions = {
                part: partitions[part]
                for part in self._parts_of(keys)
                if part in partitions
            }
        layers = self._layers(schema, partitions.values())
        matched_df = semi_join(
            reduce(DataFrame.unionByName, layers),
            keys,
            self._sort_by,
            self._max_broadcast,
            partition,
        )
        current_df = (
            self._resolve(matched_df).where(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
            if len(layers) > 1
            else matched_df
        )
        return current_df.select(*map(quoted, schema.names))

    def read_versions(self) -> DataFrame:
        """Return the current rows and superseded versions not yet compacted. Filters are pushed down to the scan."""
        schema, partitions = self._contents()
        return reduce(
            DataFrame.unionByName, self._layers(schema, partitions.values())
        ).drop(VERSION_COLUMN, TOMBSTONE_COLUMN)

    def replace(
        self, rows: DataFrame, estimated_rows: int | None = None, gathered: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written. ``estimated_rows`` determines the page size.

        Set ``gathered`` to skip the shuffle if the rows are already clustered by partition.
        """
        self._pages = (
            {} if estimated_rows is None else parquet_page_options(estimated_rows)
        )
        self._write_snapshot(rows, untouched={}, gathered=gathered)
        return self.read()

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or update ``rows``, one per key, and return them as written. This operation is idempotent.

        A row whose optional ``_removed`` column is true is a tombstone that deletes its key.
        """
        active_dirs = self._live()
        if not active_dirs:
            return self.replace(
                rows.where(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
                if TOMBSTONE_COLUMN in rows.columns
                else rows
            )
        schema, partitions = self._contents()
        if len(active_dirs) > self._max_changes:
            affected_dirs = [
                partitions.pop(part)
                for part in self._parts_of(self._scan(schema, active_dirs[1:]))
                if part in partitions
            ]
            self._write_snapshot(
                self._current(schema, affected_dirs), untouched=partitions
            )
        changes_dir = f"{self.path}/{self._next_name('changes')}"
        self._sorted_writer(rows).parquet(changes_dir)
        return self.spark.read.schema(rows.schema).parquet(changes_dir)

    def obsolete_folders(self) -> list[str]:
        """Return the directories that new reads no longer reference, so that the storage owner can expire them."""
        active_dirs = self._live()
        referenced_dirs = (
            {part.partition("/")[0] for part in self._contents()[1].values()}
            if active_dirs
            else set()
        )
        return [
            f"{self.path}/{name}"
            for name in self._names()
            if active_dirs and name < active_dirs[0] and name not in referenced_dirs
        ]

    def _layers(
        self, schema: StructType, partition_dirs: Iterable[str]
    ) -> list[DataFrame]:
        """Return one DataFrame for the given snapshot partitions and one per later upsert, tagged with versions."""
        layer_dirs = [partition_dirs, *([name] for name in self._live()[1:])]
        return [
            self._scan(schema, dirs).withColumn(VERSION_COLUMN, F.lit(i))
            for i, dirs in enumerate(layer_dirs)
        ]

    def _current(self, schema: StructType, partition_dirs: Iterable[str]) -> DataFrame:
        snapshot_df, *change_dfs = self._layers(schema, partition_dirs)
        if not change_dfs:
            return snapshot_df.drop(VERSION_COLUMN, TOMBSTONE_COLUMN)
        changes_df = reduce(DataFrame.unionByName, change_dfs)
        changed_keys = KeyFilter(changes_df.select(*self.keys), self._max_broadcast)
        versions = (
            changed_keys.touched(snapshot_df)
            if changed_keys.is_broadcast
            else snapshot_df
        ).unionByName(changes_df)
        resolved_df = self._resolve(versions).where(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
        merged_df = (
            changed_keys.untouched(snapshot_df).unionByName(resolved_df)
            if changed_keys.is_broadcast
            else resolved_df
        )
        return merged_df.drop(VERSION_COLUMN, TOMBSTONE_COLUMN)

    def _scan(self, schema: StructType, directories: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(TOMBSTONE_COLUMN, BooleanType())
        )
        return reader.parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        )

    def _parts_of(self, rows: DataFrame) -> list[str]:
        return [
            f"part={part}"
            for (part,) in rows.selectExpr(self._partition or "0").distinct().collect()
        ]

    def _contents(self) -> tuple[StructType, dict[str, str]]:
        """Load the latest snapshot's manifest and return its schema and the directory of each partition."""
        active_dirs = self._live()
        if not active_dirs or not exists(
            self.spark,
            manifest_path := f"{self.path}/{active_dirs[0]}/{_MANIFEST_FILE}",
        ):
            raise FileNotFoundError(f"no table at {self.path}")
        manifest = json.loads(read_text_file(self.spark, manifest_path))
        self._partition, self._pages = manifest["partition"], manifest.get("pages", {})
        return StructType.fromJson(manifest["schema"]), manifest["parts"]

    def _write_snapshot(
        self, rows: DataFrame, untouched: dict[str, str], gathered: bool = False
    ) -> None:
        name = self._next_name("snapshot")
        snapshot_dir = f"{self.path}/{name}"
        partitioned_df = rows.selectExpr("*", f"{self._partition or 0} AS part")
        if self._partition and not gathered:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        self._sorted_writer(partitioned_df, "part").parquet(
            f"{snapshot_dir}/rows", partitionBy="part"
        )
        new_partitions = {
            part: f"{name}/rows/{part}"
            for part in list_dir(self.spark, f"{snapshot_dir}/rows")
            if "=" in part
        }
        manifest = {
            "schema": rows.schema.jsonValue(),
            "partition": self._partition,
            "parts": untouched | new_partitions,
        }
        write_text_file(
            self.spark,
            f"{snapshot_dir}/{_MANIFEST_FILE}",
            json.dumps(manifest | {"pages": self._pages}),
        )
        mark_complete(self.spark, snapshot_dir)

    def _sorted_writer(self, rows: DataFrame, *leading_cols: str) -> DataFrameWriter:
        if not self._sort_by:
            return rows.write.options(**self._pages)
        return rows.sortWithinPartitions(*leading_cols, *self._sort_by).write.options(
            compression="zstd", **self._pages
        )

    def _names(self) -> list[str]:
        return [
            name
            for name in list_dir(self.spark, self.path)
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def _live(self) -> list[str]:
        """Return the directory names of the latest committed snapshot and the committed changes after it."""
        active_dirs = []
        for name in reversed(self._names()):
            if is_complete(self.spark, f"{self.path}/{name}"):
                active_dirs.append(name)
                if name.endswith("snapshot"):
                    return active_dirs[::-1]
        return []

    def _next_name(self, kind: str) -> str:
        name = f"{_get_latest_version(self._names()) + 1:09d}-{kind}"
        log.info("writing %s/%s", self.path, name)
        return name


def _get_latest_version(names: Iterable[str]) -> int:
    return max((int(name.partition("-")[0]) for name in names), default=0)
