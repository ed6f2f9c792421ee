"""Feature blocks that are built and stored independently, then joined on their key without a shuffle.

Every block is a Parquet table with identical bucketing, sorted by the key within each bucket. A task sort-merge joins
the same bucket of every block, so each block is shuffled only once, at write time, rather than on every join.
"""

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.sql import array, literal, identifier_list, quoted
from tallycast.session import get_parallelism
from tallycast.sources.storage import (
    exists,
    get_qualified_uri,
    publish,
    read_text_file,
    new_scratch_path,
    write_text_file,
)

ROWS_PER_BUCKET = 4_000_000

_BLOCK_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w-]*")
_LAYOUT_FILE = "_layout.json"
_COLUMNS_FILE = "_columns.sql"


def num_buckets_for_keys(spark: SparkSession, n_keys: int) -> int:
    """Return a bucket count for roughly ``n_keys`` keys, with at least one bucket per core."""
    return max(get_parallelism(spark), math.ceil(n_keys / ROWS_PER_BUCKET))


class FeatureBlocks:
    """A directory of feature blocks with one row per key. ``keys`` and ``buckets`` are persisted on creation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self._spark, self._path = spark, path
        if not exists(spark, layout_path := f"{path}/{_LAYOUT_FILE}"):
            if not keys:
                raise FileNotFoundError(f"no feature blocks at {path}")
            write_text_file(
                spark,
                layout_path,
                json.dumps(
                    {"keys": list(keys), "buckets": buckets or get_parallelism(spark)}
                ),
            )
        layout = json.loads(read_text_file(spark, layout_path))
        self.keys = layout["keys"]
        self.buckets = layout["buckets"]
        if keys and list(keys) != self.keys:
            raise ValueError(
                f"the blocks at {path} have the key {', '.join(self.keys)}"
            )

    def has(self, name: str) -> bool:
        """Return whether the block has been fully written."""
        return exists(self._spark, f"{self._folder(name)}/{_COLUMNS_FILE}")

    def store(self, name: str, df: DataFrame) -> None:
        """Publish a block, replacing its previous version without affecting other blocks.

        Null or duplicate keys raise an error, since they would drop or duplicate rows in every join.
        """
        keys = identifier_list(self.keys)
        keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.keys)
        message = literal(f"block {name} has a null or repeated key: ")
        error_expr = f"raise_error(concat({message}, to_json(struct({keys}))))"
        partitioned_df = df.repartition(self.buckets, *map(quoted, self.keys))
        numbered_df = partitioned_df.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {keys} ORDER BY {keys}) AS _copy"
        )
        validated_df = numbered_df.where(
            f"IF(_copy = 1 AND {keys_not_null}, true, {error_expr})"
        ).drop("_copy")
        publish(self._spark, self._folder(name), partial(self._write, validated_df))

    def read(self, name: str) -> DataFrame:
        """Read a block, exposing its bucketing to the query planner."""
        if not self.has(name):
            raise FileNotFoundError(f"no block {name} at {self._path}")
        return self._read(self._folder(name))

    def join(self, names: Sequence[str]) -> DataFrame:
        """Full outer join the named blocks, adding ``missing_blocks`` to list the blocks that lack each key.

        Chained full outer joins would lose the bucketing after the first join. Instead, the keys that each block adds
        to the preceding ones are written to a bucketed table, and every block is left joined to that table.
        """
        blocks = {name: self.read(name) for name in names}
        columns = [
            column
            for block in blocks.values()
            for column in block.columns
            if column not in self.keys
        ]
        name_counts = Counter(column.lower() for column in [*columns, "missing_blocks"])
        if not blocks or (
            duplicates := [column for column, count in name_counts.items() if count > 1]
        ):
            raise ValueError(
                f"several blocks have the columns {duplicates}"
                if blocks
                else "name at least one block"
            )

        keys = list(map(quoted, self.keys))
        key_dfs = [block.select(*keys).hint("merge") for block in blocks.values()]
        anti_join = partial(DataFrame.join, on=self.keys, how="left_anti")
        new_key_dfs = (
            reduce(anti_join, key_dfs[:i], key_df) for i, key_df in enumerate(key_dfs)
        )
        self._write(
            reduce(DataFrame.union, new_key_dfs),
            all_keys_path := new_scratch_path(self._spark, "block-keys"),
        )
        joined_df = self._read(all_keys_path)
        for i, block in enumerate(blocks.values()):
            joined_df = joined_df.join(
                block.selectExpr("*", f"true AS _in_{i}").hint("merge"),
                self.keys,
                "left",
            )
        missing_expr = array(
            f"IF(_in_{i}, NULL, {literal(name)})" for i, name in enumerate(blocks)
        )
        return joined_df.selectExpr(
            *keys,
            *map(quoted, columns),
            f"array_compact({missing_expr}) AS missing_blocks",
        )

    def _write(self, df: DataFrame, directory: str) -> None:
        with self._catalog_entry() as table:
            writer = df.write.format("parquet").option(
                "path", get_qualified_uri(self._spark, directory)
            )
            writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(
                table
            )
        write_text_file(
            self._spark, f"{directory}/{_COLUMNS_FILE}", df.schema.toNullable().toDDL()
        )

    def _read(self, directory: str) -> DataFrame:
        keys = identifier_list(self.keys)
        location = (
            get_qualified_uri(self._spark, directory)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({read_text_file(self._spark, f'{directory}/{_COLUMNS_FILE}')}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    def _folder(self, name: str) -> str:
        if not _BLOCK_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a block's name must be letters, digits, _ and -, not {name!r}"
            )
        return f"{self._path}/{name}"

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog table. The table is external, so its files and DataFrames remain valid afterwards.
        """
        table = f"feature_block_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
