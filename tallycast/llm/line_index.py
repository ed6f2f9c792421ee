"""An incremental index of lines repeated across documents, with support for inserts and deletes.

Exact tables record which documents contain each line, its reference count, and which document retains it. Lines that
reach the document threshold are also stored in sharded cuckoo filters, so deduplication only joins the few candidate
lines against the tables. Texts are never stored or modified, so deleting a document fully reverses its effects.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.sql import quoted
from tallycast.llm.cuckoo import CuckooFilter
from tallycast.llm.joins import skew_aware_join
from tallycast.llm.texts import quoted_col, apply_text_udf
from tallycast.operators.bounded import create_local_df
from tallycast.operators.relational import (
    with_columns,
    broadcast_or_salted_join,
    aggregate_by,
)
from tallycast.operators.skipping import semi_join
from tallycast.sources.storage import (
    is_complete,
    list_dir,
    mark_complete,
    materialize,
    read_text_file,
    write_text_file,
)

MAX_BROADCAST_BYTES = 64 << 20
LINES_PER_PROBE = 1_000_000

_KEY_BYTES = 16
_MIN_SHARDS = 256
_LINES_PER_SHARD = 2_000_000
_SETTINGS_FILE = "settings.json"
_SNAPSHOT_FILE = "_SNAPSHOT"
_TABLE_SCHEMAS = {
    "holdings": "key binary, id bigint",
    "deleted": "id bigint",
    "counts": "key binary, refs bigint, keeper bigint, refs_before bigint",
    "filters": "shard int, buckets binary, stash array<bigint>, room bigint",
}


@dataclass(frozen=True)
class LineDedupRules:
    """A line is repeated if it has at least ``min_length`` code points and occurs in ``min_documents`` or more.

    Lines are compared by 128 bits of their SHA-256, after trimming ASCII whitespace and lowercasing A-Z. If
    ``shards`` is not set, the first insert derives it from the data size. Any later insert that takes the shards
    past four million lines each recomputes it.
    """

    min_length: int = 20
    min_documents: int = 3
    shards: int | None = None

    def keys(self, texts: list[bytes]) -> pa.Array:
        """Return the hash key of every line in each text, with null for lines that are too short."""
        return pa.array(
            [list(map(self._key, text.lower().split(b"\n"))) for text in texts],
            pa.list_(pa.binary()),
        )

    def with_shards(self, lines: DataFrame) -> DataFrame:
        """Add a ``shard`` column derived from ``key``."""
        return lines.selectExpr(
            "*", f"pmod(hash(key, 'shard'), {self.shards or 1}) AS shard"
        )

    def crossings(self, counts: DataFrame) -> DataFrame:
        """Return each ``key`` whose count crossed the threshold, with ``change`` 1 if it rose and -1 if it fell."""
        change_expr = f"int(refs >= {self.min_documents}) - int(refs_before >= {self.min_documents})"
        return counts.selectExpr("key", f"{change_expr} AS change").where("change <> 0")

    def _key(self, line: bytes) -> bytes | None:
        line = line.strip()
        if (
            len(line) < 4 * self.min_length
            and len(line.decode(errors="replace")) < self.min_length
        ):
            return None
        return hashlib.sha256(line).digest()[:_KEY_BYTES]


class LineIndex:
    """A versioned, single-writer line index on shared storage. An existing index uses its stored rules.

    Every write adds a version that contains only the affected documents, counts and shards, and that becomes visible
    once committed. An interrupted write therefore has no effect and is safe to retry.
    ``as_of`` opens a read-only view of the index at an earlier ``version``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: LineDedupRules = LineDedupRules(),
        as_of: int | None = None,
    ):
        if rules.min_documents < 1:
            raise ValueError("min_documents must be positive")
        self._spark = spark
        self._path = path
        self._first_rules = rules
        self._as_of = as_of

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return max(map(_parse_version_number, self._versions()), default=0)

    @property
    def rules(self) -> LineDedupRules:
        """The rules of the latest version, or the constructor's rules if nothing has been committed."""
        if versions := self._versions():
            return LineDedupRules(
                **json.loads(
                    read_text_file(self._spark, f"{versions[-1]}/{_SETTINGS_FILE}")
                )
            )
        return self._first_rules

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> None:
        """Index the lines of documents with integer ids. Inserts are idempotent.

        Rows that share an id are treated as one document, and rows with a null id are skipped. To replace a
        document's text, delete it first.
        """
        postings = self._lines(docs, id_col, text_col).selectExpr(
            "explode(array_distinct(keys)) AS key", "row.id"
        )
        postings = postings.where("key IS NOT NULL AND id IS NOT NULL").distinct()
        if self._versions():
            postings = materialize(postings)
            existing = semi_join(
                self._holdings(), materialize(postings.select("id").distinct())
            )
            postings = postings.join(existing, ["key", "id"], "left_anti")
        version = self._next_version()
        # Sort by id so that later updates can skip the files and pages of unrelated documents.
        stored = self._write(postings.sortWithinPartitions("id"), version, "holdings")
        increments = aggregate_by(stored, ["key"], added="count(*)", newest="max(id)")
        counts = self._beside_counts(increments).selectExpr(
            "key",
            "refs + added AS refs",
            "greatest(keeper, newest) AS keeper",
            "refs AS refs_before",
        )
        self._commit(counts, version)

    def delete(self, docs: DataFrame, id_col: str = "doc_id") -> None:
        """Remove the documents with these ids, as if they had never been inserted. Unknown ids are ignored."""
        version = self._next_version()
        ids = (
            docs.select(quoted_col(id_col).cast("bigint").alias("id"))
            .where("id IS NOT NULL")
            .distinct()
        )
        ids = self._write(ids, version, "deleted")
        removed = semi_join(self._holdings(), ids)
        affected = materialize(
            self._beside_counts(
                aggregate_by(removed, ["key"], lost="count(*)", newest="max(id)")
            )
        )

        orphaned_keys = materialize(
            affected.where("keeper = newest AND refs > lost").select("key")
        )
        remaining = broadcast_or_salted_join(
            broadcast_or_salted_join(
                self._holdings(), orphaned_keys, "key", "left_semi"
            ),
            ids,
            "id",
            "left_anti",
        )
        counts = affected.join(
            aggregate_by(remaining, ["key"], heir="max(id)"), "key", "left"
        ).selectExpr(
            "key",
            "refs - lost AS refs",
            "IF(keeper = newest, heir, keeper) AS keeper",
            "refs AS refs_before",
        )
        self._commit(counts, version)

    def compact(self) -> None:
        """Write the current state as a single snapshot version without deleted documents. Results are unchanged.

        Reads start from the snapshot, so they cost the same as on a new index. Earlier versions are left in place
        and are only needed for time travel.
        """
        version = self._next_version()
        postings = (
            self._holdings().repartitionByRange("id", "key").sortWithinPartitions("id")
        )
        counts = aggregate_by(
            self._write(postings, version, "holdings"),
            ["key"],
            refs="count(*)",
            keeper="max(id)",
        )
        write_text_file(self._spark, f"{version}/{_SNAPSHOT_FILE}", "")
        self._at(0)._commit(counts.selectExpr("*", "0L AS refs_before"), version)

    def changed_documents(self, since: int, id_col: str = "doc_id") -> DataFrame:
        """Return the ids of indexed documents whose dropped lines differ from those at version ``since``.

        Only these and newly inserted documents need to be deduplicated again to refresh a stored result.
        """
        if since and self._at(since).version != since:
            raise ValueError(f"the index at {self._path} has no version {since}")
        previous = (
            self._at(since).repeated_lines().selectExpr("key", "keeper AS earlier")
        )
        reassigned = (
            self.repeated_lines()
            .join(previous, "key", "full")
            .where("NOT keeper <=> earlier")
        )
        postings = broadcast_or_salted_join(
            self._holdings(), materialize(reassigned.drop("refs")), "key"
        )
        changed = postings.where(
            "coalesce(id <> keeper, false) <> coalesce(id <> earlier, false)"
        )
        return changed.select(F.col("id").alias(id_col)).distinct()

    def repeated_lines(self) -> DataFrame:
        """Return each repeated line's ``key``, document count (``refs``) and retaining document (``keeper``)."""
        min_documents = self.rules.min_documents
        # Safe to filter first: the row where a line falls below the threshold passes and supersedes earlier ones.
        relevant = self._read("counts").where(
            f"refs >= {min_documents} OR refs_before >= {min_documents}"
        )
        return (
            self._latest(relevant, "key")
            .where(f"refs >= {min_documents}")
            .select("key", "refs", "keeper")
        )

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove each repeated line from every row, except in the highest-id document that contains it.

        Lines are split on ``\\n``. All columns are preserved, and ``n_lines`` and ``n_dropped`` are added or
        overwritten. A null or empty text counts as one empty line and is unchanged; a text with all lines removed
        becomes empty. Duplicate rows get the same result, and empty input returns no rows.
        """
        # Pin the version so that filters, shard numbers and counts stay consistent during a concurrent write.
        index = self._at(self.version)
        lines = index._lines(docs, id_col, text_col).selectExpr(
            "row", "posexplode(keys) AS (line, key)"
        )
        candidates = index._probe(
            index.rules.with_shards(lines.where("key IS NOT NULL"))
        )
        confirmed = skew_aware_join(
            materialize(candidates),
            materialize(index.repeated_lines()),
            ["key"],
            "refs",
        )
        dropped_lines = aggregate_by(
            confirmed.where("NOT row.id <=> keeper"),
            ["row"],
            dropped="collect_set(line)",
        )

        keyed_docs = docs.select(_row_key(id_col, text_col), F.struct("*").alias("doc"))
        text_expr = f"doc.{quoted(text_col)}"
        split_docs = broadcast_or_salted_join(
            keyed_docs, materialize(dropped_lines), "row", "left"
        ).selectExpr(
            "doc", "dropped", f"split(coalesce({text_expr}, ''), '\\n', -1) AS lines"
        )
        deduped_expr = "array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\\n')"
        columns = {
            name: f"doc.{quoted(name)}"
            for name in docs.columns
            if name.lower() not in ("n_lines", "n_dropped")
        }
        columns |= {
            text_col: f"IF(dropped IS NULL, {text_expr}, {deduped_expr})",
            "n_lines": "bigint(size(lines))",
            "n_dropped": "bigint(coalesce(array_size(dropped), 0))",
        }
        return split_docs.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
        )

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines that may be in their shard's filter. Filters too large to broadcast are cogrouped with
        the lines instead, salting each shard into a number of groups proportional to its line count.
        """
        filters = self._latest(self._read("filters"), "shard")
        output_schema = lines.drop("shard").schema.toNullable()
        if (
            filters.selectExpr("sum(length(buckets))").first()[0] or 0
        ) <= MAX_BROADCAST_BYTES:
            broadcast_filters = self._spark.sparkContext.broadcast(
                _deserialize_filters(filters.toArrow())
            )

            def probe_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return (
                    _filter_candidate_lines(batch, broadcast_filters.value)
                    for batch in batches
                )

            return lines.mapInArrow(probe_batches, output_schema)

        lines = materialize(lines)
        salt_counts = materialize(
            aggregate_by(lines, ["shard"], groups=f"ceil(count(*) / {LINES_PER_PROBE})")
        )
        salted_lines = with_columns(
            broadcast_or_salted_join(lines, salt_counts, "shard"),
            {"groups": "pmod(xxhash64(row, line), groups)"},
        )
        replicated_filters = with_columns(
            broadcast_or_salted_join(filters, salt_counts, "shard"),
            {"groups": "explode(sequence(0L, groups - 1))"},
        )
        cogrouped = salted_lines.groupBy("shard", "groups").cogroup(
            replicated_filters.groupBy("shard", "groups")
        )
        return cogrouped.applyInArrow(
            lambda group_lines, stored: _filter_candidate_lines(
                group_lines, _deserialize_filters(stored)
            ),
            output_schema,
        )

    def _commit(self, counts: DataFrame, version: str) -> None:
        """Write the new counts and update the filters with the lines that crossed the threshold.

        A shard without enough capacity for its additions is rebuilt from the exact table at twice the required size.
        All shards are rebuilt when the index outgrows its shard count.
        """
        rules = self.rules
        crossings = rules.crossings(self._write(counts, version, "counts"))
        num_repeated = (
            crossings.union(rules.crossings(self._read("counts")))
            .selectExpr("sum(change)")
            .first()[0]
            or 0
        )
        if rules.shards is None or num_repeated > 2 * _LINES_PER_SHARD * rules.shards:
            rules = replace(
                rules,
                shards=max(_MIN_SHARDS, math.ceil(num_repeated / _LINES_PER_SHARD)),
            )
        changes = rules.with_shards(crossings)

        filters = self._latest(self._read("filters"), "shard")
        rebuild_keys = rules.with_shards(
            self.repeated_lines().selectExpr("key", "1 AS change")
        )
        if self._versions() and rules == self.rules:
            growth = materialize(aggregate_by(changes, ["shard"], growth="sum(change)"))
            affected = materialize(broadcast_or_salted_join(filters, growth, "shard"))
            rebuild_keys = broadcast_or_salted_join(
                rebuild_keys,
                affected.where("growth > room").select("shard"),
                "shard",
                "left_semi",
            )
            filters = affected.where("growth <= room")
        else:
            filters = filters.limit(0)
        cogrouped = (
            changes.unionByName(rebuild_keys)
            .groupBy("shard")
            .cogroup(filters.groupBy("shard"))
        )
        self._write(
            cogrouped.applyInArrow(_apply_filter_changes, _TABLE_SCHEMAS["filters"]),
            version,
            "filters",
        )
        write_text_file(
            self._spark, f"{version}/{_SETTINGS_FILE}", json.dumps(asdict(rules))
        )
        mark_complete(self._spark, version)

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        keys = apply_text_udf(text_col, self.rules.keys, "array<binary>")
        return docs.select(_row_key(id_col, text_col), keys.alias("keys"))

    def _at(self, version: int) -> "LineIndex":
        return LineIndex(self._spark, self._path, self.rules, as_of=version)

    def _beside_counts(self, deltas: DataFrame) -> DataFrame:
        """Join each key's current ``refs`` and ``keeper``, defaulting to 0 and null for new keys."""
        if not self._versions():
            return deltas.selectExpr("*", "0L AS refs", "bigint(NULL) AS keeper")
        deltas = materialize(deltas)
        stored = self._latest(
            broadcast_or_salted_join(
                self._read("counts"), deltas.select("key"), "key", "left_semi"
            ),
            "key",
        )
        return deltas.join(
            stored.select("key", "refs", "keeper"), "key", "left"
        ).na.fill(0, ["refs"])

    def _holdings(self) -> DataFrame:
        """Return the live (line key, document id) postings. A tombstone hides all earlier inserts of its id."""
        tombstones = materialize(
            aggregate_by(self._read("deleted"), ["id"], deleted_in="max(version)")
        )
        postings = broadcast_or_salted_join(
            self._read("holdings"), tombstones, "id", "left"
        )
        return postings.where("deleted_in IS NULL OR deleted_in < version").select(
            "key", "id"
        )

    def _latest(self, df: DataFrame, key: str) -> DataFrame:
        if len(self._versions()) < 2:
            return df
        return aggregate_by(df, [key], latest="max_by(struct(*), version)").select(
            "latest.*"
        )

    def _read(self, table: str) -> DataFrame:
        schema = f"{_TABLE_SCHEMAS[table]}, version int"
        table_dirs = [
            f"{version}/{table}"
            for version in self._versions()
            if table in list_dir(self._spark, version)
        ]
        return (
            self._spark.read.schema(schema).parquet(*table_dirs)
            if table_dirs
            else create_local_df(self._spark, [], schema)
        )

    def _write(self, df: DataFrame, version: str, table: str) -> DataFrame:
        df.withColumn("version", F.lit(_parse_version_number(version))).write.parquet(
            f"{version}/{table}"
        )
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{version}/{table}"
        )

    def _versions(self) -> list[str]:
        """List the directories of committed versions, starting at the latest compaction."""
        version_dirs = [
            f"{self._path}/{name}"
            for name in list_dir(self._spark, self._path)
            if name.isdigit()
        ]
        active_dirs = []
        for version_dir in reversed(version_dirs):
            if (
                self._as_of is None or _parse_version_number(version_dir) <= self._as_of
            ) and is_complete(self._spark, version_dir):
                active_dirs.append(version_dir)
                if _SNAPSHOT_FILE in list_dir(self._spark, version_dir):
                    break
        return active_dirs[::-1]

    def _next_version(self) -> str:
        if self._as_of is not None:
            raise ValueError(
                "an index that was opened as of a version cannot be changed"
            )
        existing_versions = [
            int(name) for name in list_dir(self._spark, self._path) if name.isdigit()
        ]
        return f"{self._path}/{max(existing_versions, default=0) + 1:09d}"


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/")[2])


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes rows with the same id but different text."""
    return F.struct(
        quoted_col(id_col).cast("bigint").alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("text"),
    ).alias("row")


def _to_uint64_pairs(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_numpy(zero_copy_only=False)), "<u8").reshape(
        -1, 2
    )


def _deserialize_filters(stored: pa.Table) -> dict[int, CuckooFilter]:
    return {
        row["shard"]: CuckooFilter.from_bytes(row["buckets"], row["stash"])
        for row in stored.to_pylist()
    }


def _filter_candidate_lines[Lines: (pa.Table, pa.RecordBatch)](
    lines: Lines, filters: dict[int, CuckooFilter]
) -> Lines:
    keys = _to_uint64_pairs(lines["key"])
    shards = lines["shard"].to_numpy()
    is_candidate = np.zeros(len(lines), bool)
    order = np.argsort(shards)
    unique_shards, shard_starts = np.unique(shards[order], return_index=True)
    for shard, row_indices in zip(
        unique_shards.tolist(), np.split(order, shard_starts[1:])
    ):
        if shard in filters:
            is_candidate[row_indices] = filters[shard].may_hold(keys[row_indices])
    return lines.select(["row", "line", "key"]).filter(is_candidate)


def _apply_filter_changes(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply the changes to one shard's filter. A new filter starts empty, so its additions must precede removals."""
    shard = changes["shard"][0].as_py()
    keys = _to_uint64_pairs(changes["key"])
    is_added = changes["change"].to_numpy() > 0
    if len(stored):
        shard_filter = _deserialize_filters(stored)[shard]
        shard_filter.remove(keys[~is_added])
        shard_filter.add(keys[is_added])
    else:
        shard_filter = CuckooFilter.with_room_for(2 * int(is_added.sum()))
        shard_filter.add(keys[is_added])
        shard_filter.remove(keys[~is_added])
    columns = [
        pa.array([shard], pa.int32()),
        [shard_filter.to_bytes()],
        pa.array([shard_filter.stash], pa.list_(pa.int64())),
    ]
    return pa.table(
        [*columns, [shard_filter.room]], ["shard", "buckets", "stash", "room"]
    )
