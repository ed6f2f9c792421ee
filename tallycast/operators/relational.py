"""Projection, deduplication and join helpers for cases where plain Spark mishandles nulls, keys or skew."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallycast.functions.sql import (
    alias_expressions,
    array,
    literal,
    identifier_list,
    quoted,
)
from tallycast.session import get_parallelism

MAX_BROADCAST_KEYS = 5_000_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_TASK_BYTES = 4 << 30
_MAX_PARTITIONS = 2**31 - 1
_NUM_SALT_BUCKETS = 16


def columns_by_type(
    rows: DataFrame, exclude: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and the non-numeric column names."""
    fields = [field for field in rows.schema if field.name not in exclude]
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [
        field.name for field in fields if field.name not in numeric_cols
    ]


def with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns (name to SQL expression) in a single projection."""
    columns = rows.columns
    if set(columns).isdisjoint(expressions):
        return rows.selectExpr("*", *alias_expressions(expressions))
    return rows.selectExpr(
        *alias_expressions({name: quoted(name) for name in columns} | dict(expressions))
    )


def map_columns(
    rows: DataFrame, columns: Iterable[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Replace each column with the SQL expression that ``build_expr`` returns for its quoted name."""
    return with_columns(rows, {name: build_expr(quoted(name)) for name in columns})


def aggregate_by(rows: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by the given columns and compute the named SQL aggregates."""
    return rows.groupBy(*(F.expr(quoted(name)) for name in by)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def unpivot_variables(
    rows: DataFrame, variables: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``variables`` (name to SQL expression, all of the same type) into ``(variable, value)`` rows."""
    id_cols = [quoted(name) for name in keep]
    exploded_df = rows.selectExpr(
        *id_cols, f"posexplode({array(variables.values())}) AS (_slot, value)"
    )
    return exploded_df.selectExpr(
        *id_cols, f"{literal(list(variables))}[_slot] AS variable", "value"
    )


def explode_breakdowns(rows: DataFrame, members: Mapping[str, str]) -> DataFrame:
    """Emit each row once for the grand total and once per breakdown (name to SQL expression for the member label).

    Grouping the result by ``breakdown`` and ``member`` computes all totals in one shuffle.
    """
    label_exprs = {"all": "'all'", **members}
    breakdowns_expr = array(
        f"struct({literal(name)}, string({expr}))" for name, expr in label_exprs.items()
    )
    return rows.selectExpr("*", f"inline({breakdowns_expr}) AS (breakdown, member)")


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the smallest key.

    Map-side partial aggregation means that a heavily duplicated row is shuffled only once per task.
    """
    non_key_cols = [name for name in rows.columns if name != key]
    return aggregate_by(rows, non_key_cols, **{key: f"min({quoted(key)})"}).selectExpr(
        *map(quoted, rows.columns)
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: str, count: int, place: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows per group by the SQL ``order``, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so skewed groups are not a problem.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {identifier_list(by)} ORDER BY {order}) AS {place}"
    return rows.selectExpr("*", row_number_expr).where(f"{place} <= {count}")


def top_n_rows(rows: DataFrame, count: int, descending: bool = False) -> DataFrame:
    """Return the first ``count`` rows ordered by the non-nested columns from left to right, as keys come first.

    Nulls sort last in both directions. Each task keeps only ``count`` rows, which avoids a global sort.
    """
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return rows.orderBy(
        *(direction(quoted(name)) for name, dtype in rows.dtypes if "<" not in dtype)
    ).limit(count)


def first_per_group(rows: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group by the SQL ``order``."""
    return top_n_per_group(rows, by, order, 1, "_place").drop("_place")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a potentially skewed table to a much smaller lookup table that has one row per join key.

    A salt hashed from the ``spread_by`` columns splits each key into 16 buckets, and AQE splits any partitions that
    are still too large. AQE alone detects skew by size in bytes, so it misses hot keys whose rows compress well.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({identifier_list(spread_by)}), {_NUM_SALT_BUCKETS}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_df.join(
        replicated_df, [*([on] if isinstance(on, str) else on), "_salt"], how
    ).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame, side: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized, usually small table: broadcast it if its measured size allows, else use a salted join.

    The salted join is hinted to sort-merge. The planner estimates size from the compressed files, and would
    otherwise broadcast an oversized table, replicated once per salt.
    """
    if _size_in_bytes(side) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(side), on, how)
    salt_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    return salted_join(rows, side.hint("merge"), on, how, salt_cols)


def _size_in_bytes(rows: DataFrame) -> int:
    def build_size_expr(name: str, dtype: str) -> str:
        if dtype in ("string", "binary"):
            return f"16 + coalesce(octet_length({name}), 0)"
        if dtype in ("array<double>", "array<bigint>"):
            return f"24 + coalesce(8 * array_size({name}), 0)"
        # For other nested types, four times the JSON length is an upper bound on the size.
        return (
            f"16 + coalesce(4L * octet_length(to_json({name})), 0)"
            if "<" in dtype
            else "8"
        )

    row_size_expr = " + ".join(
        build_size_expr(quoted(name), dtype) for name, dtype in rows.dtypes
    )
    return rows.selectExpr(f"sum({row_size_expr})").first()[0] or 0


class KeyFilter:
    """Splits a large table into the few rows that may match a set of keys and the many that do not.

    Up to ``limit`` keys are broadcast as 64-bit hashes, whose size is independent of key length, so the large
    table is not shuffled. Hash collisions only add false positives to ``touched``. Larger key sets use a regular join.
    """

    def __init__(self, keys: DataFrame, limit: int = MAX_BROADCAST_KEYS):
        self.is_broadcast = keys.count() <= limit
        self._keys, self._match = keys, keys.columns
        if self.is_broadcast:
            hash_expr = f"xxhash64({identifier_list(keys.columns)})"
            self._keys = F.broadcast(keys.selectExpr(f"{hash_expr} AS _key"))
            self._match = F.expr(f"{hash_expr} = _key")

    def touched(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._keys, self._match, "left_semi")

    def untouched(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._keys, self._match, "left_anti")


def update_from(
    rows: DataFrame, updates_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Update matching rows with the columns of ``updates_df`` (one row per key), marking them in ``flag_col``."""
    update_cols = [name for name in updates_df.columns if name not in keys]
    joined_df = rows.join(
        updates_df.selectExpr(*keys, f"struct({identifier_list(update_cols)}) AS _new"),
        list(keys),
        "left",
    )
    column_exprs = {name: quoted(name) for name in rows.columns}
    column_exprs |= {
        name: f"IF(_new IS NULL, {quoted(name)}, _new.{quoted(name)})"
        for name in update_cols
    }
    return joined_df.selectExpr(
        *alias_expressions(column_exprs | {flag_col: "_new IS NOT NULL"})
    )


def add_duplicate_index(
    rows: DataFrame, output_col: str = "copy_no", chunk: int = 10_000
) -> DataFrame:
    """Add a zero-based index that distinguishes the duplicates of each distinct row.

    Duplicates are counted and then regenerated with ``explode``. Those beyond the first ``chunk`` are repartitioned
    across all tasks, whereas a window function would send them all to a single task.
    """
    counts_df = aggregate_by(rows, rows.columns, _copies="count(*)")
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {chunk}L)) AS _first"
    )
    overflow_df = chunks_df.where("_first > 0").repartition(
        get_parallelism(rows.sparkSession)
    )
    index_expr = f"explode(sequence(_first, least(_first + {chunk}, _copies) - 1)) AS {output_col}"
    return (
        chunks_df.where("_first = 0")
        .unionByName(overflow_df)
        .selectExpr(*map(quoted, rows.columns), index_expr)
    )


def num_partitions_for_rows(n_rows: int) -> int:
    """Return a partition count based only on the row count, so partitioning-dependent results are reproducible.

    Both the number and the size of partitions grow with the table, up to one million rows per partition.
    """
    return math.ceil(max(2, math.sqrt(n_rows) / 48, n_rows / 1_000_000))


def coalesce_by_size(
    rows: DataFrame, max_task_bytes: int = MAX_TASK_BYTES
) -> DataFrame:
    """Coalesce partitions, without a shuffle, before an aggregation with large partial results.

    Each task then builds one sketch over many files, leaving far fewer sketches to merge. Input per task is capped
    at roughly ``max_task_bytes``, which bounds the recomputation when a task fails.
    """
    num_partitions = max(
        2 * get_parallelism(rows.sparkSession),
        math.ceil(_estimate_input_bytes(rows) / max_task_bytes),
    )
    return rows.coalesce(min(num_partitions, _MAX_PARTITIONS))


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total source size from plan statistics, without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
