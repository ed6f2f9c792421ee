"""Semi joins with data skipping: convert a set of keys into a predicate that can be pushed down to Parquet.

A plain join has to scan every row to check its key. When files are sorted by that key, simple comparisons let the
reader use min/max statistics to skip entire files, row groups and pages.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.sql import identifier_list, quoted
from tallycast.operators.relational import MAX_BROADCAST_KEYS, KeyFilter

MAX_RANGES = 64
_PAGE_ROW_COUNT_RANGE = range(32, 20_001)


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    sorted_by: Sequence[str] | None = None,
    max_broadcast: int = MAX_BROADCAST_KEYS,
    partition: str | None = None,
) -> DataFrame:
    """Semi join on all columns of the materialized ``keys_df``, skipping as much data as the file layout allows.

    ``sorted_by`` lists the files' sort columns, if they differ from the key columns. Only matching rows are shuffled.
    With more than ``max_broadcast`` keys, the shuffle also includes rows that match a key only on the sort columns
    and on ``partition``, a SQL expression over the key columns.
    """
    keys_df = keys_df.select(
        *(
            F.col(quoted(name)).cast(df.schema[name].dataType)
            for name in keys_df.columns
        )
    )
    sort_cols = [
        name
        for name in (keys_df.columns if sorted_by is None else sorted_by)
        if name in keys_df.columns
    ]
    candidates_df = df.where(covering_predicate(keys_df, sort_cols))
    key_filter = KeyFilter(keys_df, max_broadcast)
    if key_filter.is_broadcast:
        candidates_df = key_filter.touched(candidates_df)
    elif 0 < len(sort_cols) < len(keys_df.columns):
        candidates_df = _filter_to_key_groups(
            candidates_df, keys_df, sort_cols, partition, max_broadcast
        )
    return candidates_df.join(keys_df, keys_df.columns, "left_semi").select(
        *map(quoted, df.columns)
    )


def covering_predicate(
    keys_df: DataFrame, columns: Sequence[str], max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate on ``columns`` that matches every key in the materialized ``keys_df``, with few false positives.

    Small key sets become equality checks. Larger ones are range-partitioned into ``max_ranges`` ranges and only the
    min/max bounds are collected, which caps the predicate's size. As in a join, keys containing nulls never match.
    """
    if not columns:
        return F.lit(True)
    key_cols = [F.col(quoted(name)) for name in columns]
    distinct_keys_df = (
        keys_df.select(*key_cols)
        .where(reduce(and_, (col.isNotNull() for col in key_cols)))
        .distinct()
    )
    ranges = [(key, key) for key in distinct_keys_df.take(max_ranges + 1)]
    if len(ranges) > max_ranges:
        partitioned_df = distinct_keys_df.repartitionByRange(
            max_ranges, *key_cols
        ).withColumn("_run", F.spark_partition_id())
        bounds_df = partitioned_df.groupBy("_run").agg(
            F.struct(*map(F.min, key_cols)), F.struct(*map(F.max, key_cols))
        )
        ranges = bounds_df.drop("_run").collect()
    return _balanced_or(
        [
            reduce(and_, map(_range_predicate, key_cols, lows, highs))
            for lows, highs in ranges
        ]
    )


def parquet_page_options(n_rows: int) -> dict[str, int]:
    """Return Parquet writer options for a sorted table with ``n_rows`` rows.

    A page is the smallest unit that can be skipped. Page count and size both grow with the table, up to the default size.
    """
    rows_per_page = min(
        max(math.isqrt(n_rows) // 4, _PAGE_ROW_COUNT_RANGE[0]),
        _PAGE_ROW_COUNT_RANGE[-1],
    )
    return {
        "parquet.page.row.count.limit": rows_per_page,
        "parquet.page.size.row.check.min": min(rows_per_page, 100),
    }


def _filter_to_key_groups(
    df: DataFrame,
    keys_df: DataFrame,
    columns: Sequence[str],
    partition: str | None,
    max_broadcast: int,
) -> DataFrame:
    """Prefilter ``df`` on the finest grouping of the keys that can be broadcast; return it unchanged if none can."""
    column_list = identifier_list(columns)
    for grouping in (
        [f"{column_list}, {partition}", column_list] if partition else [column_list]
    ):
        group_hash_expr = f"xxhash64({grouping}) AS _group"
        if (
            group_filter := KeyFilter(
                keys_df.selectExpr(group_hash_expr).distinct(), max_broadcast
            )
        ).is_broadcast:
            return group_filter.touched(df.selectExpr("*", group_hash_expr)).drop(
                "_group"
            )
    return df


def _range_predicate(column: Column, low, high) -> Column:
    return (
        column == F.lit(low) if low == high else column.between(F.lit(low), F.lit(high))
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR as a balanced binary tree, to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
