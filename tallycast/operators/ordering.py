"""Distributed row numbers and running totals over a global ordering."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.sql import quoted
from tallycast.operators.bounded import collect_bounded, create_local_df
from tallycast.operators.relational import aggregate_by
from tallycast.session import get_parallelism
from tallycast.sources.storage import materialize

MAX_RANGES = 1_000_000


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total for each measure (name to SQL expression), plus its grand total as ``<name>_total``.

    Rows are range-partitioned, and each partition is offset by the totals of the preceding ones. Range bounds
    are sampled, so the partitioning is materialized to keep both passes consistent. ``order_by`` must order the
    rows uniquely. ``by`` restarts the totals per group; it is meant for a few large groups with non-null keys.
    """
    num_partitions = get_parallelism(df.sparkSession)
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*by, "_range"]
    subtotals_df = aggregate_by(
        partitioned_df,
        keys,
        **{name: f"sum({expr})" for name, expr in measures.items()},
    )

    group_totals = defaultdict(lambda: [0] * len(measures))
    partition_offsets = []
    for row in sorted(
        collect_bounded(subtotals_df, MAX_RANGES, "ranges"),
        key=lambda row: row["_range"],
    ):
        group = row[: len(by)]
        partition_offsets.append((group, row["_range"], group_totals[group]))
        group_totals[group] = [
            offset + row[name] for offset, name in zip(group_totals[group], measures)
        ]

    dtypes = dict(subtotals_df.dtypes)
    fields = [f"{quoted(key)} {dtypes[key]}" for key in keys]
    fields += [
        f"{name}{suffix} {dtypes[name]}"
        for suffix in ("_start", "_total")
        for name in measures
    ]
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (*group, partition_id, *offsets, *group_totals[group])
            for group, partition_id, offsets in partition_offsets
        ],
        ", ".join(fields),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"{name}_start") + F.expr(f"sum({expr})").over(window)
        for name, expr in measures.items()
    }
    return (
        partitioned_df.repartitionById(num_partitions, "_range")
        .join(F.broadcast(offsets_df), keys)
        .withColumns(running_totals)
        .selectExpr(
            *map(quoted, df.columns), *measures, *(f"{name}_total" for name in measures)
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in the given order, restarting for each ``by`` group (meant for a few large groups)."""
    return add_running_totals(df, order_by, {output_col: "1"}, by).drop(
        f"{output_col}_total"
    )
