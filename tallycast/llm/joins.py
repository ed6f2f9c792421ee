"""A join that keeps partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_HOT_KEYS = 10_000
_HOT_KEY_THRESHOLD = 100


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count: str,
    how: str = "inner",
    shuffle: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to a materialized lookup table of any size, handling hot keys separately.

    The ``count`` column of ``lookup_df`` holds the number of rows in ``df`` with each key. Up to 10,000 of the hottest
    keys are broadcast so that their rows avoid the shuffle. No shuffled hot key can then account for more than one row
    in 10,000. ``shuffle`` forces a sort-merge join for the remaining keys, which stops the planner from broadcasting
    a table that is much larger in memory than on disk.
    """
    join_keys = list(on)
    hot_keys_df = F.broadcast(
        lookup_df.where(F.col(count) > _HOT_KEY_THRESHOLD)
        .orderBy(F.desc(count), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    fallback_df = lookup_df.hint("merge") if shuffle else lookup_df
    return df.join(hot_keys_df, join_keys).unionByName(
        df.join(hot_keys_df, join_keys, "left_anti").join(fallback_df, join_keys, how)
    )
