"""Bounded samples for fitting classifiers and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import uniform_draw
from tallycast.functions.sql import map_lookup


def bounded_sample(
    df: DataFrame, key: str, size: int, seed: int, evenly_by: str = "0"
) -> DataFrame:
    """Sample at most ``size`` rows with distinct keys by key hash, so the result is independent of partitioning.

    The SQL expression ``evenly_by`` defines strata, which get roughly equal shares if they have enough rows. The
    cutoff is computed from the keys alone, so other columns are read once and only sampled rows are shuffled.
    """
    stratum_counts = (
        df.groupBy(F.expr(evenly_by).alias("value"))
        .count()
        .orderBy(F.desc("count"), "value")
        .take(size)
    )
    expected_rank = F.expr(
        f"{uniform_draw([key], seed, 'sample')} * {map_lookup(evenly_by, dict(stratum_counts), 'NULL')}"
    )
    ranks = (
        df.select(expected_rank.alias("rank"))
        .where(F.col("rank") < 4 * size)
        .distinct()
    )
    cutoff = ranks.orderBy("rank").limit(size).agg(F.max("rank")).first()[0]
    return df.where(expected_rank <= F.lit(cutoff)).dropDuplicates([key])
