"""Filter documents by id without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.texts import quoted_col
from tallycast.operators.relational import broadcast_or_salted_join
from tallycast.sources.storage import materialize


def exclude_ids(
    docs: DataFrame, excluded_ids: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows whose id is not in ``excluded_ids``, with all their columns. Id matching is null-safe."""
    return _join_on_ids(
        docs,
        materialize(excluded_ids.select(_key(id_col)).distinct()),
        id_col,
        "left_anti",
    )


def keep_representatives(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return one row for each id that ``groups`` marks as ``kept``. Only rows with duplicate ids are shuffled."""
    id_stats = groups.groupBy(_key(id_col)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.where("NOT kept OR rows > 1"))
    deduplicated = _join_on_ids(
        docs, affected_ids.where("kept").select("key"), id_col, "left_semi"
    ).dropDuplicates([id_col])
    return _join_on_ids(docs, affected_ids.select("key"), id_col, "left_anti").union(
        deduplicated
    )


def _key(id_col: str) -> Column:
    return F.struct(quoted_col(id_col).alias("id")).alias("key")


def _join_on_ids(docs: DataFrame, keys: DataFrame, id_col: str, how: str) -> DataFrame:
    """Join on id, packing each row into a struct so that its column names cannot collide with the join's columns."""
    return broadcast_or_salted_join(
        docs.select(_key(id_col), F.struct("*").alias("row")), keys, "key", how
    ).select("row.*")
