"""Archive crawled pages as WARC records with deduplicated payloads, and restore them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.texts import quoted_col, utf8_bytes
from tallycast.llm.warc_source import read_warc, write_warc
from tallycast.operators.relational import (
    KeyFilter,
    broadcast_or_salted_join,
    aggregate_by,
)
from tallycast.sources.storage import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages_df: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 1000,
    **options,
) -> None:
    """Write one record per row, with the UTF-8 HTML as its payload and the integer id as ``WARC-Page-ID``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as
    a response, and the others as revisit records that refer to it and have no payload. Duplicates with that same id
    are also written as responses. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    Payloads are compared by SHA-256 digest, so the pages are only shuffled if there are too many duplicate digests
    to broadcast. Other columns are ignored, and an empty input produces a directory with no records.
    """
    hashed_df = pages_df.select(
        quoted_col(id_col).cast("bigint").alias("id"),
        quoted_col(url_col).alias("url"),
        utf8_bytes(html_col).alias("body"),
    ).withColumn("content", F.unhex(F.sha2("body", 256)))
    eligible_df = hashed_df.where(F.length("body") >= min_revisit_bytes)
    duplicates_df = materialize(
        aggregate_by(eligible_df, ["content"], original="max(id)", n="count(*)")
        .where("n > 1")
        .drop("n")
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT original <=> id")
    records_df = broadcast_or_salted_join(
        hashed_df, duplicates_df, "content", "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("id").alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.col("id").alias("page_id"),
        F.concat(F.lit("sha256:"), F.lower(F.hex("content"))).alias("payload_digest"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEAD), F.length("body")).alias("http_head"),
        F.when(~is_revisit, F.col("body")).alias("payload"),
    )
    write_warc(records_df, path, **options)


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response and task retries write the same ids."""
    digest = F.md5(F.concat_ws(" ", id_col, F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def restore_pages(spark: SparkSession, path: str, **options) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload`` of each archived page.

    Each revisit is resolved to the payload of its response, whose page id is returned in ``refers_to``. Both are
    null if that response is missing from the archives. Only responses referenced by a revisit are shuffled.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        df = read_warc(
            spark,
            path,
            ["record_type", "page_id", *columns],
            F.col("record_type") == record_type,
            **options,
        )
        return df.withColumn("page_id", F.col("page_id").cast("bigint"))

    revisits_df = materialize(
        read_records("revisit", "target_uri", "refers_to").withColumnRenamed(
            "refers_to", "record_id"
        )
    )
    key_filter = KeyFilter(materialize(revisits_df.select("record_id").distinct()))
    referenced_df = key_filter.touched(
        read_records("response", "record_id", "payload")
    ).dropDuplicates(["record_id"])
    originals_df = materialize(
        referenced_df.selectExpr("record_id", "page_id AS refers_to", "payload")
    )
    resolved_df = broadcast_or_salted_join(
        revisits_df, originals_df, "record_id", "left"
    )
    responses_df = read_records("response", "target_uri", "payload").withColumn(
        "refers_to", F.lit(None).cast("bigint")
    )
    pages_df = responses_df.unionByName(resolved_df.drop("record_id"))
    return pages_df.selectExpr(
        "page_id", "target_uri AS url", "record_type", "refers_to", "payload"
    )
