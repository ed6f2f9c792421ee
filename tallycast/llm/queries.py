"""Queries that run each corpus operator on the full tables in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.bloom_lm import fit_bloom_model
from tallycast.llm.collocations import mine_collocations
from tallycast.llm.decontamination import (
    find_benchmark_overlaps,
    build_contamination_report,
)
from tallycast.llm.embedding_dedup import find_near_duplicate_vectors
from tallycast.llm.language_id import fit_language_model
from tallycast.llm.licenses import scan_licenses
from tallycast.llm.line_index import LineIndex, LineDedupRules
from tallycast.llm.packing import SequenceCapacity, chunk_documents, pack_pieces
from tallycast.llm.simhash import find_near_duplicate_texts
from tallycast.llm.toxicity import ToxicityModel, fit_toxicity_model
from tallycast.llm.url_reputation import ALLOW, BLOCK, is_symbol_spam, classify_urls
from tallycast.llm.web_archive import archive_pages, restore_pages
from tallycast.operators.relational import aggregate_by
from tallycast.sources.storage import exists, new_scratch_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Return a predicate for the one fold out of ``folds`` that is excluded from training. Null ids are held out."""
    return F.expr(f"coalesce(crc32(string(doc_id)) % {folds} = 0, true)")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each crawled URL by rule, falling back to its host's rate of bad pages.

    Labels come from the ``page_reviews`` table (``page_id``, ``bad``). If that table is missing, a page is labelled
    bad when its visible text is symbol spam.
    """
    pages = read_corpus_table(spark, sf_dir, "pages")
    if not exists(spark, f"{sf_dir}/page_reviews.parquet"):
        return classify_urls(pages, is_symbol_spam(), URL_RULES)
    reviews = aggregate_by(
        read_corpus_table(spark, sf_dir, "page_reviews"),
        ["page_id"],
        bad="max(boolean(bad))",
    )
    return classify_urls(
        pages.select("page_id", "url").join(reviews, "page_id", "left"),
        F.col("bad"),
        URL_RULES,
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with a 20% holdout."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    prediction = fit_language_model(docs.where(~held_out(5))).identify()
    predictions = docs.select(
        "doc_id", held_out(5).alias("held_out"), prediction.alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's same-label matches at cosine similarity >= 0.93, and flag group representatives."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"),
        label_col="label",
        threshold=0.93,
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a classifier with the documents that ``labels`` marks toxic as positives and all others unlabelled."""
    return fit_toxicity_model(docs, labels.where("toxic = 1"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with a 20% holdout."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    score = train_toxicity_model(
        docs.where(~held_out(5)), labels.where(~held_out(5))
    ).score()
    scored = docs.select("doc_id", held_out(5).alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return the size and SHA-1 of each restored payload."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_corpus_table(spark, sf_dir, "pages"), archive_dir)
    return restore_pages(spark, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, regardless of passage order."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return build_contamination_report(
        docs,
        find_benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its duplicate group within Hamming distance 3."""
    groups = find_near_duplicate_texts(
        read_corpus_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into checksummed chunks of at most one sequence. The directory defaults to ``TOKENIZER_DIR``."""
    tokenizer_file = str(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    chunks = chunk_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_CAPACITY.tokens
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence and an offset within it."""
    chunks = build_document_chunks(read_corpus_table(spark, sf_dir, "documents"))
    return pack_pieces(chunks.drop("token_ids"), SEQUENCE_CAPACITY)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained with a 10% holdout, and a baseline score."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_bloom_model(docs.where(~held_out(10)))
    return model.score(docs).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license notices in each document, along with the most restrictive one."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, of two to five words and with at least 100 occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` count the parts at its weakest split, and ``n`` the language's words.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    collocations = mine_collocations(
        docs,
        group_col="lang",
        min_count=100,
        max_words=5,
        absorbed_at_percent=100,
        top=2000,
    )
    count_exprs = (
        "occurrences AS a",
        "left_count AS l",
        "right_count AS r",
        "group_words AS n",
    )
    return collocations.selectExpr(
        "group AS lang", "rank", "phrase", *count_exprs, "score"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; return line counts and the remaining text's SHA-256."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    index = LineIndex(
        spark,
        new_scratch_path(spark, "line-index"),
        LineDedupRules(min_length=20, min_documents=3),
    )
    index.insert(docs)
    checksum_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return index.deduplicate(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", checksum_expr
    )
