"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of column
names, and every stage returns an empty table for empty input. Duplicate rows are kept or dropped together until
the near-duplicate stage deduplicates them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm.decontamination import find_benchmark_overlaps
from tallycast.llm.filtering import keep_representatives, exclude_ids
from tallycast.llm.language_id import fit_language_model
from tallycast.llm.packing import pack_pieces
from tallycast.llm.queries import (
    SEQUENCE_CAPACITY,
    TOXICITY_THRESHOLD,
    build_document_chunks,
    read_corpus_table,
    train_toxicity_model,
)
from tallycast.llm.simhash import find_near_duplicate_texts
from tallycast.session import build_session
from tallycast.sources.storage import load_or_build_stage, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a language in the ``lang`` column.

    The score threshold is calibrated on held-out labelled documents. Individual documents do not need a label.
    If too few are labelled, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.min_score:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return docs.where(model.identify()["score"] >= model.min_score)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    Null and empty texts are kept. If no document is confirmed toxic, all documents are kept.
    """
    return docs.where(
        train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")).score()
        < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per group of exact or near duplicates. Rows with null ids are dropped."""
    return keep_representatives(
        docs, find_near_duplicate_texts(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, along with any rows that share their ids.

    Null and empty texts never match a benchmark item and are kept.
    """
    return exclude_ids(
        docs,
        find_benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, assigned sequence and offset in that sequence.

    A null or empty text produces a chunk containing only the end-of-document token. Duplicate rows are packed
    separately.
    """
    return pack_pieces(build_document_chunks(docs), SEQUENCE_CAPACITY)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Outputs are written under ``run_dir`` if given, otherwise to a scratch directory on shared storage. Rerunning
    with the same ``run_dir`` resumes after the last completed stage.
    """
    output_dir = run_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_build_stage(
            spark, f"{output_dir}/{name}", lambda: stage(spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("run_dir", help="the folder for one table per stage")
    locations = parser.parse_args()
    run(build_session("corpus pipeline"), locations.data_dir, locations.run_dir)
