"""Tests for the corpus queries and pipeline on the supplied datasets, edge-case tables and empty tables."""

import hashlib
import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycast.definitions import build_sql_query
from tallycast.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, get_tokenizer_path
from tests.support import assert_same_rows, forbid_calls, to_pandas

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
INPUT_TABLE_BY_QUERY = {
    queries.url_verdicts: "pages",
    queries.document_languages: "documents",
    queries.embedding_duplicates: "embeddings",
    queries.document_toxicity: "documents",
    queries.archived_pages: "pages",
    queries.document_contamination: "documents",
    queries.text_duplicates: "documents",
    queries.packing_plan: "documents",
    queries.document_likelihoods: "documents",
    queries.document_licenses: "documents",
    queries.deduplicated_lines: "documents",
}
EXPECTED_FOR_NULL_INPUT = {
    queries.url_verdicts: {"host": "", "path": "", "rule": None, "verdict": "allow"},
    queries.document_languages: {"lang_pred": "und", "score": 0},
    queries.embedding_duplicates: {"n_links": 0, "component_id": 1, "kept": True},
    queries.document_toxicity: {"predicted": 0},
    queries.archived_pages: {
        "payload_bytes": 0,
        "payload_digest": hashlib.sha1().hexdigest(),
        "refers_to": None,
    },
    queries.document_contamination: {"contaminated": False, "coverage": 0},
    queries.text_duplicates: {"fingerprint": "0" * 16, "component_id": 0},
    queries.packing_plan: {"piece": 0, "length": 1, "ids_crc32": zlib.crc32(bytes(4))},
    queries.document_likelihoods: {"n_tokens": 1, "n_known": 1},
    queries.document_licenses: {"license": None, "licenses": []},
    queries.deduplicated_lines: {
        "n_lines": 1,
        "n_dropped": 0,
        "kept_sha256": hashlib.sha256().hexdigest(),
    },
}


def table(data_dir, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.register(table_name, table(data_dir, table_name))
        return connection.sql(build_sql_query(name)).to_arrow_table()


def write_tables(output_dir, schema_dir: str, **rows: list[tuple]) -> str:
    """Write tables with the schemas from `schema_dir`, plus a `score` column that collides with an operator column."""
    for name in TABLES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet").append(
            pa.field("score", pa.string())
        )
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_url_rules_match_reference_sql(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_matches_df, run_reference_query(small_dir, "url_rule_matches")
    )


def test_archived_pages_match_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.archived_pages(spark, small_dir),
        run_reference_query(small_dir, "archived_payloads"),
    )


@pytest.mark.parametrize("name", ["phrase_collocations", "deduplicated_lines"])
def test_collocations_and_line_dedup_match_reference_sql(spark, small_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, small_dir), run_reference_query(small_dir, name)
    )


@pytest.mark.parametrize("is_reviewed", [False, True])
def test_host_blocking_uses_reviews_or_falls_back_to_symbol_heuristic(
    spark, small_dir, tmp_path, is_reviewed
):
    # The hosts and their pages are synthetic.
    pages = [
        (
            n,
            f"http://host{n % 10}.example/{n}",
            "$$$ buy !!!" if n % 10 == 3 else "plain",
        )
        for n in range(400)
    ]
    data_dir = write_tables(tmp_path, small_dir, pages=pages)
    if is_reviewed:
        reviews = pa.table(
            {"page_id": range(200), "bad": [n % 10 == 7 for n in range(200)]}
        )
        pq.write_table(reviews, tmp_path / "page_reviews.parquet")
    blocked = to_pandas(queries.url_verdicts(spark, data_dir)).query(
        "verdict == 'block'"
    )
    assert sorted(blocked.page_id) == list(range(7 if is_reviewed else 3, 400, 10))


def test_unigram_baseline_matches_reference_sql_and_language_model_outperforms_it(
    spark, small_dir
):
    result = queries.document_likelihoods(spark, small_dir).toArrow()
    assert_same_rows(
        result.drop("score"), run_reference_query(small_dir, "unigram_baseline")
    )
    held_out = result.to_pandas().query("held_out")
    assert held_out.score.sum() > held_out.base_score.sum()


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir):
    result = to_pandas(queries.document_languages(spark, small_dir)).merge(
        table(small_dir, "documents").to_pandas()
    )
    assert (
        result.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id]
    ).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_toxicity_classifier_separates_held_out_toxic_and_clean_documents(
    spark, small_dir
):
    result = to_pandas(queries.document_toxicity(spark, small_dir)).merge(
        table(small_dir, "labels").to_pandas()
    )
    flagged_rate = result[result.held_out].groupby("toxic").predicted.mean()
    assert flagged_rate[0] <= 0.02 and flagged_rate[1] >= 0.6


def test_toxicity_model_trains_with_almost_no_negative_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    single_negative_df = labels.where(~queries.held_out(5)).where("toxic = 0").limit(1)
    model = queries.train_toxicity_model(
        docs.where(~queries.held_out(5)),
        labels.where("toxic = 1").union(single_negative_df),
    )
    result = to_pandas(
        docs.where(queries.held_out(5))
        .join(labels, "doc_id")
        .select("toxic", model.score().alias("score"))
    )
    flagged_rate = (result.score >= 0.5).groupby(result.toxic).mean()
    assert (
        flagged_rate[0] <= 0.02
        and flagged_rate[1] >= 0.85
        and model.prior == pytest.approx(result.toxic.mean(), abs=0.03)
    )


def test_packing_plan_is_near_optimal_with_correct_checksums(spark, small_dir):
    result = to_pandas(queries.packing_plan(spark, small_dir)).merge(
        table(small_dir, "documents").to_pandas()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for text, pieces in result.groupby("text"):
        token_ids = np.array(tokenizer.encode(text).ids + [0], "<u4")
        assert pieces.ids_crc32.tolist() == [
            zlib.crc32(token_ids[start : start + n])
            for start, n in zip(pieces.start, pieces.length)
        ]
    assert result.sequence_id.nunique() <= 1.005 * result.length.sum() / 2048


@pytest.mark.parametrize("is_empty", [False, True])
def test_queries_return_one_row_per_input_row_on_edge_case_and_empty_tables(
    spark, small_dir, tmp_path, is_empty
):
    docs = [
        (doc_id, text, "en" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows = {
        "documents": docs + docs[-2:] + [()],
        "labels": [(4, 1, 1), (4, 1, 1), (5, None, None), (6, 0, 0), (99, 1, 1), ()],
        "benchmark": list(enumerate(EDGE_CASE_TEXTS)) + [()],
        "pages": [(page_id, text, text) for page_id, text, _ in docs + docs[-2:]]
        + [()],
        "embeddings": [(1, None, 1), (1, None, 1), (2, [0.0], 1), ()],
    }
    data_dir = write_tables(tmp_path, small_dir, **{} if is_empty else edge_case_rows)
    with ThreadPoolExecutor(4) as pool:
        *results, packed = pool.map(
            lambda query: query(spark, data_dir).collect(),
            [*INPUT_TABLE_BY_QUERY, corpus_pipeline.run],
        )
    assert list(map(len, results)) == [
        len(table(data_dir, name)) for name in INPUT_TABLE_BY_QUERY.values()
    ]
    assert bool(packed) != is_empty
    for query, rows in zip(INPUT_TABLE_BY_QUERY, results):
        expected = EXPECTED_FOR_NULL_INPUT[query]
        null_input_results = [
            {name: row[name] for name in expected}
            for row in rows
            if row[0] == (INPUT_TABLE_BY_QUERY[query] == "embeddings")
        ]
        assert (
            is_empty
            or null_input_results
            and all(actual == expected for actual in null_input_results)
        )


def test_pipeline_stages_drop_expected_documents_and_rerun_resumes_from_checkpoints(
    spark, small_dir, tmp_path, monkeypatch
):
    rng = random.Random(0)
    clean_docs = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 100)
    ]
    long_text = generate_text(rng, 3000)
    benchmark_words = generate_text(rng, 30).split()
    clean_docs += [(200, long_text, "en"), (201, generate_text(rng, 50, "de"), None)]
    dropped_by_stage = {
        "language_id": [(300, None, "en"), (301, "12 34 ...", None)],
        # "grobnak" is a made-up toxic term.
        "toxicity": [
            (doc_id, f"grobnak {generate_text(rng, 60)} grobnak", "en")
            for doc_id in range(400, 440)
        ],
        "simhash_near_dedup": [
            (500, long_text.upper(), "en"),
            (501, f"{long_text} thing", "en"),
            (None, generate_text(rng, 9), "en"),
        ],
        "benchmark_decontamination": [
            (
                600,
                " ".join(
                    [
                        *benchmark_words[15:],
                        generate_text(rng, 40),
                        *benchmark_words[:15],
                    ]
                ),
                "en",
            )
        ],
    }
    docs = clean_docs + clean_docs[:5] + sum(dropped_by_stage.values(), [])
    labels = [
        (doc_id, 1, int(doc_id >= 400)) for doc_id in (*range(100), *range(400, 420))
    ]
    data_dir = write_tables(
        tmp_path,
        small_dir,
        documents=docs,
        labels=labels,
        benchmark=[(1, " ".join(benchmark_words))],
    )

    packed = to_pandas(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/run"), ["doc_id", "piece"]
    )
    remaining_ids = {row[0] for row in docs}
    for stage, dropped in dropped_by_stage.items():
        stage_output = pq.read_table(f"{data_dir}/run/{stage}")
        remaining_ids = remaining_ids - {row[0] for row in dropped}
        assert (
            set(stage_output["doc_id"].to_pylist()) == remaining_ids
            and stage_output.column_names == table(data_dir, "documents").column_names
        )
    assert set(packed.index.get_level_values("doc_id")) == {
        row[0] for row in clean_docs
    }
    assert packed.groupby("sequence_id").length.sum().max() == 2048

    forbid_calls(monkeypatch, corpus_pipeline, "fit_language_model", "pack_pieces")
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/run").count() == len(
        packed
    )
