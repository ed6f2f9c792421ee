import math
import random
from collections import Counter

import numpy as np
import pytest

from tallycast.llm.bloom_lm import NgramSettings, fit_bloom_model
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import get_final_plan, collect_sorted_tuples

END_OF_WORD = b" "


def generate_phrases(rng: random.Random, num_phrases: int) -> str:
    phrase_pool = [generate_text(random.Random(seed), 4) for seed in range(60)]
    return " ".join(rng.choices(phrase_pool, k=num_phrases))


def reference_scores(
    training: list, texts: list, settings: NgramSettings
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = (END_OF_WORD, *(text or "").encode().lower().split(), END_OF_WORD)
        return [
            [
                tokens[end - size : end]
                for size in range(1, min(settings.order, end) + 1)
            ]
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for text in training
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def quantized_count(ngram: tuple) -> float:
        return settings.level_counts[
            np.searchsorted(settings.level_floors, counts[ngram], "right")
        ]

    def interpolated_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        prob = (quantized_count(unigram) + 0.1) / smoothed_total
        for ngram in higher_order_ngrams:
            if context_count := quantized_count(ngram[:-1]):
                weight = (
                    settings.trust
                    * context_count
                    / (context_count + settings.context_prior)
                )
                prob = (
                    weight * quantized_count(ngram) / context_count
                    + (1 - weight) * prob
                )
        return prob

    return [
        (
            doc_id,
            len(ngrams_per_token),
            sum(counts[ngrams[0]] > 0 for ngrams in ngrams_per_token),
            sum(
                math.log10((counts[ngrams[0]] + 0.1) / smoothed_total)
                for ngrams in ngrams_per_token
            ),
            sum(
                math.log10(interpolated_probability(*ngrams))
                for ngrams in ngrams_per_token
            ),
        )
        for doc_id, ngrams_per_token in enumerate(map(extract_ngrams, texts))
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return (
        [generate_phrases(rng, rng.randint(1, 60)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + ["the same text"] * 70
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_bloom_model(documents(spark, training))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_bloom_filter_matches_quantized_reference_scores(
    spark, training, order
):
    settings = NgramSettings(order=order, bits_per_entry=2000)
    texts = [
        *training[:20],
        *EDGE_CASE_TEXTS,
        generate_phrases(random.Random(1), 500),
        "never seen before",
        "The SAME text",
    ]
    fitted = fit_bloom_model(documents(spark, training), settings=settings)
    actual = collect_sorted_tuples(
        fitted.score(documents(spark, texts, ["id", "score", "scores"]))
    )
    np.testing.assert_allclose(
        actual, reference_scores(training, texts, settings), rtol=1e-9
    )


def test_text_exceeding_block_size_is_fitted_and_scored_without_truncation(spark):
    texts = [f"{'x' * 99} " * 90_000 + "the very end", "the end"]
    settings = NgramSettings(bits_per_entry=2000)
    actual = collect_sorted_tuples(
        fit_bloom_model(documents(spark, texts), settings=settings).score(
            documents(spark, texts)
        )
    )
    np.testing.assert_allclose(
        actual, reference_scores(texts, texts, settings), rtol=1e-9
    )


def test_quantization_error_is_bounded_by_sqrt_of_level_ratio():
    settings = NgramSettings()
    counts = np.arange(1, 100_000)
    ratios = (
        settings.level_counts[np.searchsorted(settings.level_floors, counts, "right")]
        / counts
    )
    assert np.abs(np.log(ratios)).max() <= np.log(settings.level_ratio) / 2


def test_default_filter_approximates_reference_and_scores_fluent_text_higher(
    spark, training, model
):
    rng = random.Random(2)
    fluent_text = generate_phrases(rng, 200)
    texts = [fluent_text, " ".join(rng.sample(fluent_text.split(), 800))]
    actual = collect_by_id(model.score(documents(spark, texts)))
    for doc_id, *_, expected in reference_scores(training, texts, model.settings):
        assert actual[doc_id].score == pytest.approx(expected, rel=0.02)
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[0].score > actual[0].base_score > actual[1].score


def test_non_broadcast_scoring_matches_broadcast_scoring(spark, training):
    fitted = fit_bloom_model(
        documents(spark, training[:3]), settings=NgramSettings(order=3, shard_keys=1000)
    )
    docs = documents(spark, training)
    docs = docs.union(
        docs.selectExpr("IF(doc_id = 0, NULL, doc_id)", "text").where(
            "length(text) > 1000"
        )
    )
    assert collect_sorted_tuples(
        fitted.score(docs, max_broadcast_bytes=0)
    ) == collect_sorted_tuples(fitted.score(docs))


def test_broadcast_scoring_avoids_shuffle(spark, model):
    assert "Exchange" not in get_final_plan(
        model.score(spark.range(3).selectExpr("id AS doc_id", "'some text' AS text"))
    )


@pytest.mark.parametrize("limit", [1 << 20, -1])
def test_model_fitted_on_empty_input_scores_zero(spark, limit):
    docs = documents(spark, ["a b", None])
    scores_df = fit_bloom_model(docs.limit(0)).score(docs, max_broadcast_bytes=limit)
    assert collect_sorted_tuples(scores_df) == [
        (0, 3, 0, 0.0, 0.0),
        (1, 1, 0, 0.0, 0.0),
    ]
