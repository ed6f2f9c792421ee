import random
import string

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from tallycast.llm.byte_gru import PADDING_ID, ByteGru
from tallycast.llm.language_id import LanguageModel, fit_language_model
from tallycast.operators.bounded import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["en"] * 60 + ["de", "ru"] * 8)
    ]
    return create_local_df(
        spark,
        rows + rows[:3] + [(90, None, "xx"), (91, "123", "xx"), (92, "words", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def predict_languages(spark, model, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts, ["lang", "score"]).select("doc_id", model.identify())
    )
    return [tuple(rows_by_id[doc_id][1]) for doc_id in range(len(texts))]


def reference_scores(network: ByteGru, text: bytes) -> np.ndarray:
    """Run the bidirectional GRU byte by byte without windowing and average the probabilities over word bytes."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + np.abs(values))

    logits = np.tile(network.bias.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj = network.inputs[direction, :, text[pos]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.outputs[direction] @ state
    exp_logits = np.exp(logits[[byte > 127 or chr(byte).isalpha() for byte in text]])
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


def test_overlapping_windows_match_full_sequence_reference(spark, model):
    rng = random.Random(4)
    texts = [
        " ".join(generate_text(rng, 7, lang) for lang in rng.choices([*SYLLABLES], k=k))
        for k in (2, 10, 40, 90)
    ]
    for text, (lang, score) in zip(texts, predict_languages(spark, model, texts)):
        expected = reference_scores(model.network, text.encode())
        assert lang == model.languages[expected.argmax()]
        assert score == pytest.approx(
            expected.max(), abs=1e-5 if len(text.encode()) < 256 else 0.003
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    assert predict_languages(
        spark, LanguageModel(model.languages, uniform_network), ["any"]
    ) == [("de", pytest.approx(1 / 3))]


def test_language_is_learned_regardless_of_letter_position_in_document(spark):
    rng = random.Random(5)
    rows = [(doc_id, generate_text(rng, 40), "en") for doc_id in range(40)]
    rows += [
        (100 + n, "1 " * 9000 * n + generate_text(rng, 30, "ru") + " 2" * 50_000, "ru")
        for n in range(10)
    ]
    model = fit_language_model(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert [
        lang
        for lang, _ in predict_languages(
            spark, model, [generate_text(rng, 9, "ru"), generate_text(rng, 9)]
        )
    ] == ["ru", "en"]


def test_language_filter_keeps_clean_documents_in_thirty_languages(spark):
    # The languages are synthetic: each has twelve syllables drawn from the same alphabet.
    rng = random.Random(6)
    syllables = [
        ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(12)]
        for _ in range(30)
    ]
    texts = [
        " ".join("".join(rng.choices(syllables[n % 30], k=3)) for _ in range(40))
        for n in range(1800)
    ]
    rows = [
        (n, text, f"l{n % 30}")
        for n, text in enumerate([*texts, None, "12 34", " ".join(texts[:30])])
    ]
    retained_ids = [
        row.doc_id
        for row in keep_known_languages(
            spark, create_local_df(spark, rows, LABELLED_SCHEMA), ""
        ).collect()
    ]
    assert len(retained_ids) >= 0.99 * 1800 and max(retained_ids) < 1800


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.random(3, 4, rng, np.float64)
    byte_ids = rng.integers(5, size=(7, 6))
    labels = rng.integers(4, size=6)
    weights = rng.random((7, 6))

    def loss(perturbed_network: ByteGru) -> float:
        return -np.sum(
            weights
            * np.log(
                perturbed_network.probabilities(byte_ids)[labels, :, np.arange(6)].T
            )
        )

    for name, gradient in (
        network.gradients(byte_ids, labels, weights)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-5
        )


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru.random(4, 3, np.random.default_rng(0))

    def middle_probs(*byte_ids: int) -> np.ndarray:
        return network.probabilities(np.array(byte_ids)[:, None])[:, 1]

    assert not np.allclose(
        middle_probs(1, 2, 3), middle_probs(9, 2, 3)
    ) and not np.allclose(middle_probs(1, 2, 3), middle_probs(1, 2, 9))
    assert np.allclose(
        middle_probs(1, 2, 3), middle_probs(1, 2, 3, PADDING_ID, PADDING_ID)
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, rng.randint(4, 60), lang) for lang in languages],
    )
    assert model.languages == ("de", "en", "ru")
    assert [lang for lang, _ in predictions] == languages and all(
        0.5 < score <= 1 for _, score in predictions
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    [(lang, score)] = predict_languages(
        spark,
        model,
        [f"{generate_text(rng, 10_000, 'en')} {generate_text(rng, 30_000, 'de')}"],
    )
    assert lang == "de" and score == pytest.approx(0.77, abs=0.06)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, EDGE_CASE_TEXTS + ["🙂 — ²"])
    assert predictions[:4] + predictions[-1:] == [("und", 0.0)] * 5 and all(
        lang in SYLLABLES for lang, _ in predictions[4:-1]
    )


def test_spans_detect_language_boundaries(spark, model):
    rng = random.Random(3)
    en_text = generate_text(rng, 50, "en")
    ru_text = generate_text(rng, 50, "ru")
    rows_by_id = collect_by_id(
        documents(spark, [None, f"{en_text} {ru_text}", ""]).select(
            "doc_id", model.spans()
        )
    )
    labels = [
        span.lang for span in rows_by_id[1][1] for _ in range(span.start, span.end)
    ]
    expected = ["en"] * (len(en_text) + 1) + ["ru"] * len(ru_text.encode())
    assert (
        np.mean(np.array(labels) == expected) > 0.97
        and rows_by_id[0][1] == rows_by_id[2][1] == []
    )


def test_training_is_independent_of_partitioning(training, model):
    refitted = fit_language_model(training.repartition(5))
    assert all(map(np.array_equal, refitted.network, model.network))


def test_training_with_single_language_or_no_labels(spark, training):
    assert predict_languages(
        spark, fit_language_model(training.where("lang = 'de'")), ["any"]
    ) == [("de", 1.0)]
    assert predict_languages(
        spark, fit_language_model(training.where("lang IS NULL")), ["any"]
    ) == [("und", 0.0)]
