import random

import numpy as np
import pytest

from tallycast.llm.toxicity import (
    TrainingExamples,
    fit_toxicity_model,
    minimise_pu_risk,
    pu_risk,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Fictional insults used as toxic terms in the tests.
INSULTS = ["grobnak", "zarfle", "krudge", "BLÖRT"]


def make_corpus(seed: int, size: int) -> list[str]:
    """Generate a corpus in which every fifth text is toxic."""
    rng, texts = random.Random(seed), []
    for doc_id in range(size):
        words = generate_text(rng, rng.randint(20, 150)).split()
        for _ in range(0 if doc_id % 5 else 2 + len(words) // 50):
            words.insert(rng.randrange(len(words)), f"{rng.choice(INSULTS)}!")
        texts.append(" ".join(words))
    return texts


def scores(spark, model, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts, ["score"]).select("doc_id", model.score())
    )
    return np.array([rows_by_id[doc_id][1] for doc_id in range(len(texts))])


@pytest.fixture(scope="module")
def docs(spark):
    df = documents(spark, make_corpus(0, 1000) + EDGE_CASE_TEXTS, ["id", "toxic"])
    return df.union(df.where("doc_id < 20"))


@pytest.fixture(scope="module")
def model(docs):
    return fit_toxicity_model(
        docs, docs.where("doc_id % 15 = 0"), prior=0.2, max_unlabelled=800
    )


def test_model_is_accurate_with_one_third_of_positives_labelled_and_no_negative_labels(
    spark, model
):
    assert (
        (scores(spark, model, make_corpus(1, 300)) >= 0.5) == (np.arange(300) % 5 == 0)
    ).mean() >= 0.99


@pytest.mark.parametrize("confirmed", ["doc_id % 5 = 0", "doc_id % 20 = 0"])
def test_estimates_class_prior_regardless_of_label_frequency(spark, docs, confirmed):
    model = fit_toxicity_model(docs, docs.where(f"{confirmed} AND doc_id < 1000"))
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert (
        (scores(spark, model, make_corpus(1, 300)) >= 0.5) == (np.arange(300) % 5 == 0)
    ).mean() >= 0.99


@pytest.mark.parametrize("lift", [0.0, 6.0])
def test_pu_risk_and_gradient_match_reference(lift):
    rng = np.random.default_rng(0)
    is_positive = np.arange(40) < 10
    prior = 0.6
    features = np.column_stack(
        [rng.random((40, 3)) * (rng.random((40, 3)) < 0.5), is_positive]
    )
    examples = TrainingExamples(
        *features.nonzero(), features[features.nonzero()], 4, is_positive
    )

    def reference_risks(params: np.ndarray) -> np.ndarray:
        negative_loss = 1 / (1 + np.exp(-features @ params[:-1] - params[-1]))
        negative_risk = (
            negative_loss[~is_positive].mean()
            - prior * negative_loss[is_positive].mean()
        )
        return np.array(
            [prior * (1 - negative_loss[is_positive]).mean(), negative_risk]
        )

    params = np.array([0.3, -0.2, 0.5, lift, -0.5])
    positive_risk, negative_risk = reference_risks(params)
    risk, errors = pu_risk(examples.scores(params[:-1], params[-1]), is_positive, prior)
    assert (negative_risk < 0) == bool(lift) and risk == pytest.approx(
        positive_risk + max(negative_risk, 0)
    )
    numerical_grads = (
        np.array(
            [
                reference_risks(params + step) - reference_risks(params - step)
                for step in 1e-6 * np.eye(5)
            ]
        )
        / 2e-6
    )
    assert np.hstack(examples.gradients(errors)) == pytest.approx(
        numerical_grads @ ([0, -1] if lift else [1, 1]), abs=1e-8
    )


def test_detects_toxicity_at_end_of_long_text_and_in_inflected_words(spark, model):
    clean_text = generate_text(random.Random(2), 20_000)
    actual = scores(
        spark,
        model,
        [
            clean_text,
            f"{clean_text} {' '.join(INSULTS * 10)}",
            "Grobnaks, krudgers and zarfled blörts",
        ],
    )
    assert (actual >= 0.5).tolist() == [False, True, True]


def test_edge_case_texts_get_same_low_score(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert len(set(actual)) == 1 and 0 <= actual[0] < 0.1


def test_overfitting_does_not_drive_risk_below_zero():
    is_positive = np.arange(600) < 100
    indices = np.arange(100)
    weights, bias = minimise_pu_risk(
        TrainingExamples(indices, indices, np.ones(100), 100, is_positive), prior=0.3
    )
    positive_score, unlabelled_score = (
        np.mean(1 / (1 + np.exp(-margin))) for margin in (weights + bias, bias)
    )
    assert unlabelled_score - 0.3 * positive_score > -0.01


def test_scores_zero_without_positive_labels_and_rejects_invalid_prior(spark, docs):
    assert not scores(
        spark, fit_toxicity_model(docs, docs.limit(0), prior=0.2), ["grobnak", None]
    ).any()
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_model(docs, docs, prior=1.5)


@pytest.mark.parametrize("prior", [0.1, 0.9])
def test_uninformative_features_give_constant_low_score(spark, prior):
    uniform_df = documents(spark, ["all alike"] * 20 + [None])
    actual = scores(
        spark,
        fit_toxicity_model(uniform_df, uniform_df.where("doc_id < 2"), prior),
        ["all alike", "other", ""],
    )
    assert len(set(actual)) == 1 and actual[0] < 0.5
