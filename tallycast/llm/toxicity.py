"""Toxicity classification using non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators confirm toxic texts but rarely label clean ones. The unlabelled texts are a mixture whose toxic fraction
(the class prior) can be estimated, so the risk on clean texts is the unlabelled risk minus the prior-weighted risk on
confirmed texts. A negative difference indicates overfitting, in which case training switches to gradient ascent on it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.sql import literal
from tallycast.llm.adam import Adam
from tallycast.llm.sampling import bounded_sample
from tallycast.llm.texts import (
    quoted_col,
    apply_text_udf,
    plain_words,
    iter_text_blocks,
    configure_arrow_batch_size,
    utf8_bytes,
)
from tallycast.operators.blocks import expit
from tallycast.operators.relational import aggregate_by
from tallycast.sources.storage import materialize

STEM_BYTES = 5
_MIN_ENRICHMENT = 2.0
_MIN_DEVIANCE = 5.0
_TYPICAL_WORD_COUNT = 100
_MAX_BIAS = -1.0
_L2_PENALTY = 0.003
_LEARNING_RATE = 0.3
_TRAINING_STEPS = 400
_PRIOR_FOLDS = 5
_PRIOR_STEPS = 100
_PRIOR_CONFIDENCE_DELTA = 0.1


class TrainingExamples(NamedTuple):
    """A sparse feature matrix in COO format (``rows``, ``terms``, ``values``) with a ``positive`` flag per row.

    Rows that are not positive are unlabelled.
    """

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_terms: int
    positive: np.ndarray

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return expit(
            np.bincount(
                self.rows, self.values * weights[self.terms], len(self.positive)
            )
            + bias
        )

    def gradients(self, logit_grads: np.ndarray) -> list[np.ndarray]:
        """Return the weight and bias gradients, given the gradient with respect to each row's logit."""
        return [
            np.bincount(
                self.terms, self.values * logit_grads[self.rows], self.n_terms
            ).astype(float),
            logit_grads.sum(),
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over words and stems (marked with a trailing ``*``). Weights are non-negative, so harmless
    words cannot offset toxic ones. The bias is negative, so a text with no known terms is never classified as toxic.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text_col: str = "text") -> Column:
        """Score each whole text from 0 to 1, where 0.5 or more is toxic. Null and empty texts get the lowest score."""
        return apply_text_udf(text_col, self._score, "double")

    def _score(self, texts: list[bytes]) -> pa.Array:
        rows, term_ids, values = _extract_features(texts, self.terms)
        return pa.array(
            expit(
                np.bincount(rows, values * self.weights[term_ids], len(texts))
                + self.bias
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_confirmed: int = 8192,
    max_unlabelled: int = 32768,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model using the ``docs`` whose ids are in ``confirmed`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. If omitted, it is estimated from the same two sets;
    it must be passed explicitly if it may exceed about 0.4. The sets are downsampled to ``max_confirmed`` and
    ``max_unlabelled`` documents. Spark counts their terms and selects those significantly more frequent among the
    positives; only those features are collected to the driver. Duplicate ids count once, null texts are treated as
    empty, and other columns are ignored. With no confirmed documents (e.g. empty input) or a prior of 0, every
    score is 0.
    """
    if prior is not None and not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    configure_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        quoted_col(id_col).alias("id"), utf8_bytes(text_col).alias("text")
    )
    positive_ids_df = bounded_sample(
        confirmed.select(quoted_col(id_col).alias("id")), "id", max_confirmed, seed
    )
    positive_df = texts_df.join(
        F.broadcast(positive_ids_df), "id", "left_semi"
    ).dropDuplicates(["id"])
    unlabelled_df = bounded_sample(texts_df, "id", max_unlabelled, seed)
    sample_df = materialize(
        positive_df.selectExpr("*", "true AS toxic").union(
            unlabelled_df.selectExpr("*", "false")
        )
    )
    n_positive, n_unlabelled = sample_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not (n_positive and n_unlabelled) or prior == 0:
        return ToxicityModel(pa.array([], pa.binary()), np.zeros(0), -np.inf, 0.0)

    # A term can be at most 1 / prior times as frequent in toxic texts as in the whole corpus.
    min_enrichment = (
        _MIN_ENRICHMENT if prior is None else min(_MIN_ENRICHMENT, prior**-0.5)
    )
    vocabulary = _select_enriched_terms(
        sample_df, min_enrichment * n_positive / n_unlabelled
    )

    def featurize(texts: list[bytes]) -> pa.Array:
        rows, term_ids, values = _extract_features(texts, vocabulary)
        entries = pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), values], ["term", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), entries
        )

    features = apply_text_udf(
        "text", featurize, "array<struct<term: int, value: double>>"
    ).alias("features")
    fold = F.pmod(F.xxhash64("id"), F.lit(_PRIOR_FOLDS)).alias("fold")
    table = sample_df.select("toxic", "id", fold, features).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("id", "ascending")])
    feature_lists = table["features"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (
            feature_lists.value_parent_indices(),
            *feature_lists.flatten().flatten(),
        )
    )
    examples = TrainingExamples(*coo_arrays, len(vocabulary), table["toxic"].to_numpy())
    prior = (
        estimate_prior(examples, table["fold"].to_numpy()) if prior is None else prior
    )
    return ToxicityModel(vocabulary, *minimise_pu_risk(examples, prior), prior)


def estimate_prior(examples: TrainingExamples, folds: np.ndarray) -> float:
    """Estimate the toxic fraction of the unlabelled rows using best-bin estimation (Garg et al., 2021).

    Each fold is scored by a positive-vs-unlabelled classifier trained on the other folds. Above a high enough
    threshold all texts are toxic, so the prior is the ratio of the unlabelled and positive fractions above it. The
    chosen threshold minimises the upper confidence bound on that ratio.
    """
    scores = np.zeros(len(folds))
    for fold in np.unique(folds):
        scores[folds == fold] = _score_positive_vs_unlabelled(examples, folds != fold)[
            folds == fold
        ]
    scores_by_class = np.sort(scores[examples.positive]), np.sort(
        scores[~examples.positive]
    )
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(class_scores, scores_by_class[0]) / len(class_scores)
        for class_scores in scores_by_class
    )
    error_margin = sum(
        np.sqrt(np.log(4 / _PRIOR_CONFIDENCE_DELTA) / (2 * len(class_scores)))
        for class_scores in scores_by_class
    )
    best_index = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(
        np.clip(
            unlabelled_tail[best_index] / positive_tail[best_index],
            0.5 / len(scores_by_class[1]),
            1,
        )
    )


def _score_positive_vs_unlabelled(
    examples: TrainingExamples, train_mask: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced positive-vs-unlabelled logistic regression on the ``train_mask`` rows and score all rows."""
    class_masks = [train_mask & examples.positive, train_mask & ~examples.positive]
    sample_weights = sum(mask / max(mask.sum(), 1) for mask in class_masks)
    weights = np.zeros(examples.n_terms)
    bias = np.zeros(1)
    optimiser = Adam([weights, bias], _LEARNING_RATE, _PRIOR_STEPS)
    for _ in range(_PRIOR_STEPS):
        weight_grads, bias_grad = examples.gradients(
            sample_weights * (examples.scores(weights, bias) - examples.positive)
        )
        optimiser.descend(
            [weight_grads + weights / max(class_masks[0].sum(), 1), bias_grad]
        )
        np.maximum(weights, 0, out=weights)
    return examples.scores(weights, bias)


def pu_risk(
    scores: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return ``prior * R_P(+) + max(0, R_U(-) - prior * R_P(-))`` under the sigmoid loss, and a gradient per logit.

    This is the gradient of the risk unless the difference is negative, in which case it is the negated gradient of
    the difference, so that a descent step increases it again.
    """
    toxic_weights = is_positive * prior / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    clean_risk = clean_weights @ scores
    score_grads = clean_weights - toxic_weights if clean_risk >= 0 else -clean_weights
    return toxic_weights @ (1 - scores) + max(clean_risk, 0), score_grads * scores * (
        1 - scores
    )


def minimise_pu_risk(
    examples: TrainingExamples, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise ``pu_risk``."""
    weights = np.zeros(examples.n_terms)
    bias = np.array([np.log(prior)])
    optimiser = Adam([weights, bias], _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        _, logit_grads = pu_risk(
            examples.scores(weights, bias), examples.positive, prior
        )
        weight_grads, bias_grad = examples.gradients(logit_grads)
        optimiser.descend(
            [
                weight_grads + _L2_PENALTY * prior / examples.positive.sum() * weights,
                bias_grad,
            ]
        )
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, _MAX_BIAS, out=bias)
    return weights, bias.item()


def _select_enriched_terms(sample_df: DataFrame, min_ratio: float) -> pa.Array:
    """Select terms whose confirmed-to-unlabelled document ratio significantly exceeds ``min_ratio``, by Poisson deviance."""
    partial_counts_df = sample_df.mapInArrow(
        _count_document_frequencies, "term binary, toxic bigint, unlabelled bigint"
    )
    counts_df = aggregate_by(
        partial_counts_df,
        ["term"],
        seen="sum(toxic)",
        expected=f"(sum(unlabelled) + 0.5D) * {literal(min_ratio)}",
    )
    deviance_df = counts_df.where("seen > expected").selectExpr(
        "term", "2 * (seen * ln(seen / expected) - seen + expected) AS evidence"
    )
    selected_terms = (
        deviance_df.where(f"evidence > {_MIN_DEVIANCE}").select("term").toArrow()
    )
    return selected_terms["term"].combine_chunks().sort()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            for block in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                rows, terms, _ = _terms(block)
                encoded_terms = terms.dictionary_encode()
                term_doc_keys = np.sort(
                    encoded_terms.indices.to_numpy().astype(np.int64) * len(block)
                    + rows
                )
                doc_counts = np.bincount(
                    term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(block)
                )
                columns = [
                    encoded_terms.dictionary,
                    doc_counts * is_toxic,
                    doc_counts * (not is_toxic),
                ]
                yield pa.record_batch(columns, ["term", "toxic", "unlabelled"])


def _terms(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row index and term for every word and every long word's stem, plus the word count of each text."""
    words_per_row = pa.array(map(plain_words, texts), pa.list_(pa.binary()))
    rows = words_per_row.value_parent_indices()
    words = words_per_row.flatten()
    is_long = pc.greater(pc.binary_length(words), STEM_BYTES)
    stems = pc.binary_join_element_wise(
        pc.binary_slice(words.filter(is_long), 0, STEM_BYTES), b"*", b""
    )
    return (
        np.concatenate([rows, rows.filter(is_long)]),
        pa.concat_arrays([words, stems]),
        words_per_row.value_lengths().to_numpy(),
    )


def _extract_features(
    texts: list[bytes], vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term counts with square-root length normalisation, as a sparse matrix of rows, term ids and values."""
    rows, terms, word_counts = _terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    flat_indices, counts = np.unique(
        (rows * len(vocabulary) + term_ids)[term_ids >= 0], return_counts=True
    )
    rows, term_ids = np.divmod(flat_indices, len(vocabulary))
    return rows, term_ids, counts / np.sqrt(1 + word_counts[rows] / _TYPICAL_WORD_COUNT)
