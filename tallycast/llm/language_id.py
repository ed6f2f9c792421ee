"""Language identification with a byte-level recurrent network (Kocmi and Bojar, 2017).

Texts of any length are split into overlapping windows and passed through a bidirectional network. It predicts
language probabilities for every byte, which are averaged over word bytes to give the probabilities for the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.adam import Adam
from tallycast.llm.byte_gru import PADDING_ID, ByteGru
from tallycast.llm.sampling import bounded_sample
from tallycast.llm.texts import quoted_col, apply_text_udf, utf8_bytes
from tallycast.sources.storage import materialize

UNDETERMINED = "und"
WINDOW_SIZE = 256
WINDOW_OVERLAP = 32

_INFERENCE_BATCH_SIZE = 512
_TRAINING_WINDOW_SIZE = 48
_TRAINING_BATCH_SIZE = 96
_WINDOWS_PER_TEXT = 16
_VALIDATION_WINDOWS = 2048
_HOLDOUT_RATIO = 8
_INITIAL_HIDDEN_UNITS = 8
_STEPS_PER_UNIT = 40
_NUM_CHECKPOINTS = 8
_MIN_IMPROVEMENT = 0.1
_REJECTION_RATE = 0.005
_LEARNING_RATE = 0.06
_IS_WORD_BYTE = np.array(
    [
        128 <= token_id < PADDING_ID or bytes([token_id % 256]).isalpha()
        for token_id in range(PADDING_ID + 1)
    ]
)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)

# Sampled windows, indexed as examples[label][text][window].
type Examples = list[list[list[bytes]]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its output language labels, and the minimum score expected for text in those languages."""

    languages: tuple[str, ...]
    network: ByteGru
    min_score: float = 0.0

    def identify(self, text_col: str = "text") -> Column:
        """Return a struct of the most likely ``lang`` for the whole text and its mean-pooled probability as ``score``.

        Ties are broken alphabetically. Text that is null or contains no letters gets ``und`` with score 0, as does
        all text if the model had no training data.
        """
        return apply_text_udf(
            text_col, self._identify, "struct<lang: string, score: double>"
        )

    def spans(self, text_col: str = "text") -> Column:
        """Return runs of bytes with the same label as ``start``, ``end`` and ``lang``; empty for ``und`` text."""
        return apply_text_udf(
            text_col,
            self._spans,
            "array<struct<start: bigint, end: bigint, lang: string>>",
        )

    def _identify(self, texts: list[bytes]) -> pa.Array:
        windows, text_indices = _split_into_windows(
            self._readable(texts), WINDOW_SIZE, WINDOW_OVERLAP
        )
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_slice, token_ids, probabilities in self._read(windows):
            probabilities *= _IS_WORD_BYTE.take(token_ids).astype(np.float32)
            np.add.at(pooled, text_indices[batch_slice], probabilities.sum(axis=1).T)
        predictions = [
            (
                (self.languages[scores.argmax()], scores.max() / scores.sum())
                if scores.any()
                else (UNDETERMINED, 0.0)
            )
            for scores in pooled
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def _spans(self, texts: list[bytes]) -> pa.Array:
        texts = self._readable(texts)
        windows, text_indices = _split_into_windows(texts, WINDOW_SIZE, WINDOW_OVERLAP)
        labels = np.empty((len(windows), WINDOW_SIZE), np.int32)
        for batch_slice, _, probabilities in self._read(windows):
            labels[batch_slice] = probabilities.argmax(axis=0).T
        spans = []
        for text, first_window in zip(
            texts, np.searchsorted(text_indices, np.arange(len(texts)))
        ):
            byte_labels = labels[first_window:].ravel()[: len(text)]
            starts = np.flatnonzero(np.diff(byte_labels, prepend=-1)).tolist()
            ends = [*starts[1:], len(text)]
            spans.append(
                [
                    (start, end, self.languages[byte_labels[start]])
                    for start, end in zip(starts, ends)
                ]
            )
        return pa.array(spans, _SPANS_TYPE)

    def _readable(self, texts: list[bytes]) -> list[bytes]:
        return [text if self.languages and _has_letter(text) else b"" for text in texts]

    def _read(
        self, windows: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Run batched inference and trim the overlap, which only warms up the hidden state for bytes at the edges."""
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            token_ids = np.ascontiguousarray(windows[batch_slice].T, np.intp)
            yield batch_slice, token_ids[
                WINDOW_OVERLAP:-WINDOW_OVERLAP
            ], self.network.probabilities(token_ids)[:, WINDOW_OVERLAP:-WINDOW_OVERLAP]


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_size: int = 8192,
    max_units: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identifier on windows around letters sampled from at most ``sample_size`` documents.

    The sample and the training batches are balanced by language. Every eighth sampled text per language is held out
    for validation. The hidden size and step count are doubled, up to ``max_units`` per direction, while validation
    loss clearly improves. ``min_score`` is set halfway between chance and a low quantile of the validation scores.

    Rows with a null language or no letters are not trained on, duplicate IDs count once, and other columns are ignored.
    Empty input yields a model with no languages.
    """
    labelled_df = docs.select(
        quoted_col(id_col).alias("id"),
        quoted_col(lang_col).cast("string").alias("lang"),
        utf8_bytes(text_col).alias("text"),
    ).where("lang IS NOT NULL")
    holdout_expr = f"row_number() OVER (PARTITION BY lang ORDER BY xxhash64(id)) % {_HOLDOUT_RATIO} = 0 AS is_held"
    sample_df = materialize(
        bounded_sample(labelled_df, "id", sample_size, seed, evenly_by="lang")
    )
    holdout_flags_df = F.broadcast(sample_df.selectExpr("id AS marked", holdout_expr))
    sample_df = sample_df.join(holdout_flags_df, F.expr("id <=> marked"))

    # Draw more windows per text from a small sample to keep the total number of windows roughly constant.
    windows_per_text = _WINDOWS_PER_TEXT * sample_size // max(sample_df.count(), 1)
    windows_col = apply_text_udf(
        "text",
        lambda texts: _sample_word_windows(texts, windows_per_text, seed),
        "array<binary>",
    )
    training, validation = {}, {}
    for lang, is_holdout, windows in sorted(
        sample_df.select("lang", "is_held", windows_col).collect()
    ):
        if windows:
            (validation if is_holdout and lang in training else training).setdefault(
                lang, []
            ).append(windows)
    languages = tuple(training)
    validation_examples = [validation.get(lang, training[lang]) for lang in languages]
    model = LanguageModel(
        languages,
        select_network(list(training.values()), validation_examples, max_units, seed),
    )

    predictions = (
        sample_df.where("is_held")
        .select("lang", model.identify("text").alias("guess"))
        .collect()
    )
    if not (
        scores := [
            pred.score for lang, pred in predictions if pred.lang == lang and pred.score
        ]
    ):
        return model
    return replace(
        model,
        min_score=(1 / len(languages) + float(np.quantile(scores, _REJECTION_RATE)))
        / 2,
    )


def select_network(
    training: Examples, validation: Examples, max_units: int, seed: int
) -> ByteGru:
    """Double the hidden size, starting at 8 units, and return the last network to clearly improve validation loss."""
    rng = np.random.default_rng(seed)
    units = min(_INITIAL_HIDDEN_UNITS, max_units)
    if len(training) < 2:
        return ByteGru.random(units, len(training), rng)
    validation_batch = _sample_batch(validation, _VALIDATION_WINDOWS, rng)
    best_network = None
    best_loss = np.inf
    while units <= max_units and best_loss > 2 * _MIN_IMPROVEMENT:
        network, loss = train_network(training, validation_batch, units, rng)
        if loss > best_loss - _MIN_IMPROVEMENT:
            break
        best_network = network
        best_loss = loss
        units = 2 * units
    return best_network


def train_network(
    examples: Examples,
    validation_batch: tuple[np.ndarray, np.ndarray],
    units: int,
    rng: np.random.Generator,
) -> tuple[ByteGru, float]:
    """Train on a newly sampled batch at each step; return the best checkpoint and its validation loss."""
    network = ByteGru.random(units, len(examples), rng)
    steps = units * _STEPS_PER_UNIT
    checkpoints = []
    optimiser = Adam(
        network, _LEARNING_RATE * (_INITIAL_HIDDEN_UNITS / units) ** 0.5, steps
    )
    for step in range(1, steps + 1):
        token_ids, labels = _sample_batch(examples, _TRAINING_BATCH_SIZE, rng)
        optimiser.descend(
            network.gradients(
                token_ids, labels, _IS_WORD_BYTE[token_ids] / np.float32(token_ids.size)
            )
        )
        if step % (steps // _NUM_CHECKPOINTS) == 0:
            checkpoints.append(
                (
                    ByteGru(*map(np.copy, network)),
                    _cross_entropy_loss(network, *validation_batch),
                )
            )
    return min(checkpoints, key=lambda checkpoint: checkpoint[1])


def _cross_entropy_loss(
    network: ByteGru, token_ids: np.ndarray, labels: np.ndarray
) -> float:
    true_label_probs = network.probabilities(token_ids)[
        labels, :, np.arange(len(labels))
    ].T
    return float(-np.log(true_label_probs[_IS_WORD_BYTE[token_ids]] + 1e-9).mean())


def _sample_batch(
    examples: Examples, batch_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    labels = rng.integers(len(examples), size=batch_size)
    batch = []
    for label, (text_fraction, window_fraction) in zip(
        labels, rng.random((batch_size, 2)).tolist()
    ):
        windows = examples[label][int(text_fraction * len(examples[label]))]
        batch.append(windows[int(window_fraction * len(windows))])
    return (
        np.ascontiguousarray(_split_into_windows(batch, _TRAINING_WINDOW_SIZE)[0].T),
        labels,
    )


def _sample_word_windows(texts: list[bytes], count: int, seed: int) -> pa.Array:
    """Return up to ``count`` training windows per text, centred on uniformly sampled word bytes."""
    windows_by_text = []
    for text in texts:
        word_byte_offsets = np.flatnonzero(
            _IS_WORD_BYTE[np.frombuffer(text if _has_letter(text) else b"", np.uint8)]
        )
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(text, seed))
        centres = rng.choice(
            word_byte_offsets, min(count, len(word_byte_offsets)), replace=False
        )
        starts = np.clip(
            centres - _TRAINING_WINDOW_SIZE // 2,
            0,
            max(len(text) - _TRAINING_WINDOW_SIZE, 0),
        )
        windows_by_text.append(
            [text[start : start + _TRAINING_WINDOW_SIZE] for start in starts.tolist()]
        )
    return pa.array(windows_by_text, pa.list_(pa.binary()))


def _split_into_windows(
    texts: list[bytes], width: int, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split texts into padded windows of ``width`` bytes plus ``overlap`` on each side.

    Return the windows and the index of each window's source text.
    """
    window_counts = np.array([-(-len(text) // width) for text in texts], np.int64)
    starts = np.cumsum(window_counts * width + overlap) - window_counts * width
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    token_ids = np.full(
        (window_counts.sum() + 1) * width + (len(texts) + 2) * overlap,
        PADDING_ID,
        np.int16,
    )
    for text, start in zip(texts, starts):
        token_ids[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return (
        sliding_window_view(token_ids, width + 2 * overlap)[
            np.arange(len(text_indices)) * width + text_indices * overlap
        ],
        text_indices,
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="ignore")))
