"""Language identification with averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed character n-grams and classified by a
linear softmax layer. The model is trained with stochastic gradient descent on a bounded sample.
Part of the sample is held out to calibrate the scores and the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import RaggedArray, map_chunks, struct_array
from shelfcast.llm.samples import SampleLimits, sample_balanced_by_label
from shelfcast.llm.text import SPACE, decode_texts, normalize_words, ngram_buckets

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_HASH_BITS = 17
_CHUNK_BYTES = 1 << 18
_SHORTEST_SPAN, _LONGEST_SPAN = 6, 2000
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 64, 16, 61)


@dataclass(frozen=True)
class LanguageSettings:
    """Model size, training hyperparameters, and the target ``precision`` of accepted predictions.

    Each epoch is one full pass over every character of the training texts, regardless of size.
    """

    sample: SampleLimits = SampleLimits()
    dimensions: int = 16
    epochs: int = 2
    learning_rate: float = 0.5
    precision: float = 0.995
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size is fixed by its settings: 8 MB by default."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def logits(self, texts: RaggedArray) -> np.ndarray:
        """Return logits with one row per text and one column per language."""
        return _mean_pool_ngrams(texts, self.embeddings.T) @ self.output


def fit_language_model(
    docs_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of labeled rows with letters."""
    valid_df = docs_df.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    sample = sample_balanced_by_label(
        valid_df.select("text", F.col("lang").alias("label")), settings.sample
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    # Initialize embeddings to zero so that unseen n-grams don't favor any language.
    model = LanguageModel(
        tuple(languages),
        np.zeros((1 << _HASH_BITS, settings.dimensions), np.float32),
        rng.standard_normal((settings.dimensions, len(languages)), np.float32),
    )
    if len(languages) < 2:
        return model
    texts = _normalize_letters(sample["text"].combine_chunks())
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        stride = _CALIBRATION_STRIDE
        is_holdout[np.flatnonzero(labels == label)[stride - 1 :: stride]] = True
    _train_sgd(
        model,
        texts.take(np.flatnonzero(~is_holdout)),
        labels[~is_holdout],
        settings,
        rng,
    )
    calibration_rows = np.flatnonzero(is_holdout if is_holdout.any() else ~is_holdout)
    return _calibrate(
        model, texts.take(calibration_rows), labels[calibration_rows], settings, rng
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and a ``rejected`` flag for low scores.

    Predictions depend only on the text, so identical texts get identical results; ties go to the
    first language in lexicographic order. A text with no letters gets ``und`` with score 0, as does
    every text if the model has no languages.
    """
    # Mean pooling commutes with the output layer, so use whichever lookup table is narrower.
    fuse_output = len(model.languages) <= len(model.output)
    table = model.embeddings @ model.output if fuse_output else model.embeddings
    output = np.eye(len(model.languages)) if fuse_output else model.output
    broadcast_table = docs_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(table.T)
    )
    class_names = pa.array([UNDETERMINED, *model.languages], pa.string())
    temperature = model.temperature
    threshold = model.threshold

    def predict_chunk(batch: pa.Array) -> pa.Array:
        texts = _normalize_letters(batch)
        probs = np.zeros((len(texts), len(class_names)))
        probs[:, 1:] = _softmax(
            _mean_pool_ngrams(texts, broadcast_table.value) @ output / temperature
        )
        probs[texts.sums(texts.values != SPACE) == 0] = 0
        score = probs.max(axis=1)
        return struct_array(
            lang_pred=class_names.take(probs.argmax(axis=1)),
            score=score,
            rejected=score <= threshold,
        )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(batch: pa.Array) -> pa.Array:
        return map_chunks(batch, _CHUNK_BYTES, predict_chunk)

    prediction = predict_udf("text")
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def _normalize_letters(texts: pa.Array) -> RaggedArray:
    return normalize_words(decode_texts(texts), np.strings.isalpha)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=-1, keepdims=True)


def _mean_pool_ngrams(texts: RaggedArray, table_columns: np.ndarray) -> np.ndarray:
    """Average each text's n-gram vectors, given a lookup table of shape (dimensions, buckets)."""
    remaining_chars = np.repeat(texts.bounds[1:], texts.sizes) - np.arange(
        len(texts.values)
    )
    totals = np.zeros((len(table_columns), len(texts)))
    counts = np.zeros(len(texts))
    for order, buckets in zip(
        _NGRAM_ORDERS, ngram_buckets(texts.values, _NGRAM_ORDERS, _HASH_BITS)
    ):
        ngrams = RaggedArray(buckets, texts.bounds).where(remaining_chars >= order)
        counts += ngrams.sizes
        for total, column in zip(totals, table_columns):
            total += ngrams.sums(column[ngrams.values])
    return (totals / np.maximum(counts, 1)).T


def _split_random_spans(
    texts: RaggedArray, rng: np.random.Generator
) -> tuple[np.ndarray, RaggedArray]:
    """Split texts into spans of log-uniform length, returning the source rows and the spans."""
    total_chars = len(texts.values)
    log_limits = np.log([_SHORTEST_SPAN, _LONGEST_SPAN])
    split_points = (
        np.exp(rng.uniform(*log_limits, total_chars // _SHORTEST_SPAN))
        .astype(np.int64)
        .cumsum()
    )
    bounds = np.union1d(split_points[split_points < total_chars], texts.bounds)
    return np.searchsorted(texts.bounds, bounds[:-1], "right") - 1, RaggedArray(
        texts.values, bounds
    )


def _iter_training_steps(
    texts: RaggedArray, epochs: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield the progress fraction, a text span and its source row for each training step."""
    for epoch in range(epochs):
        rows, spans = _split_random_spans(texts, rng)
        for step, span_index in enumerate(rng.permutation(len(spans))):
            yield (epoch + step / len(spans)) / epochs, spans.row(span_index), rows[
                span_index
            ]


def _train_sgd(
    model: LanguageModel,
    texts: RaggedArray,
    labels: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss in place, one span per step, decaying the learning rate linearly to 0."""
    embeddings = model.embeddings
    output = model.output
    (space_bucket,) = ngram_buckets(np.array([SPACE], np.uint32), [1], _HASH_BITS)
    for progress, span, row in _iter_training_steps(texts, settings.epochs, rng):
        buckets_by_order = zip(
            _NGRAM_ORDERS, ngram_buckets(span, _NGRAM_ORDERS, _HASH_BITS)
        )
        ngrams = np.concatenate(
            [buckets[: max(len(span) - n + 1, 0)] for n, buckets in buckets_by_order]
        )
        ngrams, counts = np.unique(ngrams, return_counts=True)
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[ngrams]
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[labels[row]] -= 1
        error *= settings.learning_rate * (1 - progress)
        embeddings[ngrams] = vectors - weights[:, None] * (output @ error)
        # Texts in unknown scripts also contain spaces, so a space must not favor any language.
        embeddings[space_bucket] = 0
        output -= hidden[:, None] * error


def _calibrate(
    model: LanguageModel,
    texts: RaggedArray,
    labels: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> LanguageModel:
    """Select the temperature that minimizes log loss, then the threshold for the target precision.

    Both are evaluated on the full texts and on random spans, which simulate short texts.
    """
    rows, spans = _split_random_spans(texts, rng)
    y_true = np.append(labels, labels[rows])
    indices = np.arange(len(texts) + len(spans))
    logits = np.vstack([model.logits(texts), model.logits(spans)])
    losses = [
        -np.log(_softmax(logits / t)[indices, y_true] + 1e-12).sum()
        for t in _TEMPERATURES
    ]
    temperature = float(_TEMPERATURES[np.argmin(losses)])
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores)
    precision = np.cumsum((logits.argmax(axis=1) == y_true)[order]) / (indices + 1)
    num_accepted = np.flatnonzero(precision >= settings.precision).max(initial=-1) + 1
    threshold = scores[order][num_accepted:].max(initial=model.threshold)
    return replace(model, temperature=temperature, threshold=float(threshold))
