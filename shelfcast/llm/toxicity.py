"""A toxicity classifier on character n-grams scaled by log-count ratios (Wang and Manning, 2012).

The naive Bayes ratios are computed from all labelled documents on the cluster. They scale the
features of a linear model, fitted on a bounded sample, so informative n-grams get larger weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import RaggedArray, iter_chunk_slices, map_chunks, run_starts
from shelfcast.llm.logistic import fit_logistic, sigmoid
from shelfcast.llm.samples import SampleLimits, sample_balanced_by_label
from shelfcast.llm.text import SPACE, decode_texts, normalize_words, ngram_buckets

_NGRAM_ORDERS = (4, 5, 6, 7, 8)
_HASH_BITS = 22
_NUM_BUCKETS = 1 << _HASH_BITS
# The count table is split into this many slices, each aggregated by a single task.
_NUM_SLICES = 512
_CHUNK_BYTES = 1 << 18
# Frequencies are per 1,000 characters. Adding this to the length avoids inflating short texts.
_LENGTH_PRIOR = 200


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``penalty`` is the L2 regularization strength of the linear model.

    Most n-grams correlate with a class only by chance, so each ratio is shrunk towards 0, and set
    to 0 if its G statistic is below a threshold. The threshold is selected from ``evidence`` by
    leave-one-out cross-validation on the sample.
    """

    sample: SampleLimits = SampleLimits()
    evidence: Sequence[float] = (2.0, 3.0, 4.0, 6.0, 9.0, 13.0)
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size (16 MB) model: one weight per n-gram bucket, premultiplied by its ratio."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being toxic, assuming equal class priors."""
        buckets, values = _extract_features(texts, self.weights)
        return pa.array(sigmoid(self.bias + buckets.sums(values.astype(np.float64))))


def fit_toxicity_model(
    labelled_df: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``text`` of rows where ``toxic`` is 0 or 1. Duplicate rows are kept.

    If either class is missing, the model returns a constant score: 0.75 if all examples are toxic,
    otherwise 0.25.
    """
    label = F.col("toxic").cast("int")
    train_df = labelled_df.where(label.isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), label.alias("label")
    )
    sample = sample_balanced_by_label(train_df, settings.sample)
    labels = sample["label"].to_numpy()
    texts = sample["text"].combine_chunks()
    if len(np.unique(labels)) < 2:
        return ToxicityModel(
            np.zeros(_NUM_BUCKETS, np.float32), np.log(3 if labels.any() else 1 / 3)
        )
    return _fit(_document_frequencies(train_df), texts, labels, settings)


def _fit(
    counts: np.ndarray, texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    ratios = log_count_ratios(
        counts, _select_evidence_threshold(counts, texts, labels, settings.evidence)
    )
    feature_blocks = [
        _extract_features(texts[chunk], ratios)
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    ]
    active_buckets = np.flatnonzero(ratios)
    bucket_to_column = np.zeros(_NUM_BUCKETS, np.int32)
    bucket_to_column[active_buckets] = np.arange(len(active_buckets))
    feature_blocks = [
        (RaggedArray(bucket_to_column[buckets.values], buckets.bounds), values)
        for buckets, values in feature_blocks
    ]
    weights, bias = fit_logistic(
        feature_blocks, labels, len(active_buckets), settings.penalty
    )
    ratios[active_buckets] *= weights
    return ToxicityModel(ratios, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column from 0 to 1. Empty texts are scored by the bias alone."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts, _CHUNK_BYTES, ToxicityModel(**broadcast_params.value).scores
        )

    return docs.withColumn("score", score("text"))


def log_count_ratios(counts: np.ndarray, threshold: float) -> np.ndarray:
    """Compute each bucket's smoothed, shrunk log-count ratio from its clean and toxic counts."""
    proportions = _class_proportions(counts)
    slice_stats = (
        _log_ratios_and_g_stats(count_slice, proportions)
        for count_slice in np.array_split(counts, _NUM_SLICES, axis=1)
    )
    return np.concatenate(
        [_shrink_ratios(*stats, threshold) for stats in slice_stats], dtype=np.float32
    )


def _class_proportions(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=1, keepdims=True) + 1
    return totals / totals.sum()


def _log_ratios_and_g_stats(
    counts: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute smoothed log ratios and G statistics, given each class's proportion of all counts."""
    log_clean, log_toxic = np.log(counts / proportions + 2)
    expected = np.maximum(counts.sum(axis=0), 1) * proportions
    return log_toxic - log_clean, 2 * (
        counts * np.log(np.maximum(counts, 1) / expected)
    ).sum(axis=0)


def _shrink_ratios(
    ratios: np.ndarray, g_stats: np.ndarray, threshold: float
) -> np.ndarray:
    return ratios * np.maximum(1 - threshold / np.maximum(g_stats, 1e-9), 0)


def _select_evidence_threshold(
    counts: np.ndarray, texts: pa.Array, labels: np.ndarray, thresholds: Sequence[float]
) -> float:
    """Select the G statistic threshold with the highest leave-one-out ROC AUC.

    Each text is scored with its own counts excluded. Ties are broken by the higher threshold.
    """
    proportions = _class_proportions(counts)
    scores = []
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        buckets, values = _extract_features(texts[chunk])
        held_out_counts = (
            np.repeat(labels[chunk], buckets.sizes) == np.arange(2)[:, None]
        )
        ratios, g_stats = _log_ratios_and_g_stats(
            counts.take(buckets.values, axis=1) - held_out_counts, proportions
        )
        is_significant = g_stats > min(thresholds)
        significant_buckets, contributions = (
            buckets.where(is_significant),
            (values * ratios)[is_significant],
        )
        scores.append(
            [
                significant_buckets.sums(
                    _shrink_ratios(contributions, g_stats[is_significant], t)
                )
                for t in thresholds
            ]
        )

    def compute_unnormalized_auc(text_scores: np.ndarray) -> int:
        clean_scores = np.sort(text_scores[labels == 0])
        toxic_scores = text_scores[labels == 1]
        return sum(
            np.searchsorted(clean_scores, toxic_scores, side).sum()
            for side in ("left", "right")
        )

    return max(zip(map(compute_unnormalized_auc, np.hstack(scores)), thresholds))[1]


def _count_hashed_ngrams(
    words: RaggedArray, bucket_filter: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct n-gram buckets and their counts.

    An n-gram never extends beyond one word and its surrounding spaces.
    """
    spaces = np.flatnonzero(words.values == SPACE)
    next_space = np.repeat(
        np.append(spaces[1:], spaces[-1]), np.diff(spaces, append=spaces[-1] + 1)
    )
    max_order = next_space - np.arange(len(next_space)) + 1
    text_keys = words.owners << _HASH_BITS
    keys = []
    for order, buckets in zip(
        _NGRAM_ORDERS, ngram_buckets(words.values, _NGRAM_ORDERS, _HASH_BITS)
    ):
        ngram_keys = (text_keys | buckets)[max_order >= order]
        keys.append(
            ngram_keys
            if bucket_filter is None
            else ngram_keys[bucket_filter[ngram_keys & (_NUM_BUCKETS - 1)] != 0]
        )
    keys = np.sort(np.concatenate(keys))
    group_starts = run_starts(keys)
    counts = np.diff(group_starts, append=len(keys))
    keys = keys[group_starts]
    bounds = np.searchsorted(keys, np.arange(len(words) + 1) << _HASH_BITS)
    return RaggedArray((keys & (_NUM_BUCKETS - 1)).astype(np.int32), bounds), counts


def _tokenize(texts: pa.Array) -> RaggedArray:
    return normalize_words(decode_texts(texts), np.strings.isalnum)


def _extract_features(
    texts: pa.Array, scales: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return the buckets with a nonzero scale and their values, ``scale * sqrt(frequency)``."""
    words = _tokenize(texts)
    buckets, counts = _count_hashed_ngrams(words, scales)
    frequency = 1000 * counts / np.repeat(words.sizes + _LENGTH_PRIOR, buckets.sizes)
    sqrt_frequency = np.sqrt(frequency, dtype=np.float32)
    return buckets, (
        sqrt_frequency if scales is None else sqrt_frequency * scales[buckets.values]
    )


def _document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute each bucket's document frequency per label. Tasks emit fixed-size count tables."""
    schema = "slice long, counts binary"
    totals_df = (
        df.mapInArrow(_count_partition, schema)
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_sum_count_slices, schema)
    )
    slices = [_decompress_counts(row["counts"]) for row in sorted(totals_df.collect())]
    return np.concatenate(slices).reshape(2, -1)


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_counts(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.ravel().view(np.int64)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_BUCKETS, np.int64)
    num_rows = 0
    for batch in batches:
        num_rows += len(batch)
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            buckets, _ = _count_hashed_ngrams(_tokenize(batch["text"][chunk]))
            labels = np.repeat(batch["label"][chunk].to_numpy(), buckets.sizes)
            np.add.at(counts, labels * _NUM_BUCKETS + buckets.values, 1)
    if num_rows:
        compressed = [
            _compress_counts(count_slice)
            for count_slice in np.split(counts, _NUM_SLICES)
        ]
        yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "counts": compressed})


def _sum_count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for slice_id, slice_rows in groupby(rows, lambda row: row[0].as_py()):
        total = sum(_decompress_counts(counts.as_py()) for _, counts in slice_rows)
        yield pa.record_batch(
            {"slice": [slice_id], "counts": [_compress_counts(total)]}
        )
