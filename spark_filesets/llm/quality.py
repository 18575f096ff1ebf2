"""A text quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

No negative labels are required. The corpus is a mixture of good and bad text, and the fraction of good text is the
class prior, so the negative-class loss can be written as the loss on the corpus minus the prior times the loss on
trusted text. This estimate is unbiased but can become negative when the model overfits, so it is clamped
at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017). The prior is estimated over the whole corpus by the
best-bin method (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from spark_filesets.llm.batches import (
    Columns,
    column,
    map_batches,
    map_texts,
    clean_text_column,
)
from spark_filesets.llm.id_sets import IdSet
from spark_filesets.llm.ngrams import N_MEASURES, NgramCounts, count_ngrams
from spark_filesets.llm.pu_risk import (
    QuadraticApproximation,
    negative_class_loss,
    minimise_risk,
    sigmoid,
)
from spark_filesets.llm.sampling import bounded_sample
from spark_filesets.llm.vectors import to_matrix
from spark_filesets.llm.words import RaggedArray, hash_words, shingle_sets, split_words
from spark_filesets.workspace import scratch_table

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
N_FEATURES = len(_BYTE_CLASSES) + 9 + N_MEASURES

# Smoothing constants added to the denominators of the byte and word ratios to stabilise them for very short texts.
_CALMING_BYTES, _CALMING_WORDS = 40, 8
# Features within this many standard deviations of the trusted median are zeroed to avoid overfitting on few labels.
_INLIER_STDDEVS = 3
_RANKING_PASSES, _FITTING_PASSES = 5, 12
_PRIOR_BINS = 200


def text_features(docs: DataFrame, ngrams: NgramCounts | None = None) -> DataFrame:
    """Return ``doc_id, text_hash, features`` with character, word and n-gram statistics for each full text.

    N-gram features use ``ngrams`` as reference counts, computed from ``docs`` by default. To score new documents, pass
    the counts from the model's training corpus. Null text is treated as empty, and duplicate rows are preserved. Other
    columns are ignored regardless of name. Empty input returns no rows.
    """
    broadcast_ngrams = docs.sparkSession.sparkContext.broadcast(
        ngrams or count_ngrams(docs)
    )

    def featurise_batch(texts: pa.Array) -> Columns:
        return [
            pa.FixedSizeListArray.from_arrays(
                _extract_features(texts, broadcast_ngrams.value).ravel(), N_FEATURES
            )
        ]

    hashed_docs = docs.select("doc_id", "text", _text_hash())
    return scratch_table(
        map_texts(
            hashed_docs,
            featurise_batch,
            "features array<float>",
            ["doc_id", "text_hash"],
        )
    )


def _text_hash() -> Column:
    return xxhash64(clean_text_column()).alias("text_hash")


def _extract_features(texts: pa.Array, ngrams: NgramCounts) -> np.ndarray:
    text_bytes = RaggedArray.from_binary(texts)
    words = split_words(texts)
    classes = text_bytes.values.tobytes().translate(_CLASS_OF_BYTE)
    spans = itertools.pairwise(text_bytes.offsets.tolist())
    class_counts = [
        [classes.count(i + 1, *span) for i in range(len(_BYTE_CLASSES))]
        for span in spans
    ]
    word_hashes = hash_words(words)
    doc_indices = words.owners
    lengths = RaggedArray.from_binary(words.values).sizes
    repeats_previous = (word_hashes.values == np.roll(word_hashes.values, 1)) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    masks = (
        lengths <= 3,
        (lengths >= 6) & (lengths <= 10),
        lengths > 10,
        lengths > 20,
        repeats_previous,
    )
    word_counts = [
        np.bincount(doc_indices[mask], minlength=len(texts)) for mask in masks
    ]
    duplicate_ngram_counts = [
        np.maximum(words.sizes - n + 1 - shingle_sets(word_hashes, n).sizes, 0)
        for n in (1, 2, 5)
    ]
    return np.column_stack(
        [
            np.array(class_counts) / (text_bytes.sizes[:, None] + _CALMING_BYTES),
            np.column_stack(word_counts + duplicate_ngram_counts)
            / (words.sizes[:, None] + _CALMING_WORDS),
            np.log1p(words.sizes),
            ngrams.measures(text_bytes, word_hashes),
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above or below ``usual``, its median in trusted text."""

    usual: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.usual) / self.spread
        magnitudes = np.log1p(np.maximum(np.abs(z_scores) - _INLIER_STDDEVS, 0))
        return np.column_stack(
            [
                magnitudes * (z_scores > 0),
                magnitudes * (z_scores < 0),
                np.ones(len(features)),
            ]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.design(features) @ self.weights)


ACCEPT_ALL = QualityModel(
    np.zeros(N_FEATURES),
    np.ones(N_FEATURES),
    np.append(np.zeros(2 * N_FEATURES), np.inf),
    1.0,
)


def train_quality_model(
    corpus: DataFrame,
    trusted: DataFrame,
    *,
    max_rows: int = 30_000,
    prior: float | None = None,
) -> QualityModel:
    """Train a model on the :func:`text_features` of an unlabelled ``corpus`` and of ``trusted`` documents.

    Trusted documents should be a representative sample of good text, and may overlap with the corpus. Training uses
    at most ``max_rows`` trusted rows and the full corpus. Unless given, ``prior`` is also estimated from the full
    corpus. The features are scanned at most 18 times, regardless of size. If either input is empty, there is no basis
    for rejecting text, so every text scores 1.
    """
    positives = to_matrix(
        bounded_sample(trusted, trusted.count(), max_rows)["features"], N_FEATURES
    )
    if not (len(positives) and (n_rows := corpus.count())):
        return ACCEPT_ALL
    model = QualityModel(
        np.median(positives, axis=0), positives.std(axis=0) + 1e-3, np.empty(0), 1.0
    )
    risk_args = model.design(positives), functools.partial(
        corpus_loss, corpus, n_rows, model
    )
    if prior is None:
        ranker = dataclasses.replace(
            model, weights=minimise_risk(*risk_args, None, _RANKING_PASSES)
        )
        prior = _estimate_best_bin_prior(ranker, positives, corpus)
    return dataclasses.replace(
        model, weights=minimise_risk(*risk_args, prior, _FITTING_PASSES), prior=prior
    )


def corpus_loss(
    corpus: DataFrame, n_rows: int, model: QualityModel, trials: np.ndarray
) -> list[QuadraticApproximation]:
    """Compute the mean negative-class loss over all ``n_rows`` rows for each weight vector in ``trials``, in one scan."""

    def sum_partition_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        designs = (
            model.design(to_matrix(batch["features"], N_FEATURES)) for batch in batches
        )
        losses = (
            np.ravel(
                [
                    negative_class_loss(design, weights, n_rows).terms
                    for weights in trials
                ]
            )
            for design in designs
        )
        yield np.arange(zero_terms.size), sum(losses, zero_terms.ravel())

    zero_terms = np.zeros((len(trials), trials.shape[1] + 1, trials.shape[1] + 1))
    partial_sums = map_batches(
        corpus.select("features"), sum_partition_losses, "place long, term double"
    )
    totals = partial_sums.groupBy("place").sum("term").toArrow().sort_by("place")
    return list(
        map(QuadraticApproximation, totals[1].to_numpy().reshape(zero_terms.shape))
    )


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the ``features`` column from :func:`text_features` with ``score``, the probability that the text is good.

    Empty texts are scored like any other.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.drop_columns("features").columns, model.scores(
                to_matrix(batch["features"], N_FEATURES)
            )

    return map_batches(
        features, score_batches, features.drop("features").schema.add("score", "double")
    )


def drop_low_quality(docs: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """Drop rows of ``docs`` whose text has a :func:`score_quality` score below ``threshold``, preserving all columns."""
    rejected_hashes = IdSet(
        scores.where(col("score") < threshold).select("text_hash").distinct()
    )
    return rejected_hashes.others(
        docs.select(_text_hash(), struct(*map(column, docs.columns)).alias("row"))
    ).select("row.*")


def _estimate_best_bin_prior(
    ranker: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior as the ratio of the corpus and trusted fractions scoring above a threshold.

    The ratio equals the prior when only good text exceeds the threshold. The threshold is chosen to minimise the
    ratio's upper confidence bound.
    """
    trusted_scores = np.sort(ranker.scores(positives))
    thresholds = np.unique(
        np.quantile(trusted_scores, np.linspace(0, 0.9, _PRIOR_BINS), method="lower")
    ) * (1 - 1e-9)

    def count_score_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bins = np.searchsorted(
                thresholds, ranker.scores(to_matrix(batch["features"], N_FEATURES))
            )
            yield np.unique(bins, return_counts=True)

    batch_histograms = map_batches(
        corpus.select("features"), count_score_bins, "bin int, n bigint"
    )
    bins, counts = np.array(batch_histograms.groupBy("bin").sum("n").collect()).T
    corpus_tail = (
        1
        - np.cumsum(np.bincount(bins, counts, len(thresholds) + 1))[:-1] / counts.sum()
    )
    trusted_tail = 1 - np.searchsorted(trusted_scores, thresholds) / len(positives)
    margin = np.sqrt(2 / len(positives)) + np.sqrt(2 / counts.sum())
    best_idx = np.argmin((corpus_tail + margin) / trusted_tail)
    return float(np.clip(corpus_tail[best_idx] / trusted_tail[best_idx], 0.01, 0.999))
