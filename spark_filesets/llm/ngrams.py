"""Score how typical a text's characters, words and word order are for its corpus, using hashed n-gram counts.

Three fixed-size hash tables count the byte trigrams, words and word bigrams across all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spark_filesets.llm.batches import (
    Columns,
    map_batches,
    slice_batch,
    clean_text_column,
)
from spark_filesets.llm.words import RaggedArray, hash_words, mix64, split_words

N_MEASURES = 3

_HASH_BITS = 16
# The last bucket of each table is reserved for positions too close to the end of a text to start an n-gram.
_SENTINEL_BUCKET = 1 << _HASH_BITS
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = 2654435761
# Relative frequency floors for trigrams and words, so that duplicates and corpus size do not affect rarity.
_RARE_FREQUENCIES = (1e-6, 1e-4)
# A bigram only counts as underrepresented if its expected count is well above this value.
_BIGRAM_SMOOTHING = 5
# Pseudocounts of typical trigrams, words and bigrams added to each text to stabilise the means of very short texts.
_LENGTH_SMOOTHING = (40, 8, 8)


@dataclass(frozen=True)
class NgramCounts:
    counts: np.ndarray

    def measures(
        self, text_bytes: RaggedArray, hashed_words: RaggedArray
    ) -> np.ndarray:
        """Return each text's mean excess trigram surprisal, excess word surprisal and bigram underrepresentation."""
        trigrams, words, bigrams = ngrams = _hash_ngrams(text_bytes, hashed_words)
        frequencies = self.counts[1].take(words.values)
        expected = frequencies * np.roll(frequencies, -1) / max(self.counts[1].sum(), 1)
        negative_pmi = np.log(
            (expected + _BIGRAM_SMOOTHING)
            / (self.counts[2].take(bigrams.values) + _BIGRAM_SMOOTHING)
        )
        scores = (
            self._rarities[0].take(trigrams.values),
            self._rarities[1].take(words.values),
            np.maximum(negative_pmi, 0) * (bigrams.values != _SENTINEL_BUCKET),
        )
        return np.column_stack(
            [
                _sum_per_text(values, buckets) / (buckets.sizes + n)
                for values, buckets, n in zip(scores, ngrams, _LENGTH_SMOOTHING)
            ]
        )

    @cached_property
    def _rarities(self) -> np.ndarray:
        """The surprisal of each trigram and word, minus the corpus mean."""
        probabilities = self.counts[:2] / np.maximum(
            self.counts[:2].sum(axis=1, keepdims=True), 1
        )
        surprisal = -np.log(
            np.maximum(probabilities, np.array(_RARE_FREQUENCIES)[:, None])
        )
        excess_surprisal = surprisal - (probabilities * surprisal).sum(
            axis=1, keepdims=True
        )
        excess_surprisal[:, _SENTINEL_BUCKET] = 0
        return excess_surprisal.astype(np.float32)


def count_ngrams(docs: DataFrame) -> NgramCounts:
    """Count n-grams in the full ``text`` of every row, treating null as empty. Each task emits only its totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros((N_MEASURES, _SENTINEL_BUCKET + 1))
        for texts in (
            chunk["text"] for batch in batches for chunk in slice_batch(batch, "text")
        ):
            for table, ngrams in zip(
                totals,
                _hash_ngrams(
                    RaggedArray.from_binary(texts), hash_words(split_words(texts))
                ),
            ):
                table[:_SENTINEL_BUCKET] += np.bincount(
                    ngrams.values, minlength=_SENTINEL_BUCKET
                )[:_SENTINEL_BUCKET]
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        docs.select(clean_text_column().alias("text")),
        count_partition,
        "place long, n double",
    )
    flat_indices, totals = (
        values.to_numpy()
        for values in partial_counts.groupBy("place").sum("n").toArrow().columns
    )
    return NgramCounts(
        np.bincount(flat_indices, totals, N_MEASURES * (_SENTINEL_BUCKET + 1)).reshape(
            N_MEASURES, -1
        )
    )


def _hash_ngrams(
    text_bytes: RaggedArray, hashed_words: RaggedArray
) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
    """Return hash buckets for the trigram starting at each byte, and the unigram and bigram starting at each word."""
    codes = text_bytes.values.astype(np.uint32)
    hashes = hashed_words.values
    codes[:-2] |= codes[1:-1] << 8 | codes[2:] << 16
    bigram_hashes = mix64(mix64(hashes) + np.roll(hashes, -1))
    return (
        _mask_cross_text_ngrams(
            codes * _HASH_MULTIPLIER >> 32 - _HASH_BITS, text_bytes, width=3
        ),
        _mask_cross_text_ngrams(hashes >> 64 - _HASH_BITS, hashed_words, width=1),
        _mask_cross_text_ngrams(
            bigram_hashes >> 64 - _HASH_BITS, hashed_words, width=2
        ),
    )


def _mask_cross_text_ngrams(
    buckets: np.ndarray, texts: RaggedArray, width: int
) -> RaggedArray:
    for from_end in range(1, width):
        buckets[texts.offsets[1:][texts.sizes >= from_end] - from_end] = (
            _SENTINEL_BUCKET
        )
    return RaggedArray(buckets.astype(np.intp), texts.offsets)


def _sum_per_text(values: np.ndarray, texts: RaggedArray) -> np.ndarray:
    sums = np.zeros(len(texts.sizes))
    has_values = texts.sizes > 0
    sums[has_values] = np.add.reduceat(values, texts.offsets[:-1][has_values])
    return sums
