"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte of a text, and a document's probabilities are the mean over its letters. Each text
is processed in full, in consecutive windows starting at its first byte, so its result is independent of other rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from spark_filesets.llm import gru
from spark_filesets.llm.batches import (
    Columns,
    flat_map_texts,
    map_texts,
    clean_text_column,
)
from spark_filesets.llm.words import RaggedArray, concat_ranges
from spark_filesets.workspace import lookup_table

UNDETERMINED = "und"

_TRAINING_WINDOW = 48
_WINDOW = 128
_WINDOWS_PER_BATCH = 512
_IS_LETTER = np.array(
    [chr(byte).isalpha() or byte >= 0x80 for byte in range(256)] + [False], np.float32
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained network, which is ``None`` if there was no labelled text."""

    languages: tuple[str, ...]
    network: gru.ByteGRU | None


def train_language_model(
    labelled_df: DataFrame,
    *,
    max_windows: int = 60_000,
    units: int = 12,
    steps: int = 400,
) -> LanguageModel:
    """Train the network on the ``text`` and ``lang`` columns.

    Training uses at most ``max_windows`` distinct 48-byte windows, sampled from any position in the texts and
    balanced across languages. Increase ``units`` and ``steps`` for more than a few languages.
    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    valid_df = labelled_df.select(clean_text_column().alias("text"), "lang").where(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    language_counts_df = lookup_table(
        labelled_df.where("lang IS NOT NULL").groupBy("lang").count(),
        "32 + octet_length(lang)",
    )
    windows_per_language = max_windows / max(language_counts_df.count(), 1)
    sample = (
        valid_df.join(language_counts_df, "lang")
        .selectExpr(
            "lang",
            "binary(text) AS content",
            "xxhash64(text) AS seed",
            f"{windows_per_language}D / count AS wanted",
        )
        .withColumn(
            "n_starts", expr(f"greatest(length(content) - {_TRAINING_WINDOW} + 1, 1)")
        )
        .withColumn(
            "n",
            expr("int(least(n_starts, wanted + pmod(seed, 1000000007) / 1000000007))"),
        )
        .where("n > 0")
        .selectExpr(
            "lang",
            "explode(transform(sequence(1, n),"
            f" i -> substring(content, int(1 + pmod(xxhash64(seed, i), n_starts)), {_TRAINING_WINDOW}))) AS window",
        )
        .distinct()
        .orderBy(xxhash64("window", "lang"))
        .limit(max_windows)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    content = RaggedArray.from_binary(sample["window"].combine_chunks())
    windows = _encode_windows(
        content.values, content.offsets[:-1], content.offsets[1:], _TRAINING_WINDOW
    )
    return LanguageModel(tuple(languages), gru.train(windows, labels, units, steps))


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, the most likely language ``lang_pred`` and its ``score`` for each row of ``docs``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is untrained.
    Ties go to the language that sorts first. Duplicate rows are preserved and texts are never truncated.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> Columns:
        prob_sums = np.zeros((len(texts), len(language_codes)))
        for text_indices, symbols, probabilities in _predict_windows(
            model, RaggedArray.from_binary(texts)
        ):
            np.add.at(
                prob_sums[:, :-1],
                text_indices,
                (probabilities * _IS_LETTER[symbols][:, None]).sum(axis=0).T,
            )
        totals = prob_sums.sum(axis=1)
        has_prediction = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & (totals > 0)
        scores = np.divide(
            prob_sums.max(axis=1),
            totals,
            out=np.zeros(len(texts)),
            where=has_prediction,
        )
        return (
            language_codes.take(
                np.where(has_prediction, prob_sums.argmax(axis=1), len(model.languages))
            ),
            scores,
        )

    return map_texts(docs, predict_batch, "lang_pred string, score double", keep)


def language_spans(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Split each text into single-language byte spans, returning ``keep, lang_pred, first_byte, n_bytes``.

    Null or empty texts produce no rows. The result is empty if the model is untrained.
    """
    language_codes = pa.array(model.languages, pa.string())

    def segment_batch(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        content = RaggedArray.from_binary(texts)
        label_chunks = [
            probabilities.argmax(axis=1).T[symbols.T != gru.PAD].astype(np.int32)
            for _, symbols, probabilities in _predict_windows(model, content)
        ]
        labels = np.concatenate([np.empty(0, np.int32), *label_chunks])
        starts = np.union1d(np.flatnonzero(np.diff(labels)) + 1, content.offsets)
        starts = starts[starts < len(labels)]
        text_indices = np.searchsorted(content.offsets, starts, side="right") - 1
        span_lengths = np.diff(starts, append=len(labels))
        return text_indices, (
            language_codes.take(labels[starts]),
            starts - content.offsets[text_indices],
            span_lengths,
        )

    return flat_map_texts(
        docs, segment_batch, "lang_pred string, first_byte bigint, n_bytes bigint", keep
    )


def _predict_windows(
    model: LanguageModel, content: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the source text indices, input symbols and per-position probabilities for each batch of windows."""
    if model.network is None:
        return
    window_counts = -(-content.sizes // _WINDOW)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = content.offsets[text_indices] + _WINDOW * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        symbols = _encode_windows(
            content.values,
            starts[batch],
            content.offsets[text_indices[batch] + 1],
            _WINDOW,
        )
        yield text_indices[batch], symbols, model.network.probabilities(symbols)


def _encode_windows(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < stops, content.take(positions, mode="clip").astype(np.intp), gru.PAD
    )
