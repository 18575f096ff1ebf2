"""Vectorised word tokenisation and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """One sequence per text, stored contiguously: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray | pa.Array, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each sequence."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View an array of non-null strings or bytes as sequences of ``dtype``."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    text_bytes = RaggedArray.from_binary(texts)
    starts, _ = _word_bounds(text_bytes, WHITE_SPACE)
    return np.diff(np.searchsorted(starts, text_bytes.offsets))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> RaggedArray:
    """Split each text on the ASCII ``separators`` and return its words as bytes, with A-Z lowercased."""
    text_bytes = RaggedArray.from_binary(texts)
    starts, stops = _word_bounds(text_bytes, separators)
    word_bytes = np.frombuffer(
        text_bytes.values.tobytes().translate(None, separators).lower(), np.uint8
    )
    return RaggedArray(
        RaggedArray.of_sizes(word_bytes, stops - starts).to_binary(),
        np.searchsorted(starts, text_bytes.offsets),
    )


def _word_bounds(
    text_bytes: RaggedArray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    table = bytes(byte not in separators for byte in range(256))
    return find_true_runs(
        RaggedArray(
            np.frombuffer(text_bytes.values.tobytes().translate(table), bool),
            text_bytes.offsets,
        )
    )


def find_true_runs(mask: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start and stop indices of the runs of true values within each sequence."""
    continues_run = np.zeros(len(mask.values) + 1, bool)
    continues_run[1:-1] = mask.values[:-1] & mask.values[1:]
    continues_run[mask.offsets] = False
    return (
        np.flatnonzero(mask.values & ~continues_run[:-1]),
        np.flatnonzero(mask.values & ~continues_run[1:]) + 1,
    )


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64
    )


def hash_words(words: RaggedArray) -> RaggedArray:
    encoded = words.values.dictionary_encode()
    return RaggedArray(
        hash_values(encoded.dictionary)[encoded.indices.to_numpy()], words.offsets
    )


def shingle_sets(hashes: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    n_words = hashes.sizes
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], width), 0)
    rolling = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        rolling = mix64(rolling[: len(padded) - shift] + padded[shift:])
    shingles = RaggedArray.of_sizes(
        rolling[
            concat_ranges(hashes.offsets[:-1] + width * np.arange(len(sizes)), sizes)
        ],
        sizes,
    )
    for start, stop in itertools.pairwise(shingles.offsets.tolist()):
        shingles.values[start:stop].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )
