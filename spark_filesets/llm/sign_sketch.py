"""32-byte SimHash sketches that approximate the angle between two vectors of any dimension (Charikar, 2002).

A sketch stores the signs of a vector along rotated axes. Two vectors differ in each sign with probability
angle / pi, so a large Hamming distance rules out a pair without reading either vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from spark_filesets.llm.cross_polytope import (
    apply_in_batches,
    padded_dimension,
    random_signs,
    rotate,
)

_SKETCH_BITS = 256


@dataclass(frozen=True)
class SignSketcher:
    signs: np.ndarray
    max_differences: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        cosines: np.ndarray | float,
        max_miss_rate: float,
        seed: int = 2,
    ) -> SignSketcher:
        """Build a sketcher whose Hamming distance cutoff rejects at most ``max_miss_rate`` of pairs at ``cosines``."""
        flip_probs = np.arccos(cosines) / math.pi
        pmf = [
            math.comb(_SKETCH_BITS, n)
            * np.mean(flip_probs**n * (1 - flip_probs) ** (_SKETCH_BITS - n))
            for n in range(_SKETCH_BITS + 1)
        ]
        max_differences = next(
            n for n in range(_SKETCH_BITS + 1) if sum(pmf[n + 1 :]) <= max_miss_rate
        )
        return cls(
            random_signs(
                dimension, 1, -(-_SKETCH_BITS // padded_dimension(dimension)), seed
            ),
            max_differences,
        )

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits, packed into a row of 64-bit words."""

        def pack_sign_bits(batch: np.ndarray) -> np.ndarray:
            return np.packbits(
                rotate(batch, self.signs).reshape(len(batch), -1)[:, :_SKETCH_BITS] > 0,
                axis=1,
            )

        return np.ascontiguousarray(
            apply_in_batches(pack_sign_bits, vectors, self.signs)
        ).view(np.uint64)

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the sketch pairs within the Hamming distance cutoff."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(left.T.copy(), right.T.copy()):
            distances += np.bitwise_count(np.bitwise_xor.outer(left_words, right_words))
        return distances <= self.max_differences
