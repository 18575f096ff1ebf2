"""Locality-sensitive hash (LSH) tables and sketches tuned on a sample of the embeddings.

Real embeddings are anisotropic, so even unrelated ones have a high cosine similarity and would skew the buckets.
Subtracting a fraction of their mean (the ``viewpoint``) spreads them out. This centring also widens the angle between
similar vectors, which more tables compensate for. The sample is used to pick the cheapest viewpoint and bucket count
for the target recall.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from spark_filesets.llm.cross_polytope import CrossPolytopeHash
from spark_filesets.llm.sign_sketch import SignSketcher

# Shuffling a sketch costs about as much as this many comparisons, so each bucket is sized to hold many vectors.
_SENDING_COST, _BUCKET_ROWS = 1024, 256
# The false-negative rate allowed for sketches, as a fraction of the rate allowed for hashing.
_SKETCH_MISS_FRACTION = 0.1
# Search grid: the fraction of the mean to subtract, and the multiplier for the bucket count.
_MEAN_FRACTIONS = (0, 0.5, 0.75, 1)
_REFINEMENTS = (1, 16, 256)
_TRIAL_TABLES = 2


@dataclass(frozen=True)
class VectorIndex:
    viewpoint: np.ndarray
    hasher: CrossPolytopeHash
    sketcher: SignSketcher

    @classmethod
    def fitted(
        cls, sample: np.ndarray, n_rows: int, threshold: float, probes: int, miss: float
    ) -> VectorIndex:
        """Fit an index for ``n_rows`` non-zero vectors distributed like ``sample``.

        ``miss`` is the approximate false-negative rate for pairs with cosine similarity ``threshold``. The grid
        search stops early once comparisons cost less than the shuffle, as they do for isotropic vectors.
        """
        dimension = sample.shape[1]
        unit_vectors = _normalise(sample if len(sample) else np.ones((1, dimension)))
        # Hashing cannot separate near-duplicates, so count each cluster of them once.
        deduplicated = unit_vectors[
            ~np.tril(unit_vectors @ unit_vectors.T >= threshold, -1).any(axis=1)
        ]
        best_cost = math.inf
        for multiplier, mean_fraction in itertools.product(
            _REFINEMENTS, _MEAN_FRACTIONS
        ):
            viewpoint = mean_fraction * deduplicated.mean(axis=0)
            n_buckets = multiplier * n_rows // _BUCKET_ROWS
            cosines = _min_cosines(unit_vectors, viewpoint, threshold)
            trial = CrossPolytopeHash.random(
                dimension, n_buckets, _TRIAL_TABLES, probes
            )
            n_tables = trial.tables_needed(cosines, miss)
            n_candidates = n_rows * trial.crowding(deduplicated - viewpoint)
            if (cost := n_tables * (_SENDING_COST + n_candidates)) < best_cost:
                best_cost = cost
                best_params = (viewpoint, cosines, n_buckets, n_tables)
                if n_candidates <= _SENDING_COST:
                    break
        viewpoint, cosines, n_buckets, n_tables = best_params
        hasher = CrossPolytopeHash.random(dimension, n_buckets, n_tables, probes)
        return cls(
            viewpoint,
            hasher,
            SignSketcher.tuned(dimension, cosines, _SKETCH_MISS_FRACTION * miss),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket for each vector, table and probe; probe 0 is the home bucket."""
        return self.hasher.buckets(_normalise(vectors) - self.viewpoint)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        return self.sketcher.sketch(_normalise(vectors) - self.viewpoint)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _min_cosines(
    unit_vectors: np.ndarray, viewpoint: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each vector's minimum cosine to any neighbour within ``threshold``, after centring on ``viewpoint``."""
    norm = np.linalg.norm(viewpoint)
    dots = (unit_vectors @ viewpoint)[:, None]
    angles = np.arccos(np.clip(dots / (norm or 1), -1, 1))
    other_dots = norm * np.cos(angles + np.linspace(-1, 1, 9) * math.acos(threshold))
    denom_sq = (1 - 2 * dots + norm**2) * (1 - 2 * other_dots + norm**2)
    return np.clip(
        (threshold - dots - other_dots + norm**2)
        / np.sqrt(np.maximum(denom_sq, 1e-12)),
        -1,
        1,
    ).min(axis=1)
