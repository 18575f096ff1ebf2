"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is rotated by three passes of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed axis. Each table concatenates several such hashes. A vector probes its primary bucket and the next closest
buckets. Only elementwise arithmetic is used, so hashes are deterministic across batches and tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from spark_filesets.llm.vectors import l2_norms

_PASSES = 3
_TRIAL_PAIRS = 2000
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeHash:
    signs: np.ndarray  # shape: (pass, padded dimension, table, polytope)
    axes: tuple[int, ...]  # number of rotated axes used by each polytope in a table
    probes: int

    @classmethod
    def random(
        cls, dimension: int, n_buckets: int, n_tables: int, n_probes: int, seed: int = 0
    ) -> CrossPolytopeHash:
        """Create tables with at least ``n_buckets`` buckets each; the last polytope uses only the axes needed."""
        padded_dim = padded_dimension(dimension)
        axes = [padded_dim]
        while (capacity := math.prod(2 * n for n in axes)) < max(n_buckets, n_probes):
            axes.append(
                min(padded_dim, math.ceil(max(n_buckets, n_probes) / capacity / 2))
            )
        return cls(
            random_signs(dimension, n_tables, len(axes), seed), tuple(axes), n_probes
        )

    def tables_needed(self, cosines: np.ndarray, max_miss_rate: float) -> int:
        """Estimate by simulation the table count that misses at most ``max_miss_rate`` of pairs at ``cosines``."""
        base, orthogonal = np.random.default_rng(1).normal(
            size=(2, _TRIAL_PAIRS, self.signs.shape[1])
        )
        base /= l2_norms(base)[:, None]
        orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= l2_norms(orthogonal)[:, None]
        a = self.buckets(base)
        cosine_grid = np.unique(np.linspace(min(cosines), max(cosines), 5).round(6))
        collision_probs = []
        for cosine in cosine_grid:
            b = self.buckets(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
            collisions = ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=2)
            collision_probs.append((collisions.sum() + 1) / (collisions.size + 2))
        miss_probs = 1 - np.exp(
            np.interp(cosines, cosine_grid, np.log(collision_probs))
        )
        return next(
            n_tables
            for n_tables in itertools.count(1)
            if np.mean(miss_probs**n_tables) <= max_miss_rate
        )

    def crowding(self, vectors: np.ndarray) -> float:
        """Estimate from a sample the fraction of vectors whose primary bucket is hit by one probe of another."""
        buckets = self.buckets(vectors)
        primary_buckets = np.sort(buckets[:, :, 0], axis=None)
        n_collisions = (
            np.searchsorted(primary_buckets, buckets, "right")
            - np.searchsorted(primary_buckets, buckets)
        ).sum() - primary_buckets.size
        return max(n_collisions / buckets.size / len(vectors), 1 / self.n_buckets)

    @property
    def n_buckets(self) -> int:
        """Number of buckets per table. Bucket ids for table ``t`` start at ``t * n_buckets``."""
        return math.prod(2 * n for n in self.axes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vector, table, probe); probe 0 is the primary bucket."""
        return apply_in_batches(self._probe, vectors, self.signs)

    def _probe(self, vectors: np.ndarray) -> np.ndarray:
        """Beam search over polytopes for the axis combinations with the least squared gap to the top projections."""
        rotated = rotate(vectors, self.signs)
        n, n_tables = rotated.shape[:2]
        buckets = np.tile(np.arange(n_tables)[:, None], (n, 1, 1))
        costs = np.zeros((n, n_tables, 1), np.float32)
        for polytope, n_axes in enumerate(self.axes):
            projections = rotated[:, :, polytope, :n_axes]
            projections = np.concatenate([projections, -projections], axis=2)
            vertices = np.argsort(-projections, axis=2, kind="stable")[
                :, :, : self.probes
            ]
            top_projections = np.take_along_axis(projections, vertices, axis=2)
            costs = (
                costs[..., None]
                + np.square(top_projections[:, :, :1] - top_projections)[:, :, None]
            ).reshape(n, n_tables, -1)
            buckets = (buckets[..., None] * 2 * n_axes + vertices[:, :, None]).reshape(
                n, n_tables, -1
            )
            best = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
            buckets = np.take_along_axis(buckets, best, axis=2)
            costs = np.take_along_axis(costs, best, axis=2)
        return buckets


def padded_dimension(dimension: int) -> int:
    return max(1 << (dimension - 1).bit_length(), 32)


def random_signs(
    dimension: int, n_tables: int, n_polytopes: int, seed: int
) -> np.ndarray:
    """Generate the random signs that define the rotation for each table and polytope."""
    shape = _PASSES, padded_dimension(dimension), n_tables, n_polytopes
    return np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply every rotation to each vector, returning shape (vector, table, polytope, padded dimension)."""
    padded_dim = signs.shape[1]
    rotated = np.zeros((*signs.shape[1:], len(vectors)), np.float32)
    rotated[: vectors.shape[1]] = vectors.T[:, None, None]
    for pass_signs in signs:
        rotated *= pass_signs[..., None] * np.float32(padded_dim**-0.5)
        for level in range(padded_dim.bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return rotated.transpose(3, 1, 2, 0)


def apply_in_batches(
    func: Callable[[np.ndarray], np.ndarray], vectors: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to ``vectors`` in batches sized to limit the memory used by rotating them with ``signs``."""
    batch_size = max(_VALUES_PER_BATCH // signs[0].size, 1)
    return np.concatenate(
        [
            func(vectors[start : start + batch_size])
            for start in range(0, len(vectors), batch_size)
        ]
    )
