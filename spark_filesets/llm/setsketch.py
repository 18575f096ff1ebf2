"""SetSketch (Ertl, 2021): registers store the minima of exponential hashes, quantized to a geometric grid.

Register ``i`` of a set is ``floor(1 - log_b(x))``, where ``x`` is the minimum of its elements' exponentially
distributed values for ``i``. The sketch of a union is the register-wise maximum, and two sets agree in a
register with a probability of at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from spark_filesets.llm.words import GOLDEN_GAMMA, RaggedArray, mix64

NUM_REGISTERS = 256

# The base and rate that the paper gives for 16-bit registers.
_BASE = 1.001
_RATE = 20.0

_POINTS_PER_BATCH = 1 << 16
_JACCARD_GRID = np.linspace(0, 1, 41)


def sketch(sets: RaggedArray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Large sets are sketched in batches and merged."""
    registers = np.zeros((len(sets.sizes), NUM_REGISTERS), np.uint16)
    set_ids = sets.owners
    point_offsets = np.arange(len(set_ids)) + NUM_REGISTERS * set_ids
    for batch in np.split(
        np.arange(len(set_ids)),
        np.flatnonzero(np.diff(point_offsets // _POINTS_PER_BATCH)) + 1,
    ):
        if len(batch):
            rows = slice(set_ids[batch[0]], set_ids[batch[-1]] + 1)
            registers[rows] = merge(
                registers[rows],
                _sketch_batch(sets.values[batch], set_ids[batch] - rows.start),
            )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the registers of the union of two sets."""
    return np.maximum(left, right)


def _sketch_batch(elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Sketch a batch by hashing each element to ascending, exponentially spaced points in random registers.

    The points form a Poisson process, so the first points per register are independent and exponential. An element
    is dropped once its latest point exceeds all minima of its set, which in a large set happens after one point.
    """
    minima = np.full((set_ids[-1] + 1, NUM_REGISTERS), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_new = max(1, n_drawn // 2)
        draws = mix64(
            elements
            + GOLDEN_GAMMA
            * np.arange(n_drawn + 1, n_drawn + n_new + 1, dtype=np.uint64)[:, None]
        )
        points = -np.log(((draws >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
        points[0] += last_points
        for row in range(1, n_new):
            points[row] += points[row - 1]
        register_indices = set_ids * NUM_REGISTERS + (
            draws % np.uint64(NUM_REGISTERS)
        ).view(np.int64)
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn = n_drawn + n_new
    levels = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(np.uint16).max).astype(np.uint16)


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
    widths = (
        width
        for width in range(1, NUM_REGISTERS + 1)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= max_miss_rate
    )
    return max(widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash the band index and register values for each band of ``width`` registers in each sketch."""
    n_bands = NUM_REGISTERS // width
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + registers[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of each pair of sketches from the joint likelihood of their registers.

    Returns the maximum likelihood estimate on a 40-step grid, and the evidence that the true similarity is below
    ``threshold``: the log-likelihood ratio of the estimate to the most likely value at or above ``threshold``.
    """
    n_greater = (left > right).sum(axis=1)[:, None]
    n_less = (left < right).sum(axis=1)[:, None]
    u = (left_sizes / (left_sizes + right_sizes))[:, None]
    v = 1 - u
    max_similarity = np.minimum(u / v, v / u)
    similarity = np.hstack(
        [max_similarity * _JACCARD_GRID, np.minimum(max_similarity, threshold)]
    )
    p_greater = _prob_register_greater(u - v * similarity)
    p_less = _prob_register_greater(v - u * similarity)
    log_likelihood = n_greater * _log(p_greater) + n_less * _log(p_less)
    log_likelihood += (NUM_REGISTERS - n_greater - n_less) * _log(
        1 - p_greater - p_less
    )
    estimates = np.take_along_axis(
        similarity, log_likelihood.argmax(axis=1)[:, None], axis=1
    )[:, 0]
    return estimates, np.where(
        estimates < threshold, log_likelihood.max(axis=1) - log_likelihood[:, -1], 0
    )


def _prob_register_greater(fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register when ``fraction`` of the union is unique to it."""
    return -np.log1p(-fraction * (_BASE - 1) / _BASE) / np.log(_BASE)


def _log(probs: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probs, 1e-12))
