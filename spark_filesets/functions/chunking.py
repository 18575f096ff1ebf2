"""Content-defined chunking. Cut points depend only on nearby bytes, so an edit does not affect distant ones."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np

_WINDOW = 32
_SLICE_BYTES = 1 << 16
_MAX_CHUNK_FACTOR = 3
# Gear table: a fixed random word per byte value. For each byte, the rolling hash shifts one bit and adds its word.
_GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def mean_chunk_bytes(size: int) -> int:
    """Return a mean chunk size near ``sqrt(size)``, balancing chunk count against the bytes transferred per edit."""
    return min(max(2 << (size.bit_length() - 1) // 2, 512), 1 << 16) if size else 512


def chunk_spans(content: bytes, mean_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` offsets of chunks that cover ``content``, each at most ``3 * mean_size`` bytes.

    A longer span with no cut point, such as a repeated line, is split into fixed-size chunks twice: once from its
    start and once from its end. On each side of an edit within the span, only one of the two splits is misaligned.
    Two inputs therefore share chunks covering their common prefix except for at most ``3 * mean_size`` bytes, and
    their common suffix except for at most that amount plus ``mean_size / 4`` bytes and one hash window.
    """
    max_size = _MAX_CHUNK_FACTOR * mean_size
    for start, stop in itertools.pairwise(
        [0, *_find_cut_points(content, mean_size), len(content)]
    ):
        yield from (
            (begin, min(begin + max_size, stop))
            for begin in range(start, stop, max_size)
        )
        if stop - start > max_size and (stop - start) % max_size:
            yield from (
                (max(end - max_size, start), end)
                for end in range(stop, start, -max_size)
            )


def _find_cut_points(content: bytes, mean_size: int) -> Iterator[int]:
    """Yield end offsets of windows that hash below the threshold, skipping any too close to the previous candidate."""
    byte_values = np.frombuffer(content, np.uint8)
    prev_candidate = 0
    for start in range(0, len(byte_values), _SLICE_BYTES):
        overlap = min(start, _WINDOW)
        hashes = _GEAR.take(byte_values[start - overlap : start + _SLICE_BYTES])
        for width in (1, 2, 4, 8, 16):
            hashes[width:] += hashes[:-width] << width
        candidates = (
            np.flatnonzero(hashes[overlap:] < (1 << 32) // mean_size) + start + 1
        )
        if len(candidates):
            yield from candidates[
                np.diff(candidates, prepend=prev_candidate) > mean_size // 4
            ].tolist()
            prev_candidate = candidates[-1]
