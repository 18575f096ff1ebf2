"""Set operations on posting lists (sorted arrays of distinct ids) using galloping search."""

from __future__ import annotations

import numpy as np


def union(*posting_lists: np.ndarray) -> np.ndarray:
    """Return the union of the posting lists, merging from longest to shortest with galloping search."""
    merged, *shorter_lists = sorted(posting_lists, key=len, reverse=True)
    for ids in shorter_lists:
        positions, is_new = _galloping_search(ids, merged)
        merged = np.insert(merged, positions[is_new], ids[is_new])
    return merged


def difference(ids: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the ``ids`` that are not in any of ``others``."""
    for other in others:
        ids = ids[_galloping_search(ids, other)[1]]
    return ids


def _galloping_search(
    ids: np.ndarray, postings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's left insertion index in ``postings`` and a mask of the ids missing from it.

    Each search starts from the position of an earlier id. Searches for the ids midway between those already located
    are independent, so they are vectorised.
    """
    positions = np.zeros(len(ids), np.int64)
    if not (len(ids) and len(postings)):
        return positions, np.ones(len(ids), bool)
    positions[:1] = _gallop(ids[:1], postings, positions[:1])
    for level in reversed(range((len(ids) - 1).bit_length())):
        offset = 1 << level
        positions[offset :: 2 * offset] = _gallop(
            ids[offset :: 2 * offset], postings, positions[: -offset : 2 * offset]
        )
    return positions, postings.take(positions, mode="clip") != ids


def _gallop(ids: np.ndarray, postings: np.ndarray, cursors: np.ndarray) -> np.ndarray:
    """Advance each cursor past all entries smaller than its id, using exponential then binary search."""

    def can_advance(stride: int) -> np.ndarray:
        probes = cursors + (stride - 1)
        return (probes < len(postings)) & (postings.take(probes, mode="clip") < ids)

    stride = 1
    while (advance_mask := can_advance(stride)).any():
        cursors = cursors + stride * advance_mask
        stride *= 2
    while stride := stride // 2:
        cursors = cursors + stride * can_advance(stride)
    return cursors
