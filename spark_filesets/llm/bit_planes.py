"""Exact inner products of integer vectors using lookup tables (the Method of Four Russians).

One operand is split into bit planes, each packed at eight dimensions per byte. The other has one lookup table per
group of eight dimensions, holding all 256 subset sums. Each byte indexes a table to get its plane's partial product
for many vectors at once, and the planes are combined with shifts and additions.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 8


def pack_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack integer rows into two's complement bit planes, as bytes indexed ``[plane, group, row]``, sign plane first.

    The dimension must be a multiple of eight. Only as many planes as the largest component needs are returned.
    """
    n_bits = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length()
    planes = [
        np.packbits((vectors >> bit & 1).astype(np.uint8), 1, "little").T
        for bit in range(n_bits, -1, -1)
    ]
    return np.ascontiguousarray(planes)


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """Build subset-sum tables ``[group, byte, row]`` for integer rows, in the smallest dtype fitting a plane's sum."""
    dtype = _smallest_int_dtype(int(np.abs(vectors).sum(axis=1).max(initial=0)))
    groups = vectors.T.reshape(-1, GROUP_SIZE, len(vectors)).astype(dtype)
    tables = np.zeros((len(groups), 1 << GROUP_SIZE, len(vectors)), dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit, None]
    return tables


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return the inner products, indexed ``[table row, plane row]``. Results are exact if they fit in 64 bits."""
    shape = planes.shape[2], tables.shape[2]
    products = np.zeros(
        shape, _smallest_int_dtype(np.iinfo(tables.dtype).max << len(planes))
    )
    for plane_index, plane in enumerate(planes):
        plane_sum = np.zeros(shape, tables.dtype)
        for table, bitmasks in zip(tables, plane):
            plane_sum += table.take(bitmasks, axis=0)
        products <<= 1
        products += plane_sum if plane_index else -plane_sum
    return np.ascontiguousarray(products.T)


def _smallest_int_dtype(magnitude: int) -> type[np.signedinteger]:
    return next(
        (dtype for dtype in (np.int16, np.int32) if magnitude <= np.iinfo(dtype).max),
        np.int64,
    )
