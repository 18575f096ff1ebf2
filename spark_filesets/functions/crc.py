"""Cyclic redundancy checks using polynomial arithmetic over GF(2), so that per-part CRCs can be combined.

The CRC of two concatenated parts A and B is crc(A) * x^(8 * len(B)) + crc(B). Once each part's CRC has been shifted
by the number of bytes that follow it, the file's CRC is the XOR of the results, in any order.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_WORD_BYTES = 8


@dataclass(frozen=True)
class Crc:
    """A reflected CRC with an all-ones initial value and final XOR. The most significant bit represents x^0."""

    width: int
    polynomial: int
    compiled: Callable[[bytes, int], int] | None = None

    def of(self, chunk: bytes, prev_crc: int = 0) -> int:
        """Return the CRC of ``chunk``, optionally continuing from ``prev_crc``, the CRC of the preceding bytes."""
        return (self.compiled or self._extended)(chunk, prev_crc)

    def shifted(self, crc: int, n_bytes: int) -> int:
        """Return a part's contribution to the file's CRC, given its own ``crc`` and the ``n_bytes`` that follow it."""
        for bit in range(n_bytes.bit_length()):
            if n_bytes >> bit & 1:
                crc = self._product(crc, self._power(bit))
        return crc

    def _extended(self, chunk: bytes, crc: int) -> int:
        """Update ``crc`` with ``chunk`` by vectorised folding of leading words into trailing ones until one remains."""
        mask = (1 << self.width) - 1
        words = np.frombuffer(
            bytearray(_WORD_BYTES - len(chunk) % _WORD_BYTES) + chunk, "<u8"
        )
        while len(words) > 1:
            distance = 1 << (len(words) - 1).bit_length() - 1
            words[distance:] ^= self._shifted_words(words[:-distance], distance)
            words = words[-distance:]
        return (
            int(self._shifted_words(words, 1)[0])
            ^ self.shifted(crc ^ mask, len(chunk))
            ^ mask
        )

    def _shifted_words(self, words: np.ndarray, distance: int) -> np.ndarray:
        byte_columns = words.view(np.uint8).reshape(-1, _WORD_BYTES).T
        return functools.reduce(
            np.bitwise_xor, map(np.take, self._tables(distance), byte_columns)
        )

    @functools.cache
    def _tables(self, distance: int) -> np.ndarray:
        """Build lookup tables, indexed by byte position and value, for shifting a word by ``distance`` words."""
        tables = np.zeros((_WORD_BYTES, 256), "<u8")
        for byte_index, table in enumerate(tables):
            factor = self.shifted(
                1 << self.width - 1, _WORD_BYTES * distance - byte_index
            )
            for bit in range(8):
                table[1 << bit : 2 << bit] = table[: 1 << bit] ^ np.uint64(
                    self._product(1 << bit, factor)
                )
        return tables

    @functools.cache
    def _power(self, bit: int) -> int:
        """Return the multiplier that shifts a CRC by 2^bit bytes."""
        return (
            self._product(self._power(bit - 1), self._power(bit - 1))
            if bit
            else 1 << self.width - 9
        )

    def _product(self, left: int, right: int) -> int:
        product = 0
        for bit in reversed(range(self.width)):
            if left >> bit & 1:
                product ^= right
            right = right >> 1 ^ (self.polynomial if right & 1 else 0)
        return product


# Generator polynomials for gzip's CRC-32 and the two CRCs that object stores commonly report.
CRCS = {
    "crc32": Crc(32, 0xEDB88320, zlib.crc32),
    "crc32c": Crc(32, 0x82F63B78),
    "crc64nvme": Crc(64, 0x9A6C9329AC4BC9B5),
}
