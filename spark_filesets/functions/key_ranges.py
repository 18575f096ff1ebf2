"""Key sets represented as ranges in UTF-8 byte order, matching Spark's string ordering."""

from __future__ import annotations

import operator
import os
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_KEY_UPPER_BOUND = b"\xff"


@dataclass(frozen=True)
class KeyRanges:
    """Half-open key ranges whose sorted ``edges`` alternate between start and end. Supports ``&``, ``|`` and ``~``."""

    edges: tuple[bytes, ...] = ()

    @classmethod
    def starting_with(cls, prefix: str) -> KeyRanges:
        return cls((prefix.encode(), prefix.encode() + _KEY_UPPER_BOUND))

    @classmethod
    def at_least(cls, key: str) -> KeyRanges:
        return cls((key.encode(), _KEY_UPPER_BOUND))

    @classmethod
    def above(cls, key: str) -> KeyRanges:
        return cls.at_least(key + "\0")

    @classmethod
    def among(cls, keys: Iterable[str]) -> KeyRanges:
        starts = {key.encode() for key in keys}
        return cls(tuple(sorted(starts ^ {start + b"\0" for start in starts})))

    def __and__(self, other: KeyRanges) -> KeyRanges:
        return self._combined(other, operator.and_)

    def __or__(self, other: KeyRanges) -> KeyRanges:
        return self._combined(other, operator.or_)

    def __invert__(self) -> KeyRanges:
        return self._combined(KeyRanges.starting_with(""), operator.xor)

    def meets(self, other: KeyRanges) -> bool:
        """Return whether the sets overlap, using one binary search per range in ``other``."""
        for start, end in zip(other.edges[::2], other.edges[1::2]):
            index = bisect_right(self.edges, start)
            if index % 2 or (index < len(self.edges) and self.edges[index] < end):
                return True
        return False

    def common_prefix(self) -> str:
        return os.path.commonprefix(self.edges or [b""]).decode(errors="ignore")

    def _combined(self, other: KeyRanges, op: Callable[[int, int], int]) -> KeyRanges:
        edges = []
        for edge in sorted({*self.edges, *other.edges}):
            if (
                op(
                    bisect_right(self.edges, edge) % 2,
                    bisect_right(other.edges, edge) % 2,
                )
                != len(edges) % 2
            ):
                edges.append(edge)
        return KeyRanges(tuple(edges))
