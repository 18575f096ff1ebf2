"""Filter keys and prune directories by prefix and glob patterns during a listing."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence

from spark_filesets.functions import globs
from spark_filesets.sources.stores.base import (
    NAME,
    OBJECT,
    TEMP_FILE_PATTERN,
    Entry,
    Store,
)

_TEMP_FILE_RE = re.compile(TEMP_FILE_PATTERN)


class Scope:
    """A filter for keys that match an ``include`` glob (if any are given) and no ``exclude`` glob.

    Unless ``open_all`` is set, a directory is pruned if no include glob can match below it, or if an exclude glob
    ending in ``**`` covers it. Files are filtered by name before any ``stat`` call. Temporary files from incomplete
    writes are included in every visited directory, because their names do not identify their target key.
    """

    def __init__(
        self,
        include: Sequence[str] = (),
        exclude: Sequence[str] = (),
        *,
        open_all: bool = False,
    ) -> None:
        if isinstance(include, str) or isinstance(exclude, str):
            raise TypeError("include and exclude take lists of globs")
        self._is_whole, include = not (include or exclude), include or ["**"]
        self._included = _compile_alternation(map(globs.key_pattern, include))
        self._excluded = _compile_alternation(map(globs.key_pattern, exclude))
        if open_all:
            include, exclude = ["**"], []
        self._literal_starts = {globs.literal_texts(glob)[0] for glob in include}
        self._reached = _compile_alternation(map(globs.directory_pattern, include))
        self._covered = _compile_alternation(
            map(globs.key_pattern, filter(globs.is_open_ended, exclude))
        )

    def starts(self, store: Store, prefix: str = "") -> list[Entry]:
        """Return non-overlapping start entries for listing ``prefix``, as deep in the tree as the globs allow."""
        compatible = (
            start
            for start in self._literal_starts
            if start.startswith(prefix) or prefix.startswith(start)
        )
        entries = {
            entry
            for start in compatible
            for entry in store.starts(max(start, prefix, key=len))
        }
        outermost = []
        for entry in sorted(filter(self.admits, entries), key=lambda entry: entry.key):
            if not (outermost and entry.key.startswith(outermost[-1].key)):
                outermost.append(entry)
        return outermost

    def scan(self, store: Store, entry: Entry, stat_limit: int = 0) -> Iterator[Entry]:
        """Scan one entry in the store and filter out results that are not in scope.

        Without globs nothing is filtered, so sizes are fetched eagerly for up to ``stat_limit`` files.
        """
        if self._is_whole:
            return store.scan(
                entry._replace(n_measured=stat_limit) if stat_limit else entry
            )
        return filter(self.admits, store.scan(entry))

    def admits(self, entry: Entry) -> bool:
        """Return whether an entry is, or may contain, a key in scope."""
        if entry.kind in (NAME, OBJECT):
            is_selected = self._included.fullmatch(
                entry.key
            ) and not self._excluded.fullmatch(entry.key)
            return bool(
                is_selected or _TEMP_FILE_RE.fullmatch(entry.key.rpartition("/")[2])
            )
        # Every key in a range starts with the common prefix of its bounds.
        common_prefix = (
            os.path.commonprefix([entry.after, entry.until])
            if entry.after and entry.until
            else entry.key
        )
        directory = common_prefix[: common_prefix.rfind("/") + 1]
        return bool(self._reached.fullmatch(directory)) and not self._covered.fullmatch(
            directory
        )


def _compile_alternation(patterns: Iterable[str]) -> re.Pattern:
    return re.compile(
        "|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)", re.DOTALL
    )
