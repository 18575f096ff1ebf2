"""Common interface for single-object operations across storage backends."""

from __future__ import annotations

import copy
import errno
import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple, Self

from spark_filesets.errors import RemovalRefusedError
from spark_filesets.functions.keys import MAX_SEGMENT_BYTES

CHUNK_BYTES = 4 << 20
MAX_OBJECT_BYTES = 64 << 20

# Listing entry kinds. Every kind except OBJECT represents pending listing work.
OBJECT = "object"
NAME = "name"
DIRECTORY = "directory"
RANGE = "range"

# Temporary file names contain the writer's run ID followed by a random suffix.
TEMP_FILE_PATTERN = r"\.filesets-([0-9a-f]{12})-[0-9a-f]{16}\.part"
_RUN_ID = secrets.token_hex(6)

_NOT_AN_OBJECT_ERRNOS = {
    errno.EISDIR,
    errno.ENOTDIR,
    errno.ELOOP,
    errno.ENAMETOOLONG,
    errno.EINVAL,
}
_INVALID_SEGMENTS = frozenset(["", ".", ".."])


class Stat(NamedTuple):
    size: int
    mtime_ms: int


class Entry(NamedTuple):
    """A listing entry: an object, a file name without metadata, a directory, or a key range within a directory.

    ``n_measured`` is the number of files in a directory to stat eagerly and return as OBJECT instead of NAME entries.
    """

    kind: str
    key: str
    size: int | None = None
    mtime_ms: int | None = None
    after: str | None = None
    until: str | None = None
    n_measured: int = 0


class Store(ABC):
    """A storage root and the objects under it. Per-object failures always raise ``OSError``."""

    keeps_times = False
    # Whether a read returns one consistent version of an object, even during a concurrent overwrite.
    reads_one_version = False

    def __init__(self, uri: str, threads: int) -> None:
        self.uri = uri
        self.threads = threads
        self.run = _RUN_ID
        self._made_by_this_run = False
        self._writes_drafts = False

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.uri!r})"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the root exists."""

    @abstractmethod
    def scan(self, entry: Entry) -> Iterator[Entry]:
        """Expand a pending listing entry by one step, yielding objects and further pending entries."""

    @abstractmethod
    def stat(self, key: str) -> Stat | None:
        """Return the object's metadata, or None if it is missing. Raise if the key cannot hold an object."""

    @abstractmethod
    def read(
        self, key: str, start: int = 0, length: int | None = None
    ) -> Iterator[bytes]:
        """Stream the stored bytes in bounded chunks, without decoding or decompressing them."""

    @abstractmethod
    def write(
        self, key: str, chunks: Iterable[bytes], mtime_ms: int | None = None
    ) -> int:
        """Atomically create or replace an object and return its size."""

    @abstractmethod
    def _create(self) -> None:
        """Create the root."""

    @abstractmethod
    def _unlink(self, key: str) -> None:
        """Delete an object if it exists."""

    def starts(self, prefix: str) -> list[Entry]:
        """Return the initial entries for listing a prefix, or an empty list if no valid key can match it."""
        *parent_segments, _ = prefix.split("/")
        if all(
            _is_valid_segment(part) and len(part.encode()) <= MAX_SEGMENT_BYTES
            for part in parent_segments
        ):
            return [Entry(DIRECTORY, "".join(f"{part}/" for part in parent_segments))]
        return []

    def find(self, key: str) -> Stat | None:
        """Return the object's metadata, or None if the key is missing or is not an object."""
        try:
            return self.stat(key)
        except OSError as error:
            if error.errno in _NOT_AN_OBJECT_ERRNOS:
                return None
            raise

    def is_blocked(self, key: str) -> bool:
        """Return whether the key is a directory or one of its parents is a file."""
        try:
            self.stat(key)
        except (IsADirectoryError, NotADirectoryError):
            return True
        return False

    def describe(self, key: str) -> Stat:
        """Return the object's metadata, raising ``FileNotFoundError`` if it is missing."""
        metadata = self.stat(key)
        if metadata is None:
            raise FileNotFoundError(errno.ENOENT, "no such object", key)
        return metadata

    def read_all(self, key: str, max_bytes: int = MAX_OBJECT_BYTES) -> bytes:
        """Read a whole object into memory, raising if it exceeds ``max_bytes``."""
        content = bytearray()
        for chunk in self.read(key):
            content += chunk
            if len(content) > max_bytes:
                raise OSError(errno.EFBIG, f"larger than {max_bytes} bytes", key)
        return bytes(content)

    def copy_from(
        self, source: Store, key: str, dst_key: str, keep_time: bool = False
    ) -> int:
        """Copy an object's current version into this root and return its size. The source must not change mid-copy."""
        keep_time = keep_time and self.keeps_times
        if source.reads_one_version and not keep_time:
            return self.write(dst_key, source.read(key))
        src_stat = source.describe(key)

        def read_and_verify() -> Iterator[bytes]:
            yield from source.read(key)
            source.require_unchanged(key, src_stat)

        return self.write(
            dst_key, read_and_verify(), src_stat.mtime_ms if keep_time else None
        )

    def require_unchanged(self, key: str, expected_stat: Stat) -> None:
        if self.stat(key) != expected_stat:
            raise OSError(errno.ESTALE, "the source changed during the copy", key)

    def renames_to(self, other: Store) -> bool:
        """Return whether :meth:`rename` can atomically move an object to ``other``."""
        return False

    def rename(self, key: str, other: Store, dst_key: str) -> None:
        raise OSError(errno.EXDEV, "this storage has no atomic rename", key)

    def holds(self, uri: str) -> bool:
        """Return whether ``uri`` is this root or a path under it."""
        return f"{uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def make_staging_root(self) -> Self:
        root = copy.copy(self)
        root.uri = f"{self.uri.rstrip('/')}/staging-{secrets.token_hex(8)}"
        root._create()
        root._made_by_this_run = True
        return root

    def for_drafts(self) -> Self:
        """Return a copy of this store for writing new keys that are not read until the writer commits them.

        These writes skip the temporary file, so a killed writer may leave a partial file at its key.
        """
        root = copy.copy(self)
        root._writes_drafts = True
        return root

    def may_remove(self, key: str) -> bool:
        """Return whether the file is in one of this run's staging roots or is one of its temporary files."""
        if self._made_by_this_run:
            return True
        temp_match = re.fullmatch(TEMP_FILE_PATTERN, key.rpartition("/")[2])
        return temp_match is not None and temp_match[1] == self.run

    def require_removable(self) -> None:
        if not self._made_by_this_run:
            raise RemovalRefusedError(
                f"{self.uri} is not a staging root of this run, so nothing is removed from it;"
                " a dry run saves the checked list of removals"
            )

    def remove(self, key: str) -> None:
        if not self.may_remove(key):
            self.require_removable()
        self._unlink(key)

    def receipt(self, key: str) -> str | None:
        """Return an ownership token for a file this run created, valid only in this run and until the file changes."""
        metadata = self.find(key)
        return metadata and f"{self.run}:{metadata.size}:{metadata.mtime_ms}"

    def take_back(self, key: str, token: str | None) -> None:
        """Delete a file if this run owns it, according to :meth:`may_remove` or a valid :meth:`receipt` token."""
        current_token = self.receipt(key)
        if current_token and (self.may_remove(key) or current_token == token):
            self._unlink(key)

    def _temporary_name(self) -> str:
        return f".filesets-{self.run}-{secrets.token_hex(8)}.part"


class RangedStore(Store):
    """A store with multipart uploads, where each task writes its own byte range of the same object."""

    @abstractmethod
    def start_upload(self, key: str) -> str:
        """Start a multipart upload and return its ID. The object is not visible until the upload completes."""

    @abstractmethod
    def has_upload(self, key: str, upload_id: str) -> bool:
        """Return whether a previously started upload can be resumed."""

    @abstractmethod
    def write_range(
        self,
        key: str,
        upload_id: str,
        part_no: int,
        start: int,
        chunks: Iterable[bytes],
    ) -> int:
        """Write one part, numbered from 1, and return its length. The write is idempotent."""

    @abstractmethod
    def finish_upload(
        self, key: str, upload_id: str, mtime_ms: int | None = None
    ) -> None:
        """Make the object visible, or raise ``FileNotFoundError`` if the upload no longer exists."""

    @abstractmethod
    def abort_upload(self, key: str, upload_id: str) -> None:
        """Abort an upload started by this run and discard its parts, if it still exists."""

    def copy_range(
        self,
        key: str,
        upload_id: str,
        part_no: int,
        source: Store,
        src_key: str,
        start: int,
        length: int,
    ) -> int:
        """Copy ``length`` bytes of another object to the same offset in an upload and return the number copied."""
        return self.write_range(
            key, upload_id, part_no, start, source.read(src_key, start, length)
        )


def split_key(key: str | None) -> list[str]:
    """Split a key into segments, rejecting keys that could escape the root."""
    parts = (key or "").split("/")
    if not _INVALID_SEGMENTS.isdisjoint(parts) or "\0" in key:
        raise OSError(errno.EINVAL, "not a valid key", key)
    return parts


def _is_valid_segment(segment: str) -> bool:
    return segment not in _INVALID_SEGMENTS and "\0" not in segment


def read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes."""
    while length > 0 and (chunk := stream.read(min(length, CHUNK_BYTES))):
        length -= len(chunk)
        yield chunk
