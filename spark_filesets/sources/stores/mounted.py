"""Storage backend for a POSIX directory mounted at the same path on every executor."""

from __future__ import annotations

import errno
import itertools
import os
import stat
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

from spark_filesets.errors import RootError
from spark_filesets.functions.keys import MAX_SEGMENT_BYTES
from spark_filesets.sources.stores.base import (
    CHUNK_BYTES,
    DIRECTORY,
    NAME,
    OBJECT,
    Entry,
    RangedStore,
    Stat,
    Store,
    split_key,
)

_OPEN_DIRECTORY_FLAGS = os.O_RDONLY | os.O_DIRECTORY | os.O_NOFOLLOW
_CREATE_FILE_FLAGS = os.O_WRONLY | os.O_CREAT | os.O_EXCL


class MountedStore(RangedStore):
    """A file system store that never follows symlinks in keys, so no key can escape the root."""

    keeps_times = True

    def __init__(self, path: str | os.PathLike, threads: int = 1) -> None:
        super().__init__(os.path.realpath(path), threads)
        # Tasks only create directories under this one, so a missing mount fails instead of writing to local disk.
        self._anchor = self.uri
        while not os.path.isdir(self._anchor):
            self._anchor = os.path.dirname(self._anchor)

    def exists(self) -> bool:
        return os.path.isdir(self.uri)

    def scan(self, entry: Entry) -> Iterator[Entry]:
        if entry.kind == NAME:
            if metadata := self.find(entry.key):
                yield Entry(OBJECT, entry.key, *metadata)
            return
        stat_budget = entry.n_measured
        with (
            suppress(FileNotFoundError, NotADirectoryError),
            self._directory(entry.key.encode().rpartition(b"/")[0]) as fd,
            os.scandir(fd) as children,
        ):
            for child in children:
                key = self._key(entry.key, os.fsencode(child.name))
                is_file = child.is_file(follow_symlinks=False)
                if is_file and stat_budget > 0:
                    stat_budget -= 1
                    if metadata := _stat_entry(child, key):
                        yield metadata
                elif is_file:
                    yield Entry(NAME, key)
                elif child.is_dir(follow_symlinks=False):
                    yield Entry(DIRECTORY, key + "/")

    def stat(self, key: str) -> Stat | None:
        try:
            with self._parent(key) as (parent_fd, name):
                file_stat = os.stat(name, dir_fd=parent_fd, follow_symlinks=False)
        except FileNotFoundError:
            return None
        _require_regular_file(file_stat, key)
        return Stat(file_stat.st_size, file_stat.st_mtime_ns // 1_000_000)

    def read(
        self, key: str, start: int = 0, length: int | None = None
    ) -> Iterator[bytes]:
        with self._parent(key) as (parent_fd, name):
            fd = os.open(
                name, os.O_RDONLY | os.O_NOFOLLOW | os.O_NONBLOCK, dir_fd=parent_fd
            )
        try:
            file_stat = os.fstat(fd)
            _require_regular_file(file_stat, key)
            end = file_stat.st_size if length is None else start + length
            while start < end and (
                chunk := os.pread(fd, min(end - start, CHUNK_BYTES), start)
            ):
                start += len(chunk)
                yield chunk
        finally:
            os.close(fd)

    def write(
        self, key: str, chunks: Iterable[bytes], mtime_ms: int | None = None
    ) -> int:
        chunks = iter(chunks)
        # Prefetch the first chunk so an unreadable source fails before any directories are created.
        first_chunk = next(chunks, b"")
        with self._parent(key, create=True) as (parent_fd, name):
            staged_name = (
                name if self._writes_drafts else self._temporary_name().encode()
            )
            fd = os.open(staged_name, _CREATE_FILE_FLAGS, 0o666, dir_fd=parent_fd)
            try:
                size = write_and_close(fd, itertools.chain([first_chunk], chunks))
                _publish(parent_fd, staged_name, name, mtime_ms)
            except BaseException:
                with suppress(OSError):
                    os.unlink(staged_name, dir_fd=parent_fd)
                raise
        return size

    def renames_to(self, other: Store) -> bool:
        return (
            isinstance(other, MountedStore)
            and os.stat(self._anchor).st_dev == os.stat(other._anchor).st_dev
        )

    def rename(self, key: str, other: MountedStore, dst_key: str) -> None:
        with (
            self._parent(key) as (parent_fd, name),
            other._parent(dst_key, create=True) as (dst_parent_fd, dst_name),
        ):
            os.replace(name, dst_name, src_dir_fd=parent_fd, dst_dir_fd=dst_parent_fd)

    def start_upload(self, key: str) -> str:
        upload_id = self._temporary_name()
        with self._parent(key, create=True) as (parent_fd, _):
            os.close(os.open(upload_id, _CREATE_FILE_FLAGS, 0o666, dir_fd=parent_fd))
        return upload_id

    def has_upload(self, key: str, upload_id: str) -> bool:
        return self.find(_sibling_key(key, upload_id)) is not None

    def write_range(
        self,
        key: str,
        upload_id: str,
        part_no: int,
        start: int,
        chunks: Iterable[bytes],
    ) -> int:
        with self._parent(key) as (parent_fd, _):
            fd = os.open(upload_id, os.O_WRONLY | os.O_NOFOLLOW, dir_fd=parent_fd)
        with open(fd, "wb") as stream:
            stream.seek(start)
            return sum(map(stream.write, chunks))

    def finish_upload(
        self, key: str, upload_id: str, mtime_ms: int | None = None
    ) -> None:
        with self._parent(key) as (parent_fd, name):
            _publish(parent_fd, upload_id.encode(), name, mtime_ms)

    def abort_upload(self, key: str, upload_id: str) -> None:
        self.remove(_sibling_key(key, upload_id))

    def _key(self, directory: str, name: bytes) -> str:
        try:
            return directory + name.decode()
        except UnicodeDecodeError:
            raise RootError(
                f"the name {name!r} in {self.uri}/{directory} is not UTF-8, so it has no key"
            ) from None

    def _create(self) -> None:
        os.makedirs(self.uri)
        self._anchor = self.uri

    def _unlink(self, key: str) -> None:
        with suppress(FileNotFoundError), self._parent(key) as (parent_fd, name):
            os.unlink(name, dir_fd=parent_fd)

    def _parent(self, key: str, create: bool = False) -> _ParentHandle:
        """Open the key's parent directory as a context manager that yields its descriptor and the key's basename."""
        path = "/".join(split_key(key)).encode()
        if _has_overlong_segment(path):
            raise OSError(errno.ENAMETOOLONG, os.strerror(errno.ENAMETOOLONG), key)
        directory, _, name = path.rpartition(b"/")
        return _ParentHandle(self._open_directory(directory, create), name)

    @contextmanager
    def _directory(self, path: bytes) -> Iterator[int]:
        fd = self._open_directory(path, create=False)
        try:
            yield fd
        finally:
            os.close(fd)

    def _open_directory(self, path: bytes, create: bool) -> int:
        """Open a directory directly, or fall back to walking its segments to create it or detect a path conflict."""
        if not path:
            return self._open_root(create)
        if (fd := _try_open_direct(os.fsencode(self.uri) + b"/" + path)) is not None:
            return fd
        fd = self._open_root(create)
        for segment in path.split(b"/"):
            parent_fd = fd
            try:
                fd = _open_child(parent_fd, segment, create)
            finally:
                os.close(parent_fd)
        return fd

    def _open_root(self, create: bool) -> int:
        try:
            return os.open(self.uri, _OPEN_DIRECTORY_FLAGS)
        except FileNotFoundError as error:
            if not os.path.isdir(self._anchor):
                raise RootError(
                    f"{self.uri} cannot be reached from this executor"
                ) from error
            if not create:
                raise
        os.makedirs(self.uri, exist_ok=True)
        return os.open(self.uri, _OPEN_DIRECTORY_FLAGS)


class _ParentHandle:
    """Context manager for a directory descriptor and basename. Avoids ``contextmanager`` overhead per file access."""

    def __init__(self, fd: int, name: bytes) -> None:
        self._handle, self._name = fd, name

    def __enter__(self) -> tuple[int, bytes]:
        return self._handle, self._name

    def __exit__(self, *exc_info: object) -> None:
        os.close(self._handle)


def write_and_close(fd: int, chunks: Iterable[bytes]) -> int:
    """Write all chunks, close the file and return its size. Using the raw descriptor saves syscalls on small files."""
    size = 0
    try:
        for remaining in map(memoryview, chunks):
            while remaining:
                n_written = os.write(fd, remaining)
                size, remaining = size + n_written, remaining[n_written:]
    finally:
        os.close(fd)
    return size


def _stat_entry(child: os.DirEntry, key: str) -> Entry | None:
    """Stat a file through its parent directory, which must still be open. Return None if it is not a valid object."""
    try:
        file_stat = child.stat(follow_symlinks=False)
    except FileNotFoundError:
        return None
    if not stat.S_ISREG(file_stat.st_mode) or _has_overlong_segment(key.encode()):
        return None
    return Entry(OBJECT, key, file_stat.st_size, file_stat.st_mtime_ns // 1_000_000)


def _has_overlong_segment(path: bytes) -> bool:
    return (
        len(path) > MAX_SEGMENT_BYTES
        and max(map(len, path.split(b"/"))) > MAX_SEGMENT_BYTES
    )


def _sibling_key(key: str, name: str) -> str:
    return "/".join([*split_key(key)[:-1], name])


def _publish(
    parent_fd: int, staged_name: bytes, name: bytes, mtime_ms: int | None
) -> None:
    if mtime_ms is not None:
        os.utime(staged_name, ns=(mtime_ms * 1_000_000,) * 2, dir_fd=parent_fd)
    if staged_name != name:
        os.replace(staged_name, name, src_dir_fd=parent_fd, dst_dir_fd=parent_fd)


def _try_open_direct(path: bytes) -> int | None:
    """Open a directory by its full path. Return None unless Linux's ``/proc`` confirms the path has no symlinks."""
    try:
        fd = os.open(path, _OPEN_DIRECTORY_FLAGS)
    except OSError:
        return None
    try:
        if os.readlink(b"/proc/self/fd/%d" % fd) == path:
            return fd
    except OSError:
        pass
    os.close(fd)
    return None


def _open_child(parent_fd: int, name: bytes, create: bool) -> int:
    try:
        return os.open(name, _OPEN_DIRECTORY_FLAGS, dir_fd=parent_fd)
    except FileNotFoundError:
        if not create:
            raise
    with suppress(FileExistsError):
        os.mkdir(name, dir_fd=parent_fd)
    return os.open(name, _OPEN_DIRECTORY_FLAGS, dir_fd=parent_fd)


def _require_regular_file(file_stat: os.stat_result, key: str) -> None:
    if not stat.S_ISREG(file_stat.st_mode):
        raise OSError(
            errno.EISDIR if stat.S_ISDIR(file_stat.st_mode) else errno.EINVAL,
            "not a regular file",
            key,
        )
