"""Storage backend for file systems that PyArrow can access by URI, such as HDFS."""

from __future__ import annotations

import errno
import functools
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import suppress

from pyarrow import fs

from spark_filesets.sources.stores.base import (
    DIRECTORY,
    OBJECT,
    Entry,
    Stat,
    Store,
    read_chunks,
    split_key,
)

_ATOMIC_RENAME_FILESYSTEMS = ("local", "hdfs")


@functools.lru_cache(maxsize=32)
def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


class ArrowStore(Store):
    """A PyArrow-backed store. Only the root is parsed as a URI; keys are appended to its path literally.

    PyArrow returns a directory listing all at once, so it must fit in a task's memory. PyArrow also
    follows symbolic links, which is why mounted directories use a separate store.
    """

    def __init__(self, uri: str, threads: int = 8) -> None:
        super().__init__(uri.rstrip("/"), threads)

    @property
    def _filesystem(self) -> fs.FileSystem:
        return _connect(self.uri)[0]

    @property
    def _base(self) -> str:
        return _connect(self.uri)[1]

    def exists(self) -> bool:
        return self._filesystem.get_file_info(self._base).type == fs.FileType.Directory

    def scan(self, entry: Entry) -> Iterator[Entry]:
        directory = f"{self._base}/{entry.key}".rstrip("/")
        if self._filesystem.get_file_info(directory).type != fs.FileType.Directory:
            return
        for child in self._filesystem.get_file_info(fs.FileSelector(directory)):
            if child.type == fs.FileType.File:
                yield Entry(
                    OBJECT,
                    entry.key + child.base_name,
                    child.size,
                    child.mtime_ns // 1_000_000,
                )
            elif child.type == fs.FileType.Directory:
                yield Entry(DIRECTORY, f"{entry.key}{child.base_name}/")

    def stat(self, key: str) -> Stat | None:
        file_info = self._filesystem.get_file_info(self._path(key))
        if file_info.type == fs.FileType.NotFound:
            return None
        if file_info.type != fs.FileType.File:
            raise OSError(errno.EISDIR, "not a regular file", key)
        return Stat(file_info.size, file_info.mtime_ns // 1_000_000)

    def read(
        self, key: str, start: int = 0, length: int | None = None
    ) -> Iterator[bytes]:
        with self._filesystem.open_input_file(self._path(key)) as stream:
            stream.seek(min(start, stream.size()))
            yield from read_chunks(
                stream, stream.size() - start if length is None else length
            )

    def write(
        self, key: str, chunks: Iterable[bytes], mtime_ms: int | None = None
    ) -> int:
        temp_path = f"{self._make_parent(key)}/{self._temporary_name()}"
        try:
            with self._filesystem.open_output_stream(
                temp_path, compression=None
            ) as stream:
                size = sum(map(stream.write, chunks))
            self._publish(temp_path, key)
        except BaseException:
            with suppress(OSError):
                self._filesystem.delete_file(temp_path)
            raise
        return size

    def renames_to(self, other: Store) -> bool:
        return (
            isinstance(other, ArrowStore)
            and self._filesystem.type_name in _ATOMIC_RENAME_FILESYSTEMS
            and self._filesystem.equals(other._filesystem)
        )

    def rename(self, key: str, other: ArrowStore, dst_key: str) -> None:
        self.describe(key)
        other._make_parent(dst_key)
        other._publish(self._path(key), dst_key)

    def _create(self) -> None:
        self._filesystem.create_dir(self._base)

    def _unlink(self, key: str) -> None:
        with suppress(FileNotFoundError):
            self._filesystem.delete_file(self._path(key))

    def _path(self, key: str) -> str:
        return "/".join([self._base, *split_key(key)])

    def _make_parent(self, key: str) -> str:
        parent = posixpath.dirname(self._path(key))
        self._filesystem.create_dir(parent)
        return parent

    def _publish(self, path: str, key: str) -> None:
        # stat raises if the target is a directory; some file systems would otherwise move the file into it.
        self.stat(key)
        self._filesystem.move(path, self._path(key))
