"""Fault injection helpers for stores. Tasks share state through marker files in a common directory."""

from __future__ import annotations

import copy
import errno
import os
import sys
import time
import uuid
from pathlib import Path

from pyspark import cloudpickle

from spark_filesets.sources.stores import Store


def _try_set_flag(flag: Path) -> bool:
    try:
        flag.mkdir()
    except FileExistsError:
        return False
    return True


def crash_once_after(store: Store, method: str, key: str, flags_dir: Path) -> Store:
    """Simulate executor loss by killing the worker process once, right after ``method`` completes for ``key``."""

    def wrapper(called_key, *args):
        result = getattr(store, method)(called_key, *args)
        if called_key == key and _try_set_flag(flags_dir / f"died-after-{method}"):
            os._exit(1)
        return result

    return _patch_store(store, method, wrapper)


def crash_once_during_write(store: Store, key: str, flags_dir: Path) -> Store:
    """Kill the worker process once, while the temporary file for ``key`` is still open."""

    def yield_then_crash(chunks):
        yield from chunks
        os._exit(1)

    def write(called_key, chunks, *args):
        should_crash = called_key == key and _try_set_flag(flags_dir / "died-writing")
        return store.write(
            called_key, yield_then_crash(chunks) if should_crash else chunks, *args
        )

    return _patch_store(store, "write", write)


def inject_failure(
    store: Store, method: str, should_fail, error: Exception | None = None
) -> Store:
    """Make ``method`` raise ``error`` (a storage error by default) whenever ``should_fail(*args)`` is true."""

    def wrapper(*args):
        if should_fail(*args):
            raise error or OSError(errno.EACCES, "Permission denied")
        return getattr(store, method)(*args)

    return _patch_store(store, method, wrapper)


def record_calls(store: Store, method: str, format_call, calls_dir: Path) -> Store:
    """Record ``format_call(*args)`` for every call to ``method``. Read the records with :func:`read_recorded_calls`."""
    calls_dir.mkdir(exist_ok=True)

    def wrapper(*args):
        (calls_dir / uuid.uuid4().hex).write_text(str(format_call(*args)))
        return getattr(store, method)(*args)

    return _patch_store(store, method, wrapper)


def inject_concurrent_write(
    store: Store, method: str, file: Path, content: bytes
) -> Store:
    """Simulate a concurrent writer by overwriting ``file`` before every call to ``method``."""

    def wrapper(*args):
        file.write_bytes(content)
        return getattr(store, method)(*args)

    return _patch_store(store, method, wrapper)


def with_changing_mtime(store: Store) -> Store:
    """Report a new mtime on every ``describe`` call, simulating an object that keeps being overwritten."""
    return _patch_store(
        store,
        "describe",
        lambda key: store.describe(key)._replace(mtime_ms=time.time_ns()),
    )


def read_recorded_calls(calls_dir: Path) -> list[str]:
    return sorted(path.read_text() for path in calls_dir.iterdir())


def _patch_store(store: Store, method: str, replacement) -> Store:
    patched = copy.copy(store)
    setattr(patched, method, replacement)
    return patched


cloudpickle.register_pickle_by_value(sys.modules[__name__])
