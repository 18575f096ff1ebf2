"""Storage backends. Stores handle per-object I/O within tasks; Spark distributes the objects across tasks."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

from spark_filesets.sources.stores.arrow import ArrowStore
from spark_filesets.sources.stores.base import Store
from spark_filesets.sources.stores.bucket import BucketStore
from spark_filesets.sources.stores.mounted import MountedStore
from spark_filesets.workspace import get_workspace_dir

__all__ = [
    "ArrowStore",
    "BucketStore",
    "MountedStore",
    "Root",
    "Store",
    "open_store",
    "staging_root",
]

Root = Store | str | os.PathLike

_URI_SCHEME_RE = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):/")


def open_store(root: Root) -> Store:
    """Return the store for a path or URI. Plain and ``file:`` paths are interpreted literally."""
    if isinstance(root, Store):
        return root
    location = os.fspath(root)
    scheme = _URI_SCHEME_RE.match(location)
    if scheme is None or scheme[1] == "file":
        return MountedStore(re.sub("^file:/+", "/", location))
    if scheme[1] in ("s3", "s3a"):
        bucket, _, prefix = location.split("://", 1)[1].partition("/")
        return BucketStore(bucket, prefix)
    return ArrowStore(location)


def staging_root(spark: SparkSession, parent: Root | None = None) -> Store:
    """Create an empty staging root under ``parent``, which defaults to the workspace.

    The library only deletes files from roots it created in the same run, so deletes, mirrors and
    cross-filesystem moves only remove objects from this kind of store.
    """
    return open_store(parent or get_workspace_dir(spark)).make_staging_root()
