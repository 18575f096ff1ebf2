"""Validate a job's storage roots and working directory before it starts."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from spark_filesets import hadoop
from spark_filesets.errors import RootError
from spark_filesets.sources.snapshots import Location
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.workspace import scratch_dir, get_workspace_dir


def open_existing_store(root: Root) -> Store:
    store = open_store(root)
    if not store.exists():
        raise RootError(f"{store.uri} does not exist")
    return store


def open_store_pair(
    src: Root, dst: Root, *, may_be_equal: bool = False
) -> tuple[Store, Store]:
    """Open the source and destination stores. The source must exist, and neither root may be inside the other."""
    src = open_existing_store(src)
    dst = open_store(dst)
    if (src.holds(dst.uri) or dst.holds(src.uri)) and not (
        may_be_equal and src.uri == dst.uri
    ):
        raise RootError(f"the roots {src.uri} and {dst.uri} overlap")
    return src, dst


def resolve_job_dir(spark: SparkSession, path: Location | None, *roots: Store) -> str:
    """Resolve the directory for a job's tables, by default in the workspace. Both must be outside all ``roots``."""
    job_dir = (
        hadoop.qualify_path(spark, os.fspath(path))
        if path
        else scratch_dir(spark, "job")
    )
    for location in (job_dir, get_workspace_dir(spark)):
        for root in roots:
            if root.holds(open_store(location).uri):
                raise RootError(f"{location} must lie outside the root {root.uri}")
    return job_dir
