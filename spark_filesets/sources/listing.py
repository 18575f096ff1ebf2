"""Build manifests by listing storage roots in parallel.

Spark's ``binaryFile`` source is unsuitable: it drops empty files and names that start with ``_`` or
``.``, which a sync would then treat as deletions. Instead, each task walks the tree until it exhausts a
fixed entry budget and returns its pending entries, which are repartitioned across the tasks of the next
pass. A deep tree therefore needs few passes, and both large subtrees and the ``stat`` calls for a huge
flat directory are spread across tasks to avoid skew.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, rlike

from spark_filesets.functions import keys
from spark_filesets.functions.tasks import OBJECT_COST, map_partitions, task_count
from spark_filesets.sources.roots import open_existing_store
from spark_filesets.sources.scope import Scope
from spark_filesets.sources.stores import Root, Store
from spark_filesets.sources.stores.base import (
    DIRECTORY,
    NAME,
    OBJECT,
    RANGE,
    TEMP_FILE_PATTERN,
    Entry,
)
from spark_filesets.workspace import scratch_table_with_metrics

_ENTRY_SCHEMA = "root int, kind string, key string, size bigint, mtime_ms bigint, after string, until string, n_measured int"

# The first pass has only one task per root, so a small budget lets the work fan out across the cluster sooner.
_FIRST_PASS_BUDGET = 10_000
_PASS_BUDGET = 250_000
_OBJECTS_PER_DIRECTORY = 8


def ls(
    spark: SparkSession,
    root: Root,
    prefix: str = "",
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    temporaries: bool = False,
    budget: int = _PASS_BUDGET,
) -> DataFrame:
    """Return ``key, size, mtime_ms`` for every object whose key starts with ``prefix`` and passes the glob filters.

    File contents are not read, links are neither followed nor listed, and directories are pruned by the
    prefix and the globs' :class:`Scope`. Temporary files from this library's incomplete writes are included only
    if ``temporaries`` is set. The job fails if the root is missing or a required directory is unreadable.
    ``budget`` is the number of entries a task visits before deferring the rest to the next pass.
    """
    listing = list_roots(
        spark,
        [open_existing_store(root)],
        prefix,
        scopes=[Scope(include, exclude)],
        budget=budget,
    )[0]
    return listing if temporaries else listing.where(~is_temporary())


def is_temporary() -> Column:
    """Return whether ``key`` is a temporary file from a write, such as one left behind by a killed task."""
    return rlike(keys.name(), lit(rf"\A{TEMP_FILE_PATTERN}\z"))


def list_roots(
    spark: SparkSession,
    stores: Sequence[Store],
    prefix: str = "",
    *,
    scopes: Sequence[Scope] = (),
    budget: int = _PASS_BUDGET,
) -> list[DataFrame]:
    """List several roots in shared passes, treating missing roots as empty and including temporary files."""
    scopes = scopes or [Scope()] * len(stores)
    start_entries = [
        scope.starts(store, prefix) if store.exists() else []
        for store, scope in zip(stores, scopes)
    ]

    def start_walk(root_indices: Iterator[tuple]) -> Iterator[tuple]:
        work = (
            (root, *entry) for (root,) in root_indices for entry in start_entries[root]
        )
        return _walk(work, stores, prefix, scopes, min(budget, _FIRST_PASS_BUDGET))

    resume_walk = functools.partial(
        _walk, stores=stores, prefix=prefix, scopes=scopes, budget=budget
    )
    entries = map_partitions(
        spark.range(len(stores), numPartitions=len(stores)), start_walk, _ENTRY_SCHEMA
    )
    pass_results = []
    while True:
        entries, pending_counts = scratch_table_with_metrics(
            entries,
            names=f"count_if(kind = '{NAME}')",
            trees=f"count_if(kind IN ('{DIRECTORY}', '{RANGE}'))",
        )
        pass_results.append(entries)
        expected_objects = (
            pending_counts["names"] + pending_counts["trees"] * _OBJECTS_PER_DIRECTORY
        )
        if not expected_objects:
            break
        # Any directory could be huge, so use at least one task per directory, up to the available cores.
        n_tasks = max(
            min(pending_counts["trees"], task_count(spark)),
            task_count(spark, expected_objects * OBJECT_COST),
        )
        pending_entries = entries.where(f"kind <> '{OBJECT}'").repartition(
            n_tasks, "root", "key", "after"
        )
        entries = map_partitions(pending_entries, resume_walk, _ENTRY_SCHEMA)
    all_entries = functools.reduce(DataFrame.union, pass_results)
    return [
        all_entries.where(f"kind = '{OBJECT}' AND root = {root}").select(
            "key", "size", "mtime_ms"
        )
        for root in range(len(stores))
    ]


def _walk(
    work: Iterator[tuple],
    stores: Sequence[Store],
    prefix: str,
    scopes: Sequence[Scope],
    budget: int,
) -> Iterator[tuple]:
    """Scan every work item at least once, continuing breadth-first until the budget is exhausted."""
    for root, *fields in work:
        store, queue = stores[root], deque([Entry(*fields)])
        while queue:
            current = queue.popleft()
            # It is cheapest to stat files while their directory is open, unless the prefix filter may drop them.
            stat_limit = max(budget, 0) if current.key.startswith(prefix) else 0
            for entry in scopes[root].scan(store, current, stat_limit):
                if not entry.key.startswith(prefix):
                    continue
                budget -= 1
                if entry.kind == OBJECT or budget <= 0:
                    yield root, *entry
                elif entry.kind == NAME:
                    yield from (
                        (root, *object_entry) for object_entry in store.scan(entry)
                    )
                else:
                    queue.append(entry)
            while queue and budget <= 0:
                yield root, *queue.popleft()
