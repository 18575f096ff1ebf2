"""Expose a live directory tree as a DataFrame, with predicate pushdown and lazy content reads.

The listing is a Python data source. Spark pushes down predicates on ``key``, and the source prunes directories that
cannot contain a match. ``content`` is a regular computed column on top of the listing, so Spark applies filters on
key, size and modification time first, and reads no file contents if the column is unused.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import operator
import pickle
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, SparkSession, datasource
from pyspark.sql.functions import arrow_udf, isnotnull
from pyspark.sql.classic.dataframe import DataFrame

from spark_filesets.functions.key_ranges import KeyRanges
from spark_filesets.functions.tasks import read_ahead, task_count
from spark_filesets.session import register_source
from spark_filesets.sources.listing import is_temporary
from spark_filesets.sources.roots import resolve_job_dir, open_existing_store
from spark_filesets.sources.scope import Scope
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.sources.stores.base import (
    CHUNK_BYTES,
    MAX_OBJECT_BYTES,
    NAME,
    OBJECT,
    Entry,
)

_ALL_KEYS = KeyRanges.starting_with("")
# Planning scans roughly this many entries near the root; tasks list the rest.
_PLANNING_BUDGET = 20_000
_DIRECTORY_COST = 20
# Directories with more children than this are sharded across all tasks. An S3 listing page stays below it.
_CROWD = 2_000

_FILTER_RANGE_BUILDERS = {
    datasource.StringStartsWith: KeyRanges.starting_with,
    datasource.EqualTo: lambda key: KeyRanges.among([key]),
    datasource.In: lambda keys: KeyRanges.among(filter(None, keys)),
    datasource.GreaterThanOrEqual: KeyRanges.at_least,
    datasource.GreaterThan: KeyRanges.above,
    datasource.LessThan: lambda key: ~KeyRanges.at_least(key),
    datasource.LessThanOrEqual: lambda key: ~KeyRanges.above(key),
}


def open_tree(
    spark: SparkSession,
    root: Root,
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    max_bytes: int = MAX_OBJECT_BYTES,
) -> DataFrame:
    """Return the objects under ``root`` as ``key, size, mtime_ms, content``. Every query lists them again.

    Prefix, comparison and ``IN`` predicates on ``key``, and their negations, prune directories. Spark does not push
    down ``OR`` predicates, but ``include`` can select several subtrees. The objects match those of ``ls`` with the
    same globs. The query fails if the root is missing, a required directory is unreadable, or an object it reads
    exceeds ``max_bytes``. This enables ``spark.sql.python.filterPushdown.enabled`` on the session.

    Subtrees are assigned to tasks once, regardless of size. For a full scan of a large tree, prefer ``ls``, which
    rebalances.
    """
    store = open_existing_store(root)
    n_tasks = task_count(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    source = register_source(
        spark, _Listing, store=store, scope=Scope(include, exclude), n_tasks=n_tasks
    )

    def read_object(row: tuple) -> bytes:
        return store.read_all(row[0], max_bytes)

    @arrow_udf("binary")
    def content(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, sizes in batches:
            objects = zip(keys.to_pylist(), sizes.to_pylist())
            buffer = []
            n_bytes = 0
            for _, data in read_ahead(
                read_object, objects, operator.itemgetter(1), store.threads
            ):
                buffer.append(data)
                if (n_bytes := n_bytes + len(data)) >= CHUNK_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, n_bytes = [], 0
            if buffer:
                yield pa.array(buffer, pa.binary())

    def load() -> DataFrame:
        listing_df = spark.read.format(source).load(
            asked=resolve_job_dir(spark, None, store)
        )
        # Spark only replans the source when there is a predicate to push down, so add one to every query.
        objects_df = listing_df.where(isnotnull("key") & ~is_temporary())
        return objects_df.repartition(n_tasks, "key").withColumn(
            "content", content("key", "size")
        )

    return _TreeDataFrame(load)


class _TreeDataFrame(DataFrame):
    """A DataFrame that reloads its source for each filter, so a scan need not cover other filters' key ranges."""

    def __new__(cls, load: Callable[[], DataFrame]) -> _TreeDataFrame:
        return object.__new__(cls)

    def __init__(self, load: Callable[[], DataFrame]) -> None:
        df = load()
        super().__init__(df._jdf, df.sparkSession)
        self._load = load

    def filter(self, condition: Column | str) -> DataFrame:
        return self._load().filter(condition)

    where = filter


class _Listing(datasource.DataSource):
    store: Store
    scope: Scope
    n_tasks: int

    def schema(self) -> str:
        return "key string, size bigint, mtime_ms bigint"

    def reader(self, schema: object) -> _ListingReader:
        return _ListingReader(
            self.store,
            self.n_tasks,
            open_store(self.options["asked"]),
            scope=self.scope,
        )


@dataclass
class _ListingReader(datasource.DataSourceReader):
    store: Store
    n_tasks: int
    asked: Store
    wanted: KeyRanges = _ALL_KEYS
    scope: Scope = Scope()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Use the filters to prune the listing, and return them all for Spark to evaluate exactly.

        Spark reuses the most recently planned reader for every scan of a loaded source, even within one query. Each
        reader must therefore cover the union of all key ranges pushed to its source, which are persisted in ``asked``.
        """
        pickled_ranges = pickle.dumps(
            functools.reduce(
                operator.and_, map(_filter_to_key_ranges, filters), _ALL_KEYS
            )
        )
        self.asked.write(hashlib.sha256(pickled_ranges).hexdigest(), [pickled_ranges])
        range_files = _objects(self.asked.scan, self.asked.starts(""), _ALL_KEYS)
        self.wanted = functools.reduce(
            operator.or_,
            (pickle.loads(self.asked.read_all(f.key)) for f in range_files),
        )
        return filters

    def partitions(self) -> list[datasource.InputPartition]:
        """Plan partitions as ``(entries, shard, n_shards)``, each reading one shard of its entries' children."""
        start_entries = (
            self.scope.starts(
                open_existing_store(self.store), self.wanted.common_prefix()
            )
            if self.wanted.edges
            else []
        )
        queue = deque(start_entries)
        files = []
        large_dirs = []
        budget = _PLANNING_BUDGET
        while queue and budget > 0:
            entry = queue.popleft()
            children = list(itertools.islice(self.store.scan(entry), _CROWD + 1))
            budget -= _DIRECTORY_COST + len(children)
            if len(children) > _CROWD:
                large_dirs.append(entry)
                continue
            for child in _prune_entries(
                filter(self.scope.admits, children), self.wanted
            ):
                (files if child.kind in (NAME, OBJECT) else queue).append(child)
        entries, n_tasks = [*queue, *files], self.n_tasks
        unsharded = [
            (entries[task::n_tasks], 0, 1)
            for task in range(max(min(n_tasks, len(entries)), 1))
        ]
        sharded = [(large_dirs, task, n_tasks) for task in range(n_tasks) if large_dirs]
        return list(map(datasource.InputPartition, unsharded + sharded))

    def read(self, partition: datasource.InputPartition) -> Iterator[tuple]:
        (entries, shard, n_shards), scan = partition.value, functools.partial(
            self.scope.scan, self.store
        )
        if n_shards > 1:
            children = itertools.chain.from_iterable(map(scan, entries))
            entries = (
                child
                for child in children
                if zlib.crc32(child.key.encode()) % n_shards == shard
            )
        return (
            (obj.key, obj.size, obj.mtime_ms)
            for obj in _objects(scan, entries, self.wanted)
        )


def _filter_to_key_ranges(condition: datasource.Filter) -> KeyRanges:
    """Return the key ranges that can satisfy a filter."""
    predicate = condition.child if isinstance(condition, datasource.Not) else condition
    if type(predicate) not in _FILTER_RANGE_BUILDERS or predicate.attribute != ("key",):
        return _ALL_KEYS
    ranges = _FILTER_RANGE_BUILDERS[type(predicate)](predicate.value)
    return ranges if predicate is condition else ~ranges


def _prune_entries(entries: Iterable[Entry], wanted: KeyRanges) -> Iterator[Entry]:
    """Yield the entries that match, or may contain, a key in ``wanted``."""
    for entry in entries:
        keys = (
            KeyRanges.among([entry.key])
            if entry.kind in (NAME, OBJECT)
            else KeyRanges.starting_with(entry.key)
        )
        if entry.after is not None:
            keys &= KeyRanges.above(entry.after)
        if entry.until is not None:
            keys &= ~KeyRanges.above(entry.until)
        if wanted.meets(keys):
            yield entry


def _objects(
    scan: Callable[[Entry], Iterable[Entry]],
    entries: Iterable[Entry],
    wanted: KeyRanges,
) -> Iterator[Entry]:
    """Yield matching objects depth-first, keeping only one directory open per level."""
    stack = [_prune_entries(entries, wanted)]
    while stack:
        entry = next(stack[-1], None)
        if entry is None:
            stack.pop()
        elif entry.kind == OBJECT:
            yield entry
        else:
            stack.append(_prune_entries(scan(entry), wanted))
