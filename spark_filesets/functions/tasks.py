"""Helpers for storage I/O in Spark tasks: partitioning rows and passing them to Python in Arrow batches."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spark_filesets.functions.ordered import with_running_totals
from spark_filesets.session import ship_package
from spark_filesets.workspace import checkpoint_measuring

# Cost is measured in bytes; opening an object costs the same as transferring 1 MiB.
OBJECT_COST = 1 << 20

_MIN_TASK_COST = 256 << 20
_MAX_TASK_COST = 16 << 30
_MAX_TASKS = 200_000
_BATCH_ROWS = 8192
_BATCH_BYTES = 32 << 20
_READ_AHEAD_BYTES = 64 << 20
# Objects up to this size are similar enough in cost to be partitioned by row count.
_SKEW_THRESHOLD_BYTES = 8 * OBJECT_COST


def total_cost(size: str, where: str = "true") -> str:
    """Return a SQL aggregate for the total cost of transferring objects of the given sizes."""
    return f"coalesce(sum(if({where}, coalesce({size}, 0) + {OBJECT_COST}, 0)), 0)"


def largest(size: str, where: str = "true") -> str:
    """Return a SQL aggregate for the maximum object size."""
    return f"coalesce(max(if({where}, {size}, 0)), 0)"


def task_count(spark: SparkSession, cost: int | None = None) -> int:
    """Return the task count: one per core, fewer for a small ``cost``, and more if retries would be expensive.

    Spark cannot estimate this, because it sees only the small manifest rows, not the files they reference.
    ``spark.filesets.cores`` overrides the core count for autoscaling clusters.
    """
    cores = int(
        spark.conf.get("spark.filesets.cores", None)
        or spark.sparkContext.defaultParallelism
    )
    if cost is None:
        return cores
    return max(
        min(cost // _MIN_TASK_COST + 1, cores), min(cost // _MAX_TASK_COST, _MAX_TASKS)
    )


def spread(
    df: DataFrame, size: str = "size", together: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint rows that reference objects and repartition them by transfer cost.

    ``size`` is a SQL expression for the bytes a row transfers. Rows with equal ``together`` values share a partition.
    """
    checkpointed_df, metrics = checkpoint_measuring(
        df, cost=total_cost(size), largest=largest(size)
    )
    if together:
        return checkpointed_df.repartition(
            task_count(df.sparkSession, metrics["cost"]), *together
        )
    return repartition_by_cost(
        checkpointed_df, size, metrics["cost"], metrics["largest"]
    )


def repartition_by_cost(
    df: DataFrame, size: str, cost: int, max_size: int, where: str = "true"
) -> DataFrame:
    """Repartition materialised rows with a ``key`` column, given their :func:`total_cost` and :func:`largest` size.

    If some objects are large, rows are ordered by hash and split into equal ranges of cumulative cost,
    so no task exceeds the mean cost by more than one object.
    """
    n_tasks = task_count(df.sparkSession, cost)
    if has_low_size_skew(max_size) or n_tasks == 1:
        return df.repartition(n_tasks)
    row_cost = f"if({where}, coalesce({size}, 0) + {OBJECT_COST}, 0)"
    hash_cols = [name for name in ("key", "dst_key", "part_no") if name in df.columns]
    running_cost_df = with_running_totals(
        df, [], [xxhash64(*hash_cols)], _reached=("sum", row_cost)
    )
    partition_id = expr(
        f"int(least((_reached - {row_cost}) DIV {-(-cost // n_tasks)}, {n_tasks - 1}))"
    )
    return running_cost_df.repartitionById(n_tasks, partition_id).drop("_reached")


def repartition_by_key_range(df: DataFrame, n_tasks: int, *key_cols: str) -> DataFrame:
    """Range-partition rows by key into sorted partitions of roughly equal size.

    Each task then processes one directory at a time, and tasks do not contend for the same directory.
    """
    return df.repartitionByRange(n_tasks, *key_cols).sortWithinPartitions(*key_cols)


def has_low_size_skew(max_size: int) -> bool:
    return max_size <= _SKEW_THRESHOLD_BYTES


def read_ahead(
    read: Callable[[tuple], Any],
    rows: Iterable[tuple],
    size: Callable[[tuple], int],
    threads: int,
) -> Iterator[tuple[tuple, Any]]:
    """Yield ``(row, read(row))`` in input order, prefetching in a thread pool up to a bounded total ``size``."""
    if threads == 1:
        yield from ((row, read(row)) for row in rows)
        return
    with ThreadPoolExecutor(threads) as pool:
        pending, n_bytes = deque(), 0
        for row in rows:
            n_bytes += size(row)
            while pending and (
                len(pending) >= 2 * threads or n_bytes > _READ_AHEAD_BYTES
            ):
                oldest_row, future = pending.popleft()
                n_bytes -= size(oldest_row)
                yield oldest_row, future.result()
            pending.append((row, pool.submit(read, row)))
        yield from ((row, future.result()) for row, future in pending)


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    result_ddl: str,
    threads: int = 1,
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and add or replace the columns defined in ``result_ddl``.

    Other columns pass through without conversion to Python objects, and those in ``drop`` are omitted.
    Use ``threads`` to run slow requests concurrently.
    """
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    result_arrow_schema = to_arrow_schema(result_schema)
    passthrough_cols = [
        column for column in df.columns if column not in (*result_schema.names, *drop)
    ]
    output_schema = StructType(
        [df.schema[column] for column in passthrough_cols] + result_schema.fields
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            map_func = pool.map if threads > 1 else map
            for batch in filter(len, batches):
                results = map_func(
                    func, *(batch[column].to_pylist() for column in input_cols)
                )
                columns = (
                    batch.select(passthrough_cols).columns
                    + _to_batch(results, result_arrow_schema).columns
                )
                yield pa.record_batch(columns, names=output_schema.names)

    return df.mapInArrow(process_batches, output_schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which may yield any number of rows matching the DDL ``schema``.

    Output batches are limited by both row count and the total size of their binary columns.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    binary_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if pa.types.is_binary(field.type)
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, n_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            for index in binary_indices:
                n_bytes += len(row[index] or b"")
            if len(buffer) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield _to_batch(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield _to_batch(buffer, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def _to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )
