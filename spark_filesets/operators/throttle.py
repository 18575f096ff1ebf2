"""Copy objects under job-wide request and bandwidth limits to avoid starving other clients of the storage.

Tasks cannot share a token bucket, so the rate limits are divided among them up front. Each task's quota is
proportional to its share of the objects or bytes, so all tasks finish at about the same time. The quotas sum to the
job's limits, which therefore hold regardless of which tasks run concurrently. Keep speculative execution disabled,
since a duplicate task would consume the same quota twice.

A single task may lack the throughput to use a large quota, so large objects are split into byte ranges across tasks.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from spark_filesets.functions.skew import salt
from spark_filesets.functions.tasks import largest, map_partitions, task_count
from spark_filesets.operators.ranges import (
    RANGE_BYTES,
    explode_byte_ranges,
    finish_uploads,
    read_exactly,
    start_uploads,
)
from spark_filesets.operators.report import (
    DONE,
    OUTCOME_SCHEMA,
    SKIPPED,
    Outcome,
    reporting_errors,
    save_report,
)
from spark_filesets.operators.sync import IS_COPY
from spark_filesets.operators.validation import require_safe
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.snapshots import Location
from spark_filesets.sources.stores import Root, Store
from spark_filesets.sources.stores.base import CHUNK_BYTES, RangedStore, Stat
from spark_filesets.workspace import checkpoint, checkpoint_measuring

# Combined burst capacity of all token buckets, in seconds at the full rate.
_BURST_SECONDS = 0.5
# Split this fraction of each rate evenly, so a task still makes progress if its objects have grown since the listing.
_EVEN_SPLIT_FRACTION = 0.05

_WHOLE_OBJECT_EXPRS = (
    "key",
    "bytes",
    "bytes AS n_bytes",
    "string(NULL) AS upload",
    *(f"bigint(NULL) AS {name}" for name in ("source_ms", "part_no", "start_byte")),
)


class _WorkUnit(NamedTuple):
    key: str
    bytes: int | None
    n_bytes: int | None
    upload: str | None
    source_ms: int | None
    part_no: int | None
    start_byte: int | None


class Clock(Protocol):
    """The subset of the ``time`` module used for rate limiting. Each task gets its own copy."""

    def time(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


@dataclass
class TokenBucket:
    """Refills at ``rate`` tokens per second up to ``capacity``. Starts empty, so task retries get no extra burst."""

    clock: Clock
    rate: float
    capacity: float

    def __post_init__(self) -> None:
        self._tokens, self._counted_at = 0.0, self.clock.time()

    def take(self, n_tokens: float) -> None:
        """Consume ``n_tokens`` tokens, blocking until they have accrued."""
        now = self.clock.time()
        self._tokens = (
            min(
                self._tokens + max(now - self._counted_at, 0) * self.rate, self.capacity
            )
            - n_tokens
        )
        self._counted_at = now
        if self._tokens < 0:
            self.clock.sleep(-self._tokens / self.rate)


@dataclass(frozen=True)
class Budget:
    """Throttles ``sync`` copies like :func:`cp_throttled`. Listing, comparison and deletion are not throttled."""

    objects_per_s: float
    bytes_per_s: float
    clock: Clock = time
    range_bytes: int = RANGE_BYTES

    def __post_init__(self) -> None:
        if not (0 < self.objects_per_s < math.inf and 0 < self.bytes_per_s < math.inf):
            raise ValueError("both budgets must be positive and finite")

    def copy(self, plan: DataFrame, src: Store, dst: Store, job_dir: str) -> DataFrame:
        copies = plan.where(IS_COPY).selectExpr("key", "src_size AS size")
        return _ThrottledCopy(src, dst, self, overwrite=True, keep_time=True).copy(
            copies
        )


def cp_throttled(
    manifest: DataFrame,
    src: Root,
    dst: Root,
    objects_per_s: float,
    bytes_per_s: float,
    *,
    clock: Clock = time,
    overwrite: bool = False,
    range_bytes: int = RANGE_BYTES,
    report_dir: Location | None = None,
) -> DataFrame:
    """Run a rate-limited ``cp`` to the same keys and return its report with ``start_ms`` and ``end_ms`` added.

    In any t-second window, at most ``max(objects_per_s * (t + 1), 1)`` objects are started and at most
    ``bytes_per_s * (t + 1)`` bytes are read. Skipped and failed objects also count as requests.

    An object larger than ``range_bytes`` is copied by multiple tasks and becomes visible after all of the job's copies
    finish. Each range counts as a request; the calls that start and complete the upload are not throttled.
    """
    budget, (src, dst) = Budget(
        objects_per_s, bytes_per_s, clock, range_bytes
    ), open_store_pair(src, dst)
    job_dir = resolve_job_dir(manifest.sparkSession, report_dir, src, dst)
    return save_report(
        _ThrottledCopy(src, dst, budget, overwrite, keep_time=False).copy(manifest),
        job_dir,
    )


@dataclass(frozen=True)
class _ThrottledCopy:
    """A rate-limited copy job. A *work unit* is either a whole object or one byte range of a multipart ``upload``."""

    src: Store
    dst: Store
    budget: Budget
    overwrite: bool
    keep_time: bool

    def copy(self, manifest: DataFrame) -> DataFrame:
        copies, metrics = checkpoint_measuring(
            manifest.selectExpr(
                "key", "key AS dst_key", "'copy' AS op", "bigint(size) AS bytes"
            ),
            largest=largest("bytes"),
        )
        require_safe(copies, "copy", same_root=False)
        if metrics["largest"] <= self.budget.range_bytes or not isinstance(
            self.dst, RangedStore
        ):
            return self._carry_out(copies.selectExpr(*_WHOLE_OBJECT_EXPRS)).drop(
                "upload"
            )

        is_large = expr(f"(bytes > {self.budget.range_bytes}) IS TRUE")
        started, _ = start_uploads(copies.where(is_large), self._start, self.dst)
        uploads = started.where("upload IS NOT NULL")
        # If an upload did not start, fall back to a whole-object copy, which handles skips and failures as usual.
        whole_objects = copies.where(~is_large).union(
            started.where("upload IS NULL").select(*copies.columns)
        )
        ranges = explode_byte_ranges(uploads, self.budget.range_bytes, "bytes").select(
            *_WorkUnit._fields
        )
        outcomes = checkpoint(
            self._carry_out(
                whole_objects.selectExpr(*_WHOLE_OBJECT_EXPRS).unionByName(ranges)
            )
        )
        finished = self._finish(uploads, outcomes.where("upload IS NOT NULL"))
        return outcomes.where("upload IS NULL").drop("upload").unionByName(finished)

    def _start(
        self, key: str, dst_key: str, size: int
    ) -> tuple[str | None, int, int | None]:
        if self._is_kept(dst_key):
            return None, size, None
        src_stat = self.src.describe(key)
        return self.dst.start_upload(dst_key), *src_stat

    def _finish(self, uploads: DataFrame, ranges: DataFrame) -> DataFrame:
        timings = ranges.groupBy("key").agg(
            F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
        )
        timed = uploads.join(timings, "key").withColumn(
            "dst_ms", when(lit(self.keep_time), col("source_ms"))
        )
        return finish_uploads(timed, ranges, self.dst)

    def _carry_out(self, units: DataFrame) -> DataFrame:
        """Copy the work units in one stage whose tasks share the rate limits. Return a timed report row per unit."""
        objects_per_s = self.budget.objects_per_s
        bytes_per_s = self.budget.bytes_per_s
        clock = self.budget.clock
        # Cap the task count so that each task's burst capacity is at least one request and one byte.
        n_tasks = max(
            min(
                task_count(units.sparkSession),
                int(_BURST_SECONDS * min(objects_per_s, bytes_per_s)),
            ),
            1,
        )
        # Assign each object's ranges to tasks round-robin.
        partition_key = salt(["key"], n_tasks) + coalesce("part_no", lit(0))
        assigned = units.select(
            *_WorkUnit._fields, (partition_key % n_tasks).cast("int").alias("task")
        )
        task_loads = (
            assigned.groupBy("task")
            .agg(count("*"), expr("coalesce(sum(n_bytes), 0)"))
            .collect()
        )
        request_rates = _allocate_rates(
            objects_per_s, {task: n_units for task, n_units, _ in task_loads}
        )
        byte_rates = _allocate_rates(
            bytes_per_s, {task: n_bytes for task, _, n_bytes in task_loads}
        )

        def copy_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            write = reporting_errors(self._write)
            request_limiter = None
            byte_limiter = None
            for *fields, task in rows:
                request_limiter = request_limiter or TokenBucket(
                    clock, request_rates[task], _BURST_SECONDS * objects_per_s / n_tasks
                )
                byte_limiter = byte_limiter or TokenBucket(
                    clock, byte_rates[task], _BURST_SECONDS * bytes_per_s / n_tasks
                )
                request_limiter.take(1)
                unit = _WorkUnit(*fields)
                start_ms = int(1000 * clock.time())
                outcome = write(unit.n_bytes, unit, byte_limiter)
                yield unit.key, unit.key, "copy", *outcome, start_ms, int(
                    1000 * clock.time()
                ), unit.upload

        schema = f"key string, dst_key string, op string, {OUTCOME_SCHEMA}, start_ms bigint, end_ms bigint, upload string"
        return map_partitions(
            assigned.repartitionById(n_tasks, "task"), copy_partition, schema
        )

    def _write(
        self, n_bytes: int | None, unit: _WorkUnit, byte_limiter: TokenBucket
    ) -> Outcome:
        if unit.upload:
            chunks = self._read(
                unit.key,
                Stat(unit.bytes, unit.source_ms),
                unit.start_byte,
                n_bytes,
                byte_limiter,
            )
            self.dst.write_range(
                unit.key, unit.upload, unit.part_no, unit.start_byte, chunks
            )
            return Outcome(DONE, n_bytes)
        if self._is_kept(unit.key):
            return Outcome(SKIPPED, n_bytes)
        src_stat = self.src.describe(unit.key)
        chunks = self._read(unit.key, src_stat, 0, src_stat.size, byte_limiter)
        return Outcome(
            DONE,
            self.dst.write(
                unit.key, chunks, src_stat.mtime_ms if self.keep_time else None
            ),
        )

    def _read(
        self,
        key: str,
        src_stat: Stat,
        start: int,
        n_bytes: int,
        byte_limiter: TokenBucket,
    ) -> Iterator[bytes]:
        chunk_bytes = min(max(int(byte_limiter.capacity), 1), CHUNK_BYTES)
        stop = start + n_bytes
        for offset in range(start, stop, chunk_bytes):
            length = min(chunk_bytes, stop - offset)
            byte_limiter.take(length)
            yield from read_exactly(self.src, key, offset, length)
        self.src.require_unchanged(key, src_stat)

    def _is_kept(self, key: str) -> bool:
        return self.dst.stat(key) is not None and not self.overwrite


def _allocate_rates(rate: float, loads: dict[int, int]) -> dict[int, float]:
    total = sum(loads.values()) or 1
    return {
        task: rate
        * (
            _EVEN_SPLIT_FRACTION / len(loads)
            + (1 - _EVEN_SPLIT_FRACTION) * load / total
        )
        for task, load in loads.items()
    }
