"""Write objects as parallel multipart uploads, with each task writing its own byte range.

One upload is started per object, and ranges are distributed across tasks regardless of which object they belong to.
The upload is committed, making the object visible, only after all its ranges have been written.
"""

from __future__ import annotations

import errno
import hashlib
import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit

from spark_filesets.functions import keys
from spark_filesets.functions.crc import CRCS
from spark_filesets.functions.ordered import with_running_totals
from spark_filesets.functions.tasks import (
    map_partitions,
    spread,
    task_count,
    total_cost,
    map_rows,
)
from spark_filesets.operators.content import digest
from spark_filesets.operators.report import (
    DONE,
    FAILED,
    OUTCOME_SCHEMA,
    PLANNED,
    SKIPPED,
    Outcome,
    format_error,
    reporting_errors,
    save_report,
)
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.snapshots import Location
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.sources.stores.base import RangedStore, Stat
from spark_filesets.workspace import checkpoint, checkpoint_measuring

RANGE_BYTES = 256 << 20

_RANGES_PER_ROW = 4096
_STARTED_UPLOAD_SCHEMA = (
    "status string, error string, upload string, bytes bigint, source_ms bigint"
)
_UNBOUNDED_SIZE = 1 << 62


def explode_byte_ranges(
    objects: DataFrame, range_bytes: int, size_column: str = "size"
) -> DataFrame:
    """Explode each object into one row per byte range, adding ``part_no`` (1-based), ``start_byte`` and ``n_bytes``.

    An empty object has one range of length 0. Exploding in two steps keeps the arrays small for objects of any size.
    """
    if range_bytes < 1:
        raise ValueError("a range must hold at least one byte")
    last_index = f"greatest({size_column} - 1, 0) DIV {range_bytes}"
    return (
        objects.selectExpr(
            "*", f"explode(sequence(0L, {last_index}, {_RANGES_PER_ROW})) AS _from"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_RANGES_PER_ROW - 1}, {last_index}))) AS _index",
        )
        .selectExpr(
            *objects.columns,
            "_index + 1 AS part_no",
            f"_index * {range_bytes} AS start_byte",
            f"least({range_bytes}, {size_column} - _index * {range_bytes}) AS n_bytes",
        )
    )


def distribute_ranges(manifest: DataFrame, range_bytes: int) -> DataFrame:
    """Return ``key, size, part_no, start_byte, n_bytes`` for every range, distributed across tasks."""
    return spread(
        explode_byte_ranges(manifest.select("key", "size"), range_bytes), size="n_bytes"
    )


def checksum_ranges(
    manifest: DataFrame, root: Root, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compute the SHA-256 of every range of the listed objects, so that large objects can be compared in parallel."""
    store = open_store(root)
    parts = distribute_ranges(manifest, range_bytes).drop("size")
    inputs = ["key", "start_byte", "n_bytes"]
    return map_rows(
        parts,
        lambda *part: (digest(store.read(*part)),),
        inputs,
        "sha256 string",
        store.threads,
    )


def checksum_multipart(
    manifest: DataFrame,
    root: Root,
    range_bytes: int = RANGE_BYTES,
    algorithms: Sequence[str] = ("crc32",),
) -> DataFrame:
    """Add ``n_ranges`` and a full-object CRC for each of the ``algorithms``, combined from ranges read in parallel.

    Supports gzip's ``crc32`` and the ``crc32c`` and ``crc64nvme`` used by object stores. ``crc64nvme`` uses all 64 bits
    and so may be negative. The checksums do not depend on ``range_bytes``. The job fails if an object is missing, its
    size differs from the manifest, or its mtime changes between range reads.
    """
    if unknown := set(algorithms) - set(CRCS):
        raise ValueError(f"{min(unknown)!r} is not one of {', '.join(CRCS)}")
    store = open_store(root)
    crcs = [CRCS[name] for name in algorithms]

    def checksum_range(key: str, size: int, start: int, length: int) -> tuple[int, ...]:
        values = [0] * len(crcs)
        for chunk in read_exactly(store, key, start, length):
            values = [crc.of(chunk, value) for crc, value in zip(crcs, values)]
        stat = store.describe(key)
        if stat.size != size:
            raise OSError(errno.ESTALE, "the size is not the one listed", key)
        terms = (
            crc.shifted(value, size - start - length)
            for crc, value in zip(crcs, values)
        )
        return stat.mtime_ms, *(term - (term >> 63 << 64) for term in terms)

    # Deduplicate by key, as duplicate ranges would cancel out in the XOR.
    parts = distribute_ranges(manifest.dropDuplicates(["key"]), range_bytes)
    result_schema = ", ".join(f"{name} long" for name in ("seen_ms", *algorithms))
    terms = map_rows(
        parts,
        checksum_range,
        ["key", "size", "start_byte", "n_bytes"],
        result_schema,
        store.threads,
    )
    error_sql = "raise_error(concat(key, ' was rewritten while it was read'))"
    aggs = (
        expr(f"if(min(seen_ms) = max(seen_ms), bit_xor({name}), {error_sql}) AS {name}")
        for name in algorithms
    )
    checksums = terms.groupBy("key").agg(count("*").alias("n_ranges"), *aggs)
    return manifest.drop("n_ranges", *algorithms).join(checksums, "key")


@dataclass(frozen=True)
class RangedCopy:
    """Multipart copy of a job's objects larger than ``range_bytes`` from ``src`` to ``dst``.

    The semantics match a whole-object copy: an object is copied in its state when the copy starts, regardless of its
    listed size, and fails if it changes mid-copy. With a ``progress`` store, a failed upload is tracked there with a
    marker per completed range, so a retry copies only the remaining ranges. Without one, it is aborted immediately.
    """

    src: Store
    dst: Store
    range_bytes: int = RANGE_BYTES
    progress: Store | None = None

    @classmethod
    def of_job(
        cls, src: Store, dst: Store, range_bytes: int, job_dir: str | None
    ) -> RangedCopy:
        """Create an instance for a job. ``job_dir`` is set only if the job's caller chose it and can resume from it."""
        return cls(
            src,
            dst,
            range_bytes,
            open_store(f"{job_dir}/progress") if job_dir else None,
        )

    def split(
        self,
        rows: DataFrame,
        largest_size: int,
        whole: Callable[[DataFrame], DataFrame],
        in_ranges: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Route planned report rows that need a multipart copy to ``in_ranges``, and all others to ``whole``."""
        if largest_size <= self.range_bytes or not isinstance(self.dst, RangedStore):
            return whole(rows)
        is_large = expr(
            f"(status = '{PLANNED}' AND bytes > {self.range_bytes}) IS TRUE"
        )
        return whole(rows.where(~is_large)).unionByName(in_ranges(rows.where(is_large)))

    def copy(
        self, copies: DataFrame, mtime_ms: str = "NULL", sha256: str = "NULL"
    ) -> DataFrame:
        """Execute the planned copies range by range and return their report rows with the outcome.

        ``mtime_ms`` is a SQL expression for the destination mtime and may reference ``source_ms``. ``sha256`` is a SQL
        expression for the expected source digest; verifying it costs an extra full read of the source in one task.
        """
        started, n_tasks = start_uploads(copies, self._start, self.dst)
        inputs = ["n_bytes", "key", "start_byte", "dst_key", "upload", "part_no"]
        ranges = explode_byte_ranges(
            started.where(f"status = '{PLANNED}'"), self.range_bytes, "bytes"
        ).select(*inputs)
        written = map_rows(
            ranges.repartition(n_tasks),
            reporting_errors(self._write),
            inputs,
            OUTCOME_SCHEMA,
        )
        rows = _with_range_errors(started, written).selectExpr(
            "*", f"bigint({mtime_ms}) AS dst_ms", f"string({sha256}) AS wanted"
        )
        inputs = [
            "bytes",
            "key",
            "dst_key",
            "error",
            "upload",
            "source_ms",
            "dst_ms",
            "wanted",
        ]
        return map_rows(
            rows,
            reporting_errors(self._finish),
            inputs,
            OUTCOME_SCHEMA,
            self.dst.threads,
            drop=inputs[4:],
        )

    def discard(self, dst_key: str) -> None:
        """Abort the resumable upload for a key, unless it is owned by another run."""
        state = self._note(dst_key)
        if state and state["run"] == self.dst.run:
            self.dst.abort_upload(dst_key, state["upload"])

    def _note_key(self, dst_key: str) -> str:
        return f"uploads/{_hash_name(self.dst.uri, dst_key)}"

    def _note(self, dst_key: str) -> dict[str, str] | None:
        if self.progress and self.progress.stat(self._note_key(dst_key)):
            return json.loads(b"".join(self.progress.read(self._note_key(dst_key))))
        return None

    def _start(self, key: str, dst_key: str, size: int) -> tuple[str, int, int]:
        src_stat = self.src.describe(key)
        state = self._note(dst_key)
        version = _hash_name(self.src.uri, key, src_stat, self.range_bytes)
        if (
            state
            and state["version"] == version
            and self.dst.has_upload(dst_key, state["upload"])
        ):
            return state["upload"], *src_stat
        self.discard(dst_key)
        upload_id = self.dst.start_upload(dst_key)
        if self.progress:
            state = {"upload": upload_id, "version": version, "run": self.dst.run}
            self.progress.write(self._note_key(dst_key), [json.dumps(state).encode()])
        return upload_id, *src_stat

    def _write(
        self,
        length: int,
        key: str,
        start: int,
        dst_key: str,
        upload_id: str,
        part_no: int,
    ) -> Outcome:
        marker_key = f"ranges/{_hash_name(dst_key, upload_id)}/{part_no}"
        if self.progress and self.progress.stat(marker_key):
            return Outcome(SKIPPED, length)
        if (
            self.dst.copy_range(
                dst_key, upload_id, part_no, self.src, key, start, length
            )
            != length
        ):
            raise OSError(errno.ESTALE, "the source changed during the copy", key)
        if self.progress:
            self.progress.write(marker_key, [])
        return Outcome(DONE, length)

    def _finish(
        self,
        size: int,
        key: str,
        dst_key: str,
        error: str | None,
        upload_id: str | None,
        source_ms: int | None,
        dst_ms: int | None,
        sha256: str | None,
    ) -> Outcome:
        def verify_source() -> None:
            if sha256 and digest(self.src.read(key)) != sha256:
                raise OSError(errno.EIO, "the bytes do not match their digest", key)
            self.src.require_unchanged(key, Stat(size, source_ms))

        if error and self.progress and self.src.find(key) == (size, source_ms):
            return Outcome(FAILED, size, error)
        error = error or _try_to_finish(
            self.dst, size, dst_key, upload_id, dst_ms, verify_source
        )
        if error and self.progress:
            self.discard(dst_key)
        elif error and upload_id:
            self.dst.abort_upload(dst_key, upload_id)
        return Outcome(FAILED if error else DONE, size, error)


def concat_parts(
    manifest: DataFrame,
    src: Root,
    dst: Root,
    *,
    name: str = "merged",
    range_bytes: int = RANGE_BYTES,
    report_dir: Location | None = None,
) -> DataFrame:
    """Concatenate the ``part-*`` files of each directory with a ``_SUCCESS`` marker into one file, in key order.

    A running sum gives each part its offset. An output larger than ``range_bytes`` is split into ranges of that size,
    which are written in parallel, each reading the parts it spans. If the store does not support ranged writes, each
    output is written by a single task. The report has one row per directory, including ``n_parts``.
    """
    src, dst = open_store_pair(src, dst)
    range_bytes = range_bytes if isinstance(dst, RangedStore) else _UNBOUNDED_SIZE
    job_dir = resolve_job_dir(manifest.sparkSession, report_dir, src, dst)
    files = manifest.select(
        "key", "size", keys.directory().alias("directory"), keys.name().alias("name")
    )
    committed_dirs = files.where("name = '_SUCCESS'").select("directory")
    parts = (
        files.where("startswith(name, 'part-')")
        .join(committed_dirs, "directory", "left_semi")
        .select(
            "key", "size", "directory", concat("directory", lit(name)).alias("dst_key")
        )
    )
    plan = parts.groupBy(col("directory").alias("key"), "dst_key").agg(
        lit("copy").alias("op"),
        F.sum("size").alias("bytes"),
        count("*").alias("n_parts"),
    )
    segments = (
        with_running_totals(parts, ["directory"], ["key"], end=("sum", "size"))
        .selectExpr(
            "*",
            "end - size AS position",
            f"greatest(end - 1, 0) DIV {range_bytes} AS last",
        )
        .selectExpr(
            "*",
            f"explode(sequence(least(position DIV {range_bytes}, last), last)) AS number",
        )
        .selectExpr(
            "*",
            "number + 1 AS part_no",
            f"greatest(number * {range_bytes} - position, 0) AS start_byte",
        )
        .selectExpr(
            "*",
            f"least((number + 1) * {range_bytes}, end) - position - start_byte AS n_bytes",
        )
    )

    def read_segments(dst_key: str, rows: Iterator[tuple]) -> Iterator[bytes]:
        return (chunk for segment in rows for chunk in read_exactly(src, *segment))

    return save_report(
        assemble(
            plan,
            segments,
            ["key", "start_byte", "n_bytes"],
            read_segments,
            dst,
            range_bytes,
        ),
        job_dir,
    )


def assemble(
    objects: DataFrame,
    segments: DataFrame,
    inputs: Sequence[str],
    read_segments: Callable[[str, Iterator[tuple]], Iterable[bytes]],
    dst: Store,
    range_bytes: int,
    mtime_ms: str = "NULL",
) -> DataFrame:
    """Write ``objects`` (report rows with ``key, dst_key, bytes``) from ``segments`` and return each one's outcome.

    A segment has a ``position`` and belongs to range ``part_no`` of a ``dst_key``. ``read_segments`` takes a key and
    the ``inputs`` columns of its segments, in order, and produces the bytes. It is called per range if the store
    supports ranged writes, and per object otherwise. ``mtime_ms`` is a SQL expression for the object's mtime.
    Persist the result, as evaluating it commits the large objects.
    """
    supports_ranges = isinstance(dst, RangedStore)

    def start_upload(key: str, dst_key: str, size: int) -> tuple[str | None, int, None]:
        return (
            (
                dst.start_upload(dst_key)
                if supports_ranges and size > range_bytes
                else None
            ),
            size,
            None,
        )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (dst_key, upload_id, part_no, dst_ms), group in itertools.groupby(
            rows, key=lambda row: row[:4]
        ):
            chunks = read_segments(dst_key, (row[4:] for row in group))
            try:
                if upload_id:
                    dst.write_range(
                        dst_key, upload_id, part_no, (part_no - 1) * range_bytes, chunks
                    )
                else:
                    dst.write(dst_key, chunks, dst_ms)
            except OSError as error:
                yield dst_key, format_error(error)

    started, n_tasks = start_uploads(
        objects.withColumn("dst_ms", expr(f"bigint({mtime_ms})")), start_upload, dst
    )
    partition_keys = ["dst_key", "part_no"] if supports_ranges else ["dst_key"]
    ranges = explode_byte_ranges(
        started.where(f"status = '{PLANNED}'"),
        range_bytes if supports_ranges else _UNBOUNDED_SIZE,
        "bytes",
    )
    uploads = ranges.select(*partition_keys, "upload", "dst_ms").repartition(
        n_tasks, *partition_keys
    )
    # Co-partition so that the join runs in the writing task and segments with content are shuffled only once.
    partitioned = (
        segments.repartition(n_tasks, *partition_keys)
        .join(uploads.hint("shuffle_hash"), partition_keys)
        .sortWithinPartitions(*partition_keys, "position")
        .selectExpr(
            "dst_key",
            "upload",
            "if(upload IS NULL, NULL, part_no) AS upload_part",
            "dst_ms",
            *inputs,
        )
    )
    return finish_uploads(
        started,
        map_partitions(partitioned, write_partition, "dst_key string, error string"),
        dst,
    )


def read_exactly(store: Store, key: str, start: int, length: int) -> Iterator[bytes]:
    """Stream a range of an object, and raise if the object ends before the range does."""
    for chunk in store.read(key, start, length):
        length -= len(chunk)
        yield chunk
    if length:
        raise OSError(errno.ESTALE, "the source is shorter than listed", key)


def start_uploads(
    objects: DataFrame, start_upload: Callable[..., tuple], dst: Store
) -> tuple[DataFrame, int]:
    """Call ``start_upload(key, dst_key, bytes)`` once per object. Return the results and a size-based task count."""
    spark = objects.sparkSession

    def try_start_upload(key: str, dst_key: str, size: int) -> tuple:
        try:
            return PLANNED, None, *start_upload(key, dst_key, size)
        except OSError as error:
            return FAILED, format_error(error), None, size, None

    partitioned = objects.repartition(task_count(spark))
    started, metrics = checkpoint_measuring(
        map_rows(
            partitioned,
            try_start_upload,
            ["key", "dst_key", "bytes"],
            _STARTED_UPLOAD_SCHEMA,
            dst.threads,
        ),
        cost=total_cost("bytes", where=f"status = '{PLANNED}'"),
    )
    return started, max(task_count(spark), task_count(spark, metrics["cost"]))


def finish_uploads(started: DataFrame, failures: DataFrame, dst: Store) -> DataFrame:
    """Run the writes by materializing ``failures`` (``dst_key, error`` rows) and return each started object's outcome.

    Each upload is committed with mtime ``dst_ms``, or aborted if any of its ranges failed. Persist the result.
    """

    @reporting_errors
    def finish(
        size: int,
        dst_key: str,
        upload_id: str | None,
        dst_ms: int | None,
        error: str | None,
    ) -> Outcome:
        if upload_id and (
            error := error or _try_to_finish(dst, size, dst_key, upload_id, dst_ms)
        ):
            dst.abort_upload(dst_key, upload_id)
        return Outcome(FAILED if error else DONE, size, error)

    rows = _with_range_errors(started, failures)
    inputs = ["bytes", "dst_key", "upload", "dst_ms", "error"]
    return map_rows(
        rows,
        finish,
        inputs,
        OUTCOME_SCHEMA,
        dst.threads,
        drop=["upload", "dst_ms", "source_ms"],
    )


def _with_range_errors(started: DataFrame, written: DataFrame) -> DataFrame:
    """Run all range writes and fill in each object's ``error`` from one of its failed ranges, if any."""
    failures = checkpoint(written.where("error IS NOT NULL").select("dst_key", "error"))
    rows = started.join(
        failures.groupBy("dst_key").agg(F.min("error").alias("range_error")),
        "dst_key",
        "left",
    )
    partitioned = rows.repartition(task_count(started.sparkSession))
    return partitioned.withColumn("error", coalesce("error", "range_error")).drop(
        "range_error"
    )


def _try_to_finish(
    dst: RangedStore,
    size: int,
    dst_key: str,
    upload_id: str,
    mtime_ms: int | None = None,
    validate: Callable[[], None] = lambda: None,
) -> str | None:
    """Commit the upload if ``validate`` passes. Return the error message, or None on success."""
    try:
        validate()
        already_committed = (
            not dst.has_upload(dst_key, upload_id)
            and dst.describe(dst_key).size == size
        )
        if not already_committed:
            dst.finish_upload(dst_key, upload_id, mtime_ms)
    except OSError as error:
        return format_error(error)
    return None


def _hash_name(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()
