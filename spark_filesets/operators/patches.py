"""Update a replica by delta transfer, so that a small edit does not resend a large file.

There are three steps, none of which needs access to both roots:

1. At the replica, :func:`save_summary` splits the old files into content-defined chunks and saves their digests.
2. At the source, :func:`make_patches` chunks the new files the same way and joins the chunks to that summary. A patch
   references the old bytes to reuse and includes the rest as literals.
3. At the replica, :func:`apply_patches` rebuilds the files and commits those that match the source digests.

The unit of work is a byte range, which a task holds in memory, so a large file is split across many tasks. Old bytes
are matched at any offset in the file, and optionally in other files. A single-range file sends at most 4 KiB plus 2% of
its size beyond the span from its first edit to its last. Each range boundary may cost a few extra chunks.
"""

from __future__ import annotations

import errno
import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit, struct

from spark_filesets.functions.chunking import chunk_spans, mean_chunk_bytes
from spark_filesets.functions.skew import salted_join
from spark_filesets.functions.tasks import map_partitions, spread, task_count, map_rows
from spark_filesets.operators.content import digest, verify_stream
from spark_filesets.operators.ranges import assemble, explode_byte_ranges, read_exactly
from spark_filesets.operators.report import format_error, save_report
from spark_filesets.operators.sync import IS_COPY, apply_plan, sync
from spark_filesets.operators.validation import require_safe
from spark_filesets.sources.roots import resolve_job_dir, open_existing_store
from spark_filesets.sources.snapshots import Location, latest_snapshot, save_table
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.sources.stores.base import Stat
from spark_filesets.workspace import checkpoint, scratch_table

PATCH_RANGE_BYTES = 64 << 20

_CHUNK_DIGEST_BYTES = 16
_LITERAL_BYTES = 1 << 20
_RANGE_KEY_COLUMNS = ["key", "part_no"]
# Each row is either a range with its SHA-256, or a distinct chunk of that range with its start offsets.
_SIGNATURE_SCHEMA = "key string, size long, part_no long, sha256 string, chunk binary, n_bytes long, starts array<long>"
_PATCH_SCHEMA = (
    "key string, size long, mtime_ms long, part_no long, sha256 string,"
    " position long, n_bytes long, old_key string, old_position long, content binary, error string"
)


class _PatchOp(NamedTuple):
    """A segment of a new file: literal ``content`` or a reference to old bytes. ``sha256`` covers the whole range."""

    size: int
    part_no: int
    sha256: str | None
    n_bytes: int
    old_key: str | None
    old_position: int | None
    content: bytes | None
    error: str | None


@dataclass(frozen=True)
class Patches:
    """Copy strategy for ``sync`` that runs all three delta transfer steps and reports ``bytes_sent`` per file.

    Only files that the plan changes are chunked. With ``reuse_extra``, replica-only files are chunked too and any new
    file may reuse their bytes, so files that were renamed (even with edits) or split are cheap to transfer. The
    ``summary`` and ``patches`` tables are saved in the job directory.

    The literal bytes of a patch are persisted and shuffled, so files below ``min_bytes`` or with nothing to reuse are
    copied directly. With ``min_bytes=0``, every file is transferred as a patch.
    """

    reuse_extra: bool = False
    min_bytes: int = 64 << 10
    range_bytes: int = PATCH_RANGE_BYTES

    def copy(self, plan: DataFrame, src: Store, dst: Store, job_dir: str) -> DataFrame:
        if not self.min_bytes:
            return self._patch(plan, src, dst, job_dir)
        patch_condition = (
            f"src_size >= {self.min_bytes} AND (dst_size > 0 OR {self.reuse_extra})"
        )
        is_direct_copy = expr(f"{IS_COPY} AND ({patch_condition}) IS NOT TRUE")
        copied = apply_plan(plan.where(is_direct_copy), src, dst).withColumn(
            "bytes_sent", col("bytes")
        )
        return copied.unionByName(
            self._patch(plan.where(~is_direct_copy), src, dst, job_dir)
        )

    def _patch(
        self, plan: DataFrame, src: Store, dst: Store, job_dir: str
    ) -> DataFrame:
        def stat_source(key: str, planned_size: int | None) -> tuple[int, int | None]:
            try:
                return src.describe(key)
            except OSError:
                return planned_size or 0, None

        spark = plan.sparkSession
        dst_columns = ["key", "dst_size AS size"]
        copies = (
            plan.where(IS_COPY)
            .selectExpr("key", "src_size AS size")
            .repartition(task_count(spark))
        )
        new_files = checkpoint(
            map_rows(
                copies,
                stat_source,
                copies.columns,
                "size long, mtime_ms long",
                src.threads,
            )
        )
        old_files = plan.where("action = 'update' AND dst_size > 0").selectExpr(
            *dst_columns
        )
        spare = (
            plan.where("reason = 'extra' AND dst_size > 0").selectExpr(*dst_columns)
            if self.reuse_extra
            else None
        )
        save_summary(
            old_files,
            new_files,
            dst,
            f"{job_dir}/summary",
            spare=spare,
            range_bytes=self.range_bytes,
        )
        make_patches(
            new_files,
            src,
            f"{job_dir}/summary",
            f"{job_dir}/patches",
            even_if_equal=True,
        )
        return rebuild_files(spark, f"{job_dir}/patches", dst)


def sync_by_patches(
    spark: SparkSession,
    src: Root,
    dst: Root,
    *,
    range_bytes: int = PATCH_RANGE_BYTES,
    **options: object,
) -> DataFrame:
    """Run ``sync`` with the given ``options``, comparing files by checksum and transferring every change as a patch."""
    return sync(
        spark,
        src,
        dst,
        compare="checksum",
        via=Patches(min_bytes=0, range_bytes=range_bytes),
        **options,
    )


def save_summary(
    manifest: DataFrame,
    src_manifest: DataFrame,
    root: Root,
    summary_path: Location,
    *,
    spare: DataFrame | None = None,
    range_bytes: int = PATCH_RANGE_BYTES,
) -> DataFrame:
    """Save the range and chunk digests of the replica files that also appear in ``src_manifest``.

    Chunk size is based on the size of the new file. Files in the ``spare`` manifest that are not in ``src_manifest``
    provide chunks for any new file of similar size, and must be retained until the patches are applied. Unreadable
    ranges are skipped, so their bytes will be transferred.
    """
    store = open_store(root)
    summary_path = resolve_job_dir(manifest.sparkSession, summary_path, store)

    def build_summary(files: DataFrame, is_spare: bool) -> DataFrame:
        ranges = explode_byte_ranges(files, range_bytes).withColumn(
            "known", expr("string(NULL)")
        )
        return _compute_signatures(ranges, store).withColumn("is_spare", lit(is_spare))

    old_files = manifest.select("key", "size").join(
        src_manifest.selectExpr("key", "array(size) AS new_sizes"), "key"
    )
    summary = build_summary(old_files, is_spare=False)
    if spare is not None:
        spare_files = spare.selectExpr(
            "key", "size", "array(size div 2, size * 2) AS new_sizes"
        )
        summary = summary.union(
            build_summary(
                spare_files.join(src_manifest, "key", "left_anti"), is_spare=True
            )
        )
    notes = {"range_bytes": range_bytes, "has_spare": spare is not None}
    return save_table(
        summary.withColumn("old_position", get("starts", 0)).drop("starts"),
        summary_path,
        notes=notes,
    )


def make_patches(
    manifest: DataFrame,
    root: Root,
    summary_path: Location,
    patch_path: Location,
    *,
    even_if_equal: bool = False,
) -> DataFrame:
    """Save a patch for every object in the manifest that is missing from the summary or has different content.

    A patch is a sequence of rows, each supplying ``n_bytes`` at ``position`` either as literal ``content`` or as a
    reference to ``old_key`` and ``old_position``. An object that is unreadable or has changed since it was listed gets
    an ``error`` row. With ``even_if_equal``, an unchanged object gets a patch without content to propagate its mtime.
    """
    spark = manifest.sparkSession
    store = open_existing_store(root)
    patch_path = resolve_job_dir(spark, patch_path, store)
    snapshot = latest_snapshot(spark, summary_path)
    summary = snapshot.read(spark)
    range_bytes = snapshot.notes["range_bytes"]
    has_spare = snapshot.notes["has_spare"]
    old_ranges = summary.where("chunk IS NULL AND NOT is_spare")
    files = manifest.selectExpr(
        "key", "size", "mtime_ms", "array(size) AS new_sizes"
    ).join(
        old_ranges.where("part_no = 1").selectExpr("key", "size AS old_size"),
        "key",
        "left",
    )
    ranges = checkpoint(
        explode_byte_ranges(files, range_bytes).join(
            old_ranges.selectExpr(*_RANGE_KEY_COLUMNS, "sha256 AS known"),
            _RANGE_KEY_COLUMNS,
            "left",
        )
    )
    signatures = scratch_table(
        _compute_signatures(
            ranges if has_spare else ranges.where("old_size IS NOT NULL"), store
        )
    )
    ranges = ranges.join(
        signatures.where("chunk IS NULL").select(*_RANGE_KEY_COLUMNS, "sha256"),
        _RANGE_KEY_COLUMNS,
        "left",
    )
    if not even_if_equal:
        changed_keys = ranges.where(
            "(sha256 = known AND size = old_size) IS NOT TRUE"
        ).select("key")
        ranges = ranges.join(changed_keys, "key", "left_semi")

    def generate_patch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *range_info, start, length, sha256, old_sha256, chunks in rows:
            key, size, mtime_ms, _ = range_info
            if sha256 and sha256 == old_sha256:
                yield *range_info, sha256, start, length, key, start, None, None
                continue
            try:
                content = b"".join(read_exactly(store, key, start, length))
                store.require_unchanged(key, Stat(size, mtime_ms))
            except OSError as error:
                yield *range_info, None, start, length, None, None, None, format_error(
                    error
                )
                continue
            sha256 = digest([content])
            yield from (
                (*range_info, sha256, *op, None)
                for op in _steps(content, start, _stretches(chunks or ()))
            )

    patch_ranges = ranges.join(
        _find_reusable_chunks(signatures, summary, has_spare),
        _RANGE_KEY_COLUMNS,
        "left",
    )
    inputs = [
        "key",
        "size",
        "mtime_ms",
        "part_no",
        "start_byte",
        "n_bytes",
        "sha256",
        "known",
        "reusable",
    ]
    patches = map_partitions(
        spread(patch_ranges.select(*inputs), "n_bytes"),
        generate_patch_rows,
        _PATCH_SCHEMA,
    )
    return save_table(patches, patch_path, notes={"range_bytes": range_bytes})


def apply_patches(
    spark: SparkSession,
    patch_path: Location,
    root: Root,
    *,
    report_dir: Location | None = None,
) -> DataFrame:
    """Rebuild the patched files from their old bytes and return a report with ``bytes_sent`` per file.

    A file is replaced in full, and only if every range matches the source digest. The source mtime is preserved.
    Applying patches is idempotent: a rerun produces the same bytes.
    """
    store = open_store(root)
    job_dir = resolve_job_dir(spark, report_dir, store)
    return save_report(rebuild_files(spark, patch_path, store), job_dir)


def rebuild_files(spark: SparkSession, patch_path: Location, store: Store) -> DataFrame:
    """Return the report rows for :func:`apply_patches`. Persist them, as evaluating them commits the large files."""
    snapshot = latest_snapshot(spark, patch_path)
    patches = snapshot.read(spark).withColumn("dst_key", col("key"))
    range_bytes = snapshot.notes["range_bytes"]
    files = checkpoint(
        patches.groupBy("key", "dst_key", col("size").alias("bytes"), "mtime_ms").agg(
            lit("copy").alias("op"),
            expr("sum(if(old_position IS NULL, n_bytes, 0)) AS bytes_sent"),
        )
    )
    require_safe(files, "copy", same_root=False)

    def rebuild(key: str, rows: Iterator[tuple]) -> Iterator[bytes]:
        dst_stat = store.stat(key)
        for (size, part_no, sha256), ops in itertools.groupby(
            map(_PatchOp._make, rows), key=lambda op: op[:3]
        ):
            start = (part_no - 1) * range_bytes
            length = min(range_bytes, size - start)
            if (
                dst_stat
                and dst_stat.size == size
                and digest(store.read(key, start, length)) == sha256
            ):
                # An earlier attempt may have replaced the file, overwriting the old bytes that the patch references.
                yield from verify_stream(store.read(key, start, length), sha256, key)
            else:
                yield from verify_stream(
                    (chunk for op in ops for chunk in _read_op_bytes(op, store, key)),
                    sha256,
                    key,
                )

    rebuilt = assemble(
        files,
        patches,
        _PatchOp._fields,
        rebuild,
        store,
        range_bytes,
        mtime_ms="mtime_ms",
    )
    return rebuilt.drop("mtime_ms")


def _find_reusable_chunks(
    signatures: DataFrame, summary: DataFrame, has_spare: bool
) -> DataFrame:
    """Find matching replica chunks for each range of a new file, preferring its old version over spare files."""
    old_chunks = summary.where("chunk IS NOT NULL")
    first_location = F.min(struct("key", "old_position"))
    same_file_chunks = (
        old_chunks.where("NOT is_spare")
        .groupBy("key", "chunk")
        .agg(first_location.alias("old"))
    )
    chunks = signatures.where("chunk IS NOT NULL").join(
        same_file_chunks, ["key", "chunk"], "left"
    )
    if has_spare:
        spare_chunks = (
            old_chunks.where("is_spare")
            .groupBy("chunk")
            .agg(first_location.alias("lent"))
        )
        chunks = salted_join(
            chunks, spare_chunks, ["chunk"], "left", spread_by=_RANGE_KEY_COLUMNS
        )
        chunks = chunks.withColumn("old", coalesce("old", "lent"))
    return (
        chunks.where("old IS NOT NULL")
        .withColumn("start", explode("starts"))
        .groupBy(*_RANGE_KEY_COLUMNS)
        .agg(
            expr(
                "collect_list(struct(start, n_bytes, old.key, old.old_position)) AS reusable"
            )
        )
    )


def _compute_signatures(ranges: DataFrame, store: Store) -> DataFrame:
    """Hash every readable range, and also its chunks unless the range digest matches the ``known`` column."""

    def hash_range(
        key: str, new_sizes: list[int], start: int, length: int, old_sha256: str | None
    ) -> Iterator[tuple]:
        content = memoryview(b"".join(read_exactly(store, key, start, length)))
        sha256 = digest([content])
        chunk_offsets = defaultdict(list)
        yield sha256, None, length, [start]
        mean_sizes = (
            set(map(mean_chunk_bytes, new_sizes)) if sha256 != old_sha256 else ()
        )
        for begin, end in (
            span for mean_size in mean_sizes for span in chunk_spans(content, mean_size)
        ):
            chunk_digest = hashlib.sha256(content[begin:end]).digest()[
                :_CHUNK_DIGEST_BYTES
            ]
            chunk_offsets[chunk_digest, end - begin].append(start + begin)
        yield from (
            (None, *chunk_id, offsets) for chunk_id, offsets in chunk_offsets.items()
        )

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, size, part_no, *range_args in rows:
            with suppress(OSError):
                yield from (
                    (key, size, part_no, *row) for row in hash_range(key, *range_args)
                )

    inputs = ranges.select(
        "key", "size", "part_no", "new_sizes", "start_byte", "n_bytes", "known"
    )
    return map_partitions(spread(inputs, "n_bytes"), hash_partition, _SIGNATURE_SCHEMA)


def _steps(
    content: bytes, start: int, matched_spans: Iterable[list]
) -> Iterator[tuple]:
    """Yield the patch operations for the range at ``start``: references for matched spans and literals for the gaps.

    Each operation is ``position, n_bytes, old_key, old_position, content``.
    """

    def iter_literals(begin: int, end: int) -> Iterator[tuple]:
        for position in range(begin, end, _LITERAL_BYTES):
            literal = content[
                position - start : min(position + _LITERAL_BYTES, end) - start
            ]
            yield position, len(literal), None, None, literal

    prev_end = start
    for begin, end, old_key, shift in matched_spans:
        yield from iter_literals(prev_end, begin)
        yield begin, end - begin, old_key, begin + shift, None
        prev_end = end
    yield from (
        iter_literals(prev_end, start + len(content))
        if content
        else [(start, 0, None, None, b"")]
    )


def _stretches(chunks: Iterable[dict]) -> list[list]:
    """Convert chunks to ``begin, end, old_key, shift`` spans, trimming overlaps and merging contiguous matches."""
    spans = []
    for position, length, old_key, old_position in sorted(
        tuple(chunk.values()) for chunk in chunks
    ):
        _, prev_end, *prev_origin = spans[-1] if spans else (0, 0)
        if position + length <= prev_end:
            continue
        if position <= prev_end and [old_key, old_position - position] == prev_origin:
            spans[-1][1] = position + length
        else:
            spans.append(
                [
                    max(position, prev_end),
                    position + length,
                    old_key,
                    old_position - position,
                ]
            )
    return spans


def _read_op_bytes(op: _PatchOp, store: Store, key: str) -> Iterable[bytes]:
    if op.error:
        raise OSError(errno.EIO, f"the source was not read ({op.error})", key)
    if op.old_key is None:
        return [op.content]
    return read_exactly(store, op.old_key, op.old_position, op.n_bytes)
