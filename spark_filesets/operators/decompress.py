"""Decompress a directory tree's gzip files into another root so that they are searchable and splittable."""

from __future__ import annotations

import errno
import itertools
import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit

from spark_filesets.functions import keys
from spark_filesets.functions.tasks import spread, map_rows
from spark_filesets.operators.report import (
    FAILED,
    OUTCOME_SCHEMA,
    SKIPPED,
    format_error,
    save_report,
)
from spark_filesets.operators.transfer import with_protected_flags
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.snapshots import Location, save_table
from spark_filesets.sources.stores import Root
from spark_filesets.sources.stores.base import CHUNK_BYTES

COPIED = "copied"
EXPANDED = "expanded"
DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class DamagedGzipError(OSError):
    """The stream starts with the gzip magic bytes but is corrupt, truncated or followed by trailing data."""


def decompress(
    manifest: DataFrame,
    src: Root,
    dst: Root,
    report_dir: Location | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write each listed object to ``dst``, removing one layer of gzip compression, and return the report.

    Gzip is detected by magic bytes, not by file extension. The status is ``expanded`` for valid gzip, ``copied`` for
    non-gzip data, ``damaged`` for corrupt gzip, or ``failed`` on a storage error. A decompressed object's ``.gz``
    suffix is stripped unless the resulting name is invalid or collides with a file or directory in the manifest.
    Corrupt objects produce no output and are also recorded, with their errors, in the ``quarantine`` table in
    ``report_dir``. Each object is streamed by a single task, and is ``skipped`` if its destination exists and
    ``overwrite`` is not set.
    """
    src, dst = open_store_pair(src, dst)
    job_path = resolve_job_dir(manifest.sparkSession, report_dir, src, dst)

    def decompress_object(
        key: str,
        short_key: str,
        size: int,
        is_protected: bool,
        is_short_protected: bool,
    ) -> tuple:
        try:
            chunks, head = src.read(key), b""
            while len(head) < len(_GZIP_MAGIC) and (chunk := next(chunks, b"")):
                head += chunk
            chunks = itertools.chain([head], chunks)
            if not head.startswith(_GZIP_MAGIC):
                return (
                    (key, SKIPPED, size, None)
                    if is_protected
                    else (key, COPIED, dst.write(key, chunks), None)
                )
            if is_short_protected:
                return short_key, SKIPPED, size, None
            return short_key, EXPANDED, dst.write(short_key, gunzip(chunks)), None
        except OSError as error:
            return (
                None,
                DAMAGED if isinstance(error, DamagedGzipError) else FAILED,
                size,
                format_error(error),
            )

    objects = with_protected_flags(
        _with_decompressed_keys(manifest),
        dst,
        overwrite,
        is_kept="key",
        is_short_kept="short_key",
    )
    input_cols = ["key", "short_key", "size", "is_kept", "is_short_kept"]
    result_schema = f"dst_key string, {OUTCOME_SCHEMA}"
    threads = max(src.threads, dst.threads)
    outcomes = map_rows(
        spread(objects),
        decompress_object,
        input_cols,
        result_schema,
        threads,
        drop=input_cols[1:],
    )
    report = save_report(outcomes.withColumn("op", lit("copy")), job_path)
    save_table(
        report.where(f"status = '{DAMAGED}'").select("key", "error"),
        f"{job_path}/quarantine",
    )
    return report


def _with_decompressed_keys(manifest: DataFrame) -> DataFrame:
    """Return ``key, size, short_key``, where ``short_key`` is the destination key if the object is gzip."""
    directories = (
        manifest.select(keys.directory().alias("key"))
        .distinct()
        .select(explode(keys.ancestors()))
    )
    existing_paths = (
        manifest.selectExpr("concat(key, '/') AS path").union(directories).distinct()
    )
    short_keys = (
        manifest.where("endswith(key, '.gz')")
        .selectExpr("key", "substring(key, 1, length(key) - 3) AS short_key")
        .where(keys.is_valid("short_key"))
        .join(existing_paths, expr("path = concat(short_key, '/')"), "left_anti")
    )
    objects = manifest.select("key", "size").join(short_keys, "key", "left")
    return objects.withColumn("short_key", coalesce("short_key", "key"))


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress all gzip members in order, yielding chunks of bounded size regardless of compression ratio."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        for pending in chunks:
            while pending:
                if decompressor.eof:
                    decompressor = zlib.decompressobj(_GZIP_WBITS)
                yield decompressor.decompress(pending, CHUNK_BYTES)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
    except zlib.error as error:
        raise DamagedGzipError(errno.EBADMSG, str(error)) from error
    if not decompressor.eof:
        raise DamagedGzipError(errno.EBADMSG, "the last member is incomplete")
