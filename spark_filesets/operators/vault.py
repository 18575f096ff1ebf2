"""Encrypt a directory tree for untrusted storage, and decrypt it.

A vault file is a header with a random salt, followed by segments encrypted with AES-256-GCM by Spark's
``aes_encrypt``. The per-file key is the HMAC-SHA-256 of the header and path, keyed with the secret, so a file moved
to another path cannot be decrypted. Each segment's index and last-segment flag are authenticated, so reordering,
duplication and truncation are detected. Names and sizes are not hidden, and the format cannot detect that a whole
file was deleted or rolled back to an older version at the same path.

Segments are read, passed through the cipher and written within one task, with no shuffle in between. Each has a fixed
offset in both files, so a large object can be split across tasks by byte range. The secret is sent to executors in
the task closure and never appears in a query plan, report or error message.
"""

from __future__ import annotations

import errno
import hmac
import itertools
import secrets
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spark_filesets.functions.tasks import map_partitions, spread, map_rows
from spark_filesets.operators.ranges import (
    RANGE_BYTES,
    explode_byte_ranges,
    finish_uploads,
    read_exactly,
    start_uploads,
)
from spark_filesets.operators.report import (
    DONE,
    PLANNED,
    SKIPPED,
    format_error,
    save_report,
)
from spark_filesets.operators.transfer import with_protected_flags
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.snapshots import Location
from spark_filesets.sources.stores import Root, Store
from spark_filesets.sources.stores.base import RangedStore, Stat
from spark_filesets.workspace import checkpoint

SECRET_BYTES = 32
SEGMENT_BYTES = 1 << 20

_MAGIC = b"FSV1"
_SALT_BYTES = 32
# Per-segment GCM overhead: a 12-byte nonce and a 16-byte authentication tag.
_GCM_OVERHEAD_BYTES = 28
_ALL_SEGMENTS = 1 << 40
_SEGMENT_SCHEMA = (
    "key string, upload string, part_no bigint, error string,"
    " header binary, file_key binary, position binary, content binary"
)


class _Layout(NamedTuple):
    header_bytes: int
    segment_bytes: int


class _CipherTransform(NamedTuple):
    source: _Layout
    cipher: str
    target: _Layout


_PLAIN = _Layout(0, SEGMENT_BYTES)
_SEALED = _Layout(len(_MAGIC) + _SALT_BYTES, SEGMENT_BYTES + _GCM_OVERHEAD_BYTES)
_ENCRYPTION = _CipherTransform(
    _PLAIN, "aes_encrypt(content, file_key, 'GCM', 'DEFAULT', X'', position)", _SEALED
)
_DECRYPTION = _CipherTransform(
    _SEALED,
    f"if(length(content) >= {_GCM_OVERHEAD_BYTES}, try_aes_decrypt(content, file_key, 'GCM', 'DEFAULT', position), NULL)",
    _PLAIN,
)


def encrypt(
    manifest: DataFrame,
    src: Root,
    vault: Root,
    secret: bytes,
    report_dir: Location | None = None,
    *,
    overwrite: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Encrypt each listed object to the same key in ``vault`` using a 256-bit ``secret``, and return the report.

    Existing vault files are skipped unless ``overwrite`` is set. An object fails if it is modified while being read.
    """
    return _apply_cipher(
        manifest, src, vault, secret, report_dir, overwrite, range_bytes, _ENCRYPTION
    )


def decrypt(
    manifest: DataFrame,
    vault: Root,
    dst: Root,
    secret: bytes,
    report_dir: Location | None = None,
    *,
    overwrite: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Decrypt the listed vault files to ``dst``, and return the report.

    A file that was modified, truncated, moved or encrypted with another secret fails and leaves no partial output.
    Existing objects are skipped unless ``overwrite`` is set. ``range_bytes`` need not match the value used to encrypt.
    """
    return _apply_cipher(
        manifest, vault, dst, secret, report_dir, overwrite, range_bytes, _DECRYPTION
    )


def _apply_cipher(
    manifest: DataFrame,
    src: Root,
    dst: Root,
    secret: bytes,
    report_dir: Location | None,
    overwrite: bool,
    range_bytes: int,
    transform: _CipherTransform,
) -> DataFrame:
    if len(secret) != SECRET_BYTES:
        raise ValueError(f"the secret must have {SECRET_BYTES} bytes")
    (src, dst), (src_layout, cipher_expr, dst_layout) = (
        open_store_pair(src, dst),
        transform,
    )
    job_dir = resolve_job_dir(manifest.sparkSession, report_dir, src, dst)
    segments_per_range = (
        max(range_bytes // SEGMENT_BYTES, 1)
        if isinstance(dst, RangedStore)
        else _ALL_SEGMENTS
    )

    def generate_header(key: str) -> tuple[bytes]:
        return (
            (
                _MAGIC + secrets.token_bytes(_SALT_BYTES)
                if dst_layout.header_bytes
                else b""
            ),
        )

    def start_upload_if_large(
        key: str, dst_key: str, size: int
    ) -> tuple[str | None, int, int]:
        src_stat = src.describe(key)
        is_large = (
            src_stat.size
            > src_layout.header_bytes + segments_per_range * src_layout.segment_bytes
        )
        return dst.start_upload(dst_key) if is_large else None, *src_stat

    flagged = with_protected_flags(
        manifest.selectExpr("key", "size AS bytes").dropDuplicates(["key"]),
        dst,
        overwrite,
        kept="key",
    )
    objects = checkpoint(
        map_rows(flagged, generate_header, ["key"], "header binary")
    ).withColumn("dst_key", col("key"))
    started, _ = start_uploads(objects.where("NOT kept"), start_upload_if_large, dst)
    started = started.selectExpr(
        "*", "bytes AS size", f"greatest(bytes - {src_layout.header_bytes}, 0) AS body"
    )
    ranges = explode_byte_ranges(
        started.where(f"status = '{PLANNED}'"),
        segments_per_range * src_layout.segment_bytes,
        "body",
    )
    segments = _read_segments(ranges, src, src_layout, secret).withColumn(
        "content", expr(f"concat(header, {cipher_expr})")
    )
    n_segments = f"((body - 1) DIV {src_layout.segment_bytes} + 1)"
    output_size = expr(
        f"{dst_layout.header_bytes} + body + {n_segments} * {dst_layout.segment_bytes - src_layout.segment_bytes}"
    )
    uploads = started.withColumns(
        {"bytes": output_size, "dst_ms": expr("bigint(NULL)")}
    )
    outcomes = (
        finish_uploads(
            uploads, _write_segments(segments, dst, dst_layout, segments_per_range), dst
        )
        .selectExpr(
            "key", "status", f"if(status = '{DONE}', bytes, size) AS bytes", "error"
        )
        .union(objects.where("kept").selectExpr("key", f"'{SKIPPED}'", "bytes", "NULL"))
    )
    return save_report(
        outcomes.selectExpr("*", "key AS dst_key", "'copy' AS op"), job_dir
    )


def _read_segments(
    ranges: DataFrame, src: Store, layout: _Layout, secret: bytes
) -> DataFrame:
    """Read each byte range as consecutive segment rows.

    A file's first segment includes the ``header`` to write. A read failure ends the range with an ``error`` row.
    """

    def read_range(
        key: str, header: bytes, size: int, source_ms: int, start: int, length: int
    ) -> Iterator[tuple]:
        vault_header = header or b"".join(src.read(key, 0, layout.header_bytes))
        file_key = hmac.digest(secret, vault_header + key.encode(), "sha256")
        first_index = start // layout.segment_bytes
        chunks = read_exactly(src, key, layout.header_bytes + start, length)
        for index, segment in enumerate(
            _rechunk(chunks, layout.segment_bytes) if length else [b""], first_index
        ):
            is_last = layout.header_bytes + (index + 1) * layout.segment_bytes >= size
            yield b"" if index else header, file_key, struct.pack(
                ">Q?", index, is_last
            ), segment
        src.require_unchanged(key, Stat(size, source_ms))

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, upload, part_no, *range_args in rows:
            try:
                yield from (
                    (key, upload, part_no, None, *segment)
                    for segment in read_range(key, *range_args)
                )
            except OSError as error:
                yield key, upload, part_no, error.strerror or str(
                    error
                ), None, None, None, None

    inputs = ranges.select(
        "key",
        "upload",
        "part_no",
        "header",
        "size",
        "source_ms",
        "start_byte",
        "n_bytes",
    )
    return map_partitions(spread(inputs, "n_bytes"), read_partition, _SEGMENT_SCHEMA)


def _write_segments(
    segments: DataFrame, dst: Store, layout: _Layout, segments_per_range: int
) -> DataFrame:
    """Write each range as an upload part or a whole object, and return ``dst_key, error`` for each failure."""

    def iter_validated_content(rows: Iterable[tuple]) -> Iterator[bytes]:
        for *_, error, content in rows:
            if content is None:
                raise OSError(
                    errno.EBADMSG,
                    error or "the file was altered or moved, or the secret is wrong",
                )
            yield content

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, upload, part_no), range_rows in itertools.groupby(
            rows, key=lambda row: row[:3]
        ):
            start = (
                layout.header_bytes
                + (part_no - 1) * segments_per_range * layout.segment_bytes
                if part_no > 1
                else 0
            )
            try:
                if upload:
                    dst.write_range(
                        key, upload, part_no, start, iter_validated_content(range_rows)
                    )
                else:
                    dst.write(key, iter_validated_content(range_rows))
            except OSError as error:
                yield key, format_error(error)

    inputs = segments.select("key", "upload", "part_no", "error", "content")
    return map_partitions(inputs, write_partition, "dst_key string, error string")


def _rechunk(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Regroup a byte stream into chunks of ``size`` bytes. The last chunk may be shorter, but is never empty."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= size:
            yield bytes(buffer[:size])
            del buffer[:size]
    if buffer:
        yield bytes(buffer)
