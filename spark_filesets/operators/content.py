"""Read object contents into a DataFrame and compute checksums."""

from __future__ import annotations

import errno
import hashlib
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spark_filesets.functions.tasks import map_partitions, read_ahead, spread, map_rows
from spark_filesets.operators.report import DONE
from spark_filesets.sources.listing import ls
from spark_filesets.sources.roots import resolve_job_dir
from spark_filesets.sources.snapshots import (
    Location,
    latest_snapshot,
    save_table,
    table_exists,
)
from spark_filesets.sources.stores import Root, open_store
from spark_filesets.sources.stores.base import MAX_OBJECT_BYTES


def get(
    manifest: DataFrame, root: Root, max_bytes: int = MAX_OBJECT_BYTES
) -> DataFrame:
    """Add a ``content`` column with the raw bytes of each object in the manifest.

    The job fails if an object is missing or larger than ``max_bytes``. Filter the manifest first, because
    Spark cannot push predicates down through this step. Spark also cannot estimate the result's size, so save
    the result before joining it.
    """
    store = open_store(root)
    key_index, size_index = map(manifest.columns.index, ("key", "size"))

    def read_object(row: tuple) -> bytes:
        return store.read_all(row[key_index], max_bytes)

    def estimate_size(row: tuple) -> int:
        return max_bytes if row[size_index] is None else row[size_index]

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*row, content)
            for row, content in read_ahead(
                read_object, rows, estimate_size, store.threads
            )
        )

    return map_partitions(
        spread(manifest), read_partition, f"{manifest.schema.toDDL()}, content binary"
    )


def checksum(manifest: DataFrame, root: Root | None = None) -> DataFrame:
    """Add a ``sha256`` column computed from ``content``, or from the stored files if ``root`` is given.

    Stored files can be of any size. The job fails if a listed object is missing.
    """
    if root is None:
        return manifest.withColumn("sha256", expr("sha2(binary(content), 256)"))
    store = open_store(root)
    return map_rows(
        spread(manifest),
        lambda key: (digest(store.read(key)),),
        ["key"],
        "sha256 string",
        store.threads,
    )


def read_back_checksums(
    report: DataFrame, root: Root, statuses: Sequence[str] = (DONE,)
) -> DataFrame:
    """Add the current ``size`` and ``sha256`` of the file at ``dst_key`` to report rows with the given statuses.

    Both columns are null for all other rows and for missing files.
    """
    store = open_store(root)

    def read_size_and_digest(
        dst_key: str | None, status: str
    ) -> tuple[int | None, str | None]:
        file_info = status in statuses and store.find(dst_key)
        return (
            (file_info.size, digest(store.read(dst_key))) if file_info else (None, None)
        )

    partitioned = spread(report, size="bytes")
    return map_rows(
        partitioned,
        read_size_and_digest,
        ["dst_key", "status"],
        "size bigint, sha256 string",
        store.threads,
    )


def refresh_checksums(
    spark: SparkSession, root: Root, manifest_path: Location
) -> DataFrame:
    """Incrementally refresh a root's saved manifest, hashing only new or changed files.

    A digest is reused if the file's size and modification time are unchanged. ``rehashed`` flags the files read
    by this call (all files on the first call). Deleted keys are dropped and bucketing is preserved.
    """
    store = open_store(root)
    manifest_path = resolve_job_dir(spark, manifest_path, store)
    listing = ls(spark, store)
    if not table_exists(spark, manifest_path):
        return save_table(
            checksum(listing, store).withColumn("rehashed", lit(True)), manifest_path
        )
    snapshot = latest_snapshot(spark, manifest_path)
    with_saved_digests = listing.join(
        snapshot.read(spark).select(*listing.columns, "sha256"), listing.columns, "left"
    )

    def refresh_digest(key: str, sha256: str | None) -> tuple[str, bool]:
        return sha256 or digest(store.read(key)), sha256 is None

    partitioned = spread(with_saved_digests, size="if(sha256 IS NULL, size, 0)")
    refreshed = map_rows(
        partitioned,
        refresh_digest,
        ["key", "sha256"],
        "sha256 string, rehashed boolean",
        store.threads,
    )
    return save_table(refreshed, manifest_path, buckets=snapshot.buckets)


def digest(chunks: Iterable[bytes]) -> str:
    hasher = hashlib.sha256()
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.hexdigest()


def verify_stream(
    chunks: Iterable[bytes], expected_sha256: str, key: str
) -> Iterator[bytes]:
    """Yield the chunks unchanged, then raise if their SHA-256 does not match the expected digest."""
    hasher = hashlib.sha256()
    for chunk in chunks:
        hasher.update(chunk)
        yield chunk
    if hasher.hexdigest() != expected_sha256:
        raise OSError(errno.EIO, "the bytes do not match their digest", key)
