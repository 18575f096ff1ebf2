"""Verify a replica against a saved checksum list, without rereading the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from spark_filesets.errors import FilesetError
from spark_filesets.functions.crc import CRCS
from spark_filesets.operators.content import checksum
from spark_filesets.operators.part_digests import (
    COMMON_PART_BYTES,
    etags,
    normalise_etag,
    reproduce_etags,
    tree_hash,
)
from spark_filesets.operators.ranges import RANGE_BYTES, checksum_multipart
from spark_filesets.plans.sync import join_manifests
from spark_filesets.sources.listing import ls
from spark_filesets.sources.roots import resolve_job_dir
from spark_filesets.sources.snapshots import Location, load_table, save_table
from spark_filesets.sources.stores import Root, open_store

# Most reliable first. SHA-256 requires one task to read the whole file; the others can be parallelized across tasks.
ALGORITHMS = ("sha256", "sha256_tree", *reversed(CRCS), "etag")


def with_checksum(
    manifest: DataFrame, root: Root, algorithm: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Add a checksum column named after ``algorithm``, which must be one of :data:`ALGORITHMS`."""
    if algorithm == "sha256":
        return checksum(manifest, root)
    if algorithm == "sha256_tree":
        return tree_hash(manifest, root, range_bytes)
    if algorithm == "etag":
        return etags(manifest, root)
    return checksum_multipart(manifest, root, range_bytes, [algorithm]).drop("n_ranges")


def save_checksum_list(
    spark: SparkSession,
    root: Root,
    path: Location,
    *,
    algorithm: str = "sha256",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """List and checksum every file in a root, and save the manifest outside that root."""
    store = open_store(root)
    path = resolve_job_dir(spark, path, store)
    return save_table(
        with_checksum(ls(spark, store), store, algorithm, range_bytes), path
    )


def verify(
    spark: SparkSession,
    checksum_list: Location,
    replica: Root,
    report_dir: Location | None = None,
    *,
    range_bytes: int = RANGE_BYTES,
    part_sizes: Sequence[int] = COMMON_PART_BYTES,
) -> DataFrame:
    """Checksum the replica and return ``key, verdict, expected, actual`` for every key in the list or the replica.

    Uses the first of :data:`ALGORITHMS` that is a column of the list, so an object store inventory with a CRC or ETag
    also works. Checksums are reported in hex. The verdict is ``missing``, ``extra``, ``size``, ``corrupt`` or ``ok``;
    modification times are ignored. Missing and damaged objects are saved to the ``repairs`` table in ``report_dir``,
    which can be passed to ``cp`` with ``overwrite=True``.

    An object whose ETag is incompatible with all ``part_sizes`` is ``unchecked``. An object is falsely reported as
    ``corrupt`` if it was uploaded with the same part count but another part size, or if its ETag is not MD5-based.
    """
    store = open_store(replica)
    expected = load_table(spark, checksum_list)
    job_dir = resolve_job_dir(spark, report_dir, store)
    algorithm = next((name for name in ALGORITHMS if name in expected.columns), None)
    if algorithm is None:
        raise FilesetError(
            f"{checksum_list} has none of the columns {', '.join(ALGORITHMS)}"
        )
    listing = ls(spark, store)
    checksum_hex = _hex_checksum(algorithm)
    if algorithm == "etag":
        actual = reproduce_etags(listing, store, expected, part_sizes)
    else:
        actual = with_checksum(listing, store, algorithm, range_bytes)
    verdicts = save_table(
        join_manifests(
            expected.withColumn("sha256", checksum_hex),
            actual.withColumn("sha256", checksum_hex),
        ).selectExpr(
            "key",
            """CASE WHEN NOT in_dst THEN 'missing' WHEN NOT in_src THEN 'extra' WHEN src_size <> dst_size THEN 'size'
                    WHEN src_sha256 = dst_sha256 THEN 'ok' WHEN dst_sha256 IS NULL THEN 'unchecked'
                    ELSE 'corrupt' END AS verdict""",
            "src_sha256 AS expected",
            "dst_sha256 AS actual",
            "src_size AS size",
        ),
        f"{job_dir}/verdicts",
    )
    repairs = verdicts.where("verdict IN ('missing', 'size', 'corrupt')")
    save_table(
        repairs.selectExpr("key", "size", f"expected AS {algorithm}"),
        f"{job_dir}/repairs",
    )
    return verdicts.drop("size")


def _hex_checksum(algorithm: str) -> Column:
    if crc := CRCS.get(algorithm):
        return lpad(lower(F.hex(algorithm)), crc.width // 4, "0")
    return normalise_etag() if algorithm == "etag" else col(algorithm)
