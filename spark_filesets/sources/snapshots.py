"""Versioned tables that are replaced atomically and never deleted.

Every save writes a new ``v<number>`` directory under the table path, committed by Spark's ``_SUCCESS``
marker. Readers use the latest committed version, so they never see a mix of old and new rows. A job can
also read the table it is replacing, and an interrupted write leaves the table unchanged.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spark_filesets import hadoop
from spark_filesets.workspace import scratch_dir

Location = str | os.PathLike

_METADATA_FILE = "_snapshot.json"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_GLOB_PATHS_OPTION = "__globPaths__"
_VERSION_DIGITS = 10
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


@dataclass(frozen=True)
class Snapshot:
    """A committed table version. ``notes`` holds custom metadata supplied by the writer."""

    folder: str
    file_format: str
    schema: dict[str, Any]
    notes: dict[str, Any]
    buckets: int = 0

    @property
    def version(self) -> int:
        return int(self.folder[-_VERSION_DIGITS:])

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if self.buckets:
            with self._in_catalog(spark) as name:
                return spark.table(name).select("*")
        reader = spark.read.schema(schema).format(self.file_format)
        return reader.load(hadoop.literal(self.folder)).select(*schema.names)

    @contextmanager
    def _in_catalog(self, spark: SparkSession) -> Iterator[str]:
        """Temporarily register the snapshot as an external table, since Spark only gets bucketing from a catalog.

        A DataFrame retains its resolved plan, so no metastore is needed. Dropping the table leaves the files intact.
        """
        location = hadoop.qualify_path(spark, self.folder)
        name = f"filesets_{uuid.uuid4().hex}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({StructType.fromJson(self.schema).toNullable().toDDL()}) USING {self.file_format}"
            f" OPTIONS ('{_SUCCESS_MARKER_OPTION}' 'true', '{_GLOB_PATHS_OPTION}' 'false')"
            f" CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")


def save_table(
    df: DataFrame,
    path: Location | None = None,
    *,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    buckets: int = 0,
    dealt: bool = False,
    file_format: str = "parquet",
    notes: dict[str, Any] | None = None,
) -> DataFrame:
    """Save ``df`` as a new table version and read it back. ``path`` defaults to a directory in the workspace.

    ``cluster_by`` sorts the rows across files, so a filter on its first column skips non-matching row
    groups. Unlike ``partition_by``, it suits high-cardinality, heavily skewed columns.

    Alternatively, ``buckets`` hash-partitions by ``key`` into that many files, each sorted by key. Tables with the
    same bucket count join on ``key`` without a shuffle, so each comparison of bucketed listings costs only a scan.
    Each bucket is read by one task; aim for about a million rows per bucket. Set ``dealt`` to skip repartitioning
    when ``df`` already has one partition per bucket, as it does after a bucketed join.
    """
    if buckets and (partition_by or cluster_by):
        raise ValueError("a table in buckets can be neither partitioned nor clustered")
    spark = df.sparkSession
    if path is None:
        path, version = scratch_dir(spark, "table"), 1
    else:
        version = _latest_claimed_version(spark, path) + 1
    folder = version_folder(path, version)
    metadata = dict(
        file_format=file_format,
        schema=df.schema.jsonValue(),
        notes=notes or {},
        buckets=buckets,
    )
    snapshot = Snapshot(folder, **metadata)
    # Creating the metadata file claims the version, so concurrent writers cannot mix their files.
    hadoop.create_file(
        spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata).encode()
    )
    if buckets:
        with snapshot._in_catalog(spark) as name:
            (df if dealt else df.repartition(buckets, "key")).write.insertInto(name)
        return snapshot.read(spark)
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("append").option(_SUCCESS_MARKER_OPTION, "true")
    writer.save(folder, file_format, partitionBy=list(partition_by) or None)
    return snapshot.read(spark)


def iter_snapshots(spark: SparkSession, path: Location) -> Iterator[Snapshot]:
    """Yield the committed versions of a table, newest first."""
    for version in range(_latest_claimed_version(spark, path), 0, -1):
        folder = version_folder(path, version)
        if hadoop.exists(spark, f"{folder}/_SUCCESS"):
            yield Snapshot(
                folder,
                **json.loads(hadoop.read_file(spark, f"{folder}/{_METADATA_FILE}")),
            )


def latest_snapshot(spark: SparkSession, path: Location) -> Snapshot:
    for snapshot in iter_snapshots(spark, path):
        return snapshot
    raise FileNotFoundError(f"no table has been saved at {path}")


def table_exists(spark: SparkSession, path: Location) -> bool:
    return any(iter_snapshots(spark, path))


def load_table(spark: SparkSession, path: Location) -> DataFrame:
    """Read the latest committed version of a saved table."""
    return latest_snapshot(spark, path).read(spark)


def version_folder(path: Location, version: int) -> str:
    return f"{path}/v{version:0{_VERSION_DIGITS}d}"


def _latest_claimed_version(spark: SparkSession, path: Location) -> int:
    """Return the highest claimed version, committed or not, or 0 if there is none."""
    latest_folder = next(
        hadoop.glob_descending(spark, f"{hadoop.literal(path)}/{_VERSION_GLOB}"), None
    )
    return int(latest_folder[-_VERSION_DIGITS:]) if latest_folder else 0
