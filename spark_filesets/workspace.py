"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor, so losing one never loses a finished step of a job.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from spark_filesets import hadoop
from spark_filesets.errors import FilesetError

_BROADCAST_BYTES = 32 << 20


def get_workspace_dir(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir and (
        not shared_dir
        or posixpath.dirname(checkpoint_dir) == hadoop.qualify_path(spark, shared_dir)
    ):
        return checkpoint_dir
    if not shared_dir and not sc.master.startswith("local"):
        raise FilesetError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="filesets-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Return an unused path in the workspace."""
    return f"{get_workspace_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return the result, preserving its partitioning."""
    get_workspace_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the workspace as Parquet and read it back.

    A table has accurate size statistics, whereas a checkpoint inherits its plan's estimate. Use this when that
    estimate is far off: too low for rows that tasks discover in storage, which Spark would then broadcast,
    or growing with each iteration of a self-join loop.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(hadoop.literal(path))


def checkpoint_measuring(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a :func:`checkpoint` of ``df`` and SQL aggregate metrics computed in the same pass."""
    return _materialize_with_metrics(checkpoint, df, metrics)


def scratch_table_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a :func:`scratch_table` of ``df`` and SQL aggregate metrics computed in the same pass."""
    return _materialize_with_metrics(scratch_table, df, metrics)


def lookup_table(df: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Return a :func:`scratch_table`, broadcast if small so that joining it to wide rows does not shuffle them.

    ``row_bytes`` is a SQL expression for the size of a row. The table is broadcast if the measured total is at most
    ``spark.filesets.broadcastBytes`` (32 MiB by default). Larger tables use a shuffle join.
    """
    table, metrics = scratch_table_with_metrics(
        df, n_bytes=f"coalesce(sum({row_bytes}), 0)"
    )
    return (
        broadcast(table)
        if fits_broadcast(df.sparkSession, metrics["n_bytes"])
        else table
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= broadcast_bytes(spark)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(
        spark.conf.get("spark.filesets.broadcastBytes", None) or _BROADCAST_BYTES
    )


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    metrics: dict[str, str],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    result = materialize(
        df.observe(
            observation, *(expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
        )
    )
    return result, observation.get
