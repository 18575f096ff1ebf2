"""Split a large copy workload into sequential batches (waves), or balance it across workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from spark_filesets.functions.ordered import with_row_number, with_running_totals
from spark_filesets.functions.tasks import OBJECT_COST
from spark_filesets.sources.snapshots import Location, load_table, save_table

_WAVES_PER_FOLDER = 32


def assign_waves(copies: DataFrame, wave_bytes: int) -> DataFrame:
    """Order a manifest newest first and batch it into waves of about ``wave_bytes``.

    Objects are never split, so a wave may exceed the target size and wave numbers may have gaps.
    """
    totals = with_running_totals(
        copies.select("key", "size", "mtime_ms"),
        [],
        [desc("mtime_ms"), "key"],
        so_far=("sum", "size"),
    )
    return totals.selectExpr(
        "key",
        "size",
        "so_far - size AS bytes_before",
        f"bytes_before DIV {wave_bytes} AS wave",
    )


def save_waves(waves: DataFrame, path: Location | None) -> DataFrame:
    """Save consecutive waves in shared partitions to avoid small files, since a wave of large objects has few rows."""
    with_folder = waves.withColumn("folder", expr(f"wave DIV {_WAVES_PER_FOLDER}"))
    return save_table(
        with_folder.sortWithinPartitions("folder", "wave"),
        path,
        partition_by=["folder"],
    ).drop("folder")


def read_wave(spark: SparkSession, path: Location, wave: int) -> DataFrame:
    """Read the manifest of one saved wave, pruning other partitions and the row groups of other waves."""
    return (
        load_table(spark, path)
        .where(f"folder = {wave // _WAVES_PER_FOLDER} AND wave = {wave}")
        .drop("folder")
    )


def assign_workers(copies: DataFrame, n_workers: int) -> DataFrame:
    """Assign every object to a ``worker``, using its size plus a fixed overhead as its ``cost``.

    Objects are assigned by descending cost in a round-robin that reverses direction on each pass. No worker's load
    then exceeds another's by more than the cost of its own largest object.
    """
    costs = copies.selectExpr("key", f"size + {OBJECT_COST} AS cost")
    return (
        with_row_number(costs, [], [desc("cost"), "key"], "place")
        .withColumn("turn", expr(f"(place - 1) % {2 * n_workers}"))
        .selectExpr("key", "cost", f"least(turn, {2 * n_workers - 1} - turn) AS worker")
    )
