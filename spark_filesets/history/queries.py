"""Predefined jobs over the history tables in ``data_dir``. Jobs that take an ``out_dir`` write a table there."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spark_filesets.functions.times import epoch_ms
from spark_filesets.history import clashes, listings, objects, replay, runs, versions
from spark_filesets.sources.tables import read_manifests, read_table
from spark_filesets.workspace import scratch_dir


def listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects added, removed or modified between consecutive listings."""
    return listings.diff_listings(read_table(spark, data_dir, "listing_history"))


def object_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the saved version table through the latest listing."""
    history_df = read_table(spark, data_dir, "listing_history")
    return versions.update_versions(
        history_df, out_dir or scratch_dir(spark, "versions")
    )


def restore_plan(
    spark: SparkSession, data_dir: str, *, as_of: str = "2024-06-05"
) -> DataFrame:
    """Plan a point-in-time restore of the collection to the ``as_of`` date."""
    return versions.plan_restore(
        read_table(spark, data_dir, "listing_history"), date.fromisoformat(as_of)
    )


def prefix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track object and byte counts per top-level prefix across listings."""
    return listings.growth(read_table(spark, data_dir, "listing_history"))


def growth_forecast(
    spark: SparkSession, data_dir: str, *, days_ahead: int = 28
) -> DataFrame:
    """Forecast storage usage per top-level prefix for capacity planning."""
    return listings.forecast_prefix_bytes(
        read_table(spark, data_dir, "listing_history"), days_ahead
    )


def partial_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listings that missed part of the directory tree."""
    return listings.find_listing_gaps(read_table(spark, data_dir, "listing_history"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every past run by the final outcome of its changes."""
    return runs.summarise_runs(
        read_table(spark, data_dir, "transfer_log"),
        read_table(spark, data_dir, "transfer_runs"),
    )


def resume_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the pending changes from failed or stopped runs."""
    log_df = read_table(spark, data_dir, "transfer_log")
    runs_df = read_table(spark, data_dir, "transfer_runs")
    return runs.save_worklist(runs.unfinished_changes(log_df, runs_df), out_dir)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed attempts by cause and report which causes are resolved by a retry."""
    return runs.summarise_failures(read_table(spark, data_dir, "transfer_log"))


def transfer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's throughput and peak transfer concurrency."""
    return runs.load(read_table(spark, data_dir, "transfer_log"))


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that violated the single-writer constraint on a destination."""
    return clashes.find_conflicting_runs(read_table(spark, data_dir, "transfer_runs"))


def hot_keys(spark: SparkSession, data_dir: str, *, share: float = 0.0015) -> DataFrame:
    """Find the objects that each account for at least ``share`` of all change events."""
    return objects.find_hot_keys(read_table(spark, data_dir, "change_feed"), share)


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between each source write and its next successful copy."""
    return objects.copy_lag(
        read_table(spark, data_dir, "change_feed"),
        read_table(spark, data_dir, "transfer_log"),
    )


def move_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each moved object's final path after any subsequent moves."""
    log_df = read_table(spark, data_dir, "transfer_log")
    runs_df = read_table(spark, data_dir, "transfer_runs")
    return objects.trace_moves(log_df, runs_df)


def failover_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects that would be missing, stale or extra after a failover to the replica."""
    history_dfs = (
        read_table(spark, data_dir, name)
        for name in ("change_feed", "transfer_log", "transfer_runs")
    )
    return replay.compute_failover_exposure(
        *read_manifests(spark, data_dir), *history_dfs
    )


def storage_metering(
    spark: SparkSession, data_dir: str, *, first_day: str = "2024-07-01"
) -> DataFrame:
    """Compute daily average and peak storage usage per top-level prefix for billing."""
    manifest_df = read_table(spark, data_dir, "src_manifest")
    feed_df = read_table(spark, data_dir, "change_feed")
    return replay.metered_bytes(manifest_df, feed_df, epoch_ms(first_day))
