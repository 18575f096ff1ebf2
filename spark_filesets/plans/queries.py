"""Predefined planning jobs over the tables in ``data_dir``. Jobs that take an ``out_dir`` save their output there."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from spark_filesets.functions.tasks import task_count
from spark_filesets.functions.times import epoch_ms
from spark_filesets.plans import (
    delta,
    distant,
    lifecycle,
    moves,
    sync,
    sync_review,
    two_way,
    workload,
)
from spark_filesets.sources.change_feed import merge_changes
from spark_filesets.sources.snapshots import load_table, save_table, table_exists
from spark_filesets.sources.tables import read_manifests, read_table
from spark_filesets.workspace import checkpoint, scratch_dir

_OBJECTS_PER_BUCKET = 1_000_000


def sync_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delete: bool = True,
) -> DataFrame:
    """Plan a sync of the source to its replica in all three comparison modes."""
    return save_table(
        sync.plans_by_mode(*read_manifests(spark, data_dir), delete=delete), out_dir
    )


def sync_plan_totals(
    spark: SparkSession, data_dir: str, *, compare: str = "checksum"
) -> DataFrame:
    """Summarise the actions needed to make the replica match its source, with object and byte counts."""
    return sync.plan_totals(
        sync.sync_plan(*read_manifests(spark, data_dir), compare, delete=True)
    )


def sync_plan_bucketed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    compare: str = "checksum",
    buckets: int = 0,
) -> DataFrame:
    """Save both listings as sorted, bucketed tables and plan a mirror sync from them without a shuffle.

    Writes the ``src`` and ``dst`` tables to ``out_dir``. Defaults to one bucket per core or per million objects,
    whichever gives more.
    """
    listings = _save_bucketed_listings(
        spark, data_dir, out_dir or scratch_dir(spark, "listings"), buckets
    )
    return sync.sync_plan(*listings, compare, delete=True)


def sync_plan_current(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    compare: str = "mtime",
    buckets: int = 0,
) -> DataFrame:
    """Plan a mirror sync as of the latest change feed events, without relisting objects or shuffling a listing.

    The first call saves both listings as the bucketed tables ``src`` and ``dst`` in ``out_dir``. Every call merges the
    change feed into the source listing and compares the two bucket by bucket.
    """
    out_dir = out_dir or scratch_dir(spark, "listings")
    if not table_exists(spark, f"{out_dir}/dst"):
        _save_bucketed_listings(spark, data_dir, out_dir, buckets)
    src = merge_changes(read_table(spark, data_dir, "change_feed"), f"{out_dir}/src")
    return sync.sync_plan(
        src, load_table(spark, f"{out_dir}/dst"), compare, delete=True
    )


def _save_bucketed_listings(
    spark: SparkSession, data_dir: str, out_dir: str, buckets: int
) -> list[DataFrame]:
    listings = read_manifests(spark, data_dir)
    buckets = buckets or max(
        task_count(spark), listings[0].count() // _OBJECTS_PER_BUCKET
    )
    return [
        save_table(df, f"{out_dir}/{side}", buckets=buckets)
        for side, df in zip(("src", "dst"), listings)
    ]


def sync_distant_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff the source and replica listings using messages whose size scales with the number of differences.

    Runs both sides of the protocol, and writes the ``messages`` folder and the ``differences`` table to ``out_dir``.
    """
    out_dir, (src, dst) = out_dir or scratch_dir(spark, "exchange"), read_manifests(
        spark, data_dir
    )
    replica_handler = functools.partial(distant.answer, dst)
    return distant.remote_diff(
        src, f"{out_dir}/messages", replica_handler, f"{out_dir}/differences"
    )


def sync_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed objects, which can be moved within the replica instead of being copied again."""
    return sync.detect_renames(*read_manifests(spark, data_dir))


def sync_two_way_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile a source and a replica that have both changed since they were last in sync."""
    base = read_table(spark, data_dir, "base_manifest")
    return save_table(
        two_way.plan_two_way_sync(base, *read_manifests(spark, data_dir)), out_dir
    )


def sync_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths that are a file on one side and a directory on the other."""
    return sync_review.find_blockers(*read_manifests(spark, data_dir))


def sync_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List replica objects whose content would be lost in a mirror sync."""
    return sync_review.find_data_loss(*read_manifests(spark, data_dir))


def sync_delete_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse a mirror sync's deletes into directory prefixes and individual keys."""
    return sync_review.compute_delete_cover(*read_manifests(spark, data_dir))


def delta_blocks(
    spark: SparkSession, data_dir: str, *, block_bytes: int = 256
) -> DataFrame:
    """Count the bytes to transfer for changed files when reusing the replica's existing blocks."""
    src = read_table(spark, data_dir, "src_objects")
    dst = read_table(spark, data_dir, "dst_objects")
    return delta.block_delta(src, dst, block_bytes)


def transfer_waves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wave_bytes: int = 10 << 30,
) -> DataFrame:
    """Batch the pending copies into waves of about ``wave_bytes``, newest first."""
    copies = sync.pending_copies(*read_manifests(spark, data_dir))
    return workload.save_waves(workload.assign_waves(copies, wave_bytes), out_dir)


def transfer_balance(
    spark: SparkSession, data_dir: str, *, n_workers: int = 64
) -> DataFrame:
    """Balance the pending copies across workers."""
    return workload.assign_workers(
        sync.pending_copies(*read_manifests(spark, data_dir)), n_workers
    )


def lifecycle_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the saved lifecycle rules to every object and save the plan partitioned by verb."""
    plan = lifecycle.apply_rules(
        read_table(spark, data_dir, "src_manifest"),
        read_table(spark, data_dir, "selection_rules"),
    )
    return save_table(
        plan.selectExpr("*", "verb AS list"), out_dir, partition_by=["list"]
    ).drop("list")


def retention_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recent_from: str = "2024-06-01",
) -> DataFrame:
    """Apply the retention policy and save the expired objects as a manifest for deletion."""
    manifest = read_table(spark, data_dir, "src_manifest")
    plan = checkpoint(
        lifecycle.apply_retention_policy(manifest, epoch_ms(recent_from), n_latest=3)
    )
    save_table(plan.where("action = 'delete'").select(*manifest.columns), out_dir)
    return plan.select("key", "size", "action", "reason")


def mv_relayout_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan moving the entire collection into date folders under a new root."""
    return save_table(
        moves.plan_date_folder_moves(read_table(spark, data_dir, "src_manifest")),
        out_dir,
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would overwrite each other on storage that ignores case and Unicode form."""
    return moves.find_colliding_keys(read_table(spark, data_dir, "src_manifest"))


def mv_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the requested renames into waves by dependency, and flag swaps and cycles."""
    return moves.order_chains(
        moves.unambiguous_moves(read_table(spark, data_dir, "change_requests"))
    )
