"""Incrementally update a saved manifest from storage change events, without relisting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from spark_filesets.sources.snapshots import Location, latest_snapshot, save_table


def filter_content_changes(feed: DataFrame) -> DataFrame:
    """Keep only put and delete events; tag and unknown events do not change object content."""
    return feed.where("op IN ('put', 'delete')")


def get_latest_states(feed: DataFrame) -> DataFrame:
    """Reduce a batch or stream of events to one ``key, event_id, event_ms, live, size, sha256`` row per key.

    Keeps the latest event by time, breaking ties by highest ID. An aggregation is used instead of a window,
    so events for a hot key are combined before the shuffle and duplicate rows do not affect the result.
    """
    return (
        filter_content_changes(feed)
        .groupBy("key")
        .agg(
            expr(
                "max(struct(event_ms, event_id, op = 'put' AS live, size, sha256)) AS last"
            )
        )
        .selectExpr(
            "key",
            "last.event_id",
            "last.event_ms",
            "last.live",
            "if(last.live, last.size, NULL) AS size",
            "if(last.live, last.sha256, NULL) AS sha256",
        )
    )


def apply_changes(manifest: DataFrame, feed: DataFrame, buckets: int = 0) -> DataFrame:
    """Apply each key's latest event as an upsert or delete, unless the manifest row is at least as recent.

    The added ``origin`` column is ``listed``, ``updated`` or ``inserted``, and carries over to later merges. If the
    manifest is bucketed, pass its ``buckets`` to repartition the changes to match and avoid shuffling the manifest.
    """
    if "origin" not in manifest.columns:
        manifest = manifest.withColumn("origin", lit("listed"))
    changes = get_latest_states(feed).selectExpr(
        "key", "event_ms", "live", "size AS new_size", "sha256 AS new_sha256"
    )
    return (
        manifest.join(
            changes.repartition(buckets, "key") if buckets else changes, "key", "full"
        )
        .withColumn(
            "applies", expr("origin IS NULL OR coalesce(event_ms > mtime_ms, false)")
        )
        .where("live OR NOT applies")
        .selectExpr(
            "key",
            "if(applies, new_size, size) AS size",
            "if(applies, event_ms, mtime_ms) AS mtime_ms",
            "if(applies, new_sha256, sha256) AS sha256",
            "CASE WHEN origin IS NULL THEN 'inserted' WHEN applies THEN 'updated' ELSE origin END AS origin",
        )
    )


def merge_changes(feed: DataFrame, manifest_path: Location) -> DataFrame:
    """Merge change events into a saved manifest. The merge is atomic and idempotent.

    A bucketed manifest keeps its bucketing. It is rewritten bucket by bucket, and only the events are shuffled.
    """
    snapshot = latest_snapshot(feed.sparkSession, manifest_path)
    merged = apply_changes(snapshot.read(feed.sparkSession), feed, snapshot.buckets)
    return save_table(merged, manifest_path, buckets=snapshot.buckets, dealt=True)
