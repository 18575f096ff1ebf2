"""Reconstruct a collection's state after a listing by replaying change events and transfer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import with_running_totals, asof_join_forward
from spark_filesets.functions.skew import salted_join
from spark_filesets.functions.times import DAY_MS, floor_to, utc_date
from spark_filesets.sources.change_feed import apply_changes, filter_content_changes
from spark_filesets.workspace import checkpoint, checkpoint_measuring, lookup_table


def compute_failover_exposure(
    src_df: DataFrame,
    dst_df: DataFrame,
    feed_df: DataFrame,
    log_df: DataFrame,
    runs_df: DataFrame,
) -> DataFrame:
    """Return the keys that would be ``missing``, ``stale`` or ``extra`` after a failover to the replica.

    The source listing is updated from its change feed, and the replica listing from the copies and deletes
    completed by syncs, excluding dry runs. Each row includes the size and modification time on both sides.
    """
    sync_runs_df = lookup_table(
        runs_df.where("verb = 'sync' AND NOT dry_run").select("run_id")
    )
    replica_feed_df = (
        log_df.where("status = 'done' AND op IN ('copy', 'delete')")
        .join(sync_runs_df, "run_id", "left_semi")
        .selectExpr(
            "entry_id AS event_id",
            "key",
            "if(op = 'copy', 'put', op) AS op",
            "started_ms AS event_ms",
            "bytes AS size",
            "string(NULL) AS sha256",
        )
    )
    primary_df = apply_changes(src_df, feed_df).selectExpr(
        "key", "size AS src_size", "mtime_ms AS src_ms"
    )
    replica_df = apply_changes(dst_df, replica_feed_df).selectExpr(
        "key", "size AS dst_size", "mtime_ms AS dst_ms"
    )
    verdict = """CASE WHEN dst_ms IS NULL THEN 'missing' WHEN src_ms IS NULL THEN 'extra'
                      WHEN src_ms > dst_ms OR src_size <> dst_size THEN 'stale' END AS verdict"""
    joined_df = primary_df.join(replica_df, "key", "full")
    return joined_df.selectExpr(
        "key", verdict, "src_size", "src_ms", "dst_size", "dst_ms"
    ).where("verdict IS NOT NULL")


def metered_bytes(
    manifest_df: DataFrame, feed_df: DataFrame, first_day_ms: int
) -> DataFrame:
    """Return ``prefix, day, mean_bytes, peak_bytes, end_bytes`` for each top-level prefix and day of the feed.

    The mean is time-weighted at millisecond resolution. Each event is converted to a size delta for its key,
    and a running sum of the deltas gives the prefix's total bytes at any point in time.
    Neither step shuffles a hot key or a large prefix to a single task.
    """
    deltas_df, metrics = checkpoint_measuring(
        _size_deltas(manifest_df, feed_df, first_day_ms)
        .groupBy("prefix", "at_ms")
        .agg(F.sum("step").alias("step")),
        last_ms=f"coalesce(max(at_ms), {first_day_ms})",
    )
    daily_changes_df = (
        with_running_totals(deltas_df, ["prefix"], ["at_ms"], level=("sum", "step"))
        .withColumn("day_ms", floor_to("at_ms", DAY_MS))
        .groupBy("prefix", "day_ms")
        .agg(
            F.sum("step").alias("growth"),
            expr(
                f"sum(cast(step AS decimal(20)) * int(day_ms + {DAY_MS} - at_ms)) AS extra_byte_ms"
            ),
            F.max("level").alias("highest"),
            expr("bool_or(at_ms = day_ms) AS changes_at_once"),
        )
    )
    date_spine_df = (
        deltas_df.select("prefix")
        .distinct()
        .withColumn(
            "day_ms",
            expr(
                f"explode(sequence({first_day_ms}L, {metrics['last_ms']}L, {DAY_MS}L))"
            ),
        )
    )
    return (
        date_spine_df.join(daily_changes_df, ["prefix", "day_ms"], "left")
        .selectExpr(
            "*",
            "coalesce(sum(growth) OVER (PARTITION BY prefix ORDER BY day_ms), 0) AS end_bytes",
        )
        .selectExpr("*", "end_bytes - coalesce(growth, 0) AS carried")
        .select(
            "prefix",
            utc_date("day_ms").alias("day"),
            expr(
                f"double(cast(carried AS decimal(20)) * {DAY_MS} + coalesce(extra_byte_ms, 0)) / {DAY_MS}"
            ),
            expr("greatest(highest, if(changes_at_once, NULL, carried))"),
            "end_bytes",
        )
        .toDF("prefix", "day", "mean_bytes", "peak_bytes", "end_bytes")
    )


def _size_deltas(
    manifest_df: DataFrame, feed_df: DataFrame, start_ms: int
) -> DataFrame:
    """Return size deltas as ``prefix, at_ms, step``. The listing and events before ``start_ms`` apply at that time."""
    events_df = (
        filter_content_changes(feed_df)
        .groupBy("key", "event_ms")
        .agg(expr("max_by(if(op = 'put', coalesce(size, 0), 0), event_id) AS size"))
    )
    listing_df = manifest_df.selectExpr("key", "size AS listed_size", "mtime_ms")
    new_events_df = checkpoint(
        salted_join(events_df, listing_df, ["key"], "left", spread_by=["event_ms"])
        .where("(mtime_ms >= event_ms) IS NOT TRUE")
        .selectExpr("key", "event_ms", "-event_ms AS backwards", "size", "listed_size")
    )
    previous_df = new_events_df.select("key", "backwards", "size")
    deltas_df = asof_join_forward(
        new_events_df, previous_df, ["key"], ["backwards"], strictly_later=True
    ).selectExpr(
        "key",
        f"greatest(event_ms, {start_ms}L) AS at_ms",
        "size - coalesce(next.size, listed_size, 0) AS step",
    )
    baseline_df = manifest_df.selectExpr("key", f"{start_ms}L AS at_ms", "size AS step")
    return deltas_df.union(baseline_df).select(
        keys.top_prefix().alias("prefix"), "at_ms", "step"
    )
