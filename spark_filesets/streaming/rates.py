"""Windowed counts that are updated when late data arrives."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, timestamp_millis, unix_millis, window
from pyspark.sql.streaming import StreamingQuery

from spark_filesets.functions import keys
from spark_filesets.functions.times import HOUR_MS, floor_to
from spark_filesets.sources.change_feed import filter_content_changes
from spark_filesets.streaming.changes import ChangeLog
from spark_filesets.streaming.job import StreamJob

_SLIDE_MS = HOUR_MS // 4


class ChangeRates(StreamJob):
    """Count writes, deletes and bytes written per hour and top-level prefix."""

    @cached_property
    def _hours(self) -> ChangeLog:
        schema = "hour_ms bigint, prefix string, n_puts bigint, n_deletes bigint, bytes_put bigint"
        return self._log("hours", schema, ["hour_ms", "prefix"])

    def start(self, feed: DataFrame) -> StreamingQuery:
        events = filter_content_changes(feed).select(
            "event_id", "event_ms", "op", "size", keys.top_prefix().alias("prefix")
        )
        hourly_counts = (
            events.dropDuplicates(["event_id"])
            .groupBy(window(timestamp_millis("event_ms"), "1 hour"), "prefix")
            .agg(
                expr("count_if(op = 'put') AS n_puts"),
                expr("count_if(op = 'delete') AS n_deletes"),
                expr("coalesce(sum(if(op = 'put', size, 0)), 0) AS bytes_put"),
            )
            .withColumn("hour_ms", unix_millis("window.start"))
        )
        return self._start(hourly_counts, self._hours.append)

    def result(self) -> DataFrame:
        return self._hours.current()


class FailureRates(StreamJob):
    """Count attempts and failures per root over a one-hour window that slides every 15 minutes.

    ``alert`` is set for windows with at least 10 attempts and a failure rate above 20%.
    """

    @cached_property
    def _slides(self) -> ChangeLog:
        schema = "run_id bigint, slide_ms bigint, root string, n_attempts bigint, n_failed bigint"
        return self._log("slides", schema, ["run_id", "slide_ms"])

    def start(
        self, log: DataFrame, read_runs: Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Start the query, calling ``read_runs`` per batch. Attempts with no matching run count under ``unknown``."""
        # Pre-aggregate by run so that even the busiest run sends only one row per 15-minute slide into the join.
        slide_counts = (
            log.where("status IN ('done', 'failed')")
            .select("entry_id", "started_ms", "run_id", "status")
            .dropDuplicates(["entry_id"])
            .groupBy("run_id", floor_to("started_ms", _SLIDE_MS).alias("slide_ms"))
            .agg(
                count("*").alias("n_attempts"),
                expr("count_if(status = 'failed') AS n_failed"),
            )
        )

        def save_batch(batch: DataFrame, batch_id: int) -> None:
            with_runs = batch.join(
                read_runs().select("run_id", "src_root", "dst_root"), "run_id", "left"
            )
            self._slides.append(
                with_runs.selectExpr(
                    "*", "coalesce(dst_root, src_root, 'unknown') AS root"
                ),
                batch_id,
            )

        return self._start(slide_counts, save_batch)

    def result(self) -> DataFrame:
        window_starts = (
            f"sequence(slide_ms - {HOUR_MS - _SLIDE_MS}, slide_ms, {_SLIDE_MS})"
        )
        return (
            self._slides.current()
            .selectExpr("*", f"explode({window_starts}) AS window_ms")
            .groupBy("root", "window_ms")
            .agg(
                F.sum("n_attempts").alias("n_attempts"),
                F.sum("n_failed").alias("n_failed"),
            )
            .withColumn("alert", expr("n_attempts >= 10 AND n_failed * 5 > n_attempts"))
        )
