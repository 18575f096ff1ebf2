"""Streaming jobs that drive and monitor continuous replication.

Both jobs keep one state row per key and time bucket. That row is a fixed-size aggregate, so events for a hot key are
partially aggregated before the shuffle, and a late event updates a single row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from spark_filesets.functions.skew import salted_join
from spark_filesets.functions.times import HOUR_MS, MINUTE_MS, floor_to
from spark_filesets.history.objects import successful_copies
from spark_filesets.sources.change_feed import filter_content_changes
from spark_filesets.streaming.changes import ChangeLog
from spark_filesets.streaming.job import StreamJob
from spark_filesets.workspace import scratch_table


class SettledChanges(StreamJob):
    """Maintain a work table with one copy or delete for each burst of changes to a key.

    Session windows cannot be updated once emitted. The job instead saves partial aggregates, one per time bucket of
    length ``gap_ms``, and the result merges those whose events are within the session gap. A late event can therefore
    extend a burst or merge two bursts.
    """

    @cached_property
    def _pieces(self) -> ChangeLog:
        time_fields = (
            "stretch bigint, first_ms bigint, last_ms bigint, open_until_ms bigint"
        )
        return self._log(
            "pieces",
            f"key string, {time_fields}, n_events bigint, op string, size bigint",
            ["key", "stretch"],
        )

    def start(self, feed: DataFrame, *, gap_ms: int = 5 * MINUTE_MS) -> StreamingQuery:
        """Start the streaming query. An inactivity gap longer than ``gap_ms`` begins a new burst."""
        events = filter_content_changes(feed).selectExpr(
            "event_id",
            "event_ms",
            "key",
            "if(op = 'put', 'copy', op) AS op",
            "if(op = 'put', size, NULL) AS size",
        )
        partial_bursts = (
            events.dropDuplicates(["event_id"])
            .groupBy("key", floor_to("event_ms", gap_ms).alias("stretch"))
            .agg(
                F.min("event_ms").alias("first_ms"),
                count("*").alias("n_events"),
                expr("max(struct(event_ms AS last_ms, event_id, op, size)) AS last"),
            )
            .selectExpr("*", "last.*", f"last.last_ms + {gap_ms} AS open_until_ms")
        )
        return self._start(partial_bursts, self._pieces.append)

    def result(self) -> DataFrame:
        window_spec = "PARTITION BY key ORDER BY stretch"
        return (
            self._pieces.current()
            .selectExpr(
                "*",
                f"first_ms > lag(open_until_ms) OVER ({window_spec}) AS after_pause",
            )
            .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS burst")
            .groupBy("key", "burst")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.sum("n_events").alias("n_events"),
                expr("max(struct(last_ms, op, size)) AS last"),
            )
            .select(
                "key", "first_ms", "last.last_ms", "n_events", "last.op", "last.size"
            )
        )


class OverdueCopies(StreamJob):
    """Find writes for which no successful copy of the key started within the deadline.

    A write stays in the result from its arrival until a matching copy arrives, however late that is, so
    alerts should consider only rows whose deadline has passed. Only two copy start times are stored per key and
    time bucket of length ``deadline_ms``: if any copy matches a write, then so does the last copy in the write's
    bucket or the first copy in the next one.
    """

    @cached_property
    def _writes(self) -> ChangeLog:
        schema = "event_id bigint, key string, event_ms bigint, size bigint, stretch bigint, due_ms bigint"
        return self._log("writes", schema, ["event_id"])

    @cached_property
    def _cover(self) -> ChangeLog:
        return self._log(
            "cover",
            "key string, stretch bigint, last_here bigint, first_next bigint",
            ["key", "stretch"],
        )

    def start(
        self, feed: DataFrame, log: DataFrame, *, deadline_ms: int = HOUR_MS
    ) -> StreamingQuery:
        writes = (
            feed.where("op = 'put'")
            .selectExpr(
                "event_id",
                "key",
                "event_ms",
                "size",
                f"event_ms + {deadline_ms} AS due_ms",
            )
            .withColumn("stretch", floor_to("event_ms", deadline_ms))
        )
        stack_buckets_sql = (
            f"stack(2, own, started_ms, NULL, own - {deadline_ms}, NULL, started_ms)"
        )
        copy_starts = (
            successful_copies(log)
            .withColumn("own", floor_to("started_ms", deadline_ms))
            .selectExpr("key", f"{stack_buckets_sql} AS (stretch, here, next)")
            .groupBy("key", "stretch")
            .agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
        )
        return self._start(
            writes.unionByName(copy_starts, allowMissingColumns=True), self._save
        )

    def result(self) -> DataFrame:
        writes = self._writes.current()
        copy_starts = self._cover.current()
        joined = salted_join(
            writes, copy_starts, ["key", "stretch"], "left", spread_by=["event_id"]
        )
        unmatched_writes = joined.where(
            "(last_here >= event_ms OR first_next <= due_ms) IS NOT TRUE"
        )
        return unmatched_writes.select("event_id", "key", "event_ms", "size")

    def _save(self, batch: DataFrame, batch_id: int) -> None:
        """Save copies before writes, so readers never see a write without a matching copy from the same batch."""
        materialized = scratch_table(batch)
        self._cover.append(materialized.where("event_id IS NULL"), batch_id)
        self._writes.append(materialized.where("event_id IS NOT NULL"), batch_id)
