"""Maintain the current state of a collection from storage change notifications."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spark_filesets.functions import keys
from spark_filesets.sources.change_feed import filter_content_changes, get_latest_states
from spark_filesets.sources.snapshots import latest_snapshot, save_table, table_exists
from spark_filesets.streaming.changes import ChangeLog
from spark_filesets.streaming.job import StreamJob
from spark_filesets.workspace import lookup_table

# Listed objects are treated as puts with this ID, so they take precedence over events with the same timestamp.
_LISTING_EVENT_ID = 2**63 - 1
_USAGE_SCHEMA = "n_objects bigint, n_bytes bigint"


class LiveManifest(StreamJob):
    """Track the latest state of each changed key. Deletes are kept as tombstones so late puts cannot undo them."""

    @cached_property
    def _objects(self) -> ChangeLog:
        schema = "key string, event_id bigint, event_ms bigint, live boolean, size bigint, sha256 string"
        return self._log("objects", schema, ["key"])

    def start(self, feed: DataFrame) -> StreamingQuery:
        return self._start(get_latest_states(feed), self._objects.append)

    def result(self) -> DataFrame:
        return self._objects.current()


class PrefixUsage(StreamJob):
    """Track object and byte counts per top-level prefix, bootstrapped from a saved listing.

    Spark's state store holds one row per key and is seeded with the listing in the first batch. Each batch saves the
    rows it updates and the resulting deltas to the prefix totals. To compute the deltas, it looks up the previous
    values in the saved history, using a scan that needs no shuffle.
    """

    @cached_property
    def _objects(self) -> ChangeLog:
        return self._log("objects", f"key string, {_USAGE_SCHEMA}", ["key"])

    @cached_property
    def _steps(self) -> ChangeLog:
        return self._log(
            "steps", f"step bigint, prefix string, {_USAGE_SCHEMA}", ["step", "prefix"]
        )

    def start(self, feed: DataFrame, manifest: DataFrame) -> StreamingQuery:
        """Start the streaming query. ``manifest`` is read only on the first start."""
        path = f"{self._job_dir}/listing"
        if not table_exists(self._spark, path):
            save_table(
                _to_usage_states(manifest, "mtime_ms", f"{_LISTING_EVENT_ID}", "true"),
                path,
            )
        updates = _to_usage_states(
            filter_content_changes(feed), "event_ms", "event_id", "op = 'put'"
        )
        listing = self._spark.readStream.schema(updates.schema).parquet(
            latest_snapshot(self._spark, path).folder
        )
        latest = expr("max(struct(event_ms, event_id, n_objects, n_bytes)) AS last")
        states = (
            updates.union(listing)
            .groupBy("key")
            .agg(latest)
            .select("key", "last.n_objects", "last.n_bytes")
        )
        return self._start(states, self._add)

    def result(self) -> DataFrame:
        return _sum_by_prefix(self._steps.current()).where("n_objects > 0")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        updates = lookup_table(batch, row_bytes="48 + octet_length(key)")
        previous = (
            self._objects.history()
            .where(f"batch < {batch_id}")
            .join(updates.select("key"), "key", "left_semi")
        )
        deltas = updates.union(
            self._objects.latest(previous).selectExpr("key", "-n_objects", "-n_bytes")
        )
        prefix_deltas = _sum_by_prefix(deltas.withColumn("prefix", keys.top_prefix()))
        self._steps.append(
            prefix_deltas.selectExpr("*", f"{batch_id}L AS step"), batch_id
        )
        self._objects.append(updates, batch_id)


def _to_usage_states(
    df: DataFrame, event_ms_sql: str, event_id_sql: str, is_live_sql: str
) -> DataFrame:
    """Select each row's key, event ordering columns and contribution to the usage totals."""
    return df.selectExpr(
        "key",
        f"{event_ms_sql} AS event_ms",
        f"{event_id_sql} AS event_id",
        f"if({is_live_sql}, 1L, 0L) AS n_objects",
        f"if({is_live_sql}, coalesce(size, 0), 0) AS n_bytes",
    )


def _sum_by_prefix(df: DataFrame) -> DataFrame:
    return df.groupBy("prefix").agg(
        F.sum("n_objects").alias("n_objects"), F.sum("n_bytes").alias("n_bytes")
    )
