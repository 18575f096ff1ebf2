"""Object-level history: hot keys, replication lag and move lineage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from spark_filesets.functions.graphs import resolve_chains
from spark_filesets.functions.ordered import asof_join_forward
from spark_filesets.workspace import checkpoint, checkpoint_measuring

_MIN_SHARE = 1e-5


def find_hot_keys(feed_df: DataFrame, share: float) -> DataFrame:
    """Return the keys that account for at least ``share`` of all events, with their exact ``n_events``.

    Two passes avoid shuffling the long tail of infrequent keys. The first emits only keys that make up at least
    ``share / 2`` of a batch, which undercounts any key by less than ``share / 2`` of all events. This leaves
    at most ``2 / share`` candidates, which the second pass counts exactly.
    """
    if not _MIN_SHARE <= share <= 1:
        raise ValueError(f"the share must lie between {_MIN_SHARE} and 1")

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = pc.value_counts(batch["key"]).flatten()
            key_counts = pa.record_batch({"key": keys, "n": counts})
            yield key_counts.filter(pc.greater_equal(counts, share / 2 * len(batch)))
            yield pa.record_batch(
                {"key": [None], "n": [len(batch)]}, schema=key_counts.schema
            )

    lower_bounds_df, metrics = checkpoint_measuring(
        feed_df.select("key")
        .mapInArrow(count_frequent_keys, "key string, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n")),
        n_rows="coalesce(sum(if(key IS NULL, n, 0)), 0)",
    )
    min_events = share * metrics["n_rows"]
    candidates_df = lower_bounds_df.where(col("n") >= min_events / 2).select("key")
    return (
        feed_df.join(broadcast(candidates_df), "key", "left_semi")
        .groupBy("key")
        .agg(count("*").alias("n_events"))
        .where(col("n_events") >= min_events)
    )


def successful_copies(log_df: DataFrame) -> DataFrame:
    return log_df.where("op = 'copy' AND status = 'done'")


def copy_lag(feed_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compute the lag from each write to the first successful copy of its key that started at or after it.

    ``lag_ms`` is measured to the end of that copy. Both ``lag_ms`` and ``entry_id`` are null if there is no match.
    """
    writes_df = (
        feed_df.where("op = 'put'")
        .selectExpr("event_id", "key", "event_ms AS at_ms")
        .distinct()
    )
    copies_df = (
        successful_copies(log_df)
        .selectExpr("key", "started_ms AS at_ms", "entry_id", "duration_ms")
        .distinct()
    )
    return asof_join_forward(writes_df, copies_df, on=["key"], at=["at_ms"]).selectExpr(
        "event_id",
        "key",
        "next.entry_id",
        "next.at_ms + coalesce(next.duration_ms, 0) - at_ms AS lag_ms",
    )


def trace_moves(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Trace each completed move through subsequent moves to the object's ``final_path``.

    A move's successor is the earliest later move whose source path is its destination path.
    """
    roots_df = runs_df.where("src_root IS NOT NULL AND dst_root IS NOT NULL").select(
        "run_id", "src_root", "dst_root"
    )
    moves_df = checkpoint(
        log_df.where("op = 'move' AND status = 'done' AND dst_key IS NOT NULL")
        .join(roots_df, "run_id")
        .selectExpr(
            "entry_id",
            "started_ms",
            "concat(trim(TRAILING '/' FROM src_root), '/', key) AS from_path",
            "concat(trim(TRAILING '/' FROM dst_root), '/', dst_key) AS to_path",
        )
        .distinct()
    )
    order = ["started_ms", "entry_id"]
    dst_df = moves_df.selectExpr("to_path AS path", *order)
    src_df = moves_df.selectExpr("from_path AS path", *order)
    edges_df = asof_join_forward(
        dst_df, src_df, on=["path"], at=order, strictly_later=True
    )
    chains_df = resolve_chains(
        edges_df.selectExpr("entry_id AS node", "next.entry_id AS next")
    )
    return (
        chains_df.join(
            moves_df.selectExpr("entry_id AS last", "to_path AS final_path"), "last"
        )
        .join(moves_df.selectExpr("entry_id AS node", "from_path"), "node")
        .selectExpr("node AS entry_id", "from_path", "final_path", "hops")
    )
