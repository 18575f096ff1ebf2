"""Metrics for past runs, computed from their report rows.

A *change* is a distinct ``run_id, op, key``. Retries and duplicate delivery can produce multiple rows
per change. Its *outcome* is its highest-priority status, in the order done, skipped, failed, planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import with_running_totals
from spark_filesets.sources.snapshots import Location, load_table, save_table

_CHANGE_KEY = ["run_id", "op", "key"]
_OUTCOMES = ("done", "skipped", "failed", "planned")


def summarise_runs(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's change counts by outcome, changes that succeeded on retry, and completed bytes."""
    rank_cases = " ".join(
        f"WHEN '{outcome}' THEN {rank}" for rank, outcome in enumerate(_OUTCOMES)
    )
    changes_df = log_df.groupBy(*_CHANGE_KEY).agg(
        expr(f"min(CASE status {rank_cases} END) AS outcome"),
        expr("bool_or(status = 'done') AND bool_or(status = 'failed') AS recovered"),
        expr("max(bytes) FILTER (WHERE status = 'done') AS bytes"),
    )
    totals_df = changes_df.groupBy("run_id").agg(
        *(
            expr(f"count_if(outcome = {rank}) AS n_{outcome}")
            for rank, outcome in enumerate(_OUTCOMES)
        ),
        count_if("recovered").alias("n_recovered"),
        F.sum("bytes").alias("bytes_done"),
    )
    return runs_df.select("run_id", "verb").join(totals_df, "run_id", "full").fillna(0)


def unfinished_changes(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return changes that ended as ``failed`` or ``planned`` with their latest details, excluding dry runs."""
    finished_df = (
        log_df.where("status IN ('done', 'skipped')").select(*_CHANGE_KEY).distinct()
    )
    return (
        log_df.where("status IN ('failed', 'planned')")
        .selectExpr(
            *_CHANGE_KEY,
            "status = 'failed' AS failed",
            "started_ms",
            "entry_id",
            "dst_key",
            "bytes",
            "error",
        )
        .distinct()
        .groupBy(*_CHANGE_KEY)
        .agg(
            count_if("failed").alias("n_failures"),
            expr(
                "max(struct(failed, started_ms, entry_id, dst_key, bytes, error)) AS last"
            ),
        )
        .join(finished_df, _CHANGE_KEY, "left_anti")
        .join(runs_df.where("dry_run"), "run_id", "left_anti")
        .selectExpr(
            *_CHANGE_KEY,
            "if(last.failed, 'failed', 'planned') AS outcome",
            "n_failures",
            "last.dst_key",
            "last.bytes",
            "last.error",
        )
    )


def save_worklist(changes_df: DataFrame, path: Location | None) -> DataFrame:
    """Save the changes clustered by run. Most runs leave only a row or two, too few to partition by run."""
    return save_table(changes_df, path, cluster_by=["run_id", "key"])


def read_worklist(spark: SparkSession, path: Location, run_id: int) -> DataFrame:
    """Read one run's unfinished changes, skipping the row groups of other runs."""
    return load_table(spark, path).where(col("run_id") == run_id)


def summarise_failures(log_df: DataFrame) -> DataFrame:
    """Group failed attempts by op and error prefix (before the first colon), and count recovered changes."""
    cause = keys.ascii_lower(
        expr("coalesce(nullif(trim(substring_index(error, ':', 1)), ''), 'unknown')")
    )
    succeeded_df = (
        log_df.where("status = 'done'")
        .selectExpr(*_CHANGE_KEY, "true AS recovered")
        .distinct()
    )
    change_failures_df = (
        log_df.where("status = 'failed'")
        .select(*_CHANGE_KEY, "entry_id", "started_ms", cause.alias("cause"))
        .distinct()
        .groupBy(*_CHANGE_KEY, "cause")
        .agg(
            count("*").alias("n"),
            F.min("started_ms").alias("first_ms"),
            F.max("started_ms").alias("last_ms"),
        )
    )
    return (
        change_failures_df.join(succeeded_df, _CHANGE_KEY, "left")
        .groupBy("op", "cause")
        .agg(
            F.sum("n").alias("n_attempts"),
            count_distinct("run_id").alias("n_runs"),
            count("*").alias("n_changes"),
            count("recovered").alias("n_recovered"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )


def load(log_df: DataFrame) -> DataFrame:
    """Return each run's ``peak`` transfer concurrency, busy time, and throughput while busy.

    Start events count +1 and end events -1, so a running sum gives the number of active transfers. Busy time
    is the sum of the timestamps where that count returns to zero, minus those where it rises from zero.
    """
    deltas_df = (
        log_df.where("duration_ms > 0")
        .selectExpr(
            "entry_id",
            "run_id",
            "started_ms",
            "duration_ms",
            "if(status = 'done', bytes, NULL) AS bytes",
        )
        .distinct()
        .withColumn("ended_ms", expr("started_ms + duration_ms"))
        .selectExpr(
            "run_id",
            "stack(2, started_ms, 1, bytes, ended_ms, -1, 0L) AS (at_ms, step, moved)",
        )
        .groupBy("run_id", "at_ms")
        .agg(F.sum("step").alias("step"), F.sum("moved").alias("moved"))
    )
    return (
        with_running_totals(deltas_df, ["run_id"], ["at_ms"], active=("sum", "step"))
        .withColumn("edge", expr("int(active = 0) - int(active = step)"))
        .groupBy("run_id")
        .agg(
            F.max("active").alias("peak"),
            expr("min(struct(-active AS lull, at_ms)).at_ms AS peak_at_ms"),
            expr("bigint(sum(CAST(edge * at_ms AS decimal(20)))) AS busy_ms"),
            F.sum("moved").alias("bytes_done"),
        )
        .withColumn("bytes_per_s", expr("1000D * bytes_done / busy_ms"))
    )
