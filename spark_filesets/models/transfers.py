"""Predict a transfer's duration and failure probability from features available before it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p

from spark_filesets.functions.times import DAY_MS, HOUR_MS
from spark_filesets.models.linear import fit, predict, traits
from spark_filesets.sources.snapshots import Location

_SRC_SITE = "split_part(src_root, '/', 3)"
_SITE = "split_part(coalesce(dst_root, src_root), '/', 3)"
_HOUR = f"pmod(started_ms, {DAY_MS}) DIV {HOUR_MS}"
_SIZE_BITS = "length(bin(bytes))"
_SENT_BITS = f"if(op IN ('copy', 'put'), {_SIZE_BITS}, 0)"

# Small transfers are bound by a route's latency and large ones by its bandwidth, so route features are crossed with size.
_DURATION_FEATURES = {
    "op": "op",
    "hour": _HOUR,
    "site": _SITE,
    "sent": _SENT_BITS,
    "sent_to": f"({_SITE}, least(greatest({_SENT_BITS}, 18), 28) DIV 2)",
    "route": f"({_SRC_SITE}, {_SITE}, {_SENT_BITS} > 22)",
}

_FAILURE_FEATURES = {
    "op": "op",
    "verb": "verb",
    "hour": f"{_HOUR} DIV 2",
    "site": _SITE,
    "src_site": _SRC_SITE,
    "size": f"{_SIZE_BITS} DIV 8",
    "sent": f"{_SENT_BITS} DIV 2",
}

_MAX_LOG_MS = 50


def get_attempts(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated done and failed report rows, left-joined to their run's verb and roots."""
    return (
        log.where("status IN ('done', 'failed')")
        .selectExpr(
            "entry_id",
            "run_id",
            "op",
            "bytes",
            "started_ms",
            "duration_ms",
            "status = 'failed' AS failed",
        )
        .distinct()
        .join(runs.select("run_id", "verb", "src_root", "dst_root"), "run_id", "left")
    )


def train_duration_model(attempts: DataFrame, model_path: Location) -> None:
    """Train a regression on log-transformed ``duration_ms`` using the successful attempts from :func:`get_attempts`."""
    train_df = attempts.where("NOT failed AND duration_ms >= 0")
    fit(
        train_df.select(
            traits(_DURATION_FEATURES), log1p("duration_ms").alias("label")
        ),
        "gaussian",
        model_path,
    )


def predict_durations(transfers: DataFrame, model_path: Location) -> DataFrame:
    """Add ``predicted_ms`` to rows with ``op, bytes, started_ms, src_root, dst_root``."""
    scored = predict(transfers.select("*", traits(_DURATION_FEATURES)), model_path)
    predicted_ms = expr(f"expm1(least(greatest(prediction, 0), {_MAX_LOG_MS}))")
    return scored.withColumn("predicted_ms", predicted_ms).drop("prediction")


def train_failure_model(attempts: DataFrame, model_path: Location) -> None:
    """Train a failure classifier on the attempts from :func:`get_attempts`."""
    fit(
        attempts.select(traits(_FAILURE_FEATURES), col("failed").alias("label")),
        "binomial",
        model_path,
    )


def predict_failures(transfers: DataFrame, model_path: Location) -> DataFrame:
    """Add ``risk``, the failure probability, to rows with ``op, bytes, started_ms, verb, src_root, dst_root``."""
    return predict(
        transfers.select("*", traits(_FAILURE_FEATURES)), model_path
    ).withColumnRenamed("prediction", "risk")
