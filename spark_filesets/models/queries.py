"""Predefined training and scoring jobs over the tables in ``data_dir``.

Each model is trained on the earlier data and saved to ``out_dir``, which must not exist yet. The saved model
then scores the later, held-out data, and its predictions are returned alongside the actual outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_filesets.functions.times import epoch_ms
from spark_filesets.models import anomalies, rewrites, transfers
from spark_filesets.sources.tables import read_table
from spark_filesets.workspace import scratch_dir

HELD_OUT_FROM = "2024-07-11"


def transfer_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train the transfer duration model and score the successful held-out transfers."""
    out_dir = out_dir or scratch_dir(spark, "model")
    train_df, test_df = _split_attempts(spark, data_dir, epoch_ms(held_out_from))
    transfers.train_duration_model(train_df, out_dir)
    predictions = transfers.predict_durations(test_df.where("NOT failed"), out_dir)
    return predictions.selectExpr(
        "entry_id", "duration_ms AS actual_ms", "predicted_ms"
    )


def transfer_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train the transfer failure model and score the held-out attempts."""
    out_dir = out_dir or scratch_dir(spark, "model")
    train_df, test_df = _split_attempts(spark, data_dir, epoch_ms(held_out_from))
    transfers.train_failure_model(train_df, out_dir)
    return transfers.predict_failures(test_df, out_dir).select(
        "entry_id", "failed", "risk"
    )


def rewrite_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict which objects in the second-latest listing have changed in the latest."""
    return rewrites.backtest(
        read_table(spark, data_dir, "listing_history"),
        out_dir or scratch_dir(spark, "model"),
    )


def detect_change_anomalies(
    spark: SparkSession, data_dir: str, *, min_score: float = 5.0
) -> DataFrame:
    """Score each prefix's hourly rewrites and deletes against its baseline, and flag anomalous spikes."""
    feed = read_table(spark, data_dir, "change_feed")
    manifest = read_table(spark, data_dir, "src_manifest")
    return anomalies.detect_anomalous_hours(feed, manifest, min_score=min_score)


def _split_attempts(
    spark: SparkSession, data_dir: str, cutoff_ms: int
) -> tuple[DataFrame, DataFrame]:
    log = read_table(spark, data_dir, "transfer_log")
    runs = read_table(spark, data_dir, "transfer_runs")
    attempts = transfers.get_attempts(log, runs)
    return attempts.where(f"started_ms < {cutoff_ms}"), attempts.where(
        f"started_ms >= {cutoff_ms}"
    )
