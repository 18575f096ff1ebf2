"""Detect mass rewrites and mass deletes before a sync propagates them to the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, greatest

from spark_filesets.functions import keys
from spark_filesets.functions.times import DAY_MS, HOUR_MS, floor_to
from spark_filesets.sources.change_feed import filter_content_changes
from spark_filesets.workspace import checkpoint

# The square root of a Poisson count has a standard deviation of about 0.5, regardless of its mean.
_NOISE_SCALE = 0.5
# The maximum of 24 normally distributed values is about this many standard deviations above their median.
_PEAK_DEVIATIONS = 2.0


def detect_anomalous_hours(
    feed: DataFrame,
    manifest: DataFrame,
    *,
    min_score: float = 5.0,
    min_share: float = 0.5,
    min_keys: int = 10,
) -> DataFrame:
    """Score each hour in which a top-level prefix had rewrites or deletes against that prefix's baseline.

    Only distinct keys are counted, so a hot object or a duplicate notification does not trigger an alert.
    New objects are ignored. The baseline is the prefix's median hourly count and median daily peak over all
    days covered by the feed, including inactive ones. A daily job is therefore normal, while a burst affects
    its own baseline only if it spans over half of those days. ``score`` is the distance from the median in
    standard deviations, on a square-root scale, and ``share`` is relative to the prefix's listed objects. An
    hour with at least ``min_keys`` keys is ``unusual`` if its score reaches ``min_score``, or if it exceeds
    the baseline peak by ``min_share`` of the listed objects.
    """
    hourly_counts = checkpoint(_count_changed_keys_per_hour(feed, manifest))
    days = _covered_days(feed)
    n_days, n_hours = days.selectExpr("count(*)", "coalesce(sum(n_hours), 0)").first()
    # A prefix has one count per hour, so these arrays are bounded by the feed's time span.
    baseline = (
        hourly_counts.withColumn("day_ms", floor_to("hour_ms", DAY_MS))
        .join(days, "day_ms", "left_semi")
        .groupBy("prefix", "kind", "day_ms")
        .agg(collect_list("n_keys").alias("hours"), F.max("n_keys").alias("peak"))
        .groupBy("prefix", "kind")
        .agg(
            expr(
                f"get(sort_array(flatten(collect_list(hours)), false), {max(n_hours // 2, 1)}) AS median_hour"
            ),
            expr(
                f"get(sort_array(collect_list(peak), false), {max(n_days // 2, 1)}) AS median_peak"
            ),
        )
    )
    listed_counts = manifest.groupBy(keys.top_prefix().alias("prefix")).agg(
        count("*").alias("n_listed")
    )
    stddev = f"greatest((sqrt(peak_keys) - sqrt(usual_keys)) / {_PEAK_DEVIATIONS}, {_NOISE_SCALE})"
    is_outlier = f"score >= {min_score} OR (n_keys - peak_keys >= {min_share} * n_listed) IS TRUE"
    return (
        hourly_counts.join(baseline, ["prefix", "kind"], "left")
        .join(listed_counts, "prefix", "left")
        .withColumn("usual_keys", expr("coalesce(median_hour, 0)"))
        .withColumn("peak_keys", greatest("median_peak", "usual_keys"))
        .withColumn("score", expr(f"(sqrt(n_keys) - sqrt(usual_keys)) / {stddev}"))
        .withColumn("unusual", expr(f"n_keys >= {min_keys} AND ({is_outlier})"))
        .withColumn("share", expr("n_keys / n_listed"))
        .select(
            "prefix",
            "hour_ms",
            "kind",
            "n_keys",
            "usual_keys",
            "share",
            "score",
            "unusual",
        )
    )


def _covered_days(feed: DataFrame) -> DataFrame:
    """Return ``day_ms, n_hours`` for days with events in at least half as many hours as the best-covered day.

    This prevents an isolated old event from adding a low-activity day to the baseline.
    """
    hours = feed.select(floor_to("event_ms", HOUR_MS).alias("hour_ms")).distinct()
    days = checkpoint(
        hours.groupBy(floor_to("hour_ms", DAY_MS).alias("day_ms")).agg(
            count("*").alias("n_hours")
        )
    )
    return days.where(2 * col("n_hours") >= days.select(F.max("n_hours")).scalar())


def _count_changed_keys_per_hour(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the distinct rewritten and deleted keys per prefix and hour.

    A put is a rewrite if the key is in the manifest or was changed in an earlier hour.
    """
    return (
        filter_content_changes(feed)
        .select("key", "op", floor_to("event_ms", HOUR_MS).alias("hour_ms"))
        .distinct()
        .join(manifest.selectExpr("key", "true AS listed"), "key", "left")
        .withColumn(
            "existed", expr("listed OR hour_ms > min(hour_ms) OVER (PARTITION BY key)")
        )
        .where("op = 'delete' OR existed")
        .groupBy(
            keys.top_prefix().alias("prefix"),
            "hour_ms",
            expr("if(op = 'put', 'rewrite', op) AS kind"),
        )
        .agg(count("*").alias("n_keys"))
    )
