"""Plan object lifecycle actions from saved rules or an age-based retention policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, trunc

from spark_filesets.functions import keys, times
from spark_filesets.operators.selection import first_rule


def apply_rules(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each object the ``verb`` of its first matching rule, defaulting to ``keep``.

    For ``cp`` and ``mv``, ``dst_key`` is the rule's ``dst_prefix`` followed by the key.
    """
    return first_rule(manifest, rules).selectExpr(
        "key",
        "size",
        "rule_id",
        "coalesce(verb, 'keep') AS verb",
        "if(verb IN ('cp', 'mv'), concat(dst_prefix, key), NULL) AS dst_key",
    )


def apply_retention_policy(
    manifest: DataFrame, recent_since_ms: int, n_latest: int
) -> DataFrame:
    """Keep each directory's recent objects, its ``n_latest`` newest and its newest per month; expire the rest.

    Only the top-ranked objects per directory and month can qualify as ``latest`` or ``monthly``. Spark applies that
    limit before the shuffle, so a large directory is never ranked in full.
    """
    newest_first = Window.orderBy(desc("mtime_ms"), "key")
    with_month = manifest.select(
        "key",
        "mtime_ms",
        keys.directory().alias("directory"),
        trunc(times.utc_date("mtime_ms"), "MM").alias("month"),
    )
    ranked = (
        with_month.withColumn(
            "in_month",
            row_number().over(newest_first.partitionBy("directory", "month")),
        )
        .where(f"in_month <= {max(n_latest, 1)}")
        .withColumn(
            "in_directory", row_number().over(newest_first.partitionBy("directory"))
        )
        .select("key", "in_month", "in_directory")
    )
    reason_sql = f"""CASE WHEN mtime_ms >= {recent_since_ms} THEN 'recent' WHEN in_directory <= {n_latest} THEN 'latest'
                      WHEN in_month = 1 THEN 'monthly' ELSE 'expired' END"""
    return (
        manifest.join(ranked, "key", "left")
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            *manifest.columns,
            "if(reason = 'expired', 'delete', 'keep') AS action",
            "reason",
        )
    )
