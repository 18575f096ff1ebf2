"""Storage usage reports based on object counts and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

from spark_filesets.functions import keys
from spark_filesets.functions.times import DAY_MS

_AGE_BUCKET_DAYS = {"month": 30, "quarter": 90, "year": 365}


def largest_per_prefix(manifest: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest objects per top-level prefix, with their ``share`` of its total bytes.

    For ``n`` up to 1,000, Spark applies the top-``n`` limit within each input partition before the shuffle.
    """
    objects = manifest.select(keys.top_prefix().alias("prefix"), "key", "size")
    size_rank = row_number().over(
        Window.partitionBy("prefix").orderBy(desc("size"), "key")
    )
    totals = objects.groupBy("prefix").agg(F.sum("size").alias("total"))
    return (
        objects.withColumn("place", size_rank)
        .where(f"place <= {n}")
        .join(totals, "prefix")
        .selectExpr(
            "prefix",
            "bigint(place) AS place",
            "key",
            "size",
            "try_divide(size, total) AS share",
        )
    )


def usage_by_prefix_and_type(manifest: DataFrame) -> DataFrame:
    """Aggregate usage by top-level prefix and lowercase extension. ``*`` marks subtotals and the grand total."""
    suffix = expr(
        "if(contains(substring(name, 2), '.'), concat('.', substring_index(name, '.', -1)), '')"
    )
    usage_by_suffix = (
        manifest.withColumn("name", keys.name())
        .groupBy(keys.top_prefix().alias("prefix"), suffix.alias("suffix"))
        .agg(
            count("*").alias("n_objects"),
            F.sum("size").alias("n_bytes"),
            expr("count_if(size = 0) AS n_empty"),
        )
    )
    # A cube over empty input has no grand total row, so always add a row of zeros.
    zero_row = manifest.sparkSession.sql("SELECT '', '', 0L, 0L, 0L")
    return (
        usage_by_suffix.union(zero_row)
        .withColumn("extension", keys.ascii_lower("suffix"))
        .cube("prefix", "extension")
        .agg(*(F.sum(name).alias(name) for name in ("n_objects", "n_bytes", "n_empty")))
        .where("n_objects > 0 OR (prefix IS NULL AND extension IS NULL)")
        .fillna("*", ["prefix", "extension"])
    )


def usage_by_size_and_age(manifest: DataFrame, now_ms: int) -> DataFrame:
    """Aggregate usage by power-of-two size bucket and age bucket to find candidates for packing or archiving."""
    age_cases = " ".join(
        f"WHEN mtime_ms > {now_ms - days * DAY_MS} THEN '{bucket}'"
        for bucket, days in _AGE_BUCKET_DAYS.items()
    )
    return (
        manifest.selectExpr(
            "if(size = 0, 0, shiftleft(1L, length(bin(size)) - 1)) AS size_from",
            f"CASE WHEN mtime_ms <= 0 THEN 'unset' WHEN mtime_ms > {now_ms} THEN 'future' {age_cases} ELSE 'older' END"
            " AS age_band",
            "size",
        )
        .groupBy("size_from", "age_band")
        .agg(count("*").alias("n_objects"), F.sum("size").alias("n_bytes"))
    )


def classify_output_directories(manifest: DataFrame) -> DataFrame:
    """Classify every directory of numbered ``part-00000`` files by completion state.

    ``state`` is ``no_marker`` if there is no ``_SUCCESS`` file, ``stale_marker`` if a part file is newer than
    the marker, ``gaps`` if a part number is missing, and ``complete`` otherwise.
    """
    files = (
        manifest.withColumn("name", keys.name())
        .where("name = '_SUCCESS' OR name RLIKE '^part-[0-9]{5}'")
        .withColumn(
            "number", expr("if(name = '_SUCCESS', NULL, int(substring(name, 6, 5)))")
        )
    )
    return (
        files.groupBy(keys.directory().alias("directory"))
        .agg(
            count("number").alias("n_parts"),
            expr("sum(size) FILTER (WHERE number IS NOT NULL) AS n_bytes"),
            expr("max(number) + 1 - count(DISTINCT number) AS n_gaps"),
            expr("max(mtime_ms) FILTER (WHERE number IS NOT NULL) AS written_ms"),
            expr("max(mtime_ms) FILTER (WHERE number IS NULL) AS marked_ms"),
        )
        .where("n_parts > 0")
        .selectExpr(
            "directory",
            "n_parts",
            "n_bytes",
            "n_gaps",
            """CASE WHEN marked_ms IS NULL THEN 'no_marker' WHEN written_ms > marked_ms THEN 'stale_marker'
                    WHEN n_gaps > 0 THEN 'gaps' ELSE 'complete' END AS state""",
        )
    )
