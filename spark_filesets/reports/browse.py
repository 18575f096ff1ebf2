"""Browse a saved listing by directory level, subtree or page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, count, expr, lit, startswith

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import with_row_number
from spark_filesets.sources.snapshots import Location, save_table


def ls_level(manifest: DataFrame, prefix: str = "") -> DataFrame:
    """List the direct children of ``prefix``, aggregating nested keys into totals per sub-prefix."""
    if prefix and not prefix.endswith("/"):
        raise ValueError(f"the prefix must be empty or end in '/', not {prefix!r}")
    return (
        manifest.where(startswith("key", lit(prefix)))
        .withColumn("rest", expr(f"substring(key, {len(prefix) + 1})"))
        .groupBy(
            expr(
                "if(contains(rest, '/'), substring(rest, 1, instr(rest, '/')), rest) AS name"
            )
        )
        .agg(
            count("*").alias("n_objects"),
            F.sum("size").alias("n_bytes"),
            F.max("mtime_ms").alias("max_mtime_ms"),
        )
        .selectExpr(
            "name",
            "endswith(name, '/') AS is_prefix",
            "n_objects",
            "n_bytes",
            "max_mtime_ms",
        )
    )


def disk_usage(manifest: DataFrame) -> DataFrame:
    """Compute recursive totals and direct child counts for every directory, including the root."""
    direct_totals = manifest.groupBy(keys.directory().alias("holder")).agg(
        count("*").alias("n"),
        F.sum("size").alias("size"),
        F.max("mtime_ms").alias("mtime_ms"),
    )
    # Group by child directory first so the final aggregation can count subdirectories without a join.
    child_totals = (
        direct_totals.withColumn("path", array_prepend(keys.ancestors("holder"), ""))
        .selectExpr(
            "*",
            "inline(arrays_zip(path, slice(path, 2, size(path)))) AS (directory, child)",
        )
        .groupBy("directory", "child")
        .agg(
            F.sum("n").alias("n"),
            F.sum("size").alias("size"),
            F.max("mtime_ms").alias("mtime_ms"),
        )
    )
    return child_totals.groupBy("directory").agg(
        keys.depth("directory").alias("depth"),
        F.sum("n").alias("n_objects"),
        F.sum("size").alias("n_bytes"),
        F.max("mtime_ms").alias("max_mtime_ms"),
        expr("sum(if(child IS NULL, n, 0)) AS n_direct"),
        count("child").alias("n_subdirs"),
    )


def export_pages(
    manifest: DataFrame, out_dir: Location, page_size: int = 1000
) -> DataFrame:
    """Write a listing in key order as the JSON table ``lines``, and return its page ``index``.

    Keys are ordered by their UTF-8 bytes. Each task writes one contiguous key range, so reading the
    files in filename order yields the full sorted listing.
    """
    paginated = with_row_number(manifest, [], ["key"], "number").selectExpr(
        f"(number - 1) DIV {page_size} AS page", *manifest.columns
    )
    save_table(paginated, f"{out_dir}/lines", file_format="json")
    index = paginated.groupBy("page").agg(
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        count("*").alias("n_objects"),
        F.sum("size").alias("n_bytes"),
    )
    return save_table(index, f"{out_dir}/index")
