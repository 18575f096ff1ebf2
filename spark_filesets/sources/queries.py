"""Predefined jobs that build manifests from the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_filesets.sources.change_feed import merge_changes
from spark_filesets.sources.raw_listing import import_lines
from spark_filesets.sources.snapshots import save_table, table_exists
from spark_filesets.sources.tables import read_table
from spark_filesets.workspace import scratch_dir


def import_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a raw listing into ``manifest`` and ``quarantine`` tables, and return per-line validation results."""
    out_dir = out_dir or scratch_dir(spark, "import")
    return import_lines(
        read_table(spark, data_dir, "listing_lines"),
        f"{out_dir}/manifest",
        f"{out_dir}/quarantine",
    )


def manifest_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the saved manifest, initializing it from the source manifest if needed."""
    out_dir = out_dir or scratch_dir(spark, "manifest")
    if not table_exists(spark, out_dir):
        save_table(read_table(spark, data_dir, "src_manifest"), out_dir)
    return merge_changes(read_table(spark, data_dir, "change_feed"), out_dir)
