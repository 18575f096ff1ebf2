"""Predefined reports over the tables in ``data_dir``. Reports that take an ``out_dir`` also save a table there."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spark_filesets.functions.times import epoch_ms
from spark_filesets.reports import browse, duplicates, estimates, usage
from spark_filesets.sources.snapshots import save_table
from spark_filesets.sources.tables import read_manifests, read_table
from spark_filesets.workspace import scratch_dir


def ls_level(
    spark: SparkSession,
    data_dir: str,
    *,
    prefixes: Sequence[str] = ("", "home/", "inbox/"),
) -> DataFrame:
    """List the immediate children of each prefix in the source manifest."""
    manifest = read_table(spark, data_dir, "src_manifest")
    levels = (
        browse.ls_level(manifest, prefix).select(lit(prefix).alias("prefix"), "*")
        for prefix in prefixes
    )
    return functools.reduce(DataFrame.union, levels)


def du_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive object and byte totals for every directory."""
    return browse.disk_usage(read_table(spark, data_dir, "src_manifest"))


def ls_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = 1000,
) -> DataFrame:
    """Export the listing in key order as numbered pages, and return the page index."""
    out_dir = out_dir or scratch_dir(spark, "pages")
    return browse.export_pages(
        read_table(spark, data_dir, "src_manifest"), out_dir, page_size
    )


def largest_objects(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the ``n`` largest objects under each top-level prefix."""
    return usage.largest_per_prefix(read_table(spark, data_dir, "src_manifest"), n)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storage usage by top-level prefix and file type, with subtotals."""
    return usage.usage_by_prefix_and_type(read_table(spark, data_dir, "src_manifest"))


def size_age_profile(
    spark: SparkSession, data_dir: str, *, listed_on: str = "2024-07-01"
) -> DataFrame:
    """Aggregate storage usage by object size and by age as of the listing date."""
    return usage.usage_by_size_and_age(
        read_table(spark, data_dir, "src_manifest"), epoch_ms(listed_on)
    )


def unfinished_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify job output directories by completion state."""
    return usage.classify_output_directories(
        read_table(spark, data_dir, "src_manifest")
    )


def duplicate_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find redundant copies of the same content and save them as a deletion list."""
    return save_table(
        duplicates.find_redundant_copies(read_table(spark, data_dir, "src_manifest")),
        out_dir,
    )


def identical_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical directory trees within or across the source and replica."""
    return duplicates.find_identical_trees(*read_manifests(spark, data_dir))


def linked_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directories that share content, so that each group can be migrated independently."""
    return duplicates.group_linked_directories(
        read_table(spark, data_dir, "src_manifest")
    )


def similar_directories(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find directory pairs whose contents have a Jaccard similarity of at least ``threshold``."""
    return duplicates.find_similar_directory_pairs(
        read_table(spark, data_dir, "src_manifest"), threshold
    )


def size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail object sizes per top-level prefix."""
    return estimates.size_quantiles(read_table(spark, data_dir, "src_manifest"))


def distinct_content(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save content sketches for the source and replica, and estimate their distinct digest counts."""
    sketches = save_table(
        estimates.build_content_sketches(*read_manifests(spark, data_dir)), out_dir
    )
    return estimates.estimate_distinct_contents(sketches)


def missing_keys_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find source objects definitely missing from the replica, using a saved Bloom filter of its keys."""
    out_dir = out_dir or scratch_dir(spark, "key-filter")
    src, dst = read_manifests(spark, data_dir)
    estimates.save_bloom_filter(dst, out_dir)
    return estimates.find_definitely_missing(src, out_dir)


def audit_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 100, seed: str = "audit:"
) -> DataFrame:
    """Draw a deterministic sample, stratified by top-level prefix, for content spot checks."""
    return estimates.stratified_sample(
        read_table(spark, data_dir, "src_manifest"), one_in, seed
    )
