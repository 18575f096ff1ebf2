"""Input tables for the built-in jobs, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFEST_SCHEMA = "key string, size bigint, mtime_ms bigint, sha256 string"
OBJECTS = "key string, content binary, mtime_ms bigint"

SCHEMAS = {
    "src_manifest": MANIFEST_SCHEMA,
    "dst_manifest": MANIFEST_SCHEMA,
    "base_manifest": MANIFEST_SCHEMA,
    "src_objects": OBJECTS,
    "dst_objects": OBJECTS,
    "uploads": "upload_id bigint, key string, content binary, mtime_ms bigint, queued_ms bigint",
    "documents": "doc_id bigint, text string, lang string, source string",
    "change_requests": "request_id bigint, op string, key string, dst_key string",
    "selection_rules": (
        "rule_id bigint, verb string, prefix string, include_globs array<string>, exclude_globs array<string>,"
        " min_size bigint, max_size bigint, since_ms bigint, until_ms bigint, dst_prefix string"
    ),
    "listing_lines": "line_id bigint, raw_line string",
    "listing_history": "listed_on date, key string, size bigint, mtime_ms bigint",
    "change_feed": (
        "event_id bigint, key string, op string, event_ms bigint, queued_ms bigint, size bigint, sha256 string"
    ),
    "transfer_runs": (
        "run_id bigint, verb string, src_root string, dst_root string, dry_run boolean,"
        " started_ms bigint, ended_ms bigint"
    ),
    "transfer_log": (
        "entry_id bigint, run_id bigint, key string, dst_key string, op string, status string, bytes bigint,"
        " error string, started_ms bigint, duration_ms bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_manifests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source and destination manifests."""
    return read_table(spark, data_dir, "src_manifest"), read_table(
        spark, data_dir, "dst_manifest"
    )
