"""Predefined selection, validation and export jobs over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spark_filesets.functions.times import epoch_ms
from spark_filesets.operators import selection
from spark_filesets.operators.content import read_back_checksums
from spark_filesets.operators.screening import put_rows
from spark_filesets.operators.validation import find_request_problems
from spark_filesets.sources.stores import open_store, staging_root
from spark_filesets.sources.tables import read_table


def match_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select mid-sized node logs and compressed logs from 2022 to June 2024, excluding debug output."""
    return selection.match(
        read_table(spark, data_dir, "src_manifest"),
        prefix="logs",
        include=["**/node-0?.log", "**/*.gz"],
        exclude=["**/debug/**"],
        min_size=1_000,
        max_size=100_000_000,
        since_ms=epoch_ms("2022-01-01"),
        until_ms=epoch_ms("2024-06-30"),
    )


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that each saved rule selects."""
    return selection.match_rules(
        read_table(spark, data_dir, "src_manifest"),
        read_table(spark, data_dir, "selection_rules"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every safety violation in the manually written change requests."""
    return find_request_problems(read_table(spark, data_dir, "change_requests"))


def put_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the documents as UTF-8 files ``<source>/<lang>/<id>.txt`` under ``out_dir`` and checksum the output."""
    root = open_store(out_dir) if out_dir else staging_root(spark)
    write_results = put_rows(
        read_table(spark, data_dir, "documents"),
        root,
        id_column="doc_id",
        segments=["source", "lang", expr("concat(string(doc_id), '.txt')")],
        content="text",
    )
    return read_back_checksums(write_results, root).selectExpr(
        "doc_id", "status", "dst_key AS key", "size", "sha256"
    )
