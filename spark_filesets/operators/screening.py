"""Run operations on unvalidated input, quarantining unsafe rows instead of rejecting the whole batch.

Before making any changes, each job saves the rejected rows and their problems to the ``quarantine``
table in ``report_dir``. It returns ``status, bytes, error`` for every input row, where ``status`` may
also be ``rejected`` or, for uploads, ``superseded``.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, isnull, lit, when

from spark_filesets.errors import FilesetError
from spark_filesets.functions import keys
from spark_filesets.functions.tasks import task_count, map_rows
from spark_filesets.operators.report import DONE
from spark_filesets.operators.transfer import cp, mv, put, rm
from spark_filesets.operators.validation import find_conflicts, find_request_problems
from spark_filesets.plans.moves import unambiguous_moves
from spark_filesets.sources.listing import ls
from spark_filesets.sources.roots import resolve_job_dir
from spark_filesets.sources.snapshots import Location, save_table
from spark_filesets.sources.stores import Root, open_store
from spark_filesets.workspace import checkpoint


def cp_requests(
    requests: DataFrame,
    src: Root,
    dst: Root,
    *,
    overwrite: bool = False,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Execute the ``copy`` requests in ``request_id, op, key, dst_key`` between two roots."""
    folder = resolve_job_dir(
        requests.sparkSession, report_dir, open_store(src), open_store(dst)
    )
    accepted, rejected = _screen_requests(requests, "copy", folder)
    report = cp(
        accepted,
        src,
        dst,
        "dst_key",
        overwrite=overwrite,
        dry_run=dry_run,
        report_dir=folder,
        carry=["request_id"],
    )
    return _append_excluded_rows("request_id", report, rejected=rejected)


def mv_requests(
    requests: DataFrame,
    root: Root,
    *,
    overwrite: bool = False,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Execute the ``move`` requests within one root, rejecting those whose result would depend on order."""
    folder = resolve_job_dir(requests.sparkSession, report_dir, open_store(root))
    accepted, rejected = _screen_requests(requests, "move", folder)
    report = mv(
        accepted,
        root,
        root,
        "dst_key",
        overwrite=overwrite,
        dry_run=dry_run,
        report_dir=folder,
        carry=["request_id"],
    )
    return _append_excluded_rows("request_id", report, rejected=rejected)


def simultaneous_moves(requests: DataFrame) -> DataFrame:
    """Return the ``move`` requests that ``mv_simultaneous`` accepts: unambiguous, with no nested destinations."""
    moves = checkpoint(unambiguous_moves(requests))
    return moves.join(
        find_conflicts(moves.selectExpr("*", "string(NULL) AS source_claim"), "key"),
        "key",
        "left_anti",
    )


def rm_requests(
    requests: DataFrame,
    root: Root,
    *,
    confirm: bool = False,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Execute the ``delete`` requests. Only the first request per key is run; duplicates are skipped.

    ``confirm`` lists the root afterwards and raises if a deleted key still exists.
    """
    folder = resolve_job_dir(requests.sparkSession, report_dir, open_store(root))
    accepted, rejected = _screen_requests(requests, "delete", folder)
    deduplicated = accepted.groupBy("key").agg(F.min("request_id").alias("request_id"))
    report = rm(
        deduplicated, root, dry_run=dry_run, report_dir=folder, carry=["request_id"]
    )
    if confirm:
        remaining = ls(requests.sparkSession, root).join(
            report.where(f"status = '{DONE}'"), "key", "left_semi"
        )
        if remaining_row := remaining.first():
            raise FilesetError(f"{remaining_row.key!r} was deleted but is still listed")
    return _append_excluded_rows(
        "request_id",
        report,
        rejected=rejected,
        skipped=accepted.join(report, "request_id", "left_anti"),
    )


def put_uploads(
    uploads: DataFrame,
    root: Root,
    *,
    overwrite: bool = False,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Write the latest version of each key in ``upload_id, key, content[, mtime_ms]``.

    Rows with the same ``upload_id`` are duplicates, and a higher id is newer. Uploads with null content, an
    invalid key, or a key that is an ancestor or descendant of another upload's are rejected. Validation
    compares keys only, so content is shuffled just for the rows that are written.
    """
    folder = resolve_job_dir(uploads.sparkSession, report_dir, open_store(root))
    problem = when(~keys.is_valid(), "invalid_key").when(
        isnull("content"), "null_content"
    )
    checked = checkpoint(
        uploads.select("upload_id", "key", problem.alias("problem")).distinct()
    )
    valid = checked.where("problem IS NULL").drop("problem")
    latest = checkpoint(valid.groupBy("key").agg(F.max("upload_id").alias("upload_id")))
    conflicts = find_conflicts(
        latest.selectExpr("*", "key AS dst_key", "string(NULL) AS source_claim"),
        "upload_id",
    )
    rejected = save_table(
        checked.where("problem IS NOT NULL").unionByName(
            latest.join(conflicts, "upload_id")
        ),
        f"{folder}/quarantine",
    )
    accepted = uploads.join(
        latest.join(rejected, "upload_id", "left_anti"), "upload_id", "left_semi"
    )
    report = put(
        accepted.dropDuplicates(["key"]),
        root,
        overwrite=overwrite,
        dry_run=dry_run,
        report_dir=folder,
        carry=["upload_id"],
    )
    return _append_excluded_rows(
        "upload_id",
        report,
        rejected=rejected,
        superseded=valid.join(latest, "upload_id", "left_anti"),
    )


def select_writable_uploads(
    uploads: DataFrame, root: Root, report_dir: Location | None = None
) -> DataFrame:
    """Return the latest upload for each key that can be written to ``root``, for a job that must write all its rows.

    Uploads are quarantined if their content is null, or if their key is not a valid file path, is an existing
    directory, or is nested under an existing file. Directories take precedence: a key that is an ancestor of an
    accepted key is dropped. Nothing is written to the root. The result is checkpointed, because every attempt of
    such a job reads it twice: once to validate and once to write.
    """
    spark = uploads.sparkSession
    store = open_store(root)
    folder = resolve_job_dir(spark, report_dir, store)
    is_valid_key = keys.is_valid() & keys.is_valid_filesystem_key()
    problem = when(~is_valid_key, "invalid_key").when(isnull("content"), "null_content")
    checked = checkpoint(
        uploads.select("upload_id", "key", problem.alias("problem")).distinct()
    )
    valid = checked.where("problem IS NULL")
    latest = (
        valid.groupBy("key")
        .agg(F.max("upload_id").alias("upload_id"))
        .repartition(task_count(spark))
    )
    inspected = checkpoint(
        map_rows(
            latest,
            lambda key: (store.is_blocked(key),),
            ["key"],
            "blocked boolean",
            store.threads,
        )
    )
    blocked = valid.join(inspected.where("blocked"), "key", "left_semi").withColumn(
        "problem", lit("blocked")
    )
    save_table(
        checked.where("problem IS NOT NULL").unionByName(blocked),
        f"{folder}/quarantine",
    )
    accepted = inspected.where("NOT blocked")
    directories = accepted.select(
        explode(keys.ancestors()).alias("directory")
    ).distinct()
    writable = accepted.join(
        directories, expr("directory = concat(key, '/')"), "left_anti"
    )
    return checkpoint(
        uploads.join(
            writable.select("upload_id"), "upload_id", "left_semi"
        ).dropDuplicates(["upload_id"])
    )


def put_rows(
    df: DataFrame,
    root: Root,
    *,
    id_column: str,
    segments: Sequence[Column | str],
    content: str,
    overwrite: bool = False,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Export a table as one file per row, building each key from the ``segments`` columns.

    A row is rejected if its content is null, or if any segment value is not exactly one valid path segment.
    """
    folder = resolve_job_dir(df.sparkSession, report_dir, open_store(root))
    keyed = df.select(
        id_column,
        concat_ws("/", *segments).alias("key"),
        col(content).alias("content"),
        functools.reduce(operator.or_, map(isnull, segments)).alias("incomplete"),
    )
    is_valid_key = (
        ~col("incomplete")
        & keys.is_valid()
        & keys.is_valid_filesystem_key()
        & (keys.depth() == len(segments) - 1)
    )
    checked = keyed.withColumn(
        "problem",
        when(~is_valid_key, "invalid_key").when(isnull("content"), "null_content"),
    )
    rejected = save_table(
        checked.where("problem IS NOT NULL").select(id_column, "key", "problem"),
        f"{folder}/quarantine",
    )
    report = put(
        checked.where("problem IS NULL"),
        root,
        overwrite=overwrite,
        dry_run=dry_run,
        report_dir=folder,
        carry=[id_column],
    )
    return _append_excluded_rows(id_column, report, rejected=rejected)


def _screen_requests(
    requests: DataFrame, op: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    op_requests = requests.where(f"op = '{op}'")
    sorted_problems = expr("sort_array(collect_set(problem)) AS problems")
    problems = (
        find_request_problems(op_requests).groupBy("request_id").agg(sorted_problems)
    )
    rejected = save_table(
        op_requests.join(problems, "request_id"), f"{folder}/quarantine"
    )
    return op_requests.join(rejected, "request_id", "left_anti"), rejected


def _append_excluded_rows(
    id_column: str, report: DataFrame, **excluded_by_status: DataFrame
) -> DataFrame:
    """Append the rows excluded from the operation to its report, using each keyword as their status."""
    full_report = report.select(id_column, "key", "dst_key", "status", "bytes", "error")
    for status, df in excluded_by_status.items():
        columns = [
            column for column in (id_column, "key", "dst_key") if column in df.columns
        ]
        full_report = full_report.unionByName(
            df.selectExpr(*columns, f"'{status}' AS status"), allowMissingColumns=True
        )
    return full_report
