"""Sync a remote replica over a slow network link when neither site can access the other's root.

Each site runs its own Spark application on its own root and checksummed listing. The sites exchange only messages:

1. The source uses lookup tables to find the keys that differ (:mod:`~spark_filesets.plans.distant`).
2. The source sends those keys, and the replica replies with the digests of their existing chunks.
3. The source sends patches (:mod:`~spark_filesets.operators.patches`), and the replica replies with its report.

This avoids transferring either listing, resending bytes already in a file being replaced, and reading unchanged files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spark_filesets.errors import FilesetError
from spark_filesets.operators.patches import (
    PATCH_RANGE_BYTES,
    make_patches,
    rebuild_files,
    save_summary,
)
from spark_filesets.operators.report import OUTCOME_SCHEMA, save_report
from spark_filesets.plans import distant
from spark_filesets.sources.roots import resolve_job_dir, open_existing_store
from spark_filesets.sources.snapshots import (
    Location,
    latest_snapshot,
    load_table,
    save_table,
)
from spark_filesets.sources.stores import Root, open_store

_REPORT_SCHEMA = (
    f"key string, dst_key string, op string, {OUTCOME_SCHEMA}, bytes_sent bigint"
)
_ACTION_SQL = "CASE verdict WHEN 'missing' THEN 'create' WHEN 'extra' THEN 'skip' ELSE 'update' END AS action"


def sync_distant(
    listing: DataFrame,
    root: Root,
    exchange_dir: Location,
    deliver: Callable[[str], object],
    *,
    reuse_extra: bool = False,
    range_bytes: int = PATCH_RANGE_BYTES,
    report_dir: Location | None = None,
) -> DataFrame:
    """Run the source side of a sync, replicating every object in ``listing``, which must include digests.

    ``deliver`` receives a message directory and must block until :func:`answer_source` has written the reply to it.
    Replica-only files are kept; with ``reuse_extra`` their content is reused, so renamed files are not retransferred.
    Returns the replica's report with ``bytes_sent`` per file and ``exchanged_bytes``, the total size of all messages
    in both directions.

    Each file is replaced in full and gets the source's modification time. A file modified since it was listed fails
    without affecting the others. To resume an interrupted sync, refresh the listings and rerun it.
    """
    spark = listing.sparkSession
    store = open_existing_store(root)
    if "sha256" not in listing.columns or not listing.where("sha256 IS NULL").isEmpty():
        raise FilesetError(
            "the source's listing lacks digests, so an edit that keeps a file's size would be missed"
        )
    job_path = resolve_job_dir(spark, report_dir, store)
    exchange = distant.Exchange(
        spark, resolve_job_dir(spark, exchange_dir, store), deliver
    )
    differences = distant.compute_differences(listing, exchange)
    plan = save_table(
        differences.selectExpr(
            "key", _ACTION_SQL, "verdict AS reason", "src_size", "dst_size"
        ),
        f"{job_path}/plan",
    )
    to_copy = plan.where("action <> 'skip'")
    if to_copy.isEmpty():
        report = spark.createDataFrame([], _REPORT_SCHEMA)
    else:
        requested_files = (plan if reuse_extra else to_copy).selectExpr(
            "key", "src_size AS size", "action = 'skip' AS is_spare"
        )
        metadata = {
            "n_rows": requested_files.count(),
            "wanted": "summary",
            "range_bytes": range_bytes,
            "has_spare": reuse_extra,
        }
        summary_path = exchange.post(
            lambda request_path: distant.save_message(
                requested_files, request_path, **metadata
            )
        )
        changed_files = listing.join(to_copy, "key", "left_semi")
        report_path = exchange.post(
            lambda request_path: make_patches(
                changed_files, store, summary_path, request_path, even_if_equal=True
            )
        )
        report = load_table(spark, report_path)
    return save_report(
        report.withColumn("exchanged_bytes", lit(exchange.n_bytes).cast("bigint")),
        job_path,
    )


def answer_source(listing: DataFrame, root: Root, message_dir: Location) -> None:
    """Handle the request in ``message_dir`` on the replica side and save the reply in the same directory.

    ``listing`` must not change during a sync. Files listed without a digest are compared by their byte ranges instead.
    The handler is stateless, and a message can safely be processed twice.
    """
    spark = listing.sparkSession
    store = open_store(root)
    message_path = resolve_job_dir(spark, message_dir, store)
    request = latest_snapshot(spark, f"{message_path}/request")
    reply_path = f"{message_path}/reply"
    match request.notes:
        case {"wanted": "summary", "range_bytes": range_bytes, "has_spare": has_spare}:
            requested_files = request.read(spark)
            extra_files = (
                listing.join(requested_files.where("is_spare"), "key", "left_semi")
                if has_spare
                else None
            )
            save_summary(
                listing,
                requested_files.where("NOT is_spare"),
                store,
                reply_path,
                spare=extra_files,
                range_bytes=range_bytes,
            )
        case {"wanted": _}:
            distant.answer(listing, message_path)
        case _:
            save_table(
                rebuild_files(spark, f"{message_path}/request", store), reply_path
            )
