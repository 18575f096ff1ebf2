"""One-way sync: list both roots, save the plan, copy new and changed objects, and only then delete."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spark_filesets.errors import UnsafeChangeError
from spark_filesets.functions.tasks import (
    repartition_by_cost,
    largest,
    spread,
    task_count,
    total_cost,
    map_rows,
)
from spark_filesets.operators.content import digest
from spark_filesets.operators.ranges import RANGE_BYTES, RangedCopy, explode_byte_ranges
from spark_filesets.operators.report import (
    DONE,
    FAILED,
    OUTCOME_SCHEMA,
    PLANNED,
    SKIPPED,
    Outcome,
    reporting_errors,
    save_report,
)
from spark_filesets.operators.transfer import copy_planned
from spark_filesets.operators.validation import require_safe
from spark_filesets.plans.sync import check_mode, with_sync_actions, join_manifests
from spark_filesets.sources.listing import is_temporary, list_roots, ls
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.scope import Scope
from spark_filesets.sources.snapshots import Location, save_table
from spark_filesets.sources.stores import Root, Store
from spark_filesets.workspace import checkpoint, checkpoint_measuring

IS_COPY = "action IN ('create', 'update')"


class Transport(Protocol):
    """A strategy for transferring a sync's objects to the replica, used in place of plain copies."""

    def copy(self, plan: DataFrame, src: Store, dst: Store, folder: str) -> DataFrame:
        """Return report rows for the plan's creates and updates, which are complete once the rows are materialized.

        Copies preserve the source mtime. ``folder`` is the job directory, for any other state to persist.
        """


def sync(
    spark: SparkSession,
    src: Root,
    dst: Root,
    *,
    compare: str = "mtime",
    delete: bool = False,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    sweep_all: bool = True,
    via: Transport | None = None,
    range_bytes: int = RANGE_BYTES,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Make ``dst`` match ``src`` by ``size``, ``mtime`` or ``checksum``; returns a report of the changes.

    The globs apply to both sides, so out-of-scope replica files are never touched, and excluded source
    directories are pruned from the listing. A missing destination is treated as empty. ``delete`` also removes
    destination-only objects; it requires a staging root as the destination, or a dry run, and is
    rejected for an empty source. Copies preserve the source mtime where the storage supports it, and objects
    larger than ``range_bytes`` are compared and copied in parallel byte ranges. ``via`` accepts
    :class:`~.patches.Patches` or a :class:`~.throttle.Budget` in place of plain copies.

    To resume an interrupted sync, run it again. It copies only what still differs, and plans deletes with
    the reason ``leftover`` for temporary files from interrupted writes. Temporary files written by this
    process are removed. Those from an earlier process are reported as skipped and remain until their owner
    deletes them; they are never listed as objects or copied. Finding them requires walking the whole replica.
    With ``sweep_all=False``, only directories that the globs can match are listed, as in the source.
    """
    check_mode(compare)
    src, dst = open_store_pair(src, dst)
    folder = resolve_job_dir(spark, report_dir, src, dst)
    if delete and not dry_run:
        dst.require_removable()
    scopes = [Scope(include, exclude), Scope(include, exclude, open_all=sweep_all)]
    src_listing, dst_listing = list_roots(spark, [src, dst], scopes=scopes)
    src_listing = src_listing.where(~is_temporary())
    if delete and src_listing.isEmpty() and ls(spark, src).isEmpty():
        raise UnsafeChangeError(
            f"{src.uri} is empty, so this sync would delete the whole destination"
        )

    pairs = join_manifests(src_listing, dst_listing)
    if compare == "checksum":
        pairs = _with_digests(pairs, src, dst, range_bytes)
    plan = with_sync_actions(
        pairs.withColumn("leftover", is_temporary()), lit(compare), delete
    ).selectExpr(
        "key",
        "if(leftover, 'delete', action) AS action",
        "if(leftover, 'leftover', reason) AS reason",
        "src_size",
        "dst_size",
    )
    saved_plan = save_table(plan, f"{folder}/plan")
    return _carry_out(
        saved_plan,
        RangedCopy.of_job(src, dst, range_bytes, report_dir and folder),
        via,
        dry_run,
        folder,
    )


def apply_plan(
    plan: DataFrame,
    src: Root,
    dst: Root,
    *,
    via: Transport | None = None,
    range_bytes: int = RANGE_BYTES,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Execute a sync plan, such as one built from saved listings and reviewed manually.

    A plan with ``error`` rows, or with an invalid or duplicate key, is rejected. Objects are deleted only if
    every copy succeeded, and are otherwise reported as skipped. ``skip`` rows are omitted from the report.
    """
    src, dst = open_store_pair(src, dst)
    folder = resolve_job_dir(plan.sparkSession, report_dir, src, dst)
    plan = checkpoint(plan.where("action IS DISTINCT FROM 'skip' OR reason = 'extra'"))
    changes = plan.where("action IS DISTINCT FROM 'skip'")
    require_safe(
        changes.selectExpr("key", "string(NULL) AS dst_key"), "delete", same_root=True
    )
    require_safe(
        changes.where("action <> 'delete'").selectExpr("key", "key AS dst_key"),
        "copy",
        same_root=False,
    )
    return _carry_out(
        plan,
        RangedCopy.of_job(src, dst, range_bytes, report_dir and folder),
        via,
        dry_run,
        folder,
    )


def _carry_out(
    plan: DataFrame,
    ranged_copy: RangedCopy,
    via: Transport | None,
    dry_run: bool,
    folder: str,
) -> DataFrame:
    spark, dst = plan.sparkSession, ranged_copy.dst
    changes, metrics = checkpoint_measuring(
        plan.where("action IS DISTINCT FROM 'skip'").selectExpr(
            "key",
            "if(action = 'delete', NULL, key) AS dst_key",
            f"CASE WHEN action = 'delete' THEN 'delete' WHEN {IS_COPY} THEN 'copy' END AS op",
            f"'{PLANNED}' AS status",
            "if(action = 'delete', dst_size, src_size) AS bytes",
            "string(NULL) AS error",
            "reason <=> 'leftover' AS leftover",
        ),
        undecided="count_if(op IS NULL)",
        extra="count_if(op = 'delete' AND NOT leftover)",
        copy=total_cost("bytes", where="op = 'copy'"),
        largest=largest("bytes", where="op = 'copy'"),
        delete=total_cost("0", where="op = 'delete'"),
    )
    if metrics["undecided"]:
        raise UnsafeChangeError(
            f"the plan leaves {metrics['undecided']} keys undecided; add their digests first"
        )
    if dry_run:
        return save_report(changes.drop("leftover"), folder)
    if metrics["extra"]:
        dst.require_removable()
    if via:
        report = via.copy(plan, ranged_copy.src, dst, folder)
    else:
        copies = repartition_by_cost(
            changes.where("op = 'copy'"), "bytes", metrics["copy"], metrics["largest"]
        )
        report = copy_planned(copies, metrics["largest"], ranged_copy, keep_time=True)
    if metrics["delete"]:
        report, copy_metrics = checkpoint_measuring(
            report, failures=f"count_if(status = '{FAILED}')"
        )
        deletes = changes.where("op = 'delete'").repartition(
            task_count(spark, metrics["delete"])
        )
        delete_report = _delete(deletes, dst, keep_objects=copy_metrics["failures"] > 0)
        report = report.unionByName(delete_report, allowMissingColumns=True)
    return save_report(report.drop("leftover"), folder)


def _with_digests(
    pairs: DataFrame, src: Store, dst: Store, range_bytes: int
) -> DataFrame:
    """Add source and destination digests to each equal-size pair, from a mismatched byte range if there is one.

    The ranges of a large pair are hashed in parallel tasks. Pairs whose sizes differ are not read.
    """

    def hash_range(
        key: str, src_size: int | None, dst_size: int | None, start: int
    ) -> tuple[str | None, str | None]:
        if src_size != dst_size:
            return None, None
        byte_range = (start, range_bytes) if src_size > range_bytes else ()
        return digest(src.read(key, *byte_range)), digest(dst.read(key, *byte_range))

    pairs = pairs.drop("src_sha256", "dst_sha256")
    hashed = map_rows(
        spread(
            explode_byte_ranges(
                pairs, range_bytes, "if(src_size = dst_size, src_size, 0)"
            ),
            size="2 * n_bytes",
        ),
        hash_range,
        ["key", "src_size", "dst_size", "start_byte"],
        "src_sha256 string, dst_sha256 string",
        max(src.threads, dst.threads),
    )
    digests_agg = expr(
        "min(struct(src_sha256 = dst_sha256 AS is_equal, src_sha256, dst_sha256)) AS telling"
    )
    return (
        hashed.groupBy(*pairs.columns)
        .agg(digests_agg)
        .select(*pairs.columns, "telling.*")
        .drop("is_equal")
    )


def _delete(deletes: DataFrame, dst: Store, keep_objects: bool) -> DataFrame:
    @reporting_errors
    def delete(size: int, key: str, is_leftover: bool) -> Outcome:
        if keep_objects and not is_leftover:
            return Outcome(SKIPPED, size)
        if not dst.may_remove(key):
            return Outcome(
                SKIPPED,
                size,
                "RemovalRefusedError: another run left this temporary; delete it by hand",
            )
        dst.remove(key)
        return Outcome(DONE, size)

    return map_rows(
        deletes, delete, ["bytes", "key", "leftover"], OUTCOME_SCHEMA, dst.threads
    )
