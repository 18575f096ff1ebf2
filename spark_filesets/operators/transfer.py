"""Write, copy, move and delete objects in bulk.

All four operations follow the same steps: *inspect* storage and checkpoint the results, validate the
changes, then *execute* the checkpointed plan and save the report. Every decision is therefore based on
the state before any change, and a task retried after executor loss completes its own work instead of
mistaking its earlier output for a pre-existing file. Only ``put`` passes content through Spark; the other
operations shuffle keys and stream the bytes within a task.

Shared arguments: ``dry_run`` stops before execution and reports pending changes as ``planned``;
``report_dir`` defaults to the workspace; ``carry`` names input columns to pass through to the report.
"""

from __future__ import annotations

import errno
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from spark_filesets.errors import RootError
from spark_filesets.functions.tasks import (
    repartition_by_cost,
    repartition_by_key_range,
    has_low_size_skew,
    largest,
    task_count,
    total_cost,
    map_rows,
)
from spark_filesets.operators.ranges import RANGE_BYTES, RangedCopy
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
from spark_filesets.operators.validation import require_safe
from spark_filesets.sources.listing import is_temporary, list_roots
from spark_filesets.sources.roots import (
    resolve_job_dir,
    open_existing_store,
    open_store_pair,
)
from spark_filesets.sources.snapshots import Location, latest_snapshot, save_table
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.workspace import checkpoint, checkpoint_measuring


class InspectionResult(NamedTuple):
    """Inspected report rows, partitioned for execution by ``n_tasks`` tasks, and the largest planned object size."""

    rows: DataFrame
    n_tasks: int
    largest: int


def put(
    df: DataFrame,
    root: Root,
    *,
    overwrite: bool = False,
    dry_run: bool = False,
    report_dir: Location | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Write each row's ``content`` as one object at its ``key``, and return the report.

    Text is written as UTF-8. A non-null ``mtime_ms`` sets the modification time if the store supports it.
    """
    store = open_store(root)
    job_dir = resolve_job_dir(df.sparkSession, report_dir, store)
    mtime_expr = "mtime_ms" if "mtime_ms" in df.columns else "bigint(NULL) AS mtime_ms"
    contents = df.selectExpr("key", "binary(content) AS content", mtime_expr, *carry)

    def plan_write(size: int | None, key: str, dst_key: str) -> Outcome:
        return Outcome(
            SKIPPED if store.stat(dst_key) and not overwrite else PLANNED, size
        )

    def write(size: int, key: str, content: bytes, mtime_ms: int | None) -> Outcome:
        return Outcome(DONE, store.write(key, [content], mtime_ms))

    changes = contents.selectExpr(
        "key", "key AS dst_key", "bigint(octet_length(content)) AS bytes", *carry
    )
    inspection = _inspect(changes, "put", plan_write, None, store)
    if dry_run:
        return save_report(inspection.rows, job_dir)
    # Use the plan as the build side of a shuffle hash join, so the content is streamed and never sorted or broadcast.
    partitioned = contents.drop(*carry).repartition(inspection.n_tasks, "key")
    joined = (
        inspection.rows.repartition(inspection.n_tasks, "key")
        .hint("shuffle_hash")
        .join(partitioned, "key", "left")
    )
    written = execute_planned(
        joined,
        write,
        ["key", "content", "mtime_ms"],
        store.threads,
        drop=["content", "mtime_ms"],
    )
    return save_report(written, job_dir)


def cp(
    manifest: DataFrame,
    src: Root,
    dst: Root,
    dst_key: Column | str | None = None,
    *,
    overwrite: bool = False,
    range_bytes: int = RANGE_BYTES,
    dry_run: bool = False,
    report_dir: Location | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Copy the listed objects, to ``dst_key`` if that column is given, and return the report.

    Existing objects are skipped unless ``overwrite`` is set, so rerunning an interrupted copy completes it.
    Objects larger than ``range_bytes`` are copied in parallel byte ranges if the destination supports it, and
    a rerun with the same ``report_dir`` copies only their incomplete ranges.
    """
    src, dst = open_store_pair(src, dst, may_be_equal=True)
    job_dir = resolve_job_dir(manifest.sparkSession, report_dir, src, dst)

    def plan_copy(size: int | None, key: str, dst_key: str) -> Outcome:
        if dst.stat(dst_key) and not overwrite:
            return Outcome(SKIPPED, size)
        return Outcome(PLANNED, src.describe(key).size if size is None else size)

    changes = _build_changes(manifest, "key" if dst_key is None else dst_key, carry)
    inspection = _inspect(changes, "copy", plan_copy, src, dst)
    if dry_run:
        return save_report(inspection.rows, job_dir)
    ranged_copy = RangedCopy.of_job(src, dst, range_bytes, report_dir and job_dir)
    return save_report(
        copy_planned(inspection.rows, inspection.largest, ranged_copy), job_dir
    )


def copy_planned(
    plan: DataFrame, largest_size: int, ranged_copy: RangedCopy, keep_time: bool = False
) -> DataFrame:
    """Copy the planned objects and return their outcomes. The copies run lazily, so materialize the result."""
    src, dst = ranged_copy.src, ranged_copy.dst
    may_have_pending_uploads = (
        ranged_copy.progress is not None and ranged_copy.progress.exists()
    )

    def copy(size: int, key: str, dst_key: str) -> Outcome:
        if may_have_pending_uploads:
            ranged_copy.discard(dst_key)
        return Outcome(DONE, dst.copy_from(src, key, dst_key, keep_time))

    return ranged_copy.split(
        plan,
        largest_size,
        whole=lambda copies: execute_planned(
            copies, copy, ["key", "dst_key"], max(src.threads, dst.threads)
        ),
        in_ranges=lambda copies: ranged_copy.copy(
            copies, mtime_ms="source_ms" if keep_time else "NULL"
        ),
    )


def mv(
    manifest: DataFrame,
    src: Root,
    dst: Root,
    dst_key: Column | str | None = None,
    *,
    overwrite: bool = False,
    by_copy: bool = False,
    range_bytes: int = RANGE_BYTES,
    dry_run: bool = False,
    report_dir: Location | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Move the listed objects, to ``dst_key`` if that column is given, and return the report.

    Within one file system this is a rename. Otherwise, or with ``by_copy``, it copies, verifies the size and
    deletes from the source, which must then be a staging root. A skipped move leaves its source in place. The
    plan is saved in ``report_dir`` so that :func:`resume_mv` can resume an interrupted move.
    Objects larger than ``range_bytes`` are copied in byte ranges, as in :func:`cp`.
    """
    src, dst = open_store_pair(src, dst, may_be_equal=True)
    job_dir = resolve_job_dir(manifest.sparkSession, report_dir, src, dst)
    by_copy = by_copy or not src.renames_to(dst)
    if by_copy and not dry_run:
        src.require_removable()

    def plan_move(size: int | None, key: str, dst_key: str) -> Outcome:
        dst_stat = dst.stat(dst_key)
        already_moved = (
            dst_stat and size in (None, dst_stat.size) and src.find(key) is None
        )
        if already_moved or (dst_stat and not overwrite):
            return Outcome(SKIPPED, size)
        return Outcome(PLANNED, src.describe(key).size)

    changes = _build_changes(manifest, "key" if dst_key is None else dst_key, carry)
    inspection = _inspect(changes, "move", plan_move, src, dst)
    if dry_run:
        return save_report(inspection.rows, job_dir)
    metadata = {
        "src": src.uri,
        "dst": dst.uri,
        "by_copy": by_copy,
        "range_bytes": range_bytes,
    }
    save_table(inspection.rows, f"{job_dir}/plan", notes=metadata)
    return _move(
        inspection,
        RangedCopy.of_job(src, dst, range_bytes, report_dir and job_dir),
        by_copy,
        job_dir,
    )


def resume_mv(
    spark: SparkSession, src: Root, dst: Root, report_dir: Location
) -> DataFrame:
    """Resume a move from the plan saved in ``report_dir``, and return the same report as an uninterrupted run.

    Rerunning :func:`mv` is not enough: it would skip objects that were copied but not yet deleted from the source.
    """
    src, dst = open_store_pair(src, dst, may_be_equal=True)
    plan = latest_snapshot(spark, f"{report_dir}/plan")
    if (plan.notes.get("src"), plan.notes.get("dst")) != (src.uri, dst.uri):
        raise RootError(f"{report_dir} holds no plan for a move between these roots")
    job_dir = resolve_job_dir(spark, report_dir, src, dst)
    by_copy = plan.notes["by_copy"]
    if by_copy:
        src.require_removable()
    inspection = store_inspection(plan.read(spark).repartition(task_count(spark)))
    report = _move(
        inspection,
        RangedCopy.of_job(src, dst, plan.notes["range_bytes"], job_dir),
        by_copy,
        job_dir,
    )
    # Skip cleanup if a large object failed again, so the next attempt can resume its incomplete upload.
    if (
        by_copy
        and report.where(
            f"status = '{FAILED}' AND bytes > {plan.notes['range_bytes']}"
        ).isEmpty()
    ):
        sweep(spark, dst)
    return report


def rm(
    manifest: DataFrame,
    root: Root,
    *,
    dry_run: bool = False,
    report_dir: Location | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Delete exactly the listed objects from a staging root, and return the report.

    Directories, links and missing objects are skipped, and emptied directories are left in place. Non-staging
    roots allow only a dry run, which saves the validated list of deletes.
    """
    store = open_existing_store(root)
    job_dir = resolve_job_dir(manifest.sparkSession, report_dir, store)
    if not dry_run:
        store.require_removable()

    def plan_delete(size: int | None, key: str, dst_key: None) -> Outcome:
        stat = store.find(key)
        return Outcome(PLANNED, stat.size) if stat else Outcome(SKIPPED, size)

    def delete(size: int, key: str) -> Outcome:
        store.remove(key)
        return Outcome(DONE, size)

    changes = _build_changes(manifest, expr("string(NULL)"), carry)
    plan = _inspect(changes, "delete", plan_delete, store, store).rows
    return save_report(
        plan if dry_run else execute_planned(plan, delete, ["key"], store.threads),
        job_dir,
    )


def sweep(spark: SparkSession, root: Root) -> DataFrame:
    """Remove temporary files left by killed tasks. No job may be running on the root.

    Returns ``key, size, removed``. In a non-staging root, only this run's temporary files are removed.
    """
    store = open_store(root)
    temp_files = (
        list_roots(spark, [store])[0].where(is_temporary()).select("key", "size")
    )

    def remove(key: str) -> tuple[bool]:
        removable = store.may_remove(key) and store.find(key) is not None
        if removable:
            store.remove(key)
        return (removable,)

    return checkpoint(
        map_rows(temp_files, remove, ["key"], "removed boolean", store.threads)
    )


def with_protected_flags(
    df: DataFrame, dst: Store, overwrite: bool, **key_columns: str
) -> DataFrame:
    """Flag keys that already exist in ``dst`` and must not be overwritten.

    ``key_columns`` maps each new flag column to the key column it checks. Callers should materialize the result.
    """
    if overwrite:
        return df.withColumns(dict.fromkeys(key_columns, lit(False)))

    def check_exists(*dst_keys: str) -> tuple[bool, ...]:
        exists_by_key = {key: dst.find(key) is not None for key in set(dst_keys)}
        return tuple(map(exists_by_key.get, dst_keys))

    partitioned = df.repartition(task_count(df.sparkSession))
    schema = ", ".join(f"{name} boolean" for name in key_columns)
    return map_rows(
        partitioned, check_exists, list(key_columns.values()), schema, dst.threads
    )


def _build_changes(
    manifest: DataFrame, dst_key: Column | str, carry: Sequence[str]
) -> DataFrame:
    dst_key_col = col(dst_key) if isinstance(dst_key, str) else dst_key
    size_expr = "bigint(size)" if "size" in manifest.columns else "bigint(NULL)"
    return manifest.select(
        "key", dst_key_col.alias("dst_key"), expr(f"{size_expr} AS bytes"), *carry
    )


def _inspect(
    changes: DataFrame,
    op: str,
    plan_fn: Callable[..., Outcome],
    src: Store | None,
    dst: Store,
) -> InspectionResult:
    """Apply ``plan_fn`` to every change, then checkpoint and validate the results."""
    partitioned = changes.withColumn("op", lit(op)).repartition(
        task_count(changes.sparkSession)
    )
    threads = max((src or dst).threads, dst.threads)
    inspected = map_rows(
        partitioned,
        reporting_errors(plan_fn),
        ["bytes", "key", "dst_key"],
        OUTCOME_SCHEMA,
        threads,
    )
    same_root = src is not None and src.uri == dst.uri
    order = "key" if op == "delete" else None
    return store_inspection(
        inspected, validate=lambda df: require_safe(df, op, same_root), order=order
    )


def store_inspection(
    plan: DataFrame,
    validate: Callable[[DataFrame], None] = lambda df: None,
    order: str | None = None,
) -> InspectionResult:
    """Checkpoint and validate report rows, repartitioning them if the planned workload requires it.

    ``plan`` is expected to have one partition per core. ``order`` names the column holding the keys to change. Planned
    rows are range-partitioned on it if there are many and their total size is less than one core's share of the cost.
    """
    spark = plan.sparkSession
    is_planned = f"status = '{PLANNED}'"
    plan, metrics = checkpoint_measuring(
        plan,
        cost=total_cost("bytes", is_planned),
        largest=largest("bytes", is_planned),
        n_bytes=f"coalesce(sum(if({is_planned}, bytes, 0)), 0)",
    )
    validate(plan)
    n_tasks = task_count(spark)
    n_needed = task_count(spark, metrics["cost"])
    if order and n_needed >= n_tasks and metrics["n_bytes"] * n_tasks < metrics["cost"]:
        # Task durations are uniform, so round up to a multiple of the core count to avoid idle cores in the last wave.
        n_tasks *= -(-n_needed // n_tasks)
        plan = repartition_by_key_range(plan.where(is_planned), n_tasks, order).union(
            plan.where(f"NOT {is_planned}")
        )
    elif n_needed > n_tasks or (
        n_needed == n_tasks and not has_low_size_skew(metrics["largest"])
    ):
        plan = repartition_by_cost(
            plan, "bytes", metrics["cost"], metrics["largest"], is_planned
        )
        n_tasks = n_needed
    return InspectionResult(plan, n_tasks, metrics["largest"])


def execute_planned(
    plan: DataFrame,
    func: Callable[..., Outcome],
    input_columns: Sequence[str],
    threads: int,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Run ``func(bytes, *input_columns)`` on each planned report row; other rows keep their existing outcome."""
    safe_func = reporting_errors(func)

    def run_if_planned(
        status: str, error: str | None, size: int | None, *args
    ) -> Outcome:
        return (
            safe_func(size, *args)
            if status == PLANNED
            else Outcome(status, size, error)
        )

    return map_rows(
        plan,
        run_if_planned,
        ["status", "error", "bytes", *input_columns],
        OUTCOME_SCHEMA,
        threads,
        drop=drop,
    )


def _move(
    inspection: InspectionResult, ranged_copy: RangedCopy, by_copy: bool, job_dir: str
) -> DataFrame:
    src, dst = ranged_copy.src, ranged_copy.dst
    threads = max(src.threads, dst.threads)

    def has_moved(size: int, key: str, dst_key: str) -> bool:
        return src.find(key) is None and dst.describe(dst_key).size == size

    def remove_source(key: str, dst_key: str) -> None:
        if dst.describe(dst_key).size != src.describe(key).size:
            raise OSError(errno.EIO, "the copy's size differs from the source's", key)
        src.remove(key)

    def move(size: int, key: str, dst_key: str) -> Outcome:
        try:
            if by_copy:
                dst.copy_from(src, key, dst_key)
                remove_source(key, dst_key)
            else:
                src.rename(key, dst, dst_key)
        except FileNotFoundError:
            if not has_moved(size, key, dst_key):
                raise
        return Outcome(DONE, size)

    @reporting_errors
    def complete_move(size: int, key: str, dst_key: str, error: str | None) -> Outcome:
        if has_moved(size, key, dst_key):
            return Outcome(DONE, size)
        if not error:
            remove_source(key, dst_key)
        return Outcome(FAILED if error else DONE, size, error)

    def move_whole_objects(moves: DataFrame) -> DataFrame:
        return execute_planned(moves, move, ["key", "dst_key"], threads)

    def move_in_ranges(moves: DataFrame) -> DataFrame:
        copied = checkpoint(ranged_copy.copy(moves))
        return map_rows(
            copied,
            complete_move,
            ["bytes", "key", "dst_key", "error"],
            OUTCOME_SCHEMA,
            threads,
        )

    return save_report(
        ranged_copy.split(
            inspection.rows,
            inspection.largest if by_copy else 0,
            move_whole_objects,
            move_in_ranges,
        ),
        job_dir,
    )
