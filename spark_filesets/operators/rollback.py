"""Mirroring with rollback support.

Before modifying anything, the mirror saves a journal of every change, with the old and new digests, and backs up
the content it will replace or delete. Rollback needs nothing else, and only touches keys that are unmodified since
the mirror. Rerunning the mirror extends its journal, so one rollback covers all runs since the last rollback. Both
operations delete files, so the destination must be a staging root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spark_filesets.errors import RootError, UnsafeChangeError
from spark_filesets.functions.tasks import spread, map_rows
from spark_filesets.operators import backup
from spark_filesets.operators.content import checksum, digest
from spark_filesets.operators.report import DONE, FAILED, format_error, save_report
from spark_filesets.operators.sync import apply_plan
from spark_filesets.operators.transfer import rm
from spark_filesets.sources.listing import is_temporary, list_roots
from spark_filesets.sources.roots import (
    resolve_job_dir,
    open_existing_store,
    open_store_pair,
)
from spark_filesets.sources.snapshots import (
    Location,
    Snapshot,
    latest_snapshot,
    load_table,
    save_table,
    table_exists,
)
from spark_filesets.sources.stores import Root, Store
from spark_filesets.workspace import checkpoint

UNDONE, CONFLICT = "undone", "conflict"

_ABSENT_DIGEST = ""
_ACTION_SQL = "CASE WHEN sha256 IS NULL THEN 'create' WHEN new_sha256 IS NULL THEN 'delete' ELSE 'update' END AS action"


def mirror_reversibly(
    spark: SparkSession, src: Root, dst: Root, job_dir: Location
) -> DataFrame:
    """Mirror ``src`` to ``dst``, saving the journal and backups that :func:`roll_back` needs in ``job_dir``.

    A new key is omitted if, in ``dst``, it is a directory or one of its ancestors is a file. Returns the sync report.
    """
    src, dst = open_store_pair(src, dst)
    folder = resolve_job_dir(spark, job_dir, src, dst)
    dst.require_removable()
    src_listing, dst_listing = (
        listing.where(~is_temporary()) for listing in list_roots(spark, [src, dst])
    )
    if src_listing.isEmpty():
        raise UnsafeChangeError(
            f"{src.uri} is empty, so this sync would delete the whole destination"
        )
    open_entries = _load_open_entries(spark, folder, dst)
    changes = checkpoint(_compute_changes(src_listing, dst_listing, src, dst))
    save_table(
        (
            changes
            if open_entries is None
            else _merge_journal_entries(open_entries, changes)
        ),
        f"{folder}/journal",
        notes={"dst": dst.uri},
    )
    backup.store_contents(
        changes.where("action <> 'create'"),
        dst,
        f"{folder}/replaced",
        f"{folder}/keeping",
    )
    plan = changes.selectExpr(
        "key", "action", "action AS reason", "new_size AS src_size", "size AS dst_size"
    )
    return apply_plan(plan, src, dst, report_dir=f"{folder}/mirror")


def _compute_changes(
    src_listing: DataFrame, dst_listing: DataFrame, src: Store, dst: Store
) -> DataFrame:
    """Return the original ``key, size, mtime_ms, sha256`` of each change, and its ``action, new_size, new_sha256``.

    ``made`` lists the digests the key may have if it is unmodified since the mirror.
    """
    src_digests = checksum(src_listing, src).selectExpr(
        "key", "size AS new_size", "sha256 AS new_sha256"
    )
    changes = spread(
        checksum(dst_listing, dst)
        .join(src_digests, "key", "full")
        .where("NOT sha256 <=> new_sha256"),
        size="0",
    )
    inspected = map_rows(
        changes,
        lambda key: (dst.is_blocked(key),),
        ["key"],
        "blocked boolean",
        dst.threads,
    )
    expected_digests_sql = f"array(coalesce(new_sha256, '{_ABSENT_DIGEST}')) AS made"
    return (
        inspected.where("NOT blocked")
        .drop("blocked")
        .selectExpr("*", expected_digests_sql, _ACTION_SQL)
    )


def _merge_journal_entries(open_entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge into one entry per key, with the state before the mirror's first change and after its latest.

    If a key was modified externally between runs, that version becomes the state to roll back to.
    """

    def nest_entries(journal: DataFrame, alias: str) -> DataFrame:
        states_sql = "struct(size, mtime_ms, sha256) AS before, struct(new_size, new_sha256) AS after"
        return journal.selectExpr("key", f"struct({states_sql}, made) AS {alias}")

    current_digest_sql = f"coalesce(latest.before.sha256, '{_ABSENT_DIGEST}')"
    return (
        nest_entries(open_entries, "first")
        .join(nest_entries(changes, "latest"), "key", "full")
        .selectExpr(
            "*",
            f"latest IS NOT NULL AND array_contains(first.made, {current_digest_sql}) AS continues",
        )
        .selectExpr(
            "key",
            "if(continues, first.before, coalesce(latest.before, first.before)) AS before",
            "coalesce(latest.after, first.after) AS after",
            f"if(continues, array_append(latest.made, {current_digest_sql}), coalesce(latest.made, first.made)) AS made",
        )
        .select("key", "before.*", "after.*", "made")
        .selectExpr("*", _ACTION_SQL)
    )


def _load_journal(spark: SparkSession, folder: str, dst: Store) -> Snapshot:
    journal = latest_snapshot(spark, f"{folder}/journal")
    if journal.notes["dst"] != dst.uri:
        raise RootError(f"{folder} holds no journal of a mirror to {dst.uri}")
    return journal


def _load_open_entries(
    spark: SparkSession, folder: str, dst: Store
) -> DataFrame | None:
    """Return the entries from previous runs that no rollback has resolved, or None before the first run."""
    if not table_exists(spark, f"{folder}/journal"):
        return None
    journal = _load_journal(spark, folder, dst)
    entries = journal.read(spark)
    settled_path = f"{folder}/settled-{journal.version}"
    return (
        entries.join(load_table(spark, settled_path), "key", "left_anti")
        if table_exists(spark, settled_path)
        else entries
    )


def roll_back(spark: SparkSession, dst: Root, job_dir: Location) -> DataFrame:
    """Roll back the mirror journaled in ``job_dir``; returns a report with a row and ``action`` per change.

    A key is ``undone`` once its original content is restored or, if the mirror created it, it is deleted, so the
    call is idempotent. A key written or deleted externally since the mirror is a ``conflict`` and is left unchanged.
    """
    dst = open_existing_store(dst)
    folder = resolve_job_dir(spark, job_dir, dst)
    dst.require_removable()
    journal = _load_journal(spark, folder, dst)

    def inspect_key(
        key: str, original_digest: str | None, expected_digests: list[str]
    ) -> tuple[bool, bool, str | None]:
        try:
            current_digest = dst.stat(key) and digest(dst.read(key))
        except (IsADirectoryError, NotADirectoryError):
            return False, False, None
        except OSError as error:
            return False, False, format_error(error)
        return (
            (current_digest or _ABSENT_DIGEST) in expected_digests,
            current_digest == original_digest,
            None,
        )

    inputs = ["key", "sha256", "made"]
    output_schema = "as_left boolean, as_before boolean, error string"
    states = checkpoint(
        map_rows(
            spread(journal.read(spark), "new_size"),
            inspect_key,
            inputs,
            output_schema,
            dst.threads,
        )
    )
    undo_keys = _save_undo_keys(states, f"{folder}/owed-{journal.version}")
    step_reports = rm(
        states.where("as_left AND action = 'create'").select("key"),
        dst,
        report_dir=f"{folder}/removing",
    )
    if not (to_restore := states.where("as_left AND action <> 'create'")).isEmpty():
        restore_report = backup.restore(
            to_restore, f"{folder}/replaced", dst, f"{folder}/restoring"
        )
        step_reports = step_reports.unionByName(
            restore_report.withColumn("key", col("dst_key"))
        )
    status_sql = f"""CASE WHEN coalesce(error, step_error) IS NOT NULL THEN '{FAILED}'
                      WHEN owed AND (as_left OR as_before) THEN '{UNDONE}' ELSE '{CONFLICT}' END AS status"""
    report = (
        states.join(undo_keys, "key", "left")
        .join(
            step_reports.where(f"status <> '{DONE}'").selectExpr(
                "key", "error AS step_error"
            ),
            "key",
            "left",
        )
        .selectExpr(
            "key",
            "if(action = 'create', NULL, key) AS dst_key",
            "if(action = 'create', 'delete', 'copy') AS op",
            status_sql,
            "coalesce(size, new_size) AS bytes",
            "coalesce(error, step_error) AS error",
            "action",
        )
    )
    report = save_report(report, folder)
    save_table(
        report.where(f"status <> '{FAILED}'").select("key"),
        f"{folder}/settled-{journal.version}",
    )
    return report


def _save_undo_keys(states: DataFrame, path: str) -> DataFrame:
    """Save the keys rolled back by this or an earlier call, to distinguish them from keys reverted externally."""
    spark = states.sparkSession
    undo_keys = states.where("as_left").selectExpr("key", "true AS owed")
    return save_table(
        (
            undo_keys.union(load_table(spark, path)).distinct()
            if table_exists(spark, path)
            else undo_keys
        ),
        path,
    )
