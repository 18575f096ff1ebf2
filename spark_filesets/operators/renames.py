"""Renames that a plain ``mv`` rejects or that a plain ``sync`` would turn into copies."""

from __future__ import annotations

import errno
import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spark_filesets.errors import RootError
from spark_filesets.functions.graphs import resolve_chains
from spark_filesets.functions.skew import with_group_totals
from spark_filesets.functions.tasks import spread, map_rows
from spark_filesets.operators.content import checksum
from spark_filesets.operators.report import (
    DONE,
    FAILED,
    OUTCOME_SCHEMA,
    PLANNED,
    SKIPPED,
    Outcome,
    format_error,
    save_report,
)
from spark_filesets.operators.transfer import mv
from spark_filesets.operators.validation import require_safe
from spark_filesets.plans.sync import detect_renames, join_manifests
from spark_filesets.sources.listing import is_temporary, list_roots
from spark_filesets.sources.roots import (
    resolve_job_dir,
    open_existing_store,
    open_store_pair,
)
from spark_filesets.sources.snapshots import Location, latest_snapshot, save_table
from spark_filesets.sources.stores import Root, open_store
from spark_filesets.workspace import checkpoint

_INSPECTION_SCHEMA = "status string, error string, bytes bigint, mtime_ms bigint"


def mv_simultaneous(
    moves: DataFrame,
    root: Root,
    *,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Rename each ``key`` to ``dst_key`` within a root as if simultaneously, supporting chains and swaps.

    Objects are moved to a hidden temporary directory and then to their destinations, which takes two phases
    regardless of chain length. Nothing is overwritten: if a move cannot be made, the whole chain that depends
    on it is skipped. An interrupted call leaves objects in the temporary directory until
    :func:`resume_mv_simultaneous` runs.
    """
    spark = moves.sparkSession
    store = open_existing_store(root)
    if not store.renames_to(store):
        raise RootError(f"{store.uri} has no atomic rename")
    folder = resolve_job_dir(spark, report_dir, store)

    def inspect_move(key: str, dst_key: str) -> tuple:
        try:
            return (
                SKIPPED if store.stat(dst_key) else PLANNED,
                None,
                *store.describe(key),
            )
        except OSError as error:
            return FAILED, format_error(error), None, None

    partitioned = spread(moves.selectExpr("key", "dst_key", "'move' AS op"), size="0")
    inspected = checkpoint(
        map_rows(
            partitioned,
            inspect_move,
            ["key", "dst_key"],
            _INSPECTION_SCHEMA,
            store.threads,
        )
    )
    # The temporary directory isolates sources from destinations, so validate this as a cross-root move.
    require_safe(inspected, "move", same_root=False)
    plan = _with_chains_resolved(inspected)
    if dry_run:
        return save_report(plan.drop("mtime_ms"), folder)
    temp_dir = f".filesets-parked-{secrets.token_hex(6)}"
    save_table(
        plan,
        f"{folder}/plan",
        notes={"root": store.uri, "parking": temp_dir, "parked": False},
    )
    return resume_mv_simultaneous(spark, store, folder)


def resume_mv_simultaneous(
    spark: SparkSession, root: Root, report_dir: Location
) -> DataFrame:
    """Execute or resume the plan saved by :func:`mv_simultaneous`. Any storage error fails the job."""
    store = open_store(root)
    folder = resolve_job_dir(spark, report_dir, store)
    snapshot = latest_snapshot(spark, f"{folder}/plan")
    if snapshot.notes.get("root") != store.uri:
        raise RootError(f"{report_dir} holds no plan for renames in this root")
    plan = snapshot.read(spark)
    temp_dir = snapshot.notes["parking"]

    def get_temp_key(key: str) -> str:
        key_hash = hashlib.sha256(key.encode()).hexdigest()
        return f"{temp_dir}/{key_hash[:2]}/{key_hash}"

    def move_to_temp(status: str, key: str, size: int, mtime_ms: int) -> tuple:
        if status == PLANNED and store.stat(get_temp_key(key)) is None:
            if store.stat(key) != (size, mtime_ms):
                raise OSError(
                    errno.ESTALE, "the object has changed since the plan was saved", key
                )
            store.rename(key, store, get_temp_key(key))
        return (status,)

    def move_to_dst(
        status: str, key: str, dst_key: str, size: int, error: str | None
    ) -> Outcome:
        if status != PLANNED:
            return Outcome(status, size, error)
        if store.stat(get_temp_key(key)) or store.stat(dst_key) is None:
            store.rename(get_temp_key(key), store, dst_key)
        return Outcome(DONE, size)

    if not snapshot.notes["parked"]:
        inputs = ["status", "key", "bytes", "mtime_ms"]
        moved_to_temp = map_rows(
            spread(plan, size="0"), move_to_temp, inputs, "status string", store.threads
        )
        plan = save_table(
            moved_to_temp, f"{folder}/plan", notes={**snapshot.notes, "parked": True}
        )
    inputs = ["status", "key", "dst_key", "bytes", "error"]
    report = map_rows(
        spread(plan, size="0"),
        move_to_dst,
        inputs,
        OUTCOME_SCHEMA,
        store.threads,
        drop=["mtime_ms"],
    )
    return save_report(report, folder)


def _with_chains_resolved(inspected: DataFrame) -> DataFrame:
    """Mark a move onto an existing object as planned if its chain is a cycle or ends at an unused destination."""
    source_keys = inspected.selectExpr("key AS next")
    edges = inspected.join(
        source_keys, expr(f"dst_key = next AND status = '{SKIPPED}'"), "left"
    )
    unblocked_tails = inspected.where(f"status = '{PLANNED}'").selectExpr(
        "key AS last", "true AS ends_free"
    )
    chains = resolve_chains(edges.selectExpr("key AS node", "next")).join(
        unblocked_tails, "last", "left"
    )
    return (
        inspected.join(
            chains.selectExpr("node AS key", "in_cycle OR ends_free AS can_move"), "key"
        )
        .withColumn("status", expr(f"if(can_move, '{PLANNED}', status)"))
        .drop("can_move")
    )


def replicate_renames(
    spark: SparkSession,
    src: Root,
    dst: Root,
    *,
    dry_run: bool = False,
    report_dir: Location | None = None,
) -> DataFrame:
    """Apply the source's renames to its replica, so that the next mirror need not copy those objects.

    A replica-only object is moved to a source-only key if their contents are equal. Only files whose size
    occurs in both the source-only and replica-only sets are read. Returns the report of the moves.
    """
    src, dst = open_store_pair(src, dst)
    unmatched = (
        join_manifests(*list_roots(spark, [src, dst]))
        .where(~is_temporary())
        .where("in_src <> in_dst AND coalesce(src_size, dst_size) > 0")
        .selectExpr(
            "key", "in_src", "coalesce(src_size, dst_size) AS size", "0L AS mtime_ms"
        )
    )
    candidates = with_group_totals(
        checkpoint(unmatched),
        ["size"],
        spread_by=["key"],
        having="on_both",
        on_both="min(in_src) <> max(in_src)",
    )
    renames = detect_renames(
        checksum(candidates.where("in_src"), src),
        checksum(candidates.where("NOT in_src"), dst),
    )
    moves = renames.where("op = 'move'").selectExpr(
        "from_key AS key", "key AS dst_key", "size"
    )
    return mv(
        moves,
        dst,
        dst,
        "dst_key",
        dry_run=dry_run,
        report_dir=resolve_job_dir(spark, report_dir, src, dst),
    )
