import subprocess
import sys
from pathlib import Path

import pytest

from spark_filesets import (
    RemovalRefusedError,
    RootError,
    UnsafeChangeError,
    apply_plan,
    open_store,
    sync,
    sync_plan,
)
from spark_filesets.operators.report import load_plan, load_report
from spark_filesets.plans.sync import plans_by_mode
from spark_filesets.sources.tables import MANIFEST_SCHEMA
from tests.faulty_stores import (
    crash_once_during_write,
    read_recorded_calls,
    record_calls,
)
from tests.support import (
    EDGE_CASE_FILES,
    as_dict,
    make_df,
    read_tree,
    status_by_key,
    write_tree,
)

# Maps each key to its source row, destination row and expected reasons in size, mtime and checksum mode.
CASES = {
    "new": ((1, 10, "a"), None, ("missing", "missing", "missing")),
    "extra": (None, (1, 10, "a"), ("extra", "extra", "extra")),
    "same": ((1, 10, "a"), (1, 10, "a"), ("same", "same", "same")),
    "emptied": ((0, 10, None), (1, 10, None), ("size", "size", "size")),
    "touched": ((1, 11, "a"), (1, 10, "a"), ("same", "mtime", "same")),
    "edited": ((1, 10, "a"), (1, 10, "b"), ("same", "same", "checksum")),
    "dst_newer": ((1, 10, "a"), (1, 11, "b"), ("same", "same", "checksum")),
    "unhashed": ((1, 10, "a"), (1, 10, None), ("same", "same", "no_digest")),
}


@pytest.fixture
def manifests(spark):
    rows_per_side = (
        [(key, *case[side]) for key, case in CASES.items() if case[side]]
        for side in (0, 1)
    )
    return [make_df(spark, rows, MANIFEST_SCHEMA) for rows in rows_per_side]


def test_plan_reason_for_each_case_and_compare_mode(manifests):
    reasons = {
        (row.key, row.compare): row.reason
        for row in plans_by_mode(*manifests).collect()
    }
    modes = ("size", "mtime", "checksum")
    assert reasons == {
        (key, mode): reason
        for key, case in CASES.items()
        for mode, reason in zip(modes, case[2])
    }


def test_extra_keys_are_skipped_unless_delete_is_enabled(manifests):
    assert as_dict(sync_plan(*manifests), "key", "action", "reason")["extra"] == (
        "skip",
        "extra",
    )
    with pytest.raises(ValueError):
        sync_plan(*manifests, compare="etag")


def test_apply_plan_rejects_plan_with_missing_digests(manifests, tmp_path):
    src = write_tree(tmp_path / "src", {"new": b"1"})
    with pytest.raises(UnsafeChangeError, match="undecided"):
        apply_plan(sync_plan(*manifests, compare="checksum"), src, tmp_path / "dst")
    assert not (tmp_path / "dst").exists()


@pytest.mark.parametrize(
    "steps",
    [
        [("../a", "create")],
        [("a", "create"), ("a", "delete")],
        [("a", "create"), ("a/b", "update")],
    ],
)
def test_apply_plan_rejects_unsafe_manual_plan(spark, staging, tmp_path, steps):
    rows = [
        (key, action, "edited", 1, 1) for key, action in [*steps, ("fine", "create")]
    ]
    plan = make_df(
        spark,
        rows,
        "key string, action string, reason string, src_size bigint, dst_size bigint",
    )
    with pytest.raises(UnsafeChangeError, match="unsafe"):
        apply_plan(
            plan, write_tree(tmp_path / "src", {"a": b"1", "fine": b"2"}), staging
        )
    assert read_tree(staging) == {}


def test_sync_creates_missing_destination_and_is_idempotent(spark, tmp_path):
    future_mtime_ms = 4_000_000_000_000
    src = write_tree(tmp_path / "src", EDGE_CASE_FILES, future_mtime_ms)
    dst = tmp_path / "dst"
    assert status_by_key(sync(spark, src, dst)) == dict.fromkeys(
        EDGE_CASE_FILES, "done"
    )
    assert read_tree(dst) == EDGE_CASE_FILES
    assert sync(spark, src, dst).isEmpty()


def test_checksum_sync_hashes_only_same_size_files_and_preserves_excluded_files(
    spark, staging, tmp_path
):
    src = write_tree(
        tmp_path / "src",
        {"same": b"1", "edited": b"2", "grown": b"33", "new": b"", "own/a": b"src"},
    )
    write_tree(
        staging,
        {
            "same": b"1",
            "edited": b"x",
            "grown": b"3",
            "extra": b"",
            "own/a": b"dst",
            "own/b": b"",
        },
    )
    spy_store = record_calls(staging, "read", lambda key: key, tmp_path / "reads")
    options = {"compare": "checksum", "delete": True, "exclude": ["own/**"]}
    report = sync(spark, src, spy_store, **options, report_dir=tmp_path / "report")
    assert as_dict(report, "key", "op") == {
        "edited": "copy",
        "grown": "copy",
        "new": "copy",
        "extra": "delete",
    }
    assert read_recorded_calls(tmp_path / "reads") == ["edited", "same"]
    assert read_tree(staging) == read_tree(src) | {"own/a": b"dst", "own/b": b""}
    assert (
        as_dict(load_plan(spark, tmp_path / "report"), "key", "reason")["same"]
        == "same"
    )


def test_all_deletes_are_skipped_if_any_copy_fails(spark, staging, tmp_path):
    src = write_tree(tmp_path / "src", {"a/b": b"1", "c": b"2"})
    write_tree(staging, {"a": b"file", "extra": b""})
    report = sync(spark, src, staging, delete=True)
    assert status_by_key(report) == {
        "a/b": "failed",
        "c": "done",
        "a": "skipped",
        "extra": "skipped",
    }
    assert read_tree(staging) == {"a": b"file", "extra": b"", "c": b"2"}


def test_dry_run_plans_deletes_on_any_root_without_modifying_it(spark, tmp_path):
    src = write_tree(tmp_path / "src", {"new": b"12"})
    dst = write_tree(tmp_path / "dst", {"extra": b"1"})
    assert as_dict(
        sync(spark, src, dst, delete=True, dry_run=True),
        "key",
        "dst_key",
        "op",
        "status",
        "bytes",
    ) == {
        "new": ("new", "copy", "planned", 2),
        "extra": (None, "delete", "planned", 1),
    }
    with pytest.raises(RemovalRefusedError):
        sync(spark, src, dst, delete=True)
    assert read_tree(dst) == {"extra": b"1"}


def test_sync_rejects_unsafe_roots(spark, staging, tmp_path):
    src = write_tree(tmp_path / "src", {})
    write_tree(staging, {"a": b"1"})
    (tmp_path / "alias").symlink_to(src)
    overlapping_roots = [
        (src, dst) for dst in (src, src / "in", tmp_path, tmp_path / "alias")
    ]
    for roots in [*overlapping_roots, (tmp_path / "missing", staging)]:
        with pytest.raises(RootError):
            sync(spark, *roots)
    with pytest.raises(UnsafeChangeError, match="empty"):
        sync(spark, src, staging, delete=True)
    assert read_tree(staging) == {"a": b"1"}


def test_crashed_copy_exposes_no_partial_data_and_next_sync_removes_its_temp_file(
    spark, tmp_path
):
    other_run_temp_key = ".filesets-000000000000-0000000000000000.part"
    src = write_tree(tmp_path / "src", {"d/a": b"1", "b": b"2"})
    dst = write_tree(tmp_path / "dst", {other_run_temp_key: b""})
    sync(spark, src, crash_once_during_write(open_store(dst), "d/a", tmp_path))
    (temp_key,) = set(read_tree(dst)) - {"d/a", "b", other_run_temp_key}
    assert status_by_key(sync(spark, src, dst, include=["b"])) == {
        temp_key: "done",
        other_run_temp_key: "skipped",
    }
    assert read_tree(dst) == {"d/a": b"1", "b": b"2", other_run_temp_key: b""}


def test_second_process_completes_sync_and_reports_temp_file_from_other_run_as_skipped(
    spark, tmp_path
):
    src = write_tree(tmp_path / "src", {"a": b"1"})
    dst = tmp_path / "dst"
    sync(spark, src, crash_once_during_write(open_store(dst), "a", tmp_path))
    (temp_key,) = set(read_tree(dst)) - {"a"}
    write_tree(src, {"b": b"2"})
    command = [
        sys.executable,
        "-m",
        "spark_filesets",
        "sync",
        src,
        dst,
        "--report-dir",
        tmp_path / "report",
    ]
    subprocess.run(
        command,
        check=True,
        capture_output=True,
        timeout=300,
        cwd=Path(__file__).parents[1],
    )
    report = as_dict(load_report(spark, tmp_path / "report"), "key", "status", "error")
    assert report.pop("b") == ("done", None) and list(report) == [temp_key]
    assert report[temp_key][0] == "skipped" and "another run" in report[temp_key][1]
    assert set(read_tree(dst)) == {"a", "b", temp_key}
