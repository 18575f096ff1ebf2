import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from spark_filesets import (
    RemovalRefusedError,
    RootError,
    UnsafeChangeError,
    cp,
    ls,
    mv,
    open_store,
    put,
    resume_mv,
    rm,
)
from spark_filesets.operators.report import load_report
from spark_filesets.operators.transfer import sweep
from tests.faulty_stores import (
    crash_once_after,
    crash_once_during_write,
    inject_failure,
)
from tests.support import (
    EDGE_CASE_FILES,
    as_dict,
    make_df,
    path_of,
    read_tree,
    status_by_key,
    write_tree,
)


def keys(spark, *names):
    return make_df(spark, [(name,) for name in names], "key string")


def pairs(spark, *key_pairs):
    return make_df(spark, key_pairs, "key string, dst_key string")


def test_put_writes_exact_bytes_for_edge_case_keys(spark, tmp_path):
    report = put(
        make_df(spark, EDGE_CASE_FILES.items(), "key string, content binary"),
        tmp_path / "new",
    )
    assert read_tree(tmp_path / "new") == EDGE_CASE_FILES
    assert report.columns == ["key", "dst_key", "op", "status", "bytes", "error"]
    expected = {key: ("done", len(content)) for key, content in EDGE_CASE_FILES.items()}
    assert as_dict(report, "key", "status", "bytes") == expected


def test_put_encodes_text_sets_mtimes_and_overwrites_only_on_request(spark, tmp_path):
    write_tree(tmp_path, {"kept": b"old", "dir/x": b""})
    df = make_df(
        spark,
        [
            ("kept", "new", None),
            ("timed", "Grüße", 5_001),
            ("dir", "", None),
            ("new/" + "n" * 256, "", None),
        ],
        "key string, content string, mtime_ms bigint",
    )
    expected = {
        "kept": "skipped",
        "timed": "done",
        "dir": "failed",
        "new/" + "n" * 256: "failed",
    }
    assert status_by_key(put(df, tmp_path)) == expected
    assert read_tree(tmp_path) == {
        "kept": b"old",
        "dir/x": b"",
        "timed": "Grüße".encode(),
    }
    assert (tmp_path / "timed").stat().st_mtime_ns == 5_001_000_000
    assert not (tmp_path / "new").exists()
    put(df, tmp_path, overwrite=True)
    assert (tmp_path / "kept").read_bytes() == b"new"


@pytest.mark.parametrize(
    "rows, problem",
    [
        ([("../out", b"")], "invalid_key"),
        ([(None, b"")], "invalid_key"),
        ([("a", None)], "null_content"),
        ([("a", b"1"), ("a", b"1")], "shared_destination"),
        ([("a", b""), ("a/b/c", b"")], "nested_destination"),
    ],
)
def test_put_rejects_unsafe_input_before_writing(spark, tmp_path, rows, problem):
    with pytest.raises(UnsafeChangeError, match=problem):
        put(
            make_df(spark, [("sound", b""), *rows], "key string, content binary"),
            tmp_path / "root",
        )
    assert list(tmp_path.iterdir()) == []


def test_cp_is_idempotent_and_reading_report_does_not_recopy(spark, tmp_path):
    src = write_tree(tmp_path / "src", EDGE_CASE_FILES)
    dst = tmp_path / "dst"
    listing = ls(spark, src)
    assert set(status_by_key(cp(listing, src, dst, dry_run=True)).values()) == {
        "planned"
    }
    assert not dst.exists()
    report = cp(listing, src, dst, report_dir=tmp_path / "report")
    assert read_tree(dst) == read_tree(src) == EDGE_CASE_FILES
    (dst / "a.txt").write_bytes(b"edited")
    assert status_by_key(report) == dict.fromkeys(EDGE_CASE_FILES, "done")
    assert status_by_key(load_report(spark, tmp_path / "report")) == status_by_key(
        report
    )
    assert set(status_by_key(cp(listing, src, dst)).values()) == {"skipped"}
    assert (dst / "a.txt").read_bytes() == b"edited"


def test_cp_reports_per_file_failures_and_does_not_follow_symlinks(spark, tmp_path):
    external_dir = write_tree(tmp_path / "outside", {"private": b"x"})
    src = write_tree(tmp_path / "src", {"a": b"1"})
    dst = write_tree(tmp_path / "dst", {"file": b"2", "dir/x": b"3"})
    (src / "link").symlink_to(external_dir)
    (dst / "link").symlink_to(external_dir)
    copies_df = pairs(
        spark,
        ("a", "fine"),
        ("a", "file/a"),
        ("a", "dir"),
        ("a", "link/a"),
        ("gone", "g/a"),
        ("link/private", "p"),
    )
    results = as_dict(
        cp(copies_df, src, dst, "dst_key", overwrite=True), "dst_key", "status", "error"
    )
    assert results.pop("fine") == ("done", None)
    assert all(status == "failed" and error for status, error in results.values())
    assert read_tree(dst) == {"file": b"2", "dir/x": b"3", "fine": b"1"}
    assert read_tree(external_dir) == {"private": b"x"}


def test_cp_rejects_nested_roots_and_report_dir_inside_root(spark, tmp_path):
    src = write_tree(tmp_path / "src", {"a": b""})
    with pytest.raises(RootError):
        cp(keys(spark, "a"), src, src / "inner")
    with pytest.raises(RootError):
        cp(keys(spark, "a"), src, tmp_path / "dst", report_dir=tmp_path / "dst/report")


def test_mv_plans_renames_against_initial_tree_state(spark, tmp_path):
    write_tree(tmp_path, {"a": b"1", "b": b"2", "c": b"3", "taken": b"44"})
    moves_df = pairs(
        spark, ("a", "new/a"), ("b", "taken"), ("c", "a/below"), ("gone", "x")
    )
    report = mv(moves_df, tmp_path, tmp_path, "dst_key")
    assert status_by_key(report) == {
        "a": "done",
        "b": "skipped",
        "c": "failed",
        "gone": "failed",
    }
    assert read_tree(tmp_path) == {"new/a": b"1", "b": b"2", "c": b"3", "taken": b"44"}
    rerun_report = mv(
        pairs(spark, ("a", "new/a"), ("b", "taken")),
        tmp_path,
        tmp_path,
        "dst_key",
        overwrite=True,
    )
    assert status_by_key(rerun_report) == {"a": "skipped", "b": "done"}
    assert read_tree(tmp_path) == {"new/a": b"1", "c": b"3", "taken": b"2"}


@pytest.mark.parametrize(
    "moves, problem",
    [
        ([("a", "b"), ("b", "c")], "destination_is_source"),
        ([("a", "a")], "destination_is_source"),
        ([("a", "x"), ("a", "y")], "shared_source"),
        ([("a", "x/")], "invalid_key"),
    ],
)
def test_mv_rejects_order_dependent_moves(spark, tmp_path, moves, problem):
    write_tree(tmp_path, {"a": b"1", "b": b"2"})
    with pytest.raises(UnsafeChangeError, match=problem):
        mv(pairs(spark, *moves), tmp_path, tmp_path, "dst_key")
    assert read_tree(tmp_path) == {"a": b"1", "b": b"2"}


def test_resume_mv_completes_move_interrupted_between_copy_and_delete(
    spark, staging, tmp_path
):
    write_tree(staging, {"a": b"1", "b": b"2", "kept": b"src"})
    dst = write_tree(tmp_path / "dst", {"kept": b"dst"})
    report_dir = tmp_path / "report"
    failing_store = inject_failure(
        staging, "remove", lambda key: key == "b", RuntimeError("stopped")
    )
    with pytest.raises(PythonException, match="stopped"):
        mv(ls(spark, staging), failing_store, dst, by_copy=True, report_dir=report_dir)
    assert (dst / "b").exists() and (path_of(staging) / "b").exists()
    with pytest.raises(RootError):
        resume_mv(spark, staging, tmp_path / "elsewhere", report_dir)
    assert status_by_key(resume_mv(spark, staging, dst, report_dir)) == {
        "a": "done",
        "b": "done",
        "kept": "skipped",
    }
    assert read_tree(staging) == {"kept": b"src"}
    assert read_tree(dst) == {"a": b"1", "b": b"2", "kept": b"dst"}


def test_rm_deletes_only_listed_files(spark, staging, tmp_path):
    write_tree(staging, {"d/a": b"12", "st*r": b"", "star": b"3"})
    external_dir = write_tree(tmp_path / "outside", {"precious": b"x"})
    (path_of(staging) / "link").symlink_to(external_dir)
    keys_df = keys(spark, "d/a", "st*r", "d", "absent", "link", "link/precious")
    deleted = as_dict(
        rm(keys_df, staging).where("status <> 'skipped'"), "key", "status", "bytes"
    )
    assert deleted == {"d/a": ("done", 2), "st*r": ("done", 0)}
    assert read_tree(staging) == {"star": b"3"} and (path_of(staging) / "d").is_dir()
    assert read_tree(external_dir) == {"precious": b"x"}
    assert set(status_by_key(rm(keys_df, staging)).values()) == {"skipped"}
    with pytest.raises(UnsafeChangeError):
        rm(keys(spark, "star", "../outside/precious"), staging)


def test_deletion_is_rejected_for_roots_not_created_by_current_run(
    spark, staging, tmp_path
):
    unowned_root = write_tree(tmp_path / "theirs", {"a": b"1"})
    for root in (unowned_root, write_tree(staging, {"a": b"1"}).uri):
        with pytest.raises(RemovalRefusedError):
            rm(keys(spark, "a"), root)
        with pytest.raises(RemovalRefusedError):
            mv(keys(spark, "a"), root, tmp_path / "dst", by_copy=True)
        with pytest.raises(RemovalRefusedError):
            open_store(root).remove("a")
    assert status_by_key(rm(keys(spark, "a"), unowned_root, dry_run=True)) == {
        "a": "planned"
    }
    assert read_tree(unowned_root) == {"a": b"1"}


def test_temp_file_from_crashed_write_is_not_listed_and_is_removed_by_sweep(
    spark, tmp_path
):
    root = open_store(tmp_path / "root")
    put(
        make_df(spark, [("d/a", b"1")], "key string, content binary"),
        crash_once_during_write(root, "d/a", tmp_path),
    )
    (temp_key,) = set(read_tree(root)) - {"d/a"}
    assert set(as_dict(ls(spark, root), "key")) == {"d/a"}
    assert as_dict(sweep(spark, root), "key", "removed") == {temp_key: True}
    assert read_tree(root) == {"d/a": b"1"}


def test_cp_mv_and_rm_reports_are_unaffected_by_task_retries(spark, staging, tmp_path):
    files = {f"f{n}": bytes([n]) for n in range(12)}
    src = write_tree(tmp_path / "src", files)
    listing = ls(spark, src)
    all_done = dict.fromkeys(files, "done")
    moved = listing.withColumn("key", expr("concat('moved/', key)"))

    assert (
        status_by_key(
            cp(listing, src, crash_once_after(staging, "write", "f5", tmp_path))
        )
        == all_done
    )
    crashing_store = crash_once_after(staging, "rename", "f5", tmp_path)
    assert (
        status_by_key(
            mv(listing, crashing_store, staging, expr("concat('moved/', key)"))
        )
        == all_done
    )
    assert read_tree(staging) == {
        f"moved/{key}": content for key, content in files.items()
    }
    assert set(
        status_by_key(
            rm(moved, crash_once_after(staging, "remove", "moved/f5", tmp_path))
        ).values()
    ) == {"done"}
    assert read_tree(staging) == {}
    assert len(list(tmp_path.glob("died-after-*"))) == 3
