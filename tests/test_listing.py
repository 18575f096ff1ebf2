import os

import pytest
from pyspark.errors import PythonException

from spark_filesets import RootError, ls, open_store
from spark_filesets.sources.stores.base import DIRECTORY, Entry
from tests.faulty_stores import inject_failure, read_recorded_calls, record_calls
from tests.support import EDGE_CASE_FILES, as_dict, write_tree


def test_lists_edge_case_names_with_size_and_mtime_truncated_to_ms(spark, tmp_path):
    write_tree(tmp_path, EDGE_CASE_FILES, mtime_ms=1_234)
    os.utime(tmp_path / "a.txt", ns=(0, 1_234_999_999))
    (tmp_path / "no/files").mkdir(parents=True)
    expected = {key: (len(content), 1_234) for key, content in EDGE_CASE_FILES.items()}
    assert as_dict(ls(spark, tmp_path), "key", "size", "mtime_ms") == expected


def test_small_budget_lists_all_files_in_deep_and_flat_directories(spark, tmp_path):
    files = {f"flat/{number}": b"x" for number in range(200)}
    files |= {"deep/" * depth + "leaf": b"yy" for depth in range(1, 35)}
    write_tree(tmp_path, files)
    assert as_dict(ls(spark, tmp_path, budget=30), "key", "size") == {
        key: len(files[key]) for key in files
    }


@pytest.mark.parametrize("budget, n_handed_on", [(100, 0), (30, 20)])
def test_directory_scan_defers_stat_only_for_files_over_budget(
    spark, tmp_path, budget, n_handed_on
):
    files = {str(size): b"x" * size for size in range(50)}
    root = open_store(write_tree(tmp_path / "root", files))
    spy_store = record_calls(root, "scan", lambda entry: entry.kind, tmp_path / "scans")
    assert as_dict(ls(spark, spy_store, budget=budget), "key", "size") == {
        key: int(key) for key in files
    }
    assert (
        read_recorded_calls(tmp_path / "scans")
        == ["directory"] + ["name"] * n_handed_on
    )


def test_scan_continues_when_files_are_concurrently_deleted_or_replaced_by_symlinks(
    tmp_path,
):
    files = dict.fromkeys("abcdef", b"")
    entries = open_store(write_tree(tmp_path, files)).scan(
        Entry(DIRECTORY, "", n_measured=len(files))
    )
    first, deleted, symlinked, *others = os.listdir(tmp_path)
    assert next(entries).key == first
    (tmp_path / deleted).unlink()
    (tmp_path / symlinked).unlink()
    (tmp_path / symlinked).symlink_to(first)
    assert {entry.key: entry.size for entry in entries} == dict.fromkeys(others, 0)


def test_symlinks_and_pipes_are_not_listed_or_followed(spark, tmp_path):
    root = write_tree(tmp_path / "root", {"real": b"x"})
    outside = write_tree(tmp_path / "outside", {"other": b"y"})
    (root / "to_directory").symlink_to(outside)
    (root / "to_file").symlink_to(outside / "other")
    os.mkfifo(root / "pipe")
    assert set(as_dict(ls(spark, root), "key")) == {"real"}
    assert ls(spark, root, prefix="to_directory/").isEmpty()


def test_prefix_matches_literally_and_prunes_directories(spark, tmp_path):
    keys = [
        "a/logs/1",
        "a/logs2/x/2",
        "a/logs.txt",
        "a/Logs/3",
        "a/other/logs/4",
        "b/5",
    ]
    root = open_store(write_tree(tmp_path / "root", dict.fromkeys(keys, b"")))
    spy_store = record_calls(root, "scan", lambda entry: entry.key, tmp_path / "scans")
    assert set(as_dict(ls(spark, spy_store, prefix="a/logs"), "key")) == set(keys[:3])
    scanned_dirs = [
        key for key in read_recorded_calls(tmp_path / "scans") if key not in keys
    ]
    assert scanned_dirs == ["a/", "a/logs/", "a/logs2/", "a/logs2/x/"]


@pytest.mark.parametrize("prefix", ["zzz", "no/such/", "a.txt/", "../", "/"])
def test_unmatched_prefix_returns_empty_manifest(spark, tmp_path, prefix):
    assert ls(spark, write_tree(tmp_path / "root", {"a.txt": b"x"}), prefix).isEmpty()


def test_empty_root_returns_empty_manifest_and_missing_root_raises(spark, tmp_path):
    listing = ls(spark, tmp_path)
    assert listing.dtypes == [
        ("key", "string"),
        ("size", "bigint"),
        ("mtime_ms", "bigint"),
    ]
    assert listing.isEmpty()
    with pytest.raises(RootError):
        ls(spark, tmp_path / "missing")


def test_unreadable_directory_fails_listing(spark, tmp_path):
    root = open_store(write_tree(tmp_path, {"open/a": b"", "closed/b": b""}))
    with pytest.raises(PythonException, match="Permission denied"):
        ls(spark, inject_failure(root, "scan", lambda entry: entry.key == "closed/"))
