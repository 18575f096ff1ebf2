import random
import time

import pytest
from spark_filesets.operators.rollback import mirror_reversibly, roll_back
from tests.faulty_stores import inject_failure, read_recorded_calls, record_calls
from tests.support import read_tree, status_by_key, write_tree


def test_rollback_reverts_mirror_except_for_conflicting_writes(
    spark, staging, tmp_path
):
    original_files = {
        "same": b"0",
        "updated": b"1",
        "deleted": b"2",
        "edited": b"3",
        "revived": b"4",
        "file": b"5",
    }
    source_files = {
        "same": b"0",
        "updated": b"a",
        "edited": b"b",
        "created": b"c",
        "adopted": b"d",
        "file/blocked": b"e",
    }
    src = write_tree(tmp_path / "src", source_files)
    job_dir = tmp_path / "job"
    mirror_reversibly(spark, src, write_tree(staging, original_files), job_dir)
    assert read_tree(staging) == {
        key: content for key, content in source_files.items() if key != "file/blocked"
    }
    external_writes = {"edited": b"x", "revived": b"y", "adopted": b"z"}
    write_tree(staging, external_writes)
    expected = dict.fromkeys(
        ["updated", "deleted", "created", "file"], "undone"
    ) | dict.fromkeys(external_writes, "conflict")
    assert status_by_key(roll_back(spark, staging, job_dir)) == expected
    assert read_tree(staging) == original_files | external_writes
    recording_store = record_calls(
        staging, "write", lambda key, *args: key, tmp_path / "writes"
    )
    assert status_by_key(roll_back(spark, recording_store, job_dir)) == expected
    assert (read_recorded_calls(tmp_path / "writes"), read_tree(staging)) == (
        [],
        original_files | external_writes,
    )


def test_rollback_fully_reverts_resumed_mirror(spark, staging, tmp_path):
    original_files = dict.fromkeys("abcde", b"old")
    src = write_tree(tmp_path / "src", dict.fromkeys("abcdf", b"new"))
    job_dir = tmp_path / "job"
    mirror_reversibly(
        spark,
        src,
        inject_failure(
            write_tree(staging, original_files), "write", lambda key, *_: key in "cd"
        ),
        job_dir,
    )
    assert set(status_by_key(mirror_reversibly(spark, src, staging, job_dir))) == set(
        "cde"
    )
    assert mirror_reversibly(spark, src, staging, job_dir).isEmpty()
    assert status_by_key(roll_back(spark, staging, job_dir)) == dict.fromkeys(
        "abcdef", "undone"
    )
    assert read_tree(staging) == original_files


def test_rollback_reverts_all_mirrors_since_last_rollback_and_preserves_external_writes(
    spark, staging, tmp_path
):
    original_files = {"twice": b"0", "back": b"0", "theirs": b"0"}
    job_dir = tmp_path / "job"
    first_src = write_tree(
        tmp_path / "first", dict.fromkeys([*original_files, "fleeting"], b"1")
    )
    mirror_reversibly(spark, first_src, write_tree(staging, original_files), job_dir)
    write_tree(staging, {"theirs": b"by hand"})
    mirror_reversibly(
        spark,
        write_tree(tmp_path / "second", {**original_files, "twice": b"2"}),
        staging,
        job_dir,
    )
    assert status_by_key(roll_back(spark, staging, job_dir)) == dict.fromkeys(
        [*original_files, "fleeting"], "undone"
    )
    restored_files = read_tree(staging)
    assert restored_files == {**original_files, "theirs": b"by hand"}
    mirror_reversibly(
        spark,
        write_tree(tmp_path / "third", {**restored_files, "late": b"3"}),
        staging,
        job_dir,
    )
    assert (status_by_key(roll_back(spark, staging, job_dir)), read_tree(staging)) == (
        {"late": "undone"},
        restored_files,
    )
