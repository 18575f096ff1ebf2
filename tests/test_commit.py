import errno
import os
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from spark_filesets import (
    FilesetError,
    RootError,
    UnsafeChangeError,
    load_table,
    put_atomically,
    resume_put,
)
from spark_filesets.operators.screening import select_writable_uploads
from spark_filesets.sources.stores import ArrowStore, MountedStore
from tests.support import (
    EDGE_CASE_FILES,
    as_dict,
    make_df,
    read_tree,
    status_by_key,
    write_tree,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXISTING_FILES = {"a.txt": b"old", "untouched": b"old"}


class DiskFullStore(MountedStore):
    def write(self, key, chunks, mtime_ms=None):
        if chunks == [b"13"]:
            raise OSError(errno.ENOSPC, "no room")
        return MountedStore.write(self, key, chunks, mtime_ms)


class CrashOncePerPhaseStore(MountedStore):
    """Crashes one task after it stages all its files, and one after it publishes its first file."""

    def write(self, key, chunks, mtime_ms=None):
        size = MountedStore.write(self, key, chunks, mtime_ms)
        if key.endswith("index"):
            self.die_once("staged")
        return size

    def rename(self, *args):
        MountedStore.rename(self, *args)
        self.die_once("published")

    def die_once(self, marker_name):
        try:
            Path(self.uri).with_name(marker_name).mkdir()
        except FileExistsError:
            return
        os._exit(1)


class FailingRenameStore(MountedStore):
    def rename(self, key, other, dst_key):
        if dst_key == "a.txt":
            raise RuntimeError("stopped")
        MountedStore.rename(self, key, other, dst_key)


class NoTempFilesStore(MountedStore):
    def _temporary_name(self):
        raise AssertionError("a staged file needs no temporary")


class CrashOnceMidWriteStore(CrashOncePerPhaseStore):
    def write(self, key, chunks, mtime_ms=None):
        def iter_chunks_with_crash(content):
            yield content[:100]
            if len(content) == 256:
                self.die_once("halfway")
            yield content[100:]

        return MountedStore.write(self, key, iter_chunks_with_crash(*chunks), mtime_ms)


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [(*file, 7000) for file in EDGE_CASE_FILES.items()],
        "key string, content binary, mtime_ms long",
    )


def test_failed_job_publishes_nothing_and_task_retries_publish_exactly_once(
    spark, rows, tmp_path
):
    root = write_tree(tmp_path / "root", EXISTING_FILES)
    job_dir = tmp_path / "job"
    staging = tmp_path / "staging"
    with pytest.raises(Exception, match="no room"):
        put_atomically(
            rows, root, job_dir, overwrite=True, staging=DiskFullStore(staging)
        )
    assert (read_tree(root), read_tree(staging)) == (EXISTING_FILES, {})
    with pytest.raises(RootError):
        resume_put(spark, root, job_dir)
    report = put_atomically(
        rows, root, job_dir, overwrite=True, staging=CrashOncePerPhaseStore(staging)
    )
    assert status_by_key(report) == dict.fromkeys(EDGE_CASE_FILES, "done")
    assert (staging / "staged").exists() and (staging / "published").exists()
    assert (read_tree(root), read_tree(staging), (root / "a.txt").stat().st_mtime) == (
        EXISTING_FILES | EDGE_CASE_FILES,
        {},
        7,
    )
    assert set(as_dict(load_table(spark, job_dir / "commit"), "key")) == set(
        EDGE_CASE_FILES
    )


def test_staging_does_not_use_temp_files(rows, tmp_path):
    root = write_tree(tmp_path / "root", EXISTING_FILES)
    staging = tmp_path / "staging"
    put_atomically(rows, root, overwrite=True, staging=NoTempFilesStore(staging))
    assert (read_tree(root), read_tree(staging), (root / "a.txt").stat().st_mtime) == (
        EXISTING_FILES | EDGE_CASE_FILES,
        {},
        7,
    )


def test_partially_staged_file_is_cleaned_up_and_not_published(rows, tmp_path):
    root = write_tree(tmp_path / "root", EXISTING_FILES)
    staging = tmp_path / "staging"
    put_atomically(rows, root, overwrite=True, staging=CrashOnceMidWriteStore(staging))
    assert (staging / "halfway").exists()
    assert (read_tree(root), read_tree(staging)) == (
        EXISTING_FILES | EDGE_CASE_FILES,
        {},
    )


@pytest.mark.parametrize("odd_row", [(None, b"x"), ("", b"x"), ("b", None), ("a", b"")])
def test_atomic_put_rejects_null_empty_or_duplicate_keys_and_null_content(
    spark, tmp_path, odd_row
):
    with pytest.raises(UnsafeChangeError):
        put_atomically(
            make_df(spark, [("a", b""), odd_row], "key string, content binary"),
            tmp_path,
        )
    assert read_tree(tmp_path) == {}


def test_interrupted_publish_resumes_from_commit_record(spark, rows, tmp_path):
    root = write_tree(tmp_path / "root", EXISTING_FILES)
    job_dir = tmp_path / "job"
    staging = tmp_path / "staging"
    with pytest.raises(Exception, match="stopped"):
        put_atomically(
            rows, root, job_dir, overwrite=True, staging=FailingRenameStore(staging)
        )
    with pytest.raises(FilesetError, match="has been committed"):
        put_atomically(rows, root, job_dir, overwrite=True)
    assert status_by_key(resume_put(spark, root, job_dir)) == dict.fromkeys(
        EDGE_CASE_FILES, "done"
    )
    assert (read_tree(root), read_tree(staging)) == (
        EXISTING_FILES | EDGE_CASE_FILES,
        {},
    )


def test_publish_falls_back_to_copy_when_rename_is_unsupported(spark, rows, tmp_path):
    root = write_tree(tmp_path / "root", {})
    put_atomically(rows, ArrowStore(root.as_uri()), staging=tmp_path / "staging")
    assert (read_tree(root), read_tree(tmp_path / "staging")) == (EDGE_CASE_FILES, {})
    assert put_atomically(rows.limit(0), root).isEmpty()


@pytest.mark.parametrize(
    "existing, overwrite",
    [(EXISTING_FILES, False), ({"d": b"a file"}, True), ({"a.txt/below": b""}, True)],
)
def test_atomic_put_aborts_on_any_destination_conflict(
    rows, tmp_path, existing, overwrite
):
    with pytest.raises(UnsafeChangeError):
        put_atomically(rows, write_tree(tmp_path, existing), overwrite=overwrite)
    assert read_tree(tmp_path) == existing


def test_unwritable_uploads_are_quarantined(spark, tmp_path):
    root = write_tree(tmp_path / "root", {"file": b"", "directory/x": b""})
    keys = [
        "a",
        "a",
        "file",
        "file/below",
        "directory",
        "p",
        "p/q",
        "../out",
        "n" * 256,
    ]
    upload_rows = [
        *((upload_id, key, b"") for upload_id, key in enumerate(keys)),
        (9, "a", None),
    ]
    uploads_df = make_df(
        spark, upload_rows * 2, "upload_id long, key string, content binary"
    )
    writable_df = select_writable_uploads(uploads_df, root, tmp_path / "job")
    assert as_dict(writable_df, "key", "upload_id") == {"a": 1, "file": 2, "p/q": 6}
    problems = as_dict(
        load_table(spark, tmp_path / "job/quarantine"), "upload_id", "problem"
    )
    assert problems == {
        3: "blocked",
        4: "blocked",
        7: "invalid_key",
        8: "invalid_key",
        9: "null_content",
    }


def test_writable_uploads_are_deduplicated_and_materialized(spark, tmp_path):
    upload_rows = [
        (1, "a", b"old"),
        (2, "a", b"new"),
        (2, "a", b"new"),
        (3, "a", None),
        (4, None, b"x"),
        (5, "empty", b""),
    ]
    uploads_df = make_df(
        spark, upload_rows, "upload_id long, key string, content binary"
    )
    writable_df = select_writable_uploads(uploads_df, tmp_path)
    plan = writable_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert as_dict(writable_df, "key", "content") == {"a": b"new", "empty": b""}
    assert select_writable_uploads(uploads_df.where("key IS NULL"), tmp_path).isEmpty()
