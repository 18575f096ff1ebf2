import pytest
from pyspark.errors import PythonException

from spark_filesets import UnsafeChangeError, open_store, sync
from spark_filesets.operators.renames import (
    replicate_renames,
    mv_simultaneous,
    resume_mv_simultaneous,
)
from tests.faulty_stores import inject_failure, read_recorded_calls, record_calls
from tests.support import as_dict, make_df, read_tree, status_by_key, write_tree

MOVES = {
    ("a", "b"): "done",
    ("b", "a"): "done",
    ("self", "self"): "done",
    ("log.1", "log.2"): "done",
    ("log.2", "old/log.3"): "done",
    ("c", "absent"): "done",
    ("absent", "nowhere"): "failed",
    ("x", "y"): "skipped",
    ("y", "stays"): "skipped",
}
FILES_BEFORE = {
    key: key.encode()
    for key in ("a", "b", "self", "log.1", "log.2", "c", "x", "y", "stays")
}
COMPLETED_MOVES = {
    key: dst_key for (key, dst_key), status in MOVES.items() if status == "done"
}
FILES_AFTER = {
    COMPLETED_MOVES.get(key, key): content for key, content in FILES_BEFORE.items()
}


def test_swaps_and_chained_renames_resume_after_failure_in_either_phase(
    spark, tmp_path
):
    root = open_store(write_tree(tmp_path / "root", FILES_BEFORE))
    job_dir = tmp_path / "job"
    moves = make_df(spark, MOVES, "key string, dst_key string")
    with pytest.raises(PythonException):
        mv_simultaneous(
            moves,
            inject_failure(root, "rename", lambda key, dst_store, dst_key: key == "b"),
            report_dir=job_dir,
        )
    with pytest.raises(PythonException):
        resume_mv_simultaneous(
            spark,
            inject_failure(
                root, "rename", lambda key, dst_store, dst_key: dst_key == "b"
            ),
            job_dir,
        )
    assert sorted(read_tree(root).values()) == sorted(FILES_BEFORE.values())
    assert status_by_key(resume_mv_simultaneous(spark, root, job_dir)) == {
        key: status for (key, _), status in MOVES.items()
    }
    assert read_tree(root) == FILES_AFTER


def test_rejects_duplicate_destination_keys(spark, tmp_path):
    with pytest.raises(UnsafeChangeError, match="shared_destination"):
        mv_simultaneous(
            make_df(spark, [("a", "z"), ("b", "z")], "key string, dst_key string"),
            write_tree(tmp_path, FILES_BEFORE),
        )
    assert read_tree(tmp_path) == FILES_BEFORE


def test_renamed_objects_are_moved_instead_of_copied(spark, tmp_path):
    src = write_tree(
        tmp_path / "src",
        {"new/a": b"11", "new/twin": b"11", "other": b"22", "same": b"33"},
    )
    dst = write_tree(
        tmp_path / "dst",
        {"old/a": b"11", "old/b": b"xx", "odd size": b"444", "same": b"33"},
    )
    spy_store = record_calls(
        open_store(dst), "read", lambda key: key, tmp_path / "reads"
    )
    assert as_dict(
        replicate_renames(spark, src, spy_store), "key", "dst_key", "status"
    ) == {"old/a": ("new/a", "done")}
    assert read_recorded_calls(tmp_path / "reads") == ["old/a", "old/b"]
    assert set(status_by_key(sync(spark, src, dst))) == {"new/twin", "other"}
