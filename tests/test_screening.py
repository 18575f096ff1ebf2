from spark_filesets import load_table
from spark_filesets.operators.screening import (
    cp_requests,
    mv_requests,
    put_rows,
    put_uploads,
    rm_requests,
)
from spark_filesets.sources.tables import SCHEMAS
from tests.support import as_dict, make_df, read_tree, write_tree


def make_requests_and_statuses(spark, op, rows):
    """Build a requests DataFrame and the expected status per request ID from ``(key, dst_key, status)`` rows.

    The DataFrame also includes a request with a different op, which must be ignored.
    """
    requests = [(i, op, key, dst_key) for i, (key, dst_key, _) in enumerate(rows)] + [
        (99, "link", "a", "z")
    ]
    return make_df(spark, requests, SCHEMAS["change_requests"]), {
        i: row[2] for i, row in enumerate(rows)
    }


def test_copy_requests(spark, tmp_path):
    src = write_tree(tmp_path / "src", {"a": b"1"})
    dst = write_tree(tmp_path / "dst", {"old": b"2"})
    rows = [
        ("a", "old", "done"),
        ("a", "x", "rejected"),
        ("a", "x/y", "rejected"),
        ("../a", "y", "rejected"),
    ]
    requests, expected = make_requests_and_statuses(
        spark, "copy", [*rows, ("absent", "z", "failed")]
    )
    results = cp_requests(
        requests, src, dst, overwrite=True, report_dir=tmp_path / "job"
    )
    assert as_dict(results, "request_id", "status") == expected
    assert read_tree(dst) == {"old": b"1"}
    assert as_dict(
        load_table(spark, tmp_path / "job/quarantine"), "request_id", "problems"
    ) == {
        1: ["nested_destination"],
        2: ["nested_destination"],
        3: ["invalid_key"],
    }


def test_move_requests_are_idempotent(spark, tmp_path):
    write_tree(tmp_path, {"a": b"1", "b": b"2", "c": b"3"})
    rows = [("a", "b", "rejected"), ("b", "new", "done"), ("c", "c", "rejected")]
    requests, expected = make_requests_and_statuses(spark, "move", rows)
    assert as_dict(mv_requests(requests, tmp_path), "request_id", "status") == expected
    assert as_dict(
        mv_requests(requests, tmp_path), "request_id", "status"
    ) == expected | {1: "skipped"}
    assert read_tree(tmp_path) == {"a": b"1", "new": b"2", "c": b"3"}


def test_delete_requests_skip_duplicates_and_missing_objects(spark, staging):
    write_tree(staging, {"a": b"12", "d/b": b""})
    rows = [
        ("a", None, "done"),
        ("a", "ignored", "skipped"),
        ("d", None, "skipped"),
        ("d/", None, "rejected"),
    ]
    requests, expected = make_requests_and_statuses(spark, "delete", rows)
    assert (
        as_dict(rm_requests(requests, staging, confirm=True), "request_id", "status")
        == expected
    )
    assert read_tree(staging) == {"d/b": b""}


def test_put_uploads_writes_latest_valid_upload_per_key(spark, tmp_path):
    cases = {
        (1, "a", b"old"): "superseded",
        (2, "a", b"new"): "done",
        (3, "a", None): "rejected",
        (4, "n", b""): "rejected",
        (5, "n/m", b""): "rejected",
        (6, "there", b"x"): "skipped",
        (7, "nul\0", b""): "failed",
    }
    root = write_tree(tmp_path / "root", {"there": b"kept"})
    uploads = make_df(
        spark, [*cases, *cases], "upload_id bigint, key string, content binary"
    )
    results = put_uploads(uploads, root, report_dir=tmp_path / "job")
    assert as_dict(results, "upload_id", "status") == {
        row[0]: status for row, status in cases.items()
    }
    assert read_tree(root) == {"a": b"new", "there": b"kept"}
    assert set(
        as_dict(load_table(spark, tmp_path / "job/quarantine"), "upload_id")
    ) == {3, 4, 5}


def test_put_rows_rejects_values_that_add_or_drop_key_segments(spark, tmp_path):
    rows = [
        (1, "A ", "x", "ü"),
        (2, "a/b", "x", ""),
        (3, None, "a/b", ""),
        (4, "..", "x", ""),
        (5, "a", "x", None),
    ]
    df = make_df(spark, rows, "id int, folder string, name string, text string")
    results = put_rows(
        df,
        tmp_path / "root",
        id_column="id",
        segments=["folder", "name"],
        content="text",
    )
    assert as_dict(results, "id", "status") == {1: "done"} | dict.fromkeys(
        [2, 3, 4, 5], "rejected"
    )
    assert read_tree(tmp_path) == {"root/A /x": "ü".encode()}
