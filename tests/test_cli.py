import json

from spark_filesets import load_table
from spark_filesets.cli import EXIT_OK, EXIT_REFUSED, EXIT_SOME_FAILED, main
from spark_filesets.sources.tables import SCHEMAS
from tests.support import as_dict, make_df, read_tree, write_tree


def run(*args):
    return main([str(arg) for arg in args])


def test_cp_filters_saved_listing(spark, tmp_path, capsys):
    src = tmp_path / "src"
    dst = tmp_path / "dst"
    listing_path = tmp_path / "listing"
    write_tree(src, {"a.log": b"123", "tiny.log": b"", "b.txt": b"123"})
    assert run("ls", src, "--out", listing_path) == EXIT_OK
    options = [
        "--manifest",
        listing_path,
        "--include",
        "*.log",
        "--min-size",
        1,
        "--dst-prefix",
        "in/",
    ]
    assert run("cp", src, dst, *options) == EXIT_OK
    assert read_tree(dst) == {"in/a.log": b"123"}
    summary = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert summary == {"op": "copy", "status": "done", "objects": 1, "bytes": 3}


def test_exit_code_distinguishes_failed_rows_from_refused_job(spark, tmp_path):
    src = write_tree(tmp_path / "src", {"a/b": b""})
    dst = write_tree(tmp_path / "dst", {"a": b""})
    assert run("sync", src, dst) == EXIT_SOME_FAILED
    assert run("sync", src, dst, "--delete") == EXIT_REFUSED


def test_run_passes_options_to_job_as_kwargs(spark, awkward_dir, tmp_path):
    assert (
        run("run", "largest_objects", awkward_dir, "--n", 1, "--out", tmp_path)
        == EXIT_OK
    )
    assert set(as_dict(load_table(spark, tmp_path), "prefix", "place").values()) == {1}


def test_follow_processes_available_data_and_exits(spark, tmp_path):
    make_df(spark, [(1, "a", b"1", None, 0)], SCHEMAS["uploads"]).write.parquet(
        str(tmp_path / "uploads.parquet")
    )
    assert (
        run("follow", "uploads", tmp_path, tmp_path / "job", tmp_path / "root")
        == EXIT_OK
    )
    assert read_tree(tmp_path / "root") == {"a": b"1"}


def test_plan_verify_and_patch_replica_with_saved_listings(spark, tmp_path, capsys):
    src = write_tree(tmp_path / "src", {"a": b"new"})
    dst = write_tree(tmp_path / "dst", {"a": b"old"})
    for root in (src, dst):
        assert (
            run(
                "ls",
                root,
                "--checksum",
                "--algorithm",
                "crc32c",
                "--buckets",
                2,
                "--out",
                f"{root}.ls",
            )
            == EXIT_OK
        )
    assert run("plan", f"{src}.ls", f"{dst}.ls", "--out", tmp_path / "plan") == EXIT_OK
    assert as_dict(load_table(spark, tmp_path / "plan"), "key", "action") == {
        "a": "skip"
    }
    assert run("verify", f"{src}.ls", dst) == EXIT_SOME_FAILED
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"corrupt": 1}
    assert (
        run("sync", src, dst, "--compare", "checksum", "--patches")
        == run("verify", f"{src}.ls", dst)
        == EXIT_OK
    )


def test_atomic_put_then_sync_with_budget(spark, tmp_path):
    table_path = tmp_path / "table"
    root = tmp_path / "root"
    job_dir = tmp_path / "job"
    make_df(spark, [("a/b", b"1")], "key string, content binary").write.parquet(
        str(table_path)
    )
    assert (
        run("put", table_path, root, "--atomic", "--report-dir", job_dir)
        == run("resume-put", root, job_dir)
        == EXIT_OK
    )
    assert run("sync", root, tmp_path / "replica", "--budget", 100, 1000) == EXIT_OK
    assert read_tree(tmp_path / "replica") == {"a/b": b"1"}
