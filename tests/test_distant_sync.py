import functools
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from spark_filesets import (
    FilesetError,
    answer_source,
    checksum,
    ls,
    open_store,
    save_table,
    sync_distant,
)
from tests.faulty_stores import read_recorded_calls, record_calls
from tests.support import EDGE_CASE_FILES, as_dict, read_tree, status_by_key, write_tree


def listed(spark, root):
    return save_table(checksum(ls(spark, root), root))


def test_remote_sync_transfers_only_deltas_and_does_not_read_unchanged_files(
    spark, tmp_path
):
    large, moved, unchanged = (
        random.Random(seed).randbytes(3_000_000) for seed in range(3)
    )
    dst_files = {"large": large, "before": moved, "same": unchanged, "a.txt": b"PLAIN"}
    src_files = {
        "large": b"!" + large,
        "after": moved,
        "same": unchanged,
        **EDGE_CASE_FILES,
    }
    src = write_tree(tmp_path / "src", src_files)
    dst = write_tree(tmp_path / "dst", dst_files)
    src_listing = listed(spark, src)
    dst_listing = listed(spark, dst)
    src_store, dst_store = (
        record_calls(open_store(root), "read", lambda key, *_: key, tmp_path / "reads")
        for root in (src, dst)
    )

    def deliver_twice(message):
        sent_dir = Path(open_store(message).uri)
        received_dir = shutil.copytree(sent_dir, tmp_path / "inbox" / sent_dir.name)
        for _ in range(2):
            answer_source(dst_listing, dst_store, received_dir)
        shutil.copytree(received_dir / "reply", sent_dir / "reply")

    report = sync_distant(
        src_listing,
        src_store,
        tmp_path / "outbox",
        deliver_twice,
        reuse_extra=True,
        range_bytes=1 << 20,
    )
    assert read_tree(dst) == {**dst_files, **src_files}
    assert status_by_key(report) == dict.fromkeys(src_files.keys() - {"same"}, "done")
    assert as_dict(report, "key", "bytes_sent")["after"] == 0
    assert report.first().exchanged_bytes < 0.05 * (len(large) + len(moved))
    assert "same" not in read_recorded_calls(tmp_path / "reads")


def test_remote_sync_isolates_per_file_failures(spark, tmp_path):
    src = write_tree(
        tmp_path / "src",
        {"blocked": b"1", "edited": b"2", "unhashed": b"3", "equal": b"4"},
    )
    dst = write_tree(
        tmp_path / "dst",
        {"blocked/x": b"", "edited": b"old", "unhashed": b"?", "equal": b"4"},
    )
    src_listing = listed(spark, src)
    deliver = functools.partial(answer_source, ls(spark, dst), dst)
    (src / "edited").write_bytes(b"22")
    report = sync_distant(src_listing, src, tmp_path / "messages", deliver)
    assert status_by_key(report) == {
        "blocked": "failed",
        "edited": "failed",
        "unhashed": "done",
        "equal": "done",
    }
    assert as_dict(report.where("status = 'done'"), "key", "bytes_sent") == {
        "unhashed": 1,
        "equal": 0,
    }
    assert read_tree(dst) == {
        "blocked/x": b"",
        "edited": b"old",
        "unhashed": b"3",
        "equal": b"4",
    }


def test_remote_sync_skips_up_to_date_replica_and_requires_source_digests(
    spark, tmp_path
):
    src = write_tree(tmp_path / "src", {"a": b"1"})
    dst = write_tree(tmp_path / "dst", {"a": b"1", "extra": b""})
    src_listing = listed(spark, src)
    deliver = functools.partial(answer_source, listed(spark, dst), dst)
    assert sync_distant(src_listing, src, tmp_path / "messages", deliver).isEmpty()
    for unhashed_listing in (
        src_listing.drop("sha256"),
        src_listing.withColumn("sha256", lit(None)),
    ):
        with pytest.raises(FilesetError, match="lacks digests"):
            sync_distant(unhashed_listing, src, tmp_path / "messages", deliver)
