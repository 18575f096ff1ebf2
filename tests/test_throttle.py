import random
import sys
import time
from collections import Counter

import pytest
from pyspark import TaskContext, cloudpickle

from spark_filesets import Budget, cp_throttled, ls, open_store, sync
from spark_filesets.operators.throttle import TokenBucket
from spark_filesets.session import session_settings
from tests.faulty_stores import read_recorded_calls, record_calls
from tests.support import (
    EDGE_CASE_FILES,
    assert_within_rate_limits,
    read_tree,
    status_by_key,
    write_tree,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeClock:
    now = 0.0

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_token_bucket_starts_empty_and_refills_up_to_capacity():
    clock = FakeClock()
    bucket = TokenBucket(clock, rate=10, capacity=5)
    bucket.take(20)
    assert clock.now == 2
    clock.sleep(100)
    bucket.take(5)
    bucket.take(10)
    assert clock.now == 103


@pytest.mark.parametrize(
    "cores, objects_per_s, bytes_per_s",
    [(1, 20, 5e3), (9, 40, 1e9), (9, 1e6, 5e3), (9, 3, 900)],
)
def test_job_respects_rate_limits_at_any_parallelism(
    spark, tmp_path, cores, objects_per_s, bytes_per_s
):
    rng = random.Random(0)
    files = {
        **EDGE_CASE_FILES,
        "large": bytes(40_000),
        **{f"n/{n}": bytes(rng.randrange(400)) for n in range(200)},
    }
    src = write_tree(tmp_path / "src", files)
    dst = tmp_path / "dst"
    listing = ls(spark, src)
    spy_store = record_calls(
        open_store(src), "read", lambda key, start, length: length, tmp_path / "reads"
    )
    with session_settings(spark, {"spark.filesets.cores": str(cores)}):
        report = cp_throttled(
            listing, spy_store, dst, objects_per_s, bytes_per_s, clock=FakeClock()
        )
    assert (read_tree(dst), status_by_key(report)) == (
        files,
        dict.fromkeys(files, "done"),
    )
    assert_within_rate_limits(
        report.select("start_ms", "end_ms", "bytes").collect(),
        objects_per_s,
        bytes_per_s,
    )
    assert max(map(int, read_recorded_calls(tmp_path / "reads"))) <= bytes_per_s / 2


def test_large_object_is_split_evenly_across_tasks_within_rate_limits(spark, tmp_path):
    files = {
        "huge": random.Random(0).randbytes(60_000),
        **{f"n/{n}": bytes(n) for n in range(30)},
    }
    src = write_tree(tmp_path / "src", files)
    dst = tmp_path / "dst"
    listing = ls(spark, src)

    def label_read_by_partition(key, start, length):
        return (
            TaskContext.get().partitionId()
            if key == "huge" and start % 2500 == 0
            else "other"
        )

    spy_store = record_calls(
        open_store(src), "read", label_read_by_partition, tmp_path / "reads"
    )
    with session_settings(spark, {"spark.filesets.cores": "6"}):
        report = cp_throttled(
            listing, spy_store, dst, 40, 5000, clock=FakeClock(), range_bytes=2500
        )
    assert (read_tree(dst), status_by_key(report)) == (
        files,
        dict.fromkeys(files, "done"),
    )
    assert report.columns == [
        "key",
        "dst_key",
        "op",
        "status",
        "bytes",
        "error",
        "start_ms",
        "end_ms",
    ]
    assert_within_rate_limits(
        report.select("start_ms", "end_ms", "bytes").collect(), 40, 5000
    )
    ranges_per_task = Counter(
        task for task in read_recorded_calls(tmp_path / "reads") if task != "other"
    )
    assert list(ranges_per_task.values()) == [4] * 6


def test_ranged_copies_skip_and_fail_like_whole_object_copies(spark, tmp_path):
    src = write_tree(
        tmp_path / "src",
        dict.fromkeys(["taken", "blocked", "gone", "grown", "edited"], bytes(50)),
    )
    existing_files = {"taken": b"old", "blocked/x": b""}
    dst = write_tree(tmp_path / "dst", existing_files)
    listing = ls(spark, src)
    (src / "gone").unlink()
    (src / "grown").write_bytes(bytes(range(95)))

    def touch_on_read(key, start, length):
        if key == "edited":
            (src / key).touch()
        return key

    mutating_store = record_calls(
        open_store(src), "read", touch_on_read, tmp_path / "reads"
    )
    report = cp_throttled(
        listing, mutating_store, dst, 100, 1000, clock=FakeClock(), range_bytes=10
    )
    expected_failures = dict.fromkeys(["blocked", "gone", "edited"], "failed")
    assert status_by_key(report) == {
        "taken": "skipped",
        "grown": "done",
        **expected_failures,
    }
    assert read_tree(dst) == {**existing_files, "grown": bytes(range(95))}


@pytest.mark.parametrize("range_bytes", [80, 1000])
def test_sync_respects_rate_limits_and_preserves_source_mtimes(
    spark, tmp_path, staging, range_bytes
):
    files = {f"n/{n}": bytes(n) for n in range(100)}
    src = write_tree(tmp_path / "src", files, mtime_ms=4_000_000_000_000)
    write_tree(staging, {"n/9": b"old", "extra": b""})
    report = sync(
        spark, src, staging, delete=True, via=Budget(10, 300, FakeClock(), range_bytes)
    )
    assert_within_rate_limits(
        report.where("op = 'copy'").select("start_ms", "end_ms", "bytes").collect(),
        10,
        300,
    )
    assert (
        read_tree(staging) == files
        and sync(spark, src, staging, via=Budget(10, 300)).isEmpty()
    )


def test_real_clock_throttles_copies_and_statuses_match_unthrottled_copy(
    spark, tmp_path
):
    src = write_tree(
        tmp_path / "src", {"large": bytes(1000), "taken": b"", "blocked": b""}
    )
    dst = write_tree(tmp_path / "dst", {"taken": b"old", "blocked/x": b""})
    report = cp_throttled(ls(spark, src), src, dst, objects_per_s=100, bytes_per_s=1000)
    assert status_by_key(report) == {
        "large": "done",
        "taken": "skipped",
        "blocked": "failed",
    }
    large_row = report.where("key = 'large'").first()
    assert large_row.start_ms + 700 < large_row.end_ms < 1000 * time.time()
    with pytest.raises(ValueError):
        cp_throttled(report, src, dst, 0, 1)
