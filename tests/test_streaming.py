"""Tests for streaming jobs with late and duplicate rows, restarting each job between micro-batches."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from spark_filesets.functions.times import HOUR_MS, MINUTE_MS
from spark_filesets.session import session_settings
from spark_filesets.sources.tables import MANIFEST_SCHEMA, SCHEMAS
from spark_filesets.streaming.changes import ChangeLog
from spark_filesets.streaming.job import StreamJob, read_input_stream
from spark_filesets.streaming.manifests import LiveManifest, PrefixUsage
from spark_filesets.streaming.rates import ChangeRates, FailureRates
from spark_filesets.streaming.replication import OverdueCopies, SettledChanges
from spark_filesets.streaming.uploads import UploadWriter
from tests.support import as_dict, assert_same_rows, make_df, read_tree, write_tree


def make_event(event_id, key, op, event_ms, size=None):
    return event_id, key, op, event_ms, 0, size, None


def make_entry(entry_id, started_ms, status="done", key="a", run_id=1):
    return entry_id, run_id, key, key, "copy", status, 0, None, started_ms, 1


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Feed batches to a job one at a time. The second fails once after its tables are saved, so it runs twice."""
    original_start = StreamJob._start
    pending_errors = [RuntimeError("stopped")]

    def start_with_injected_failure(job, stream_df, handle_batch):
        def handle_batch_and_fail_once(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return original_start(job, stream_df, handle_batch_and_fail_once)

    def run(start_query, **batches):
        def process_available():
            start_query(
                *(
                    read_input_stream(spark, tmp_path / table, table)
                    for table in batches
                )
            ).awaitTermination()

        for batch_index, rows_per_table in enumerate(zip(*batches.values())):
            for table, rows in zip(batches, rows_per_table):
                make_df(spark, rows, SCHEMAS[table]).coalesce(1).write.mode(
                    "append"
                ).parquet(str(tmp_path / table))
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    process_available()
            process_available()

    monkeypatch.setattr(StreamJob, "_start", start_with_injected_failure)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


def test_change_log_returns_latest_row_per_key_after_batch_replay(spark, tmp_path):
    log = ChangeLog(spark, f"{tmp_path}/log[1]", "key string, value int", ["key"])
    assert log.current().collect() == []
    for batch_id, rows in [
        (0, {"a": 9, "b": 1, "c": 1}),
        *[(1, {"a": 2, "b": None})] * 2,
        (2, {"d": 3}),
    ]:
        log.append(make_df(spark, rows.items(), log.schema), batch_id)
    assert as_dict(log.current(), "key", "value") == {"a": 2, "b": None, "c": 1, "d": 3}


def test_late_put_does_not_restore_deleted_key(spark, tmp_path, replay):
    job = LiveManifest(spark, tmp_path / "job")
    first = [
        make_event(1, "a", "delete", 20, size=9),
        make_event(2, "b", "put", 10, size=1),
        make_event(3, "c", "tag", 10),
    ]
    replay(
        job.start,
        change_feed=[
            first,
            [
                make_event(4, "a", "put", 10, size=5),
                make_event(5, "b", "put", 10),
                *first,
            ],
        ],
    )
    assert_same_rows(
        job.result().collect(),
        [("a", 1, 20, False, None, None), ("b", 5, 10, True, None, None)],
    )
    assert any(
        (tmp_path / "job/progress/state").rglob("*.changelog")
    ), "the state should be kept in RocksDB"


def test_prefix_usage_applies_overwrites_and_deletes_to_initial_listing(
    spark, tmp_path, replay
):
    job = PrefixUsage(spark, tmp_path / "job")
    listing = make_df(
        spark,
        [("p/a", 10, 50, None), ("p/b", 20, 50, None), ("gone/a", 1, 50, None)],
        MANIFEST_SCHEMA,
    )
    first = [
        make_event(1, "p/a", "put", 70, size=11),
        make_event(2, "p/b", "delete", 50),
        make_event(3, "top", "put", 1),
    ]
    second = [
        make_event(4, "p/a", "delete", 60),
        make_event(5, "gone/a", "delete", 51),
        make_event(6, "top", "put", 2, 7),
        *first,
    ]
    replay(lambda feed: job.start(feed, listing), change_feed=[first, second])
    assert_same_rows(job.result().collect(), [("p/", 2, 31), ("", 1, 7)])


def test_prefix_usage_is_correct_across_micro_batches(spark, tmp_path):
    events = [make_event(i, f"p/{i % 3}", "put", i, size=i) for i in range(8)]
    make_df(spark, events, SCHEMAS["change_feed"]).repartition(4).write.parquet(
        str(tmp_path / "feed")
    )
    job = PrefixUsage(spark, tmp_path / "job")
    feed = read_input_stream(spark, tmp_path / "feed", "change_feed", 1)
    query = job.start(feed, make_df(spark, [("p/0", 100, -1, None)], MANIFEST_SCHEMA))
    query.awaitTermination()
    assert query.lastProgress.batchId >= 2
    assert_same_rows(job.result().collect(), [("p/", 3, 5 + 6 + 7)])


def test_prefix_usage_updates_only_affected_state_rows(spark, tmp_path):
    job = PrefixUsage(spark, tmp_path / "job", partitions=2)
    listing = spark.range(100_000).selectExpr(
        "concat('p/', id) AS key", "1L AS size", "0L AS mtime_ms"
    )
    for event_id in (1, 2):
        events = make_df(
            spark,
            [make_event(event_id, f"p/{event_id}", "put", 9, size=11)],
            SCHEMAS["change_feed"],
        )
        events.write.mode("append").parquet(str(tmp_path / "feed"))
        query = job.start(
            read_input_stream(spark, tmp_path / "feed", "change_feed"), listing
        )
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        state.numRowsUpdated,
        state.numRowsTotal,
    ) == (1, 1, 100_000)
    assert_same_rows(job.result().collect(), [("p/", 100_000, 100_020)])


def test_hourly_change_rates_include_late_events_and_ignore_duplicates(
    spark, tmp_path, replay
):
    job = ChangeRates(spark, tmp_path / "job")
    first = [
        make_event(1, "p/a", "put", -1, size=5),
        make_event(2, "p/a", "delete", 999 * HOUR_MS, size=9),
    ]
    replay(
        job.start, change_feed=[first, [make_event(3, "p/b", "put", -HOUR_MS), *first]]
    )
    assert_same_rows(
        job.result().collect(),
        [(-HOUR_MS, "p/", 2, 0, 5), (999 * HOUR_MS, "p/", 0, 1, 0)],
    )


def test_late_failure_triggers_alert_in_all_four_sliding_windows(
    spark, tmp_path, replay
):
    job = FailureRates(spark, tmp_path / "job")
    runs = make_df(
        spark,
        [(1, "from", None), (2, None, None)],
        "run_id bigint, src_root string, dst_root string",
    )
    first = [make_entry(i, HOUR_MS, "failed" if i < 2 else "done") for i in range(10)]
    second = [
        make_entry(10, HOUR_MS, "failed"),
        make_entry(11, HOUR_MS, run_id=2),
        make_entry(12, HOUR_MS, run_id=3),
        *first,
    ]
    replay(lambda log: job.start(log, lambda: runs), transfer_log=[first, second])
    windows = [minutes * MINUTE_MS for minutes in (15, 30, 45, 60)]
    expected = [
        row
        for start in windows
        for row in [("from", start, 11, 3, True), ("unknown", start, 2, 0, False)]
    ]
    assert_same_rows(job.result().collect(), expected)


def test_failure_rates_resolve_root_for_run_added_after_stream_start(spark, tmp_path):
    def append_run(run_id):
        runs = make_df(
            spark,
            [(run_id, None, f"root {run_id}")],
            "run_id bigint, src_root string, dst_root string",
        )
        runs.write.mode("append").parquet(str(tmp_path / "runs"))
        log = make_df(
            spark, [make_entry(run_id, 0, run_id=run_id)], SCHEMAS["transfer_log"]
        )
        log.write.mode("append").parquet(str(tmp_path / "log"))

    append_run(1)
    job = FailureRates(
        spark, tmp_path / "job", interval="100 milliseconds", partitions=2
    )
    log = read_input_stream(spark, tmp_path / "log", "transfer_log")
    query = job.start(log, lambda: spark.read.parquet(str(tmp_path / "runs")))
    try:
        query.processAllAvailable()
        append_run(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_dict(job.result().where("window_ms = 0"), "root", "n_attempts") == {
        "root 1": 1,
        "root 2": 1,
    }


def test_late_event_merges_two_debounce_windows(spark, tmp_path, replay):
    job = SettledChanges(spark, tmp_path / "job")
    first = [
        make_event(1, "a", "put", 10, size=1),
        make_event(2, "a", "delete", 30, size=2),
        make_event(3, "a", "put", 41, size=3),
    ]
    second = [
        make_event(4, "a", "put", 20),
        make_event(5, "a", "put", 5),
        make_event(6, "b", "put", 20),
        *first,
    ]
    replay(lambda feed: job.start(feed, gap_ms=10), change_feed=[first, second])
    expected = [
        ("a", 5, 30, 4, "delete", None),
        ("a", 41, 41, 1, "copy", 3),
        ("b", 20, 20, 1, "copy", None),
    ]
    assert_same_rows(job.result().collect(), expected)


def test_copies_match_writes_regardless_of_arrival_order(spark, tmp_path, replay):
    job = OverdueCopies(spark, tmp_path / "job")
    early = [
        make_event(1, "a", "put", 150),
        make_event(2, "a", "put", 149),
        make_event(3, "a", "put", 251),
    ]
    late = [make_event(4, "b", "put", 250), make_event(5, "b", "put", 10), *early]
    log = [
        [make_entry(1, 250, key="b"), make_entry(2, 20, "failed", key="b")],
        [make_entry(3, 250)],
    ]
    replay(
        lambda *streams: job.start(*streams, deadline_ms=100),
        change_feed=[early, late],
        transfer_log=log,
    )
    assert set(as_dict(job.result(), "event_id")) == {2, 3, 5}


def test_upload_writer_keeps_latest_per_key_and_prefers_directories_on_conflict(
    spark, staging, tmp_path, replay
):
    job = UploadWriter(spark, tmp_path / "job")
    write_tree(staging, {"foreign/x": b""})
    first = [
        (5, "a", b"new"),
        (1, "b", b"old"),
        (2, "c", b"file"),
        (3, "d/e", b""),
        (4, "../out", b""),
    ]
    second = [
        (0, "a", b"late"),
        (6, "b", b"new"),
        (7, "c/x/y", b"1"),
        (8, "d", b""),
        (9, "b", None),
    ]
    second += [(10, "foreign", b"")]
    uploads = [
        [(*row, None, 0) for row in batch] for batch in (first, second * 2 + first)
    ]
    replay(lambda stream: job.start(stream, staging), uploads=uploads)
    assert read_tree(staging) == {
        "a": b"new",
        "b": b"new",
        "c/x/y": b"1",
        "d/e": b"",
        "foreign/x": b"",
    }
    assert as_dict(job.result(), "key", "upload_id") == {
        "a": 5,
        "b": 6,
        "c/x/y": 7,
        "d/e": 3,
    }
    assert as_dict(job.quarantined(), "upload_id", "problem") == {
        4: "invalid_key",
        9: "null_content",
        10: "blocked",
    }


def test_upload_writer_outside_staging_prefers_directories_but_deletes_only_its_own_files(
    spark, tmp_path, replay
):
    job = UploadWriter(spark, tmp_path / "job")
    root = write_tree(tmp_path / "root", {"theirs": b"old"})
    batches = [["a", "b/x", "theirs"], ["unrelated"], ["a/x", "b", "theirs/x"]]
    upload_ids = itertools.count()
    uploads = [
        [(next(upload_ids), key, b"new", None, 0) for key in batch] for batch in batches
    ]
    replay(lambda stream: job.start(stream, root), uploads=uploads)
    assert set(read_tree(root)) == {"a/x", "b/x", "theirs", "unrelated"}
    assert as_dict(job.quarantined(), "key", "problem") == {"theirs/x": "blocked"}
