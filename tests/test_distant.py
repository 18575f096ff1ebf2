import functools
import sys

import pytest

from spark_filesets import FilesetError
from spark_filesets.functions import lookup_tables, tasks
from spark_filesets.plans import distant, queries
from spark_filesets.session import session_settings
from spark_filesets.sources.snapshots import latest_snapshot
from tests.support import as_dict, assert_same_rows, read_tree, run_sql, sql_file


def listing(spark, start, stop, size="1L"):
    return spark.range(start, stop).selectExpr(
        "concat('dir/', id) AS key", f"{size} AS size", "id AS mtime_ms"
    )


def exchange(src, dst, message_dir):
    return distant.remote_diff(src, message_dir, functools.partial(distant.answer, dst))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_remote_diff_matches_full_outer_join(
    spark, sample_tables, awkward_dir, tmp_path, tables
):
    data_dir = sample_tables / "sf0.1" if tables == "sample" else awkward_dir
    _, expected = run_sql(
        sql_file(queries.sync_distant_diff)
        .with_stem("listing_differences")
        .read_text(),
        data_dir,
    )
    diff_rows = queries.sync_distant_diff(spark, str(data_dir), str(tmp_path)).collect()
    assert_same_rows([row[:4] for row in diff_rows], expected)
    message_bytes = sum(
        len(data)
        for name, data in read_tree(tmp_path / "messages").items()
        if not name.endswith(".crc")
    )
    assert {row.exchanged_bytes for row in diff_rows} == {message_bytes}
    assert message_bytes < 40_000 + sum(
        300 + len(row.key.encode()) for row in diff_rows
    )


def test_exchanged_bytes_do_not_scale_with_listing_size(spark, tmp_path):
    src = listing(spark, 0, 200_000)
    dst = listing(spark, 1, 200_001, size="if(id = 7, NULL, 1L)")
    diff_df = exchange(src, dst, tmp_path / "few")
    assert as_dict(diff_df, "key", "verdict") == {
        "dir/0": "missing",
        "dir/7": "size",
        "dir/200000": "extra",
    }
    assert diff_df.first().exchanged_bytes < 30_000
    assert exchange(src.limit(0), src.limit(0), tmp_path / "none").isEmpty()


def test_only_undecodable_shards_are_requested_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distant, "COMFORTABLE_LOAD", 400)
    diff_df = exchange(listing(spark, 0, 9000), listing(spark, 5000, 14_000), tmp_path)
    assert as_dict(diff_df.groupBy("verdict").count(), "verdict", "count") == {
        "missing": 5000,
        "extra": 5000,
    }
    retry_request = latest_snapshot(spark, tmp_path / "message-3/request").notes
    assert (
        retry_request["wanted"] == "tables"
        and 0 < retry_request["n_rows"] < retry_request["n_shards"]
    )


def test_task_decodes_many_shards_with_bounded_memory(spark, monkeypatch):
    def map_partitions_with_allocation_count(df, partition_fn, schema):
        def track_allocations(partition):
            baseline_blocks = sys.getallocatedblocks()
            return (
                (*row, sys.getallocatedblocks() - baseline_blocks)
                for row in partition_fn(partition)
            )

        return tasks.map_partitions(df, track_allocations, f"{schema}, n_held long")

    def build_tables(start, stop):
        items_df = spark.range(start, stop).selectExpr(
            "id AS high", "xxhash64(id) AS low"
        )
        return lookup_tables.build_lookup_tables(items_df, n_shards=400)

    monkeypatch.setattr(
        lookup_tables, "map_partitions", map_partitions_with_allocation_count
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        diff_rows = lookup_tables.difference(
            build_tables(0, 100_000), build_tables(20_000, 120_000)
        ).collect()
    expected = [
        (item, item < 20_000) for item in (*range(20_000), *range(100_000, 120_000))
    ]
    assert_same_rows([(row.high, row.is_ours) for row in diff_rows], expected)
    assert max(row.n_held for row in diff_rows) < 150_000


def test_remote_diff_raises_if_listing_changes_during_exchange(spark, tmp_path):
    dst_versions = iter([listing(spark, 0, 12), listing(spark, 0, 11)])
    with pytest.raises(FilesetError, match="changed during"):
        distant.remote_diff(
            listing(spark, 0, 10),
            tmp_path,
            lambda message: distant.answer(next(dst_versions), message),
        )
