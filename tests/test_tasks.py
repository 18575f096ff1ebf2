"""Tests for distributing work across Spark tasks and threads."""

import random
import threading

from pyspark.sql.functions import col, spark_partition_id

from spark_filesets import get, ls
from spark_filesets.functions.tasks import OBJECT_COST, read_ahead, spread
from spark_filesets.operators.packing import pack, unpack
from spark_filesets.operators.transfer import store_inspection
from spark_filesets.sources.stores import MountedStore
from tests.support import EDGE_CASE_FILES, as_dict, make_df, write_tree


def test_task_cost_is_at_most_mean_plus_largest_object(spark):
    rng = random.Random(0)
    manifest = make_df(
        spark,
        [(f"k{n}", int(2 ** rng.uniform(0, 34))) for n in range(1500)],
        "key string, size bigint",
    )
    costs_df = spread(manifest).select(
        spark_partition_id().alias("task"), (col("size") + OBJECT_COST).alias("cost")
    )
    costs_by_task = costs_df.toPandas().groupby("task").cost
    mean_cost = costs_by_task.sum().sum() / spread(manifest).rdd.getNumPartitions()
    assert costs_by_task.count().sum() == 1500 and len(costs_by_task) > 30
    assert (costs_by_task.sum() <= mean_cost + costs_by_task.max()).all()


def test_skewed_key_range_is_split_across_tasks(spark):
    for status, size in (
        ("if(id < 400, 'planned', 'skipped')", "1L"),
        ("'planned'", "if(id < 400, 8000000L, 1L)"),
    ):
        df = spark.range(1000).selectExpr(
            "id", "lpad(id, 4, '0') AS key", f"{status} AS status", f"{size} AS bytes"
        )
        partitioned_df = store_inspection(df.repartition(2), order="key").rows
        assignments = partitioned_df.select(
            "id", spark_partition_id().alias("task")
        ).toPandas()
        assert sorted(assignments.id) == list(range(1000))
        assert assignments[assignments.id < 400].task.value_counts().max() < 260


def test_read_ahead_preserves_order_and_prefetches_only_small_objects():
    barrier = threading.Barrier(4, timeout=10)
    started = []
    assert [
        row
        for row, _ in read_ahead(lambda row: barrier.wait(), range(8), lambda row: 1, 4)
    ] == list(range(8))
    for row, _ in read_ahead(started.append, range(5), lambda row: 1 << 30, 4):
        assert started[-1] == row


def test_multithreaded_get_and_pack_preserve_content(spark, tmp_path):
    root = MountedStore(write_tree(tmp_path / "root", EDGE_CASE_FILES), threads=4)
    listing = ls(spark, root)
    assert as_dict(get(listing, root), "key", "content") == EDGE_CASE_FILES
    index = pack(listing, root, tmp_path / "packs", pack_objects=5)
    assert (
        as_dict(unpack(index, tmp_path / "packs"), "key", "content") == EDGE_CASE_FILES
    )
