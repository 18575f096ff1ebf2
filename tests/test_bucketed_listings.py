import re

import pytest

from spark_filesets import load_table, save_table, sync_plan
from spark_filesets.sources.change_feed import apply_changes, merge_changes
from spark_filesets.sources.tables import read_manifests, read_table
from tests.support import assert_same_rows, executed_plan


def test_bucketed_listings_join_without_shuffle_or_sort(spark, awkward_dir, tmp_path):
    listings = read_manifests(spark, str(awkward_dir))
    paths = [tmp_path / "src", tmp_path / "it's [1] 100%"]
    for listing, path in zip(listings, paths):
        save_table(listing.limit(0), path, buckets=5)
        assert load_table(spark, path).collect() == []
        save_table(listing, path, buckets=5)
    plan = sync_plan(
        *(load_table(spark, path) for path in paths), "checksum", delete=True
    )
    assert_same_rows(
        plan.collect(), sync_plan(*listings, "checksum", delete=True).collect()
    )
    assert "SortMergeJoin" in executed_plan(plan) and not re.search(
        r"Exchange|Sort \[", executed_plan(plan)
    )
    single_key_df = load_table(spark, paths[0]).where("key = 'a'").distinct()
    assert "SelectedBucketsCount: 1 out of 5" in executed_plan(single_key_df)
    assert spark.catalog.listTables() == []


def test_only_unbucketed_listing_is_shuffled(spark, awkward_dir):
    src, dst = read_manifests(spark, str(awkward_dir))
    plan = sync_plan(save_table(src, buckets=5), dst)
    assert executed_plan(plan).count("Exchange") == 1
    assert_same_rows(plan.collect(), sync_plan(src, dst).collect())
    with pytest.raises(ValueError):
        save_table(src, buckets=5, cluster_by=["size"])


@pytest.mark.parametrize("buckets", [3, 7])
def test_change_feed_merge_does_not_shuffle_bucketed_listing(
    spark, awkward_dir, tmp_path, buckets
):
    (src, dst), feed = read_manifests(spark, str(awkward_dir)), read_table(
        spark, str(awkward_dir), "change_feed"
    )
    merge_plan = executed_plan(
        apply_changes(save_table(src, tmp_path, buckets=buckets), feed, buckets)
    )
    assert "Exchange" not in merge_plan[: merge_plan.index("Bucketed: true")]
    for batch_df in (feed.where("length(key) % 2 = 0"), feed):
        merged_df = merge_changes(batch_df, tmp_path)
    plan = sync_plan(merged_df, save_table(dst, buckets=buckets))
    assert_same_rows(plan.collect(), sync_plan(apply_changes(src, feed), dst).collect())
    assert not re.search(r"Exchange|Sort \[", executed_plan(plan))
