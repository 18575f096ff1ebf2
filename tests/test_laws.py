"""Tests for invariants that must hold for any file tree, using random and sample trees."""

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from spark_filesets import get, ls, mv, put, staging_root, sync
from spark_filesets.sources.tables import read_table
from tests.support import as_dict, make_df, read_tree, write_tree

_SEGMENT = st.text(alphabet="aA é%*\n._", max_size=2)
# Directories and files use different suffixes so that no key is a parent directory of another.
_DIRECTORY = st.lists(_SEGMENT.map("{}d/".format), max_size=3).map("".join)
_KEY = st.builds("{}{}f".format, _DIRECTORY, _SEGMENT)
TREES = st.dictionaries(_KEY, st.binary(max_size=2), min_size=5, max_size=30)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(files=TREES, drifted=TREES)
def test_put_get_sync_and_mv_preserve_random_tree_content(
    spark, tmp_path_factory, files, drifted
):
    src, dst = (staging_root(spark, tmp_path_factory.mktemp("tree")) for _ in range(2))
    put(make_df(spark, files.items(), "key string, content binary"), src)
    listing = ls(spark, src)
    assert as_dict(get(listing, src), "key", "content") == files

    write_tree(dst, drifted)
    sync(spark, src, dst, compare="checksum", delete=True)
    assert read_tree(dst) == files

    mv(listing, src, src, expr("concat('unused/', key)"))
    assert read_tree(src) == {
        f"unused/{key}": content for key, content in files.items()
    }


def test_sync_matches_dry_run_and_is_idempotent(spark, sample_tables, tmp_path):
    data_dir = sample_tables / "sf0.01"
    src = tmp_path / "src"
    dst = tmp_path / "dst"
    for root in (src, dst):
        put(read_table(spark, str(data_dir), f"{root.name}_objects"), root)
    table = pq.read_table(data_dir / "src_objects.parquet").to_pydict()
    src_files = dict(zip(table["key"], table["content"]))
    dst_before = read_tree(dst)
    assert read_tree(src) == src_files

    planned_bytes = as_dict(sync(spark, src, dst, dry_run=True), "key", "bytes")
    assert read_tree(dst) == dst_before
    report = sync(spark, src, dst)
    assert as_dict(report, "key", "bytes") == planned_bytes
    assert read_tree(dst) == dst_before | {
        key: src_files[key] for key in as_dict(report.where("status = 'done'"), "key")
    }
    assert sync(spark, src, dst).where("status = 'done'").isEmpty()
