"""Tests for the physical plan properties that determine whether a job scales to large datasets."""

import re

import pytest

from spark_filesets.cli import discover_jobs

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        discover_jobs()[name](spark, str(awkward_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("match_objects", 0),
        ("match_rules", 0),
        ("size_age_profile", 1),
        ("size_quantiles", 1),
        ("usage_rollup", 2),
        ("sync_plan_totals", 3),
        ("du_tree", 3),
        ("run_summary", 3),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_selection_filters_are_pushed_down_to_parquet_scan(plan_of):
    pushed_filters = re.search("PushedFilters: .*", plan_of("match_objects"))[0]
    assert (
        "StringStartsWith(key,logs)" in pushed_filters
        and "GreaterThanOrEqual(size,1000)" in pushed_filters
    )


def test_unused_columns_are_pruned(plan_of):
    schemas = set(re.findall("ReadSchema: (.*)", plan_of("sync_plan_totals")))
    assert schemas == {"struct<key:string,size:bigint,sha256:string>"}


def test_largest_objects_applies_partial_top_n_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("largest_objects"))
