"""Tests that check the error bounds of approximate jobs against exact results."""

from collections import defaultdict

import pytest

from spark_filesets.plans.queries import transfer_balance
from spark_filesets.reports.queries import (
    distinct_content,
    missing_keys_screen,
    size_quantiles,
)
from tests.support import as_dict, run_sql

PREFIX_AND_TOTAL = "unnest([regexp_extract(key, '^[^/]*/'), '*']) AS prefix"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_tables, awkward_dir):
    return sample_tables / "sf0.1" if request.param == "sample" else awkward_dir


def test_quantiles_are_observed_sizes_within_rank_error_bound(spark, data_dir):
    sql = f"SELECT prefix, list(size) FROM (SELECT {PREFIX_AND_TOTAL}, size FROM src_manifest) GROUP BY prefix"
    sizes = dict(run_sql(sql, data_dir)[1])
    estimates = as_dict(
        size_quantiles(spark, str(data_dir)), "prefix", "n_objects", "p50", "p90", "p99"
    )
    assert estimates.keys() == sizes.keys()
    for prefix, (n, *quantiles) in estimates.items():
        assert n == len(sizes[prefix])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sizes[prefix]
            assert (
                sum(size < value for size in sizes[prefix]) / n <= probability + 0.0005
            )
            assert (
                sum(size <= value for size in sizes[prefix]) / n >= probability - 0.0005
            )


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    sql = f"""
        SELECT prefix, count(sha256),
               count(DISTINCT sha256) FILTER (in_src),
               count(DISTINCT sha256) FILTER (NOT in_src),
               count(DISTINCT sha256)
        FROM (SELECT {PREFIX_AND_TOTAL}, *
              FROM (SELECT *, true AS in_src FROM src_manifest UNION ALL SELECT *, false FROM dst_manifest))
        GROUP BY prefix"""
    exact = {prefix: counts for prefix, *counts in run_sql(sql, data_dir)[1]}
    estimated = {
        prefix: counts
        for prefix, *counts in distinct_content(spark, str(data_dir)).collect()
    }
    assert estimated == {
        prefix: pytest.approx(counts, rel=0.03) for prefix, counts in exact.items()
    }
    assert all(estimated[prefix][0] == exact[prefix][0] for prefix in exact)


def test_key_filter_reports_only_missing_keys_within_size_and_error_bounds(
    spark, data_dir, tmp_path
):
    missing = dict(
        run_sql(
            "SELECT key, size FROM src_manifest ANTI JOIN dst_manifest USING (key)",
            data_dir,
        )[1]
    )
    [(n_keys,)] = run_sql("SELECT count(*) FROM dst_manifest", data_dir)[1]
    reported = as_dict(
        missing_keys_screen(spark, str(data_dir), str(tmp_path)), "key", "size"
    )
    assert reported.items() <= missing.items()
    assert len(missing) - len(reported) <= max(0.005 * len(missing), 1)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        <= 3.5 * n_keys + 2048
    )


def test_worker_load_imbalance_is_bounded_by_largest_object(spark, data_dir):
    costs_by_worker = defaultdict(list)
    for row in transfer_balance(spark, str(data_dir)).collect():
        costs_by_worker[row.worker].append(row.cost)
    assert set(costs_by_worker) == set(range(64))
    assert max(sum(costs) - max(costs) for costs in costs_by_worker.values()) <= min(
        map(sum, costs_by_worker.values())
    )
