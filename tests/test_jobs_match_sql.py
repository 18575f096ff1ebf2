"""Tests that compare each built-in job with exact results against its reference SQL query."""

import pytest

from spark_filesets.cli import discover_jobs
from tests.support import assert_matches_sql, sql_file

EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if sql_file(job).exists()
}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(spark, EXACT_JOBS[name], sample_tables / "sf0.001")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_case_and_skewed_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, EXACT_JOBS[name], awkward_dir)
