"""Tests that compare each job's output with its reference SQL query, where one exists."""

import pytest

from scrimlake.crosscheck import get_crosscheck_sql
from scrimlake.jobs import discover_jobs
from tests.comparing import assert_matches_sql

CROSSCHECK_JOBS = {
    name: job for name, job in discover_jobs().items() if get_crosscheck_sql(job)
}


@pytest.mark.parametrize("name", CROSSCHECK_JOBS)
def test_job_matches_reference_sql_on_sample_data(spark, medium_dir, name):
    job = CROSSCHECK_JOBS[name]
    assert_matches_sql(job(spark, medium_dir), job, medium_dir)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name != "full_refresh_load"]
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    rows = discover_jobs()[name](spark, empty_dir).collect()
    assert len(rows) == {"full_refresh_rehearsal": 5, "text_length_audit": 35}.get(
        name, 0
    )
