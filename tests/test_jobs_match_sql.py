"""Test that every job with reference SQL matches it on typical, edge-case and empty datasets."""

import pytest

from tabwright.catalog import get_all_jobs, get_reference_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
