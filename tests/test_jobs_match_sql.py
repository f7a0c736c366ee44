"""Each job with expected-result SQL returns exactly what that SQL returns."""

import os

import pytest

from tests.compare import assert_matches
from tripwright.catalog import JOBS

WITH_SQL = sorted(name for name, (_, sql) in JOBS.items() if sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, data_root, name, folder):
    job, sql = JOBS[name]
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)
