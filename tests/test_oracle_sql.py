"""Every job with a SQL statement of its result matches DuckDB on the test tables."""

import pytest

from lodlens.plans import jobs
from lodlens.plans.oracle import ORACLE_SQL

from .compare import assert_same, duck
from .conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), ORACLE_SQL[name])
