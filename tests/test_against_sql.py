"""Each job with reference SQL returns the same rows as DuckDB on sf0.001."""

import pytest

from dropwise import jobs, jobs_sql
from helpers import compare_rows, data_dir, duck, spark_rows, sql_rows

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(jobs_sql)
               if n.endswith("_SQL") and not n.startswith("_") and hasattr(jobs, n[: -len("_SQL")].lower()))


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.001"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, con, name):
    got = spark_rows(getattr(jobs, name)(spark, data_dir("sf0.001")))
    want = sql_rows(con, getattr(jobs_sql, name.upper() + "_SQL"))
    assert compare_rows(got, want) == ""
