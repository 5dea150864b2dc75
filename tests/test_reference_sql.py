"""Every job that has reference SQL returns the same rows as DuckDB running that SQL over
the same tables, on regular data and on the folder of odd rows (nulls, repeated rows and
repeated keys)."""

import pytest

from sanitas import jobs
from sanitas.streaming import feed
from sanitas.oracle import reference_sql
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    job = getattr(jobs, name, None) or getattr(feed, name)
    actual = job(spark, d).collect()
    expected = duckdb_rows(SQL[name], d)
    assert_same_rows(actual, expected)
