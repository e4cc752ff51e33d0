"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from contrail.plans import jobs
from contrail.plans.oracles import oracle_queries
from tests.frames import diff, duckdb_rows

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(data_dir, oracle_queries()[name])
    assert list(df.columns) == cols
    assert diff(got, ref) == ""
