"""Every query with a DuckDB statement of its result beside its code gives the same rows."""

from pathlib import Path

import pytest

from tests.sql_check import data_root, diff, duckdb_rows, sql_files
from trackbase.plans import etl_jobs, intake_jobs, report_jobs

PLANS = Path(__file__).resolve().parent.parent / "trackbase" / "plans"
SQL = sql_files(PLANS)


def _job(name):
    for module in (etl_jobs, report_jobs, intake_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql(spark, name, scale):
    root = data_root(scale)
    got = _job(name)(spark, root).collect()
    want = duckdb_rows(SQL[name], root)
    problem = diff(got, want)
    assert not problem, problem
