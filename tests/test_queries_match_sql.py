"""Every job with a DuckDB statement returns the same rows as that statement,
on the small sample and on the sample with NULLs, repeats and odd values."""

from __future__ import annotations

import pytest

from helpers import as_bag, duck
from starlayer import jobs
from starlayer.plans.duckdb_sql import duckdb_sql, query_names

NAMES = query_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sample", ["small", "odd"])
def test_job_matches_sql(spark, request, name, sample):
    root = request.getfixturevalue(sample)
    df = getattr(jobs, name)(spark, root)
    result = duck(root).execute(duckdb_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert as_bag(df.collect()) == as_bag(result.fetchall())


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
