"""The command line lists every job and runs one."""

from __future__ import annotations

from starlayer import __main__ as cli
from starlayer import jobs


def test_job_list_is_complete():
    names = cli.job_names()
    assert "category_share" in names and "report_customers" in names and "sales_margin_by_year" in names
    assert "gold" not in names and "bronze" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_a_job_result(spark, small, tmp_path):
    out = str(tmp_path / "seasonal")
    assert cli.main(["run", "seasonal_sales", "--landing", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.seasonal_sales(spark, small).count()
