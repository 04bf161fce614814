"""Plan shape: no Python in the hot path, pruned scans, no full-table single task."""

from __future__ import annotations

import pytest

from starlayer import jobs
from starlayer.operators import ranking

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_operators_in_reports(spark, small):
    for name in ("report_customers", "report_products", "category_share", "fact_sales", "product_revenue_pareto"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_sales_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.sales_by_year(spark, small))
    sales_scans = [line for line in plan.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert sales_scans
    for line in sales_scans:
        schema = line.split("ReadSchema:")[1]
        assert "sls_prd_key" in schema and "sls_ship_dt" not in schema


def test_attribute_analyses_join_each_dimension_once(spark, small):
    import re
    for name in ("report_products", "report_customers", "sales_by_country_year", "product_yearly_performance"):
        df = getattr(jobs, name)(spark, small)
        logical = df._jdf.queryExecution().optimizedPlan().toString()
        joins = re.findall(r"Join (LeftOuter|Inner|Cross)", logical)
        # Dimensions that are not written first bring their own joins: categories and product versions, demographics and locations.
        own = ["Inner"] + ["LeftOuter"] * 3 if name == "product_yearly_performance" else []
        # The reports look names up once per product or customer, after the totals.
        own = ["LeftOuter"] if name in ("report_products", "report_customers") else own
        assert sorted(joins) == sorted(["LeftOuter", "LeftOuter"] + own), (name, joins)


def test_product_totals_shuffle_keys_instead_of_names(spark, small):
    plan = jobs.report_products(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("product_name" in line or "category" in line for line in expanded)


def test_customer_totals_shuffle_keys_instead_of_names(spark, small):
    plan = jobs.report_customers(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("full_name" in line or "customer_number" in line for line in expanded)


def test_sketches_of_few_values_stay_small(spark, small):
    plan = jobs.report_products_approx(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan  # the latter sends 13 KB per product and task


@pytest.mark.parametrize("name", ["sales_by_year", "monthly_running_sales", "product_yearly_performance", "category_share", "cost_segments",
                                  "seasonal_sales", "shipping_lead_times", "product_line_sales", "sales_by_category_month", "category_yearly_growth"])
def test_analyses_without_keys_write_nothing(spark, small, monkeypatch, name):
    def refuse(*_):
        raise AssertionError("dimensions were numbered")
    monkeypatch.setattr(ranking, "fresh_dir", refuse)
    assert getattr(jobs, name)(spark, small).columns
