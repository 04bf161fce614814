"""Gross margin on lines worked out by hand."""

from __future__ import annotations

import datetime as dt

from starlayer.plans.analytics import sales_margin_by_year


def test_lines_without_a_known_cost_stay_out_of_the_margin(spark):
    products = spark.createDataFrame(
        [(1, "A", 6, dt.date(2020, 1, 1)), (2, "A", None, dt.date(2021, 7, 1)), (3, "B", 0, dt.date(2020, 1, 1))],
        "prd_id long, prd_key string, prd_cost int, prd_start_dt date")
    sales = spark.createDataFrame(
        [(dt.date(2021, 6, 30), "a ", 20, 2), (dt.date(2021, 7, 1), "A", 500, 1), (dt.date(2021, 8, 1), "B", 4, 1),
         (dt.date(2019, 1, 1), "A", 10, 1), (dt.date(2021, 1, 1), None, 7, 1), (None, "A", 10, 1)],
        "sls_order_dt date, sls_prd_key string, sls_sales long, sls_quantity int")
    rows = {r["order_year"]: r.asDict() for r in sales_margin_by_year(sales, products).collect()}
    assert rows[2021] == {"order_year": 2021, "total_sales": 531, "matched_lines": 2, "unmatched_lines": 1,
                          "unknown_cost_lines": 1, "cost_of_goods": 12, "gross_margin": 12, "margin_pct": 50.0}
    assert rows[2019]["unmatched_lines"] == 1 and rows[2019]["gross_margin"] is None
