"""The reports over a written fact: same rows, with less held in each task."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import as_bag
from starlayer.plans import reports

FACT = ("order_number string, product_key long, customer_key long, order_date date, shipping_date date, due_date date, "
        "sales_amount long, quantity int, price long")
CUSTOMERS = "customer_key long, customer_id long, customer_number string, first_name string, last_name string, birthdate date"
PRODUCTS = "product_key long, product_name string, category string, subcategory string"


@pytest.fixture(params=["lines", "no lines"])
def report_inputs(spark, request):
    day, later = dt.date(2024, 1, 31), dt.date(2024, 3, 1)
    lines = [
        ("SO1", 1, 1, day, day, day, 10, 3, 3), ("SO1", 1, 1, day, day, day, 10, 3, 3),  # a repeated line
        ("SO1", 2, 1, later, day, day, 7, 0, 7), (None, 2, 1, day, day, day, None, None, None),
        ("SO2", 1, None, day, day, day, 5, 1, 5), ("SO1", None, None, later, day, day, 4, 2, 2),
        (None, None, 2, day, day, day, 1, 1, 1), ("SO3", 3, 2, None, day, day, 9, 1, 9),  # no order date
    ]
    fact = spark.createDataFrame(lines if request.param == "lines" else [], FACT)
    customers = spark.createDataFrame([(1, 11, "A", "Ann", None, day), (2, 12, "B", None, None, None)], CUSTOMERS)
    products = spark.createDataFrame([(1, "Bike", "Bikes", None), (2, None, None, None)], PRODUCTS)
    return fact, customers, products


def test_reports_over_a_written_fact_are_the_same(report_inputs):
    fact, customers, products = report_inputs
    for report, dimension in ((reports.report_customers, customers), (reports.report_products, products)):
        written, computed = report(fact, dimension, written=True), report(fact, dimension)
        assert written.dtypes == computed.dtypes
        assert as_bag(written.collect()) == as_bag(computed.collect())


def test_reports_over_a_written_fact_hold_no_line_twice(report_inputs):
    fact, customers, products = report_inputs
    for report, dimension in ((reports.report_customers, customers), (reports.report_products, products)):
        plan = report(fact, dimension, written=True)._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" in plan and "Expand [" not in plan
