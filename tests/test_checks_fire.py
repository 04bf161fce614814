"""Each check reports made-up bad rows and stays silent on clean ones."""

from __future__ import annotations

import datetime as dt

from starlayer import jobs
from starlayer.plans import quality

d = dt.date


def test_key_checks(spark):
    bad = spark.createDataFrame([(1,), (1,), (None,), (2,)], "cst_id bigint")
    assert sorted((r[0] is None, r[1]) for r in quality.check_customer_ids(bad).collect()) == [(False, 2), (True, 1)]
    assert quality.check_customer_ids(spark.createDataFrame([(1,), (2,)], "cst_id bigint")).count() == 0


def test_untrimmed_text(spark):
    cust = spark.createDataFrame([(" CS1",), ("CS2",)], "cst_key string")
    prod = spark.createDataFrame([("Bike ",), (None,)], "prd_nm string")
    cats = spark.createDataFrame([("a", "b", "Yes")], "cat string, subcat string, maintenance string")
    got = sorted(tuple(r) for r in quality.check_untrimmed_text(cust, prod, cats).collect())
    assert got == [("crm_cust_info", "cst_key", " CS1"), ("crm_prd_info", "prd_nm", "Bike ")]


def test_sales_checks(spark):
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
              "sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price bigint")
    rows = [("A", "p", 1, d(2020, 1, 5), d(2020, 1, 4), d(2020, 1, 9), 10, 1, 10),
            ("B", "p", 1, d(2020, 1, 5), None, None, 10, 2, 10),
            ("C", "p", 1, d(2020, 1, 5), d(2020, 1, 6), d(2020, 1, 9), 20, 2, 10)]
    sales = spark.createDataFrame(rows, schema)
    assert [r["sls_ord_num"] for r in quality.check_sales_dates(sales).collect()] == ["A"]
    assert [tuple(r) for r in quality.check_sales_equation(sales).collect()] == [(10, 2, 10)]


def test_rules_on_sales_lines_share_one_pass(spark, small, monkeypatch):
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
              "sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price bigint")
    late, broken = ("A", "p", 1, d(2020, 1, 5), d(2020, 1, 4), None, 20, 2, 10), ("B", None, None, None, None, None, None, 2, 10)
    good = ("C", "p", 1, d(2020, 1, 5), d(2020, 1, 6), d(2020, 1, 9), 20, 2, 10)
    bronze, silver = jobs.bronze(spark, small), jobs.silver_tables(spark, small)
    silver["crm_sales_details"] = spark.createDataFrame([late, late, broken, broken, good, good], schema)
    given = []
    for name in ("check_sales_dates", "check_sales_equation"):
        check = getattr(quality, name)
        monkeypatch.setattr(quality, name, lambda sales, check=check: given.append(sales) or check(sales))
    found = {name: rows for name, _, rows in quality.quality_checks(bronze, silver, jobs.gold(spark, small))}
    assert [tuple(r) for r in found["check_sales_dates"].collect()] == [late, late]
    assert [tuple(r) for r in found["check_sales_equation"].collect()] == [(None, 2, 10)]
    assert [sales.count() for sales in given] == [4, 4]  # the good lines are not read again


def test_raw_due_dates(spark):
    raw = spark.createDataFrame([(0,), (12345,), (20990101,), (20110230,), (None,), (20200101,)], "sls_due_dt int")
    got = [r[0] for r in quality.check_raw_due_dates(raw).collect()]
    assert sorted(got, key=lambda v: (v is not None, v)) == [None, 12345, 20990101]


def test_birthdates(spark):
    demo = spark.createDataFrame([(d(1900, 1, 1),), (d(1900, 1, 1),), (d(1990, 1, 1),), (None,)], "bdate date")
    assert [r[0] for r in quality.check_birthdates(demo, "2025-07-01").collect()] == [d(1900, 1, 1)]


def test_unmatched_customers_and_categories(spark):
    cust = spark.createDataFrame([(1, "CS1"), (2, "cs2 "), (3, None)], "cst_id bigint, cst_key string")
    demo = spark.createDataFrame([("CS1",), ("CS2",)], "cid string")
    loc = spark.createDataFrame([("CS1",)], "loc_cid string")
    got = sorted(tuple(r) for r in quality.check_unmatched_customers(cust, demo, loc).collect())
    assert got == [(2, "cs2 ", False, True), (3, None, True, True)]
    prods = spark.createDataFrame([(1, "P1", "AB_CD", None), (2, "P2", "XX_YY", None), (3, "P3", None, None),
                                   (4, "P4", "XX_YY", d(2020, 1, 1))],
                                  "prd_id bigint, prd_key string, cat_id string, prd_end_dt date")
    cats = spark.createDataFrame([("ab_cd ",)], "id string")
    got = sorted(r["prd_id"] for r in quality.check_unmatched_categories(prods, cats).collect())
    assert got == [2, 3]


def test_orphans_and_duplicates(spark):
    fact = spark.createDataFrame([(1, 1), (None, 1), (1, None), (None, None)], "product_key bigint, customer_key bigint")
    assert quality.check_orphan_sales(fact).count() == 3
    raw = spark.createDataFrame([("SO1", None), ("SO1", None), ("SO2", "x")], "a string, b string")
    assert [tuple(r) for r in quality.check_duplicate_sales_lines(raw).collect()] == [("SO1", None, 2)]


def test_repeated_lines_are_found_without_shuffling_every_line(spark):
    rows = [("SO1", None), (None, "SO1"), ("SO2", "x"), ("SO2", "x"), (None, None), (None, None), (None, None)]
    found = quality.check_duplicate_sales_lines(spark.createDataFrame(rows, "a string, b string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == [("SO2", "x", 2), (None, None, 3)]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()  # only lines with a repeated hash go on
