"""Properties that hold on any input: row counts, key ranges, totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.plans import analytics


def test_dimension_keys_are_dense(spark, odd):
    g = jobs.gold(spark, odd)
    for dim, key in ((g.dim_customers, "customer_key"), (g.dim_products, "product_key")):
        stats = dim.agg(F.min(key), F.max(key), F.count(F.lit(1)), F.count_distinct(key)).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_fact_keeps_every_silver_line(spark, odd):
    g = jobs.gold(spark, odd)
    lines = jobs.silver_tables(spark, odd)["crm_sales_details"].count()
    extra = (g.dim_customers.groupBy("customer_id").count().filter("count > 1").count()
             + g.dim_products.groupBy(F.upper(F.rtrim("product_number"))).count().filter("count > 1").count())
    fact = g.fact_sales.count()
    assert fact >= lines
    if extra == 0:
        assert fact == lines


def test_one_open_version_per_raw_key(spark, odd):
    raw = jobs.bronze(spark, odd)["crm_prd_info"]
    keys = raw.select("prd_key").distinct().count()
    assert jobs.clean_products(spark, odd).filter(F.col("prd_end_dt").isNull()).count() == keys


def test_running_total_ends_at_yearly_total(spark, small):
    fact = jobs.gold(spark, small).fact_sales
    yearly = {r["order_year"]: r["total_sales"] for r in analytics.sales_by_year(fact).collect()}
    monthly = analytics.monthly_running_sales(fact)
    last = monthly.groupBy("order_year").agg(F.max_by("running_total_sales", "order_month").alias("t"))
    assert {r["order_year"]: r["t"] for r in last.collect()} == yearly


def test_category_shares_sum_to_all_sales(spark, small):
    g = jobs.gold(spark, small)
    shares = analytics.category_share(g.fact_sales, g.dim_products).collect()
    total = g.fact_sales.agg(F.sum("sales_amount")).first()[0]
    assert sum(r["total_sales"] or 0 for r in shares) == total
    assert {r["overall_sales"] for r in shares} == {total}


def test_product_shares_sum_to_hundred(spark, small):
    shares = jobs.product_share(spark, small).collect()
    assert abs(sum(r["share_pct"] for r in shares) - 100.0) < 1e-6


def test_cohort_offset_zero_is_full_retention(spark, small):
    rows = jobs.customer_cohort_retention(spark, small).filter("month_offset = 0").collect()
    assert rows and all(r["retention_pct"] == 100.0 and r["active_customers"] == r["cohort_size"] for r in rows)


def test_approximate_counts_within_tolerance(spark, odd):
    exact = {(r["order_year"], r["order_month"]): r for r in jobs.monthly_active_customers(spark, odd).collect()}
    for r in jobs.monthly_orders_approx(spark, odd).collect():
        e = exact[(r["order_year"], r["order_month"])]
        for a, b in ((r["approx_orders"], e["total_orders"]), (r["approx_customers"], e["active_customers"])):
            assert abs(a - b) <= max(0.05 * b, 2)
    reports = {r["product_key"]: r for r in jobs.report_products(spark, odd).collect()}
    for r in jobs.report_products_approx(spark, odd).collect():
        e = reports[r["product_key"]]
        assert r["total_sales"] == e["total_sales"]
        for a, b in ((r["approx_total_order"], e["total_order"]), (r["approx_unique_customer"], e["unique_customer"])):
            assert abs(a - b) <= (2 if b < 40 else 0.05 * b)
