"""Streaming jobs reach the batch result, also across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import as_bag
from starlayer.plans import silver
from starlayer.sources.extracts import read_source
from starlayer.sources.warehouse import Warehouse
from starlayer.streaming.customers import stream_customers
from starlayer.streaming.sales import ingest_sales, monthly_sales, quality_counts


def _land(df, folder, parts):
    """Write ``parts`` files in row order into ``folder`` (one append per file)."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_pos"), F.max("_pos")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = ordered.filter((F.col("_pos") >= lo + i * step) & (F.col("_pos") < lo + (i + 1) * step))
        chunk.drop("_pos").coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_restart(spark, tmp_path, odd):
    raw = read_source(spark, odd, "crm_sales_details")
    first, rest = raw.randomSplit([0.5, 0.5], seed=3)
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "silver", "cp"))
    _land(first, landing, 2)
    ingest_sales(spark, landing, out, cp, files_per_batch=1)
    _land(rest, landing, 2)
    result = ingest_sales(spark, landing, out, cp, files_per_batch=1)
    assert as_bag(result.collect()) == as_bag(silver.clean_sales(raw).collect())


def test_monthly_totals_and_quality_counts(spark, tmp_path, small):
    raw = read_source(spark, small, "crm_sales_details")
    landing = str(tmp_path / "landing")
    _land(raw, landing, 3)
    totals = monthly_sales(spark, landing, str(tmp_path / "m"), str(tmp_path / "cpm"), files_per_batch=1)
    clean = silver.clean_sales(raw).filter(F.col("sls_order_dt").isNotNull())
    expected = clean.groupBy(F.year("sls_order_dt"), F.month("sls_order_dt")).agg(
        F.sum("sls_sales"), F.sum("sls_quantity"), F.count(F.lit(1)))
    assert as_bag(totals.collect()) == as_bag(expected.collect())
    counts = {r["rule"]: r["violations"] for r in
              quality_counts(spark, landing, str(tmp_path / "q"), str(tmp_path / "cpq"), files_per_batch=1).collect()}
    assert set(counts) == {"bad_order_date", "order_after_ship_or_due", "sales_equation", "raw_due_date"}
    assert counts["bad_order_date"] == silver.clean_sales(raw).filter(F.col("sls_order_dt").isNull()).count()


def test_customer_stream_keeps_newest_whatever_the_order(spark, tmp_path, odd):
    raw = read_source(spark, odd, "crm_cust_info")
    # Newest records first, so older ones arrive later and must not win.
    reordered = raw.orderBy(F.col("cst_create_date").desc_nulls_first())
    landing = str(tmp_path / "landing")
    _land(reordered, landing, 3)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    result = stream_customers(wh, landing, str(tmp_path / "cp"), files_per_batch=1)
    assert as_bag(result.collect()) == as_bag(silver.clean_customers(raw).collect())


def test_monthly_totals_survive_restart(spark, tmp_path, odd):
    raw = read_source(spark, odd, "crm_sales_details")
    first, rest = raw.randomSplit([0.6, 0.4], seed=9)
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "monthly", "cp"))
    _land(first, landing, 2)
    monthly_sales(spark, landing, out, cp, files_per_batch=1)
    _land(rest, landing, 2)
    totals = monthly_sales(spark, landing, out, cp, files_per_batch=1)
    clean = silver.clean_sales(raw).filter(F.col("sls_order_dt").isNotNull())
    expected = clean.groupBy(F.year("sls_order_dt"), F.month("sls_order_dt")).agg(
        F.sum("sls_sales"), F.sum("sls_quantity"), F.count(F.lit(1)))
    assert as_bag(totals.collect()) == as_bag(expected.collect())


def test_quality_counts_survive_restart(spark, tmp_path, odd):
    raw = read_source(spark, odd, "crm_sales_details")
    first, rest = raw.randomSplit([0.5, 0.5], seed=4)
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "counts", "cp"))
    _land(first, landing, 2)
    quality_counts(spark, landing, out, cp, files_per_batch=1)
    _land(rest, landing, 1)
    counts = {r["rule"]: r["violations"] for r in quality_counts(spark, landing, out, cp, files_per_batch=1).collect()}
    clean = silver.clean_sales(raw)
    assert counts["bad_order_date"] == clean.filter(F.col("sls_order_dt").isNull()).count()
    order = F.col("sls_order_dt")
    late = clean.filter((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))).count()
    assert counts["order_after_ship_or_due"] == late
