"""Upserts touch only the partitions their batch hits, match a full rebuild and survive a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from starlayer.plans import merges
from starlayer.plans.merges import BUCKET, store_silver, upsert_customers, upsert_orders
from starlayer.plans.silver import clean_customers, clean_sales
from starlayer.sources.extracts import read_source
from starlayer.sources.warehouse import Warehouse


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
    return out


def test_upsert_rewrites_only_the_touched_bucket(spark, tmp_path, small):
    raw = read_source(spark, small, "crm_cust_info")
    wh = Warehouse(spark, str(tmp_path / "wh"), buckets=8)
    wh.create_layers(("silver",))
    store_silver(wh, "crm_cust_info", clean_customers(raw))
    before = _files(wh.path("silver", "crm_cust_info"))
    target = raw.filter(F.col("cst_id").isNotNull()).select("cst_id").first()[0]
    # A made-up newer record for one existing customer.
    update = raw.filter(F.col("cst_id") == target).limit(1).withColumn(
        "cst_create_date", F.lit(dt.date(2030, 1, 1))).withColumn("cst_lastname", F.lit("Changed"))
    rewritten = upsert_customers(wh, update)
    table = wh.table("silver", "crm_cust_info")
    assert rewritten < table.count()
    assert table.filter(F.col("cst_id") == target).select("cst_lastname").collect()[0][0] == "Changed"
    expected = clean_customers(raw.unionByName(update))
    assert as_bag(table.collect()) == as_bag(expected.collect())
    after = _files(wh.path("silver", "crm_cust_info"))
    stored = wh.table("silver", "crm_cust_info", internal=True)
    hit = stored.filter(F.col("cst_id") == target).select(BUCKET).first()[0]
    untouched = [p for p in before if f"{BUCKET}={hit}" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)


def test_tables_are_right_by_name_after_an_upsert_adds_partitions(spark, tmp_path, small):
    raw = read_source(spark, small, "crm_cust_info").filter(F.col("cst_id").isNotNull())
    wh = Warehouse(spark, str(tmp_path / "wh"), buckets=64)
    wh.create_layers(("silver",))
    store_silver(wh, "crm_cust_info", clean_customers(raw.limit(0)))
    assert spark.table("silver.crm_cust_info").count() == 0
    store_silver(wh, "crm_cust_info", clean_customers(raw.limit(3)))
    assert spark.table("silver.crm_cust_info").count() > 0
    upsert_customers(wh, raw)
    by_name = spark.table("silver.crm_cust_info")
    assert by_name.columns == clean_customers(raw).columns
    assert as_bag(by_name.collect()) == as_bag(clean_customers(raw).collect())


def _orders(spark, numbers, amount):
    """Made-up sales lines, one per order number."""
    return spark.createDataFrame([(n, "P", 1, 20240101, 20240102, 20240103, amount, 1, amount) for n in numbers],
                                 "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt int, "
                                 "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def test_order_merge_repeats_nothing_after_a_stop_and_leaves_old_ranges(spark, tmp_path, monkeypatch):
    old, resent = _orders(spark, ["SO10", "SO1500", "SO1501", None, "odd"], 5), _orders(spark, ["SO1500", "SO2500", None, None], 7)
    wh = Warehouse(spark, str(tmp_path / "wh"), order_range=1000)
    wh.create_layers(("silver",))
    store_silver(wh, "crm_sales_details", clean_sales(old))
    before = _files(wh.path("silver", "crm_sales_details"))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(merges, "_record", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_orders(wh, resent, "b1")
    upsert_orders(wh, resent, "b1")
    upsert_orders(wh, resent, "b1")
    expected = clean_sales(old).filter("NOT sls_ord_num <=> 'SO1500'").unionByName(clean_sales(resent))
    by_name = spark.table("silver.crm_sales_details")
    assert by_name.columns == expected.columns
    assert as_bag(by_name.collect()) == as_bag(expected.collect())
    after = _files(wh.path("silver", "crm_sales_details"))
    oldest = [p for p in before if f"{BUCKET}=0" in p]
    assert oldest and all(after.get(p) == before[p] for p in oldest)
