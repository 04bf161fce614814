"""Load history, column profiles, and sets of tables that take effect together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlayer.plans import loads, pipeline
from starlayer.sources.extracts import read_sources
from starlayer.sources.snapshots import open_set, publish_set
from starlayer.sources.warehouse import LoadFailed, Warehouse


def test_a_failed_run_is_recorded_before_its_error_and_earlier_rows_stay(spark, tmp_path, small):
    broken = tmp_path / "landing"
    for table, df in read_sources(spark, small).items():
        # Made-up corrupt file: text in a numeric column.
        df = df.withColumn("sls_sales", F.lit("many")) if table == "crm_sales_details" else df
        df.write.parquet(str(broken / f"{table}.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.recorded_load(wh, small, 1, "2025-01-01")
    first = sorted(map(tuple, loads.load_history(wh).collect()))
    assert len(first) == 12 and all(r[1] == dt.date(2025, 1, 1) and r[4] == "ok" and r[6] is None and r[7] >= 0 for r in first)
    with pytest.raises(LoadFailed):
        loads.recorded_load(wh, str(broken), 2, "2025-01-02")
    with pytest.raises(LoadFailed):
        loads.recorded_load(wh, str(tmp_path / "nowhere"), 3, "2025-01-03")
    rows = loads.load_history(wh).collect()
    assert sorted(tuple(r) for r in rows if r.run_id == 1) == first
    assert [(r.table_name, r.status, r.row_change) for r in sorted(rows, key=lambda r: r.table_name) if r.run_id == 2] == [
        ("crm_cust_info", "ok", 0), ("crm_prd_info", "ok", 0), ("crm_sales_details", "failed", None)]
    assert [(r.table_name, r.status) for r in rows if r.run_id == 3] == [("crm_cust_info", "failed")]


def test_csv_lines_without_any_value_are_rows(spark, tmp_path):
    files = {"crm_cust_info": "a,b,c,d,e,f,g\n1,CS1, x ,,M,F,2024-01-02\n,,,,,,\n", "crm_prd_info": "a,b,c,d,e,f,g\n5,K,\"n\",,R ,2003-07-01,2004-07-01 10:30:00\n",
             "crm_sales_details": "a,b,c,d,e,f,g,h,i\n", "erp_cust_info": "a,b,c\n,,\n", "erp_loc_info": "a,b\n,\n", "erp_px_category": "a,b,c,d\n,,,\n"}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in loads.load_csv_extracts(wh, str(tmp_path), "2025-02-03").collect()}
    assert len(found) == 38
    assert found["crm_cust_info", "cst_id"] == (2, 1, 1, "1", "1") and found["erp_loc_info", "loc_cid"] == (1, 0, 0, None, None)
    assert found["crm_prd_info", "prd_start_dt"][3:] == ("2003-07-01 00:00:00",) * 2
    assert found["crm_prd_info", "prd_end_dt"][3] == "2004-07-01 10:30:00"
    assert found["crm_sales_details", "dwh_load_date"] == (0, 0, 0, None, None)
    assert found["erp_px_category", "dwh_load_date"] == (1, 1, 1, "2025-02-03", "2025-02-03")
    assert wh.table("bronze", "crm_cust_info").first()["cst_firstname"] == " x " and wh.table("bronze", "crm_prd_info").first()["prd_nm"] == '"n"'
    assert [c for c in pipeline.bronze_tables(wh)["erp_loc_info"].columns] == ["loc_cid", "loc_country"]


def test_readers_see_one_whole_load(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    publish_set(wh, "silver", 1, {"a": spark.range(3), "b": spark.range(5)})
    reader = open_set(wh, "silver")
    with pytest.raises(Exception, match="stopped"):
        publish_set(wh, "silver", 2, {"a": spark.range(7), "b": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))})
    assert open_set(wh, "silver").load_no == 1
    publish_set(wh, "silver", 3, {"a": spark.range(8), "b": spark.range(9)})
    assert {t: df.count() for t, df in reader.tables.items()} == {"a": 3, "b": 5}
    assert {t: df.count() for t, df in open_set(wh, "silver").tables.items()} == {"a": 8, "b": 9}


def test_profiles_remember_distinct_values_without_other_measures(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (3, "b"), (None, "b")], "n int, t string")
    profile = loads.profile_columns(rows, "made_up")
    assert sorted(tuple(r) for r in profile.collect()) == [("made_up", "n", 4, 3, 2, "1", "3"), ("made_up", "t", 4, 3, 2, None, None)]
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("gid" in line and "max(" in line for line in plan.splitlines())
