"""Warehouse loads: CSV round trip, audit rows, failure handling, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from starlayer.plans import pipeline
from starlayer.schemas import EXTRACTS
from starlayer.sources.extracts import read_extract, read_source
from starlayer.sources.warehouse import LoadFailed, Warehouse


def _write_csv(df, path):
    (df.coalesce(1).write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quote", "\u0000").option("nullValue", "").option("emptyValue", "")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def test_csv_extract_round_trip_keeps_padding(spark, tmp_path):
    source = spark.createDataFrame([("A1", " padded ", "S"), ("A2", None, "m ")],
                                   "cid string, bdate string, gen string").select(
        "cid", F.lit(None).cast("date").alias("bdate"), F.col("bdate").alias("gen"))
    path = str(tmp_path / "erp_cust_info.csv")
    _write_csv(source, path)
    back = read_extract(spark, path, "erp_cust_info")
    assert as_bag(back.collect()) == as_bag(source.collect())


def test_malformed_extract_fails_the_load(spark, tmp_path, small):
    landing = tmp_path / "landing"
    for t in EXTRACTS:
        _write_csv(read_source(spark, small, t), str(landing / f"{t}.csv"))
    bad = landing / "crm_sales_details.csv"
    part = next(p for p in bad.iterdir() if p.name.endswith(".csv"))
    # Made-up corrupt line: a text value in an integer column.
    with part.open("a") as fh:
        fh.write("SO1,P,not-a-number,20200101,20200102,20200103,1,1,1\n")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(LoadFailed) as err:
        pipeline.load_bronze(wh, str(landing), fmt="csv")
    audit = err.value.audit
    assert [a.table_name for a in audit] == ["crm_cust_info", "crm_prd_info", "crm_sales_details"]
    assert [a.status for a in audit] == ["ok", "ok", "failed"]


def _blank_as_null(df):
    """A CSV extract stores an empty text field as NULL."""
    return df.select([F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
                      else F.col(f.name) for f in df.schema.fields])


def test_bronze_from_csv_equals_extracts(spark, tmp_path, small):
    landing = tmp_path / "landing"
    for t in EXTRACTS:
        _write_csv(read_source(spark, small, t), str(landing / f"{t}.csv"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    audit = pipeline.load_bronze(wh, str(landing), fmt="csv")
    for a in audit:
        assert a.status == "ok"
        assert a.row_count == read_source(spark, small, a.table_name).count()
        assert as_bag(pipeline.bronze_tables(wh)[a.table_name].collect()) == \
            as_bag(_blank_as_null(read_source(spark, small, a.table_name)).collect())


def test_refresh_twice_gives_identical_tables(spark, tmp_path, small):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    first = pipeline.refresh_warehouse(wh, small)
    snapshot = {(a.layer, a.table_name): as_bag(wh.table(a.layer, a.table_name).collect()) for a in first}
    second = pipeline.refresh_warehouse(wh, small)
    assert [(a.layer, a.table_name, a.row_count) for a in first] == \
        [(a.layer, a.table_name, a.row_count) for a in second]
    for a in second:
        assert as_bag(wh.table(a.layer, a.table_name).collect()) == snapshot[(a.layer, a.table_name)]
    assert spark.table("gold.fact_sales").count() == dict(((a.layer, a.table_name), a.row_count)
                                                           for a in second)[("gold", "fact_sales")]
    summary = {r["check_name"]: r for r in wh.table("quality", "run_quality_checks").collect()}
    assert len(summary) == 15
    for name, row in summary.items():
        assert row["violations"] == wh.table("quality", name).count()
        assert row["passed"] == (row["violations"] == 0)


def test_rerun_after_a_failed_refresh_equals_an_uninterrupted_run(spark, tmp_path, small):
    bad_landing = tmp_path / "bad"
    for t in EXTRACTS:
        _write_csv(read_source(spark, small, t), str(bad_landing / f"{t}.csv"))
    part = next(p for p in (bad_landing / "erp_cust_info.csv").iterdir() if p.name.endswith(".csv"))
    # Made-up corrupt line: a text value in the date column.
    with part.open("a") as fh:
        fh.write("CS1,not-a-date,F\n")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(LoadFailed):
        pipeline.refresh_warehouse(wh, str(bad_landing), fmt="csv")
    good_landing = tmp_path / "good"
    for t in EXTRACTS:
        _write_csv(read_source(spark, small, t), str(good_landing / f"{t}.csv"))
    rerun = pipeline.refresh_warehouse(wh, str(good_landing), fmt="csv")
    clean = Warehouse(spark, str(tmp_path / "clean"))
    fresh = pipeline.refresh_warehouse(clean, str(good_landing), fmt="csv")
    assert [(a.layer, a.table_name, a.row_count) for a in rerun] == \
        [(a.layer, a.table_name, a.row_count) for a in fresh]
    for a in fresh:
        assert as_bag(wh.table(a.layer, a.table_name).collect()) == \
            as_bag(clean.table(a.layer, a.table_name).collect()), a.table_name
