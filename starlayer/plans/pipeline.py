"""Warehouse loads: extracts to bronze, silver, gold, reports and checks.

Each step reads the tables of the previous layer from the warehouse and
replaces its own tables in full, so any step can be rerun and a rerun
after a failure starts cleanly from the extracts. Every step returns one
audit row per table it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.dates import as_date
from starlayer.plans import analytics, quality, reports, silver, star
from starlayer.plans.merges import silver_layout
from starlayer.schemas import EXTRACTS, bronze_schema
from starlayer.session import fresh_dir
from starlayer.sources.extracts import read_source
from starlayer.sources.warehouse import TableWrite, Warehouse, refresh_tables, stamp_load

GOLD_RELATIONS = ("dim_customers", "dim_products", "fact_sales")
REPORT_TABLES = ("report_customers", "report_products", "churn_indicators", "top_bottom_products",
                 "product_share", "seasonal_sales")
SUMMARY_TABLE = "run_quality_checks"

AUDIT_SCHEMA = "layer STRING, table_name STRING, status STRING, row_count BIGINT, seconds DOUBLE, error STRING"


def batch_total(audit: list[TableWrite]) -> TableWrite:
    """One summary row for a whole load: rows and seconds over every table,
    status ``ok`` only when every table loaded."""
    ok = all(a.status == "ok" for a in audit)
    rows = sum(a.row_count or 0 for a in audit)
    return TableWrite("batch", "total", "ok" if ok else "failed", rows, sum(a.seconds for a in audit))


def audit_frame(spark: SparkSession, audit: list[TableWrite], with_total: bool = False) -> DataFrame:
    """The audit rows of a load as a DataFrame (one row per table written),
    optionally followed by the batch total."""
    entries = audit + [batch_total(audit)] if with_total else audit
    rows = [(a.layer, a.table_name, a.status, a.row_count, float(a.seconds), a.error) for a in entries]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def load_bronze(warehouse: Warehouse, landing: str, fmt: str = "parquet",
                load_date: dt.date | str | None = None) -> list[TableWrite]:
    """Create the layer namespaces and load the six extracts as typed bronze tables.

    CRM extracts load first, then ERP. Nothing is trimmed or deduplicated. Every
    row is stamped with the load date in ``dwh_load_date``.
    """
    warehouse.create_layers()
    day = as_date(load_date)
    frames = {t: partial(lambda table: stamp_load(read_source(warehouse.spark, landing, table, fmt), day), t) for t in EXTRACTS}
    return refresh_tables(warehouse, "bronze", frames)


def bronze_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The bronze tables with the columns of their extracts, without the load stamp."""
    return {t: warehouse.table("bronze", t).select(bronze_schema(t).names) for t in EXTRACTS}


def load_silver(warehouse: Warehouse, as_of: dt.date | str | None = None,
                price_as_written: bool = False) -> list[TableWrite]:
    """Rebuild the six silver tables from bronze.

    Customers and sales are stored in partitions by their merge key so later
    upserts rewrite only the partitions they touch.
    """
    bronze = bronze_tables(warehouse)
    frames, partitioning = silver_layout(silver.build_silver(bronze, as_of, price_as_written), warehouse)
    return refresh_tables(warehouse, "silver", frames, partitioning=partitioning)


def build_star_schema(warehouse: Warehouse) -> list[TableWrite]:
    """Publish dimensions, then the fact built from the published dimensions.

    Reading the written dimensions back guarantees that the fact carries
    exactly the surrogate keys that readers of the dimensions see.
    """
    s = warehouse.tables("silver", EXTRACTS)
    customers, products = star.build_dimensions(s)
    audit = refresh_tables(warehouse, "gold", {"dim_customers": customers, "dim_products": products},
                           concurrent=True)
    fact = star.fact_sales(s["crm_sales_details"], warehouse.table("gold", "dim_products"),
                           warehouse.table("gold", "dim_customers"))
    return audit + refresh_tables(warehouse, "gold", {"fact_sales": fact})


def refresh_reports(warehouse: Warehouse, as_of: dt.date | str | None = None,
                    inactive_months: int = 12, top_n: int = 5) -> list[TableWrite]:
    """Materialise the customer and product reports and the dashboard tables."""
    g = warehouse.tables("gold", GOLD_RELATIONS)
    audit = refresh_tables(warehouse, "gold", {
        "report_customers": reports.report_customers(g["fact_sales"], g["dim_customers"], as_of, written=True),
        "report_products": reports.report_products(g["fact_sales"], g["dim_products"], as_of, written=True),
    }, concurrent=True)
    customer_report = warehouse.table("gold", "report_customers")
    product_report = warehouse.table("gold", "report_products")
    return audit + refresh_tables(warehouse, "gold", {
        "churn_indicators": analytics.churn_indicators(customer_report, inactive_months),
        "top_bottom_products": analytics.top_bottom_products(product_report, top_n),
        "product_share": analytics.product_share(product_report),
        "seasonal_sales": analytics.seasonal_sales(g["fact_sales"]),
    }, concurrent=True)


def run_quality_checks(warehouse: Warehouse, as_of: dt.date | str | None = None) -> list[TableWrite]:
    """Run every check, write each check's violating rows and a summary table.

    The summary (check name, inspected table, violations, passed) is built
    from the written check tables, whose row counts are already known.
    """
    bronze = bronze_tables(warehouse)
    s = warehouse.tables("silver", EXTRACTS)
    g = warehouse.tables("gold", GOLD_RELATIONS)
    stars = star.Star(g["dim_customers"], g["dim_products"], g["fact_sales"])
    checks = quality.quality_checks(bronze, s, stars, as_of)
    audit = refresh_tables(warehouse, "quality", {name: rows for name, _, rows in checks}, concurrent=True)
    counts = {a.table_name: a.row_count for a in audit}
    summary_rows = [(name, table, counts[name], counts[name] == 0) for name, table, _ in checks]
    summary = warehouse.spark.createDataFrame(
        summary_rows, "check_name STRING, table_name STRING, violations BIGINT, passed BOOLEAN")
    return audit + refresh_tables(warehouse, "quality", {SUMMARY_TABLE: summary})


def refresh_warehouse(warehouse: Warehouse, landing: str, as_of: dt.date | str | None = None,
                      fmt: str = "parquet") -> list[TableWrite]:
    """The whole warehouse from the extracts: bronze, silver, gold, reports, checks.

    Every step is a full refresh, so after a failure the next run simply
    starts again from the extracts and ends with the same tables.
    """
    audit = load_bronze(warehouse, landing, fmt, as_of)
    audit += load_silver(warehouse, as_of)
    audit += build_star_schema(warehouse)
    audit += refresh_reports(warehouse, as_of)
    audit += run_quality_checks(warehouse, as_of)
    return audit


# Jobs over a landing folder; each writes a new warehouse below the shared folder.

def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, "warehouse"))


def _table_counts(spark: SparkSession, audit: list[TableWrite], name: str = "table_name") -> DataFrame:
    return audit_frame(spark, audit).select(F.col("table_name").alias(name), "row_count", "status", "seconds")


def load_bronze_job(spark: SparkSession, landing: str) -> DataFrame:
    """Bronze load audit: table_name, row_count, status (and seconds)."""
    return _table_counts(spark, load_bronze(_warehouse(spark), landing))


def load_silver_job(spark: SparkSession, landing: str) -> DataFrame:
    """Silver load audit, after loading bronze from the extracts."""
    wh = _warehouse(spark)
    load_bronze(wh, landing)
    return _table_counts(spark, load_silver(wh))


def build_star_schema_job(spark: SparkSession, landing: str) -> DataFrame:
    """Row counts of the published gold relations."""
    wh = _warehouse(spark)
    load_bronze(wh, landing)
    load_silver(wh)
    audit = build_star_schema(wh)
    return audit_frame(spark, audit).select(F.col("table_name").alias("relation"), "row_count")


def refresh_reports_job(spark: SparkSession, landing: str) -> DataFrame:
    """Row counts of the report and dashboard tables."""
    wh = _warehouse(spark)
    load_bronze(wh, landing)
    load_silver(wh)
    build_star_schema(wh)
    return audit_frame(spark, refresh_reports(wh)).select("table_name", "row_count")


def run_quality_checks_job(spark: SparkSession, landing: str) -> DataFrame:
    """The quality summary: one row per check."""
    wh = _warehouse(spark)
    load_bronze(wh, landing)
    load_silver(wh)
    build_star_schema(wh)
    run_quality_checks(wh)
    return wh.table("quality", SUMMARY_TABLE)


def refresh_warehouse_job(spark: SparkSession, landing: str) -> DataFrame:
    """Every table the full refresh wrote: layer, table_name, row_count."""
    audit = refresh_warehouse(_warehouse(spark), landing)
    return audit_frame(spark, audit).select("layer", "table_name", "row_count")
