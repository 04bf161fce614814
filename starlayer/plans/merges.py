"""Incremental upserts into silver tables.

Customer records merge by id, the newest record winning (the same rule as
the full cleansing, so a merged table equals a full rebuild). Sales lines
merge by order number: an order the batch re-sends replaces all of that
order's lines. Each batch carries an id, and a batch already recorded in
the table's merge log is skipped, so re-applying a batch changes nothing.
Sales lines also keep the id of their batch: a batch that stopped before it
was recorded replaces its own lines when it runs again.

Both tables are stored in partitions (an internal ``_bucket`` column):
customers by a hash of their id, sales by ranges of the order number, since
order numbers follow time and a batch mostly holds recent orders. An upsert
reads and overwrites only the partitions its batch touches, so its cost
follows the batch, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.merge import pin, replace_groups
from starlayer.plans.silver import clean_sales, customer_records, newest_customers
from starlayer.sources.warehouse import Warehouse

LOG_SCHEMA = "table_name STRING, batch_id STRING"
BUCKET = "_bucket"
BATCH = "_batch"
# Silver tables that take upserts.
MERGE_TABLES = ("crm_cust_info", "crm_sales_details")


def bucketed(df: DataFrame, table: str, warehouse: Warehouse, batch_id: str | None = None) -> DataFrame:
    """Add the storage columns of a table that takes upserts.

    Orders without a readable number have a partition of their own, which
    is written as several files when it is large.
    """
    if table == "crm_cust_info":
        return df.withColumn(BUCKET, F.pmod(F.xxhash64("cst_id"), F.lit(warehouse.buckets)).cast("int"))
    number = F.regexp_extract("sls_ord_num", "([0-9]+)$", 1).try_cast("long")
    order_range = F.call_function("div", number, F.lit(warehouse.order_range).cast("long"))
    return df.withColumns({BATCH: F.lit(batch_id).cast("string"), BUCKET: F.coalesce(order_range, F.lit(-1).cast("long"))})


def for_bucket_write(df: DataFrame) -> DataFrame:
    """Group rows by bucket before a partitioned write, so each bucket is
    written by few tasks (adaptive execution splits a large bucket and
    merges small ones) instead of every task writing a file per bucket."""
    return df.hint("rebalance", BUCKET)


def silver_layout(frames: dict[str, DataFrame], warehouse: Warehouse) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Silver frames as stored: merge tables get their storage columns.

    Returns the frames and the partition column of each bucketed table.
    """
    stored = {t: (for_bucket_write(bucketed(df, t, warehouse)) if t in MERGE_TABLES else df)
              for t, df in frames.items()}
    return stored, {t: BUCKET for t in MERGE_TABLES if t in frames}


def store_silver(warehouse: Warehouse, table: str, df: DataFrame, layer: str = "silver") -> int:
    """Full refresh of one silver merge table in its bucketed layout."""
    return warehouse.replace(layer, table, for_bucket_write(bucketed(df, table, warehouse)),
                             partition_by=BUCKET)


def _log_path(warehouse: Warehouse, layer: str) -> str:
    return warehouse.path(layer, "_merge_log")


def _already_applied(warehouse: Warehouse, layer: str, table: str, batch_id: str) -> bool:
    spark = warehouse.spark
    path = _log_path(warehouse, layer)
    # Appending no rows creates the log folder on first use and changes nothing after.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(path)
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    return log.filter((F.col("table_name") == table) & (F.col("batch_id") == batch_id)).limit(1).count() > 0


def _record(warehouse: Warehouse, layer: str, table: str, batch_id: str) -> None:
    row = warehouse.spark.createDataFrame([(table, batch_id)], LOG_SCHEMA)
    row.write.mode("append").parquet(_log_path(warehouse, layer))


def _touched(warehouse: Warehouse, layer: str, table: str, batch: DataFrame) -> DataFrame | None:
    """Existing rows of the partitions the batch touches, or None for an empty batch.

    The numbers of the touched partitions are listed first (never more than
    the table has), so the read prunes every other one.
    """
    touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
    if not touched:
        return None
    existing = warehouse.table(layer, table, internal=True, schema=batch.schema)
    return existing.filter(F.col(BUCKET).isin(touched))


def upsert_customers(warehouse: Warehouse, batch_raw: DataFrame, batch_id: str | None = None,
                     layer: str = "silver", table: str = "crm_cust_info") -> int:
    """Merge raw customer records into the silver customer table in place.

    Returns the number of rows rewritten (those of the touched buckets).
    """
    if batch_id is not None and _already_applied(warehouse, layer, table, batch_id):
        return 0
    records = bucketed(customer_records(batch_raw), table, warehouse)
    existing = _touched(warehouse, layer, table, records)
    rows = 0
    if existing is not None:
        merged = pin(newest_customers(existing.unionByName(records)))
        rows = warehouse.replace_partitions(layer, table, for_bucket_write(merged), BUCKET)
    if batch_id is not None:
        _record(warehouse, layer, table, batch_id)
    return rows


def upsert_orders(warehouse: Warehouse, batch_raw: DataFrame, batch_id: str,
                  layer: str = "silver", table: str = "crm_sales_details") -> int:
    """Merge raw sales lines into silver sales in place, by order number.

    Lines without an order number are appended. They match no order, so a
    batch that runs again after a stop finds those it left by ``batch_id``.
    Returns the number of rows rewritten (those of the touched partitions).
    """
    if _already_applied(warehouse, layer, table, batch_id):
        return 0
    lines = bucketed(clean_sales(batch_raw), table, warehouse, batch_id)
    existing = _touched(warehouse, layer, table, lines)
    rows = 0
    if existing is not None:
        others = existing.filter(~F.col(BATCH).eqNullSafe(F.lit(batch_id)))
        merged = pin(replace_groups(others, lines, "sls_ord_num"))
        rows = warehouse.replace_partitions(layer, table, for_bucket_write(merged), BUCKET)
    _record(warehouse, layer, table, batch_id)
    return rows
