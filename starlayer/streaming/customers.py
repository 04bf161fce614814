"""Streaming upsert of customer records into silver customers.

Each micro-batch is merged into the table with the same newest-record
rule as the batch cleansing, so arrival order and batch boundaries do not
change the final table, and an older record arriving late never replaces
a newer one. A replayed micro-batch merges to the same rows, which makes
restarts from the checkpoint safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans.merges import BUCKET, bucketed, upsert_customers
from starlayer.plans.silver import customer_records
from starlayer.schemas import bronze_schema
from starlayer.sources.warehouse import Warehouse
from starlayer.streaming.sales import _run, read_landing


def ensure_customer_table(warehouse: Warehouse, layer: str = "silver", table: str = "crm_cust_info") -> None:
    """Create the silver customer table empty if it does not exist yet."""
    spark = warehouse.spark
    warehouse.create_layers((layer,))
    # Appending no rows creates the table folder when absent and changes nothing otherwise.
    empty = bucketed(customer_records(spark.createDataFrame([], bronze_schema("crm_cust_info"))), table, warehouse)
    empty.write.mode("append").partitionBy(BUCKET).parquet(warehouse.path(layer, table))


def stream_customers(warehouse: Warehouse, landing: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Upsert every landed customer record into silver customers; returns the table."""
    spark: SparkSession = warehouse.spark
    ensure_customer_table(warehouse)
    records = read_landing(spark, landing, "crm_cust_info", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_customers(warehouse, batch)

    query = (records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    schema = bucketed(customer_records(spark.createDataFrame([], bronze_schema("crm_cust_info"))),
                      "crm_cust_info", warehouse).schema
    return warehouse.table("silver", "crm_cust_info", schema=schema).drop(BUCKET)
