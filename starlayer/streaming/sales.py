"""Streaming ingestion and monitoring of the sales extract.

The extract lands as files in a folder; each query reads that folder as a
file stream with the declared bronze schema, so a file that does not fit
fails the stream instead of being coerced. Progress lives in a checkpoint
folder: stopping a query and starting it again with the same checkpoint
neither loses nor repeats a file.

- ``ingest_sales``: cleans each line on its own and appends it to silver
  sales (file sink, exactly once).
- ``monthly_sales``: running totals per order month. State holds one row
  per calendar month, which grows with the date span, not with the data,
  so no watermark is needed and no late line is ever dropped.
- ``quality_counts``: running counts of lines breaking each sales rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plans.quality import raw_due_date_invalid, sales_equation_broken
from starlayer.plans.silver import clean_sales
from starlayer.schemas import bronze_schema

# Names of the rules counted by the quality monitor, in report order.
SALES_RULES = ("bad_order_date", "order_after_ship_or_due", "sales_equation", "raw_due_date")


def read_landing(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one extract's landing folder, with the declared schema."""
    reader = spark.readStream.schema(bronze_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_sales(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Append every landed sales line, cleaned, to silver sales; returns the table."""
    lines = clean_sales(read_landing(spark, landing, "crm_sales_details", files_per_batch))
    query = (lines.writeStream.format("parquet").option("path", silver_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(lines.schema).parquet(silver_path)


def _replace_with(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def monthly_sales(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Running monthly totals of cleaned sales; returns the latest totals."""
    lines = clean_sales(read_landing(spark, landing, "crm_sales_details", files_per_batch))
    totals = (lines.filter(F.col("sls_order_dt").isNotNull())
              .groupBy(F.year("sls_order_dt").alias("order_year"), F.month("sls_order_dt").alias("order_month"))
              .agg(F.sum("sls_sales").cast("long").alias("total_sales"),
                   F.sum("sls_quantity").cast("long").alias("total_quantity"),
                   F.count(F.lit(1)).alias("lines")))
    query = (totals.writeStream.outputMode("complete").foreachBatch(_replace_with(result_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(result_path)


def quality_counts(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Running violation counts per sales rule; every rule has a row, 0 if clean."""
    raw = read_landing(spark, landing, "crm_sales_details", files_per_batch)
    lines = clean_sales(raw, carry=(raw_due_date_invalid("sls_due_dt").alias("_raw_due_bad"),))
    order = F.col("sls_order_dt")
    flags = {
        "bad_order_date": order.isNull(),
        "order_after_ship_or_due": (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")),
        "sales_equation": sales_equation_broken(),
        "raw_due_date": F.col("_raw_due_bad"),
    }
    counts = lines.agg(*[F.count_if(cond).alias(rule) for rule, cond in flags.items()])
    query = (counts.writeStream.outputMode("complete").foreachBatch(_replace_with(result_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    wide = spark.read.parquet(result_path)
    pairs = ", ".join(f"'{r}', {r}" for r in SALES_RULES)
    return wide.selectExpr(f"stack({len(SALES_RULES)}, {pairs}) AS (rule, violations)")
