"""A lasting record of loads, and a profile of what a load stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlayer.functions.dates import as_date
from starlayer.plans.pipeline import load_bronze, load_silver
from starlayer.schemas import EXTRACTS
from starlayer.sources.warehouse import LoadFailed, TableWrite, Warehouse

HISTORY_SCHEMA = ("run_id INT, dwh_load_date DATE, layer STRING, table_name STRING, status STRING, "
                  "row_count BIGINT, row_change BIGINT, seconds DOUBLE")


def load_history(warehouse: Warehouse) -> DataFrame:
    """One row per load run and table attempted, kept over all runs."""
    path = warehouse.path("bronze", "_load_history")
    # Appending no rows creates the table on first use and changes nothing after.
    warehouse.spark.createDataFrame([], HISTORY_SCHEMA).write.mode("append").parquet(path)
    return warehouse.spark.read.schema(HISTORY_SCHEMA).parquet(path)


def record_load(warehouse: Warehouse, run_id: int, load_date: dt.date, audit: list[TableWrite]) -> None:
    """Append the audit rows of one step of a run to the history.

    ``row_change`` is the growth since the latest earlier run that loaded the
    same table. Rows of earlier runs are never touched.
    """
    rows = [(run_id, load_date, a.layer, a.table_name, a.status, a.row_count, float(a.seconds)) for a in audit]
    new = warehouse.spark.createDataFrame(rows, "run_id INT, dwh_load_date DATE, layer STRING, table_name STRING, status STRING, "
                                                "row_count BIGINT, seconds DOUBLE")
    before = (load_history(warehouse).filter((F.col("status") == "ok") & (F.col("run_id") < run_id)).groupBy("layer", "table_name")
              .agg(F.max_by("row_count", "run_id").alias("before")))
    (new.join(before, ["layer", "table_name"], "left").withColumn("row_change", F.col("row_count") - F.col("before"))
     .select("run_id", "dwh_load_date", "layer", "table_name", "status", "row_count", "row_change", "seconds")
     .coalesce(1).write.mode("append").parquet(warehouse.path("bronze", "_load_history")))


def recorded_load(warehouse: Warehouse, landing: str, run_id: int, load_date: dt.date | str | None = None,
                  fmt: str = "parquet") -> None:
    """Load bronze and silver and keep a record of both, also when a table fails.

    The failed table is in the history before the error reaches the caller.
    """
    day = as_date(load_date)
    for step in (lambda: load_bronze(warehouse, landing, fmt, day), lambda: load_silver(warehouse, day)):
        try:
            audit = step()
        except LoadFailed as failure:
            record_load(warehouse, run_id, day, failure.audit)
            raise
        record_load(warehouse, run_id, day, audit)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, filled values, distinct values, and the smallest and
    largest value as text (NULL for text columns).

    Distinct values are counted apart from the rest: next to them, every value
    that a task remembers would carry the other measures of all columns.
    """
    measures, distinct = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        ends = [F.lit(None).cast("string")] * 2 if isinstance(field.dataType, StringType) else [F.min(c).cast("string"), F.max(c).cast("string")]
        measures += [F.count(c).alias(f"filled{i}"), ends[0].alias(f"min{i}"), ends[1].alias(f"max{i}")]
        distinct.append(F.count_distinct(c).alias(f"distinct{i}"))
    one = df.agg(F.count(F.lit(1)).alias("rows"), *measures).crossJoin(df.agg(*distinct))
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"filled{i}").alias("filled"),
                        F.col(f"distinct{i}").alias("distinct_values"), F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value"))
               for i, f in enumerate(df.schema.fields)]
    return one.select(F.lit(table).alias("table_name"), F.explode(F.array(*columns)).alias("c")).select("table_name", "c.*")


def load_csv_extracts(warehouse: Warehouse, landing: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Replace the six bronze tables from comma-separated files and profile every stored column.

    A value that does not fit its column's type fails the load.
    """
    load_bronze(warehouse, landing, "csv", load_date)
    profiles = [profile_columns(warehouse.table("bronze", t), t) for t in EXTRACTS]
    out = profiles[0]
    for more in profiles[1:]:
        out = out.unionByName(more)
    return out
