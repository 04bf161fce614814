"""Warehouse storage: layered namespaces of Parquet tables.

A warehouse is a root folder on shared storage with one sub-folder per
layer (bronze, silver, gold, quality). Each table is a Parquet folder that
is also registered in the session catalog as ``<layer>.<table>``, so SQL
users query it by name. A table stored in partitions is registered as a view
of its folder without the storage columns, so the name always shows what the
last upsert left. Every write is a full refresh: the table's
contents are replaced, so running a load twice leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold", "quality")


@dataclass
class TableWrite:
    """What one full refresh did: the audit row of a load."""

    layer: str
    table_name: str
    status: str
    row_count: int | None
    seconds: float
    error: str | None = None


class LoadFailed(RuntimeError):
    """A load stopped at a failing table; ``audit`` holds every table tried."""

    def __init__(self, message: str, audit: list[TableWrite]):
        super().__init__(message)
        self.audit = audit


class Warehouse:
    """Layered tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32, order_range: int = 10_000):
        self.spark = spark
        self.root = root.rstrip("/")
        # Customers are stored in this many buckets, sales in ranges of this
        # many order numbers. Both are part of the layout and must not change
        # between a full load and later upserts.
        self.buckets = buckets
        self.order_range = order_range

    def create_layers(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create the layer namespaces if absent; existing ones are left alone."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Replace a table's contents with ``df``; returns the rows written.

        Rows are counted while they are written (an observed metric), so the
        count costs no second pass. ``partition_by`` lays the table out in
        one folder per value of that column.
        """
        obs = Observation(f"write_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
        if partition_by:
            writer.option("partitionOverwriteMode", "static").partitionBy(partition_by).save(self.path(layer, table))
            rows = int(obs.get["rows"])
            self._publish(layer, table, df, rows)
            return rows
        writer.option("path", self.path(layer, table)).saveAsTable(f"{layer}.{table}")
        return int(obs.get["rows"])

    def _publish(self, layer: str, table: str, df: DataFrame, rows: int) -> None:
        """Register a partitioned table by name, without its storage columns.

        The view lists the folder whenever it is read. A folder without rows
        has no files to take a schema from, so its view states the types.
        """
        fields = [f for f in df.schema.fields if not f.name.startswith("_")]
        if rows:
            body = f"SELECT {', '.join(f'`{f.name}`' for f in fields)} FROM parquet.`{self.path(layer, table)}`"
        else:
            typed = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            body = f"SELECT {typed} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {body}")

    def replace_partitions(self, layer: str, table: str, df: DataFrame, partition_by: str) -> int:
        """Replace only the partitions of a partitioned table that ``df`` has
        rows for; every other partition is left untouched. Returns rows written."""
        obs = Observation(f"merge_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).format("parquet").save(self.path(layer, table)))
        rows = int(obs.get["rows"])
        if rows:
            self._publish(layer, table, df, rows)
        return rows

    def table(self, layer: str, table: str, internal: bool = False, schema=None) -> DataFrame:
        """Read a table of this warehouse.

        Columns starting with ``_`` (such as a storage bucket) are layout,
        not content, and are left out unless ``internal`` is set. A given
        ``schema`` is used instead of reading it from the files.
        """
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        df = reader.parquet(self.path(layer, table))
        return df if internal else df.select([c for c in df.columns if not c.startswith("_")])

    def tables(self, layer: str, names) -> dict[str, DataFrame]:
        return {name: self.table(layer, name) for name in names}


def _write(warehouse: Warehouse, layer: str, table: str, df: DataFrame | Callable[[], DataFrame],
           partition_by: str | None = None) -> TableWrite:
    start = time.monotonic()
    try:
        rows = warehouse.replace(layer, table, df() if callable(df) else df, partition_by)
    except Exception as exc:
        return TableWrite(layer, table, "failed", None, time.monotonic() - start, str(exc)[:2000])
    return TableWrite(layer, table, "ok", rows, time.monotonic() - start)


def refresh_tables(warehouse: Warehouse, layer: str, frames: dict[str, DataFrame | Callable[[], DataFrame]],
                   concurrent: bool = False, partitioning: dict[str, str] | None = None) -> list[TableWrite]:
    """Full refresh of several tables, one audit row each, in the given order.

    In order (the default), the first failure is recorded with status
    ``failed``, the remaining tables are not touched, and ``LoadFailed`` is
    raised with the audit. With ``concurrent=True`` independent tables are
    written from several driver threads at once (their Spark jobs share
    the cluster); every table is attempted and any failure then raises.
    ``partitioning`` names the partition column of tables stored partitioned.
    A frame given as a function is made when its turn comes, so that a file
    that cannot even be opened is recorded as that table's failure.
    """
    partitioning = partitioning or {}
    if not concurrent:
        audit: list[TableWrite] = []
        for table, df in frames.items():
            audit.append(_write(warehouse, layer, table, df, partitioning.get(table)))
            if audit[-1].status != "ok":
                raise LoadFailed(f"{layer}.{table} failed to load", audit)
        return audit
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(frames)))) as pool:
        futures = [pool.submit(_write, warehouse, layer, t, df, partitioning.get(t)) for t, df in frames.items()]
        audit = [f.result() for f in futures]
    failed = [a.table_name for a in audit if a.status != "ok"]
    if failed:
        raise LoadFailed(f"{layer} tables failed to load: {', '.join(failed)}", audit)
    return audit


def stamp_load(df: DataFrame, loaded_on: dt.date) -> DataFrame:
    """Add the ``dwh_load_date`` metadata column, the same date for a whole load."""
    return df.withColumn("dwh_load_date", F.lit(loaded_on))
