"""Sets of tables that take effect together.

Each load writes its tables to a folder of its own. A log names the folders of
complete loads, and the last row of the log is what readers open. That row is
one small file, written after all tables, so a reader sees either the whole old
load or the whole new one. A load that fails leaves no row. Folders of earlier
loads stay, so whoever opened them can go on reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.sources.warehouse import Warehouse

LOG_SCHEMA = "load_no INT, folder STRING, tables ARRAY<STRING>"


@dataclass
class TableSet:
    """The tables of one load, as a reader opened them."""

    load_no: int
    tables: dict[str, DataFrame]


def _log_path(warehouse: Warehouse, layer: str) -> str:
    return warehouse.path(layer, "_loads")


def publish_set(warehouse: Warehouse, layer: str, load_no: int, frames: dict[str, DataFrame | Callable[[], DataFrame]]) -> None:
    """Write all tables of a load, then let them take effect at once.

    Loads are numbered upwards by their one writer. If a table fails, its
    error is raised and readers keep the load before.
    """
    folder = warehouse.path(layer, f"_load-{uuid.uuid4().hex}")
    for table, df in frames.items():
        (df() if callable(df) else df).write.mode("errorifexists").parquet(f"{folder}/{table}")
    row = warehouse.spark.createDataFrame([(load_no, folder, list(frames))], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_log_path(warehouse, layer))


def open_set(warehouse: Warehouse, layer: str) -> TableSet:
    """The tables of the latest complete load."""
    spark = warehouse.spark
    last = spark.read.schema(LOG_SCHEMA).parquet(_log_path(warehouse, layer)).orderBy(F.col("load_no").desc()).first()
    if last is None:
        raise LookupError(f"no complete load of {layer} yet")
    return TableSet(last["load_no"], {t: spark.read.parquet(f"{last['folder']}/{t}") for t in last["tables"]})
