"""Upserts of a batch into an existing table, expressed as DataFrame plans.

Plain Parquet tables have no MERGE statement, so an upsert computes the
merged table (anti-join plus union, or newest-per-key) and the caller
replaces the table with it. The merged rows are pinned by a reliable
checkpoint first, since a table cannot be overwritten while its own
files are still being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_groups(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Every group of ``key`` present in the batch is replaced by the batch's rows.

    Other groups are untouched. Existing rows with a NULL key are kept, and
    batch rows with a NULL key are appended (NULL matches no group).
    """
    sent = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    kept = existing.join(sent, key, "left_anti")
    return kept.unionByName(batch)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)
