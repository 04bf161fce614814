"""Conforming projections: select and rename to business names in one step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: dict[str, str | Column], *extra: str | Column) -> DataFrame:
    """Select ``output name -> source column or expression`` in mapping order,
    followed by any ``extra`` columns unchanged. Everything else is dropped."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()]
    return df.select(*cols, *extra)
