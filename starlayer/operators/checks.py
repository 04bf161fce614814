"""Generic data-quality operators. Each returns the violating rows, so an
empty result means the check passed; the rows themselves show what to fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import untrimmed


def key_violations(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values that are NULL or occur more than once, with their row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .filter((F.col(count_name) > 1) | F.col(key).isNull()))


def repeated_values(df: DataFrame, key: str, table_name: str, as_text: bool = False) -> DataFrame:
    """Non-NULL values of ``key`` found in more than one row, labelled with the table."""
    value = F.col(key).cast("string") if as_text else F.col(key)
    return (df.filter(F.col(key).isNotNull()).groupBy(value.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "duplicate_count"))


def untrimmed_values(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per row and column whose value has outer spaces."""
    parts = [df.filter(untrimmed(c)).select(F.lit(table_name).alias("table_name"),
                                             F.lit(c).alias("column_name"),
                                             F.col(c).cast("string").alias("value"))
             for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Distinct values of one column (NULL included), labelled for a profile."""
    return (df.select(F.col(column).cast("string").alias("value")).distinct()
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value"))
