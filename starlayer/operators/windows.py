"""Reusable window comparisons over already-aggregated rows.

Each takes a DataFrame with one row per group and period (a year, a month,
a product name) and adds the comparison columns. Windows are partitioned
by the entity, so no window ever holds more than one entity's periods;
the grand total of a share is a scalar subquery computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.bands import sign_label
from starlayer.functions.numbers import share_label, tdiv


def running_total(df: DataFrame, by: list[str], order: str, value: str, name: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` within each ``by`` group (restarting per group)."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(name, F.sum(value).over(w).cast("long"))


def running_average(df: DataFrame, by: list[str], order: str, value: str, name: str) -> DataFrame:
    """Truncated integer mean of ``value`` so far, in ``order`` within each ``by`` group."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(name, tdiv(F.sum(value).over(w), F.count(value).over(w)))


def compare_to_average(df: DataFrame, by: list[str], value: str, avg: str, diff: str, label: str,
                       labels: tuple[str, str, str] = ("Above Avg", "Below Avg", "Avg")) -> DataFrame:
    """The group's truncated mean of ``value``, the difference from it, and a sign label."""
    w = Window.partitionBy(*by)
    out = df.withColumn(avg, tdiv(F.sum(value).over(w), F.count(value).over(w)))
    out = out.withColumn(diff, F.col(value) - F.col(avg))
    return out.withColumn(label, sign_label(diff, *labels))


def compare_to_previous(df: DataFrame, by: list[str], order: str, value: str, previous: str, diff: str,
                        label: str | None = None,
                        labels: tuple[str, str, str] = ("Increase", "Decrease", "No Change")) -> DataFrame:
    """The previous row's ``value`` in ``order`` (gaps skipped), the difference,
    and optionally a sign label; the first row compares with NULL."""
    w = Window.partitionBy(*by).orderBy(order)
    out = df.withColumn(previous, F.lag(value).over(w))
    out = out.withColumn(diff, F.col(value) - F.col(previous))
    return out.withColumn(label, sign_label(diff, *labels)) if label else out


def grand_total(df: DataFrame, value: str) -> Column:
    """The sum of ``value`` over all rows, as a scalar subquery: computed once
    and read by every row, with no join and no single-partition window."""
    return df.agg(F.sum(value).cast("long")).scalar()


def share_of_total(df: DataFrame, value: str, label: str, total: str | None = None) -> DataFrame:
    """Each row's share of the grand total of ``value`` as a percentage label,
    optionally with the total itself as a column."""
    with_total = df.withColumn("_total", grand_total(df, value))
    extra: list[Column] = [F.col("_total").alias(total)] if total else []
    return with_total.select(*df.columns, *extra, share_label(F.col(value), F.col("_total")).alias(label))
