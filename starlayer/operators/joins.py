"""Keyed joins between sales lines and dimensions.

Every join of the warehouse is a left outer equi-join: unmatched lines
stay, and a key matching several rows repeats the line once per match.
Dimensions grow with the data, so no side is broadcast unless its size was
checked; Spark broadcasts on its own only below its runtime size limit.
A hot key (one product holds a large share of all sales lines, and all
unknown or missing keys share one value) makes one shuffle partition far
larger than the rest; adaptive execution splits such a partition of the
sales side into several tasks, each joined with a copy of the matching
dimension rows. The join key is an expression over the key column alone,
so the scans below still read only the columns the query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_on(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Left outer join on ``left_key = right_key``; NULL never matches.

    Right rows whose key is NULL are dropped before the shuffle since they
    cannot match. The two key expressions are not kept in the output.
    """
    lhs = left.withColumn("_jk", left_key)
    rhs = right.withColumn("_jk", right_key).filter(F.col("_jk").isNotNull())
    return lhs.join(rhs, "_jk", "left").drop("_jk")


def as_of_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
               at: Column, valid_from: str, valid_until: str) -> DataFrame:
    """Left outer join of each row to the right row of the same key whose
    validity range holds ``at``: ``valid_from <= at`` and ``at < valid_until``
    (an open ``valid_until`` never ends).

    Planned as an equi-join on the key with the range as a join condition,
    so Spark shuffles (or broadcasts) on the key alone. With non-overlapping
    ranges per key, each left row matches at most one right row.
    """
    lhs = left.withColumns({"_jk": left_key, "_at": at})
    rhs = right.withColumn("_rk", right_key).filter(F.col("_rk").isNotNull())
    cond = ((lhs["_jk"] == rhs["_rk"]) & (rhs[valid_from] <= lhs["_at"])
            & (rhs[valid_until].isNull() | (lhs["_at"] < rhs[valid_until])))
    return lhs.join(rhs, cond, "left").drop("_jk", "_at", "_rk")
