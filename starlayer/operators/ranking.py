"""Window operators: newest row per key, rebuilt validity ranges, and
numbering in a global order that stays distributed.

Ties are always broken on every remaining column, so each operator gives
the same rows however the input is partitioned and however often a task
is retried. Rows that tie on every column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import fresh_dir, shared_dir


def _tiebreak(df: DataFrame, used: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in used]


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep the newest row per key by ``order``; a NULL ``order`` loses to any value.

    Planned as a per-key window with a group limit, so Spark drops older
    rows before and after the shuffle on the key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(),
                                          *_tiebreak(df, keys + [order]))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def next_in_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the next row of the same key in ascending
    ``value`` (NULL first), ties broken on all other columns; NULL on a key's
    last row. Rows with a NULL key form one group.

    Only the distinct values of a key pass through a window. Rows tied on a
    value are followed by one another, so each has that value as its next,
    except the last of them, which gets the next distinct value. Identical
    rows are counted before they are shuffled, and a key with very many rows
    is spread by its values.
    """
    cols = df.columns
    rest = F.struct(*[F.col(c) for c in cols if c not in (key, value)], F.lit(0).alias("_"))
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_rest", rest)
    w = Window.partitionBy("_key").orderBy(F.col("_value").asc_nulls_first())
    steps = (rows.groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")).agg(F.max("_rest").alias("_last"))
             .withColumn("_next", F.lead("_value").over(w)))
    joined = rows.join(steps, F.col(key).eqNullSafe(F.col("_key")) & F.col(value).eqNullSafe(F.col("_value")))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
            .withColumn(name, F.when(F.col("_rest").eqNullSafe(F.col("_last")) & (F.col("_copy") == F.col("_copies")),
                                     F.col("_next")).otherwise(F.col(value)))
            .select(*cols, name))


def rebuild_validity(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Set ``end`` to the day before the next version of the same key starts.

    Versions are ordered by start (NULL first); the last version stays open
    (NULL end). The previous value of ``end`` is ignored.
    """
    base = df.withColumn(end, F.lit(None).cast("date"))
    nxt = next_in_key(base, key, start, "_next_start")
    return nxt.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start").select(*df.columns)


def _sorted_partitions(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Range-partition and sort ``df`` on ``keys`` and write it once to the
    shared folder, with each row's partition (``_part``) and position in
    that partition (``_pos``) stored beside it.

    Storing both fixes every row's place for good: later reads may split
    or merge files freely, and a lost executor cannot move a row. Within a
    partition the order is total (all columns break ties), so a retried
    write task reproduces the same positions.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "sequence")
    mono = F.monotonically_increasing_id()
    (df.orderBy(*keys)
     .select("*", F.shiftright(mono, 33).cast("int").alias("_part"),
             mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def _partition_offsets(ranged: DataFrame, sums: dict[str, str]) -> list[list[int]]:
    """Per partition: rows (and value sums) in all partitions before it.

    One small row per partition reaches the driver, however large the
    data; the offsets then travel inside the plan as literal arrays.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.coalesce(F.sum(v), F.lit(0)).alias(o)
                                                 for o, v in sums.items()]
    per_part = {r["_part"]: [r["_rows"], *[r[o] for o in sums]]
                for r in ranged.groupBy("_part").agg(*aggs).collect()}
    width = 1 + len(sums)
    parts = max(per_part, default=-1) + 1
    totals, before = [0] * width, []
    for p in range(parts):
        before.append(list(totals))
        totals = [a + b for a, b in zip(totals, per_part.get(p, [0] * width))]
    return before


def global_sequence(df: DataFrame, order: list[str], name: str,
                    running: dict[str, str] | None = None) -> DataFrame:
    """Number rows 1..N in ascending ``order`` (NULL first) across the cluster.

    A plain ``row_number()`` over an unpartitioned window pulls every row
    into one task. Instead the rows are range-partitioned and sorted on the
    full sort key and written once with their partition and position; a
    row's number is the row count of all earlier partitions plus its
    position. Numbering is then a narrow projection, so reusing the
    numbered rows never shuffles or sorts again.

    ``running`` maps output names to value columns whose running sum, in
    the same order, is added alongside the number (one window per
    partition of the written rows).
    """
    running = running or {}
    shared_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order] + _tiebreak(df, order)
    ranged = _sorted_partitions(df, keys)
    before = _partition_offsets(ranged, running)

    def offset(i: int) -> Column:
        values = F.array(*[F.lit(b[i]).cast("long") for b in before])
        return F.element_at(values, F.col("_part") + 1)

    out = ranged.withColumn(name, offset(0) + F.col("_pos") + 1)
    if running:
        upto = (Window.partitionBy("_part").orderBy("_pos")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for i, (col_name, value) in enumerate(running.items(), start=1):
            out = out.withColumn(col_name, (F.coalesce(F.sum(value).over(upto), F.lit(0))
                                            + offset(i)).cast("long"))
    return out.drop("_part", "_pos")


def surrogate_key(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Dense keys 1..N in ascending ``order``; rows equal on ``order`` get
    consecutive keys. The key becomes the first column."""
    keyed = global_sequence(df, order, name)
    return keyed.select(name, *df.columns)
