"""Exact duplicates through an extendible-hash index on shared files.

Index entries (normalised text, its SHA-256, length and id) are written to
the shared folder once. A directory over the leading bits of the hash
doubles where a bucket holds too many entries, so buckets stay of even
size. The entries of a bucket are chained by hash and compared byte by
byte; copies are counted before they are shuffled, so a text that fills a
third of the corpus arrives as one row per task. Spark functions only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import fresh_dir

MAX_DEPTH = 12
BUCKET_ENTRIES = 100_000
NO_ID, PER_LENGTH = Decimal(1 << 63), Decimal(10 ** 20)


def directory(counts: dict[int, int], capacity: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of each of the ``2 ** max_depth`` hash prefixes.

    Every bucket over ``capacity`` is split by one more bit of the hash until
    it fits or the bits are used up; a bucket is named by its first prefix.
    """
    sums = [0]
    for p in range(1 << max_depth):
        sums.append(sums[-1] + counts.get(p, 0))
    buckets, open_ranges = [0] * (1 << max_depth), [(0, 1 << max_depth)]
    while open_ranges:
        a, b = open_ranges.pop()
        if b - a > 1 and sums[b] - sums[a] > capacity:
            open_ranges += [(a, (a + b) // 2), ((a + b) // 2, b)]
        else:
            buckets[a:b] = [a] * (b - a)
    return buckets


def normalised(text: Column) -> Column:
    """The text without white space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256, bucket`` for every row.

    Of equal texts the row with the most code points stays, then the
    smallest id (NULL ids last). Ids are whole numbers. Rows that repeat the
    id that stays are copies of it and all marked as kept.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "text-index")
    (docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("body"),
                 F.coalesce(F.char_length(text_col), F.lit(0)).alias("length"))
     .withColumn("hash", F.sha2("body", 256))
     .write.option("compression", "zstd").parquet(path))
    entries = spark.read.parquet(path).withColumn("prefix", F.conv(F.substring("hash", 1, 3), 16, 10).cast("int"))
    counts = {r["prefix"]: r["count"] for r in entries.groupBy("prefix").count().collect()}
    bucket = F.get(F.array(*map(F.lit, directory(counts))), F.col("prefix"))

    # One number orders rows by length, then by smallest id; NO_ID stands for a NULL id.
    place = F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(NO_ID))
    rank = (F.col("length").cast("decimal(12,0)") * F.lit(PER_LENGTH) - place).cast("decimal(38,0)")
    groups = (entries.groupBy("hash", "body").agg(F.max(rank).alias("rank"), F.count(F.lit(1)).alias("group_size"),
                                                  F.max("length").alias("longest"))
              .select("hash", "group_size",
                      (F.col("longest").cast("decimal(12,0)") * F.lit(PER_LENGTH) - F.col("rank"))
                      .cast("decimal(20,0)").alias("place")))
    keep = F.when(F.col("place") < F.lit(NO_ID), F.col("place").cast("long"))
    return (entries.select("id", "hash", "prefix").join(groups, "hash")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"), "group_size",
                    F.col("id").eqNullSafe(keep).alias("kept"), F.col("hash").alias("text_sha256"), bucket.alias("bucket")))
