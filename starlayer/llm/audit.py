"""How quality filters overlap: what each one removes in every order of use.

Documents are reduced to the combination of filters that they fail. There are
32 combinations per part of the corpus, so every order of the five filters is
evaluated on a small table, however many documents there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import text_key

SPACE = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"  # E: the text already occurs under a smaller document id


def filter_bits(letters: Column) -> Column:
    """The set of filters named in a string, one bit each from A on."""
    return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def failure_conditions(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, as conditions that a failing text meets.

    A: fewer than 100 words. B: under 80 % of the words are different ones.
    C: more than 10 % capital letters. D: holds a sign of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals.cast("long") > 10 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``doc_id, key, text`` whose text also occurs under a smaller ``doc_id``.

    Only texts whose key occurs twice are compared. Each row looks for one
    witness, the first document of its text, so a text with very many copies
    costs each of them a single comparison.
    """
    repeated = (docs.groupBy("key").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
                .filter("_first < _last").select("key"))
    suspects = docs.join(repeated, "key", "left_semi")
    witness = suspects.groupBy(F.col("key").alias("_key"), F.col("text").alias("_text")).agg(F.min("doc_id").alias("_id"))
    same = (F.col("key") == F.col("_key")) & (F.col("text") == F.col("_text")) & (F.col("_id") < F.col("doc_id"))
    return suspects.join(witness, same, "left_semi")


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``doc_id, part, bits, rows``: the filters that each document fails, one bit per filter from A on.

    A NULL text is empty, a NULL part the empty string. ``rows`` counts rows
    that agree on id, text and part. A row without an id is never a later copy.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    texts = texts.withColumn("key", text_key(F.col("text")))
    conditions = failure_conditions(F.col("text"))
    own = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions.values())), F.lit(0))
    found = texts.select("doc_id", "key", "part", own.alias("bits"), F.lit(1).alias("rows"))
    copies = later_copies(texts).select("doc_id", "key", "part", F.lit(1 << len(conditions)).alias("bits"), F.lit(0).alias("rows"))
    return (found.union(copies).groupBy("doc_id", "key", "part")
            .agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows")).drop("key"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter removes.

    ``docs`` holds ``doc_id, text, lang`` and ``labels`` holds ``doc_id,
    quality, toxic``; other columns are ignored. A document with several
    labels counts as good or toxic if one of them says so. Repeated rows all
    count. Without documents the result is empty.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                             F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failures(docs)
    combinations = (failed.join(marks, F.col("doc_id") == F.col("_id"), "left")
                    .groupBy("part", "bits", F.coalesce("good", F.lit(False)).alias("good"),
                             F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.sum("rows").alias("n")))
    orders = F.lit(",".join("".join(order) for order in permutations(FILTERS)))
    steps = (combinations.withColumn("filter_order", F.explode(F.split(orders, ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    rows = steps.withColumns({"own": filter_bits(F.expr("substring(filter_order, step, 1)")),
                              "earlier": filter_bits(F.expr("substring(filter_order, 1, step - 1)"))})
    fails = F.col("bits").bitwiseAND(F.col("own")) != 0
    gone = F.col("bits").bitwiseAND(F.col("earlier")) != 0
    removed = fails & ~gone

    def total(condition: Column, value: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    # Of the orders, a document that fails k filters falls to each of them equally often.
    share = F.col("n") * F.expr("120 div greatest(bit_count(bits), 1)")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("bits") == F.col("own")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), total(fails, share).alias("shapley"))
