"""License scan by diagonal voting.

All two-word grams of a text are joined with the grams of known license
phrases and notices. A match votes for the diagonal "place in the text
minus place in the template"; votes on a diagonal, or on neighbouring ones
where words were added or lost, make up a span, which is verified by its
share of the template. The templates are a short fixed list, so they are
broadcast and only matches are shuffled. Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.texts import text_key

# Phrases that must stand word by word, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# More phrases and the opening words of common notices; a notice may differ a little.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "you may not use this file except in compliance with the license": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl-notice",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = "\n"  # stands after the last word of every text, and no word can equal it
NEIGHBOURS = 3
COVERAGE = 0.7


def _template_grams(spark) -> DataFrame:
    rows = [(-1, "", 0, 1, False, END, None)]
    for t, (phrase, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = phrase.split()
        rows += [(t, label, i, len(words) - 1, t < len(PHRASES), a, b) for i, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "template int, label string, at int, grams int, base boolean, a string, b string")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: ``id, n_words, n_base, first_word, last_word,
    base_labels, labels, score, spans``.

    Word places count from 0; ``spans`` lists label, first word and share of
    the template of each verified span, base phrases included. A NULL text
    is empty; repeated rows give repeated results.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), SEPARATORS), "")
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"),
                        F.concat(words, F.array(F.lit(END))).alias("words"))
    # Each pair travels without the rest of its text, so that the work grows with the length of the text.
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("a"), F.get("words", i + 1).alias("b")))
    places = texts.select("id", "key", F.posexplode(pairs).alias("place", "pair")).select("id", "key", "place", "pair.*")
    places = places.withColumn("gram", F.xxhash64("a", "b"))
    templates = _template_grams(docs.sparkSession).select(
        F.xxhash64("a", "b").alias("gram"), F.col("a").alias("ta"), F.col("b").alias("tb"), "template", "label", "at", "grams", "base")
    found = (places.join(F.broadcast(templates), "gram").filter((F.col("a") == F.col("ta")) & F.col("b").eqNullSafe(F.col("tb"))))
    votes = (found.groupBy("id", "key", "template", "label", "grams", "base", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("seen")))

    # Diagonals of one template in one text, in order; a gap starts a new span.
    row = Window.partitionBy("id", "key", "template").orderBy("diagonal")
    apart = F.when(F.col("base") | (F.col("template") < 0), True).otherwise(
        F.coalesce(F.col("diagonal") - F.lag("diagonal").over(row) > NEIGHBOURS, F.lit(True)))
    spans = (votes.withColumn("apart", apart)
             .withColumn("span", F.sum(F.col("apart").cast("int")).over(row))
             .groupBy("id", "key", "template", "label", "grams", "base", "span")
             .agg(F.sum("votes").alias("votes"), F.bit_count(F.bit_or("seen")).alias("seen"), F.min("diagonal").alias("first")))

    is_end = F.col("template") < 0
    per_text = spans.groupBy("id", "key").agg(
        F.max(F.when(is_end, F.col("votes"))).alias("rows"), F.max(F.when(is_end, F.col("first"))).alias("n_words"),
        F.collect_list(F.when(~is_end, F.struct("first", "label", "base", "seen", "grams"))).alias("spans"))
    share = lambda s: s["seen"] / s["grams"]  # a pair of the template counts once, however often the span repeats it
    per_text = (per_text
                .withColumn("spans", F.array_sort(F.transform("spans", lambda s: F.struct(
                    s["first"].cast("long").alias("first"), s["label"].alias("label"), s["base"].alias("base"), share(s).alias("share")))))
                .withColumn("best", F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)))
                .withColumn("spans", F.filter("spans", lambda s: F.when(s["base"], s["share"] >= 1.0).otherwise(s["share"] >= COVERAGE)))
                .withColumn("base_at", F.transform(F.filter("spans", lambda s: s["base"]), lambda s: s["first"]))
                .withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return per_text.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), F.size("base_at").cast("long").alias("n_base"),
        F.array_min("base_at").alias("first_word"), F.array_max("base_at").alias("last_word"),
        labels(F.filter("spans", lambda s: s["base"])).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.col("best").alias("score"), "spans")
