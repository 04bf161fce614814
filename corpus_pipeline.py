"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept and returns
documents again; the last one returns their token ids. Between stages the
documents are written to the shared folder, so a lost executor or a rerun
of a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import contamination, lines, near, tokens, toxicity
from starlayer.llm.queries import HELD_OUT, TOXIC_FROM, read
from starlayer.llm.texts import text_key
from starlayer.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the model learns from the labelled tables."""
    model = toxicity.fit_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), ~F.expr(HELD_OUT))
    scored = toxicity.score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that others repeat; documents left without any visible character go."""
    cut = lines.drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    changed = (F.col("row").withField("text", F.col("kept_text"))
               .withField("n_chars", F.char_length("kept_text").cast("long")))
    visible = F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")
    return (cut.filter((F.col("n_dropped") == 0) | visible)
            .select(F.when(F.col("n_dropped") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    gone = near.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = (contamination.find_contaminated(docs, read(spark, sf_dir, "benchmark"))
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (text_key(docs["text"]) == leaks["_key"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and a digest of the text they decode to."""
    return tokens.encode_texts(docs, outputs=("token_ids", "n_tokens", "decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
