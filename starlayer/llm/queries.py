"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import audit, contamination, exact, language, licenses, lines, near, quality, secrets, tokens, toxicity

# SQL condition on the rows whose labels are kept for testing.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
TOXIC_FROM = 0.7


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(read(spark, root, "documents")).drop("spans")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near.near_duplicates(read(spark, root, "documents"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped per document, with a digest of the text that stays."""
    return lines.drop_repeated_lines(read(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return tokens.encode_texts(read(spark, root, "documents"), digests=True)


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document given its text, its source and the source's part in its language."""
    docs = read(spark, root, "documents")
    weights = quality.fit_quality(docs, read(spark, root, "labels"))
    return quality.score_quality(docs, weights, host_col="source", path_col="lang")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays."""
    return exact.exact_duplicates(read(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return tokens.count_tokens(read(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in each document."""
    return secrets.scan_secrets(read(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return contamination.find_contaminated(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("text_key")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the held-out third of the labels."""
    docs = read(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels"), ~F.expr(HELD_OUT))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document and of its spans, by a model that never saw a fifth of the documents."""
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0")
    docs = read(spark, root, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes in every order of the filters."""
    return audit.audit_filters(read(spark, root, "documents"), read(spark, root, "labels"))
