"""Document quality with hierarchical empirical Bayes.

A classifier on the form of a text (repetition, capitals, symbols, word
lengths) gives evidence per document. Hosts and the paths below them have
a quality of their own, estimated from their documents and shrunk towards
the level above, so a site with few documents follows the corpus and a
site with many stands for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.linear import fit_logistic
from starlayer.llm.texts import IS_WORD, mix, utf8, word_hashes

TRAINING_ROWS = 20_000
SHRINKAGE = 20.0
_B = np.arange(256)
_CLASSES = [(_B >= 65) & (_B < 91), (_B >= 48) & (_B < 58), ~IS_WORD & (_B > 32), _B == ord("|"), _B <= 32]


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, from its bytes and word hashes."""
    raw, offsets = utf8(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(c[raw])])[offsets]) / size for c in _CLASSES]
    words, at = word_hashes(texts)
    n = np.diff(at)
    owner = np.repeat(np.arange(len(n)), n)
    first = np.unique(mix(words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    distinct = np.bincount(owner[first], minlength=len(n)) / np.maximum(n, 1)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    repeated = np.bincount(owner[again], minlength=len(n)) / np.maximum(n, 1)
    length = np.log1p(n)
    x = np.column_stack([*shares, distinct, repeated, length, size / np.maximum(n, 1) / 10, distinct * length])
    return np.column_stack([x, np.sqrt(x[:, :4]), x ** 2])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the document classifier from at most about ``max_rows``
    labelled rows, chosen by a hash of their id."""
    chosen = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("y"))
    share = min(1.0, max_rows / max(1, chosen.count()))
    chosen = chosen.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(features(texts)), pa.list_(pa.float64()))

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(chosen, "_id")
            .select(describe("_text").alias("x"), "y").collect())
    x = np.array([r["x"] for r in rows] or features(pa.array(["", ""])))
    return fit_logistic(x, np.array([r["y"] for r in rows] or [0.0, 1.0]), penalty=0.01)


def score_quality(docs: DataFrame, weights: np.ndarray, host_col: str, path_col: str, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``id, host, path, evidence, host_quality, path_quality, quality, kept`` for every row.

    A NULL text is empty; rows with a NULL host or path form a site of their
    own. Repeated rows give repeated results and count each time.
    """
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(np.clip(features(texts) @ weights[:-1] + weights[-1], -8, 8))

    scored = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                         F.col(path_col).cast("string").alias("path"),
                         evidence(F.col(text_col).cast("string")).alias("evidence")).checkpoint()
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = scored.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count(F.lit(1)).alias("n"))
    total = scored.agg(((F.sum(good) + 1) / (F.count(F.lit(1)) + 2)).alias("p")).first()["p"] or 0.5
    hosts = paths.groupBy("host").agg(((F.sum("good") + SHRINKAGE * total) / (F.sum("n") + SHRINKAGE)).alias("host_quality"))
    sites = (paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
             .select(F.col("p.host").alias("_host"), F.col("path").alias("_path"), "host_quality",
                     ((F.col("good") + SHRINKAGE * F.col("host_quality")) / (F.col("n") + SHRINKAGE)).alias("path_quality")))
    logit = F.col("evidence") + _logit(F.col("path_quality")) - float(np.log(total / (1 - total)))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("quality", 1 / (1 + F.exp(-logit)))
            .select(F.col("id").alias(id_col), "host", "path", "evidence", "host_quality", "path_quality", "quality",
                    (F.col("quality") >= threshold).alias("kept")))
