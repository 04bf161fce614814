"""Toxicity scores by weak supervision.

Voters are words and word beginnings, from a short seed lexicon and those that
training labels show to mark toxic texts, and patterns: several words on one
beginning, shouting, stretched letters and disguised spelling. A generative label model estimates each
voter's accuracy and how voters depend on one another, and turns their
votes into a probability per text. A linear classifier trained on these
probabilities then scores every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.linear import fit_logistic, sigmoid
from starlayer.llm.texts import by_bytes

# Insults that vote from the start, as whole words.
SEEDS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown")
STEMS = (4, 5, 6)
# Patterns that vote from the start, whichever way the labels then show.
PATTERNS = {"!shouting": re.compile(r"[A-Z]{4,}"), "!stretched": re.compile(r"([a-z])\1\1"), "!disguised": re.compile(r"[A-Za-z][@$*013][A-Za-z]")}
TRAINING_ROWS = 20_000
WORDS = regex.compile(r"\p{L}+").findall


class Voters:
    """Finds which of the given terms a text holds.

    A term ending in a space is a whole word, one ending in ``+`` is a beginning that at least
    two different words of the text share, one with ``!`` in front is a pattern, and any other is a beginning.
    """

    def __init__(self, terms: tuple[str, ...]):
        self.index = {t: i for i, t in enumerate(terms)}
        self.short = {t[:4] for t in terms}
        self.patterns = [(t, PATTERNS[t]) for t in terms if t in PATTERNS]

    def hits(self, text: str) -> list[int]:
        """Places of the terms found, in order."""
        words = {w for w in set(WORDS(text.lower())) if (w + " ")[:4] in self.short}
        found = {t for t in _terms(words) if t in self.index} | {name for name, pattern in self.patterns if pattern.search(text)}
        return sorted(map(self.index.__getitem__, found))


@dataclass(frozen=True)
class ToxicityModel:
    """Voting terms (see ``Voters``) with their weights, and last the weight of a text without votes."""

    terms: tuple[str, ...]
    weights: np.ndarray

    def votes(self, text: str) -> np.ndarray:
        out = np.zeros(len(self.terms))
        out[Voters(self.terms).hits(text)] = 1.0
        return out


def _terms(words: set[str]) -> set[str]:
    stems = Counter(w[:n] for n in STEMS for w in words if len(w) > n)
    return {w + " " for w in words} | set(stems) | {s + "+" for s, n in stems.items() if n > 1}


def mine_terms(sample: DataFrame) -> list[str]:
    """All terms of the sample (``text, label``) that clearly favour toxic texts.

    A term must be 20 times as frequent in toxic texts as in clean ones, and so
    frequent there that among all terms of the sample less than one would get as far by chance. The bounded sample bounds the number of terms.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 1 << 20):
            seen: dict[str, list[int]] = {"": [0, 0]}  # the empty term counts the texts
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for t in _terms(set(WORDS((text or "").lower()))) | {""}:
                    seen.setdefault(t, [0, 0])[label] += 1
            yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array([c[0] for c in seen.values()], pa.int64()),
                                   pa.array([c[1] for c in seen.values()], pa.int64())], names=["term", "clean", "toxic"])

    counts = (sample.select("text", "label").mapInArrow(terms, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic >= 4 OR term = ''"))
    counts = counts.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy())).filter("term = '' OR toxic >= 20 * clean")
    rows = counts.orderBy(F.desc("toxic"), "term").collect()
    texts = next((r for r in rows if r["term"] == ""), None)
    if texts is None or not texts["toxic"]:
        return []
    rarity = math.log((texts["clean"] + texts["toxic"]) / texts["toxic"])
    return [r["term"] for r in rows if r["term"] and r["toxic"] * rarity > math.log(r["candidates"])]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic, from all votes together.

    Expectation-maximisation over class-conditional vote rates. The training
    label is one more voter, right in 19 of 20 cases. Voters that mostly
    repeat one another within the toxic class (correlated above one half)
    share a single voice.
    """
    marked = np.where(labels == 1, np.log(19), -np.log(19))
    p = sigmoid(marked)
    for _ in range(rounds):
        rate1 = (p @ votes + 0.5) / (p.sum() + 50)
        rate0 = ((1 - p) @ votes + 0.05) / ((1 - p).sum() + 50)
        rest = (votes - rate1) * np.sqrt(p)[:, None]
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        together = (rest.T @ rest) / np.outer(spread, spread)
        share = 1 / np.maximum(np.where(together > 0.5, together, 0).sum(0), 1)
        on, off = np.log(rate1 / rate0), np.log((1 - rate1) / (1 - rate0))
        p = sigmoid(marked + votes @ (share * (on - off)) + (share * off).sum())
    return p


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most about ``max_rows`` labelled documents that satisfy ``allowed``.

    Rows are chosen by a hash of their id, so that a rerun takes the same ones.
    Their ids are few enough to broadcast, so no text is shuffled.
    Without labelled rows the seed lexicon decides alone.
    """
    chosen = labels.filter(allowed & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, chosen.count()))
    chosen = chosen.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
              .select("text", "label"))
    terms = tuple(dict.fromkeys([s + " " for s in SEEDS] + [*PATTERNS] + mine_terms(sample)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for batch in by_bytes(batches, "text"):
            rows = [voters.hits(t or "") for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(rows, pa.list_(pa.int32())), batch.column(1)], names=["hits", "label"])

    rows = sample.mapInArrow(vote, "hits array<int>, label int").collect()
    votes = np.zeros((len(rows) + 2, len(terms)))
    for i, r in enumerate(rows):
        votes[i, r["hits"]] = 1.0
    votes[-1, :len(SEEDS)] = 1.0  # one text of seeds alone, and one without a vote
    known = np.array([r["label"] for r in rows] + [0, 1])
    return ToxicityModel(terms, fit_logistic(votes, label_model(votes, known), penalty=0.02))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity`` (0 to 1). Only the text decides;
    a NULL text is empty and gets the score of a text without votes."""
    voters, weights = Voters(model.terms), model.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [weights[voters.hits(text or "")].sum() + weights[-1]
               for at in range(0, len(texts), 500) for text in texts.slice(at, 500).to_pylist()]
        return pa.array(sigmoid(np.array(out, dtype=float)))

    return docs.withColumn("toxicity", score(F.col(text_col).cast("string")))
