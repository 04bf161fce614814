"""Benchmark decontamination: short test items found inside long documents.

Containment of a short item in a long document is invisible to a MinHash
of the whole document, so items are put into classes by size, and for each
class documents are cut into overlapping windows of matching size: blocks
of as many shingles as the largest item of the class, taken two by two.
An item then lies in one window and makes up a fifth of it or more. Any
shared minimum makes the item a candidate, which is verified by exact
containment of its shingles in the whole document. An item of under five words
has no shingle; it is looked up among all runs of as many words.

Items are taken in blocks of bounded size, each sent to all workers and
held against all documents, so no document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import SHINGLE_WORDS, by_bytes, run_hashes, shingle_hashes, word_hashes

MINIMA = 40  # a candidate with a fifth of its window is missed with probability 0.8 ** 40
BLOCK_ITEMS = 20_000
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)


def _ranks(shingles: np.ndarray, k: int) -> np.ndarray:
    return ((shingles * _SEEDS[k]) >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, items: list[tuple]):
        hashes, offsets = shingle_hashes(pa.array([text for _, text in items], pa.string()))
        self.ids = [i for i, _ in items]
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        words = np.diff(word_hashes(pa.array([text for _, text in items], pa.string()))[1])
        self.short = {}
        for n in range(1, SHINGLE_WORDS):
            members = np.flatnonzero(words == n)
            if len(members):
                order = members[np.argsort(hashes[offsets[members]], kind="stable")]
                self.short[n] = hashes[offsets[order]], order
        runs = np.where(words >= SHINGLE_WORDS, np.diff(offsets), 0)
        self.classes = []
        for size in sorted({1 << max(0, int(n) - 1).bit_length() for n in runs if n}):
            members = [i for i, n in enumerate(runs) if n and size // 2 < n <= size]
            tables = []
            for k in range(MINIMA):
                minima = np.array([_ranks(self.sets[i], k).min() for i in members], np.uint32)
                order = np.argsort(minima, kind="stable")
                seen = np.zeros(1 << 16, dtype=bool)
                seen[minima & 0xFFFF] = True
                tables.append((minima[order], np.array(members)[order], seen))
            self.classes.append((size, tables))

    def short_matches(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """``(document, item, 1.0)`` for the items of under five words whose words stand in a document one after another."""
        found: set[tuple[int, int]] = set()
        words, offsets = word_hashes(texts) if self.short else (None, None)
        for n, (known, items) in self.short.items():
            runs, docs = run_hashes(words, offsets, n)
            first, last = np.searchsorted(known, runs), np.searchsorted(known, runs, side="right")
            for at in np.flatnonzero(last > first):
                found.update((int(docs[at]), int(i)) for i in items[first[at]:last[at]])
        return [(d, i, 1.0) for d, i in sorted(found)]

    def matches(self, shingles: np.ndarray, offsets: np.ndarray, threshold: float) -> list[tuple[int, int, float]]:
        """``(document, item, containment)`` at or above the threshold."""
        counts = np.diff(offsets)
        filled = np.flatnonzero(counts)
        if not len(filled):
            return []
        candidates: set[tuple[int, int]] = set()
        blocks = []
        for size, tables in self.classes:
            per_doc = -(-counts[filled] // size)
            owner = np.repeat(filled, per_doc)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            blocks.append((owner, offsets[owner] + nth * size, np.append(owner[1:] == owner[:-1], False), tables))
        for k in range(MINIMA):
            ranks = _ranks(shingles, k)
            for owner, starts, has_next, tables in blocks:
                low = np.minimum.reduceat(ranks, starts)
                low = np.where(has_next, np.minimum(low, np.append(low[1:], low[-1])), low)
                minima, members, seen = tables[k]
                for w in np.flatnonzero(seen[low & 0xFFFF]):
                    a, b = np.searchsorted(minima, low[w]), np.searchsorted(minima, low[w], side="right")
                    candidates.update((int(owner[w]), int(i)) for i in members[a:b])
        found, last, own = [], -1, None
        for d, i in sorted(candidates):
            if d != last:
                last, own = d, np.unique(shingles[offsets[d]:offsets[d + 1]])
            part = np.isin(self.sets[i], own, assume_unique=True).mean()
            if part >= threshold:
                found.append((d, i, float(part)))
        return found


def find_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      threshold: float = 0.8) -> DataFrame:
    """``id, text_key, item_id, containment``: one row per document row and
    benchmark item whose five-word shingles it holds to ``threshold`` or more.

    ``text_key`` is ``texts.text_key`` of the document. NULL texts and texts
    without words match nothing. An item of under five words matches where all
    of them stand one after another. Repeated document rows and items repeat their matches.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    bench = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    id_type, item_type = source.schema["id"].dataType, bench.schema["item_id"].dataType
    schema = f"id {id_type.simpleString()}, text_key long, item_id {item_type.simpleString()}, containment double"

    def against(block: list[tuple]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in by_bytes(batches, "text"):
                found = index.matches(*shingle_hashes(batch.column(2)), threshold) + index.short_matches(batch.column(2))
                rows = pa.array([d for d, _, _ in found], pa.int64())
                item_ids = pa.array([index.ids[i] for _, i, _ in found], shared_type)
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), item_ids,
                                       pa.array([c for _, _, c in found], pa.float64())],
                                      names=["id", "text_key", "item_id", "containment"])

        return source.mapInArrow(match, schema)

    from pyspark.sql.pandas.types import to_arrow_type
    shared_type = to_arrow_type(item_type)
    blocks, block = [], []
    for row in bench.toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            blocks.append(against(block))
            block = []
    blocks.append(against(block))
    return reduce(DataFrame.unionAll, blocks).withColumnRenamed("id", id_col)
