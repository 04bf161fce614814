"""Hard negatives: for an anchor and a positive, the closest vectors of another label in a window below the positive.

Vectors are stored as Parquet blocks in the order of a Hilbert curve, so that
a block holds neighbours of one label. Each block has a zone map, the smallest
and largest value per dimension. Interval arithmetic on these values bounds
every inner product with the block, and an anchor reads only the blocks whose
bounds reach its windows. All scores are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import fresh_dir

SCALE = 256
BLOCK = 32  # vectors in a block; a block is one row, small enough for Arrow batches of any number of rows
CURVE_DIMENSIONS, CURVE_BITS = 16, 4
GROUPS, GROUP = 16, 1024  # anchors share their reading of blocks in this many groups at least, of this size at most
LARGEST = 1 << 26
_FLOOR, _CEILING = -(1 << 62), 1 << 62


def hilbert_order(vectors: np.ndarray) -> np.ndarray:
    """Place of each vector on a Hilbert curve through its first dimensions.

    Coordinates are read from the highest bit down. Where a bit is set, the
    lower bits of the first coordinate are mirrored, else they change places
    with those of the coordinate at hand; the Gray code of what remains is the place.
    """
    sides = np.clip((vectors[:, :CURVE_DIMENSIONS] + SCALE // 2) * (1 << CURVE_BITS) // SCALE, 0, (1 << CURVE_BITS) - 1).astype(np.int64)
    for level in range(CURVE_BITS - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(sides.shape[1]):
            mirrored = sides[:, i] >> level & 1 == 1
            swap = np.where(mirrored, 0, (sides[:, 0] ^ sides[:, i]) & below)
            sides[:, 0] ^= np.where(mirrored, below, swap)
            sides[:, i] ^= swap
    place, parity = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    for level in range(CURVE_BITS - 1, -1, -1):
        for i in range(sides.shape[1]):
            parity ^= sides[:, i] >> level & 1
            place = place << 1 | parity
    return place


def matrix(packed: list[bytes], rows: int) -> np.ndarray:
    """Whole numbers stored by ``pack``, one row per vector."""
    return np.frombuffer(b"".join(packed), np.int32).reshape(rows, -1)


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product that each vector can have with a vector of each block."""
    up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
    slack = 1 + 1e-9 * (np.abs(vectors).astype(float) @ np.maximum(np.abs(low), np.abs(high)).T.astype(float))
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; whole numbers below 2^53 are exact as doubles, which multiply faster."""
    limit = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if limit < 1 << 53 else a.astype(np.int64) @ b.T.astype(np.int64)


class Search:
    """The first ``k`` rows of each window: its anchor's vector, the score limits, and whether the label must be the same."""

    def __init__(self, anchors: list[dict], k: int, same_label: bool):
        self.k, self.same = k, same_label
        self.vectors = matrix([a["vector"] for a in anchors], len(anchors))
        self.owner = np.array([i for i, a in enumerate(anchors) for _ in a["low"]], dtype=int)
        self.low = np.array([x for a in anchors for x in a["low"]], np.int64)
        self.high = np.array([x for a in anchors for x in a["high"]], np.int64)
        self.labels = np.array([a["label"] for a in anchors], np.int64)[self.owner]
        self.ids = np.array([a["id"] for a in anchors], np.int64)[self.owner]
        self.forget()
        if same_label:  # the anchors are vectors of the table too and show how high the limit is at least
            self.read(np.array([a["id"] for a in anchors], np.int64), np.array([a["label"] for a in anchors], np.int64), self.vectors)
            self.low = np.maximum(self.low, self.scores[:, -1])
            self.forget()

    def forget(self) -> None:
        self.scores = np.full((len(self.owner), self.k), _FLOOR)
        self.found = np.full((len(self.owner), self.k), _CEILING)

    def needs(self, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which blocks can hold a row for any window, as far as is known."""
        least, most = bounds(self.vectors, low, high)
        floor = np.maximum(self.low, self.scores[:, -1])
        fits = (most[self.owner] >= floor[:, None]) & (least[self.owner] <= self.high[:, None])
        return (fits & ((self.labels[:, None] == labels) == self.same)).any(axis=0)

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Keep the first rows of each window so far; higher scores come first, then smaller ids."""
        scores = products(self.vectors, vectors)[self.owner]
        fits = ((scores >= np.maximum(self.low, self.scores[:, -1])[:, None]) & (scores <= self.high[:, None])
                & ((self.labels[:, None] == labels) == self.same) & ~(self.same & (self.ids[:, None] == ids)))
        hit = np.flatnonzero(fits.any(axis=1))
        all_scores = np.hstack([self.scores[hit], np.where(fits[hit], scores[hit], _FLOOR)])
        all_ids = np.hstack([self.found[hit], np.where(fits[hit], ids, _CEILING)])
        first = np.lexsort((all_ids, -all_scores))[:, :self.k]
        self.scores[hit], self.found[hit] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _write(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, place, vector``: components times ``SCALE``, rounded down and packed, in the rows that can take part."""
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double") * SCALE)
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0)
              & F.forall(parts, lambda x: F.coalesce((x > -LARGEST) & (x < LARGEST), F.lit(False))))
    rows = vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), parts.alias("parts"))
    width = rows.agg(F.coalesce(F.max(F.size("parts")), F.lit(0))).first()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(2)
            table = np.zeros((len(parts), width), np.int32)
            table[np.arange(width) < np.diff(parts.offsets.to_numpy())[:, None]] = np.floor(parts.flatten().to_numpy())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(hilbert_order(table)), pa.array([r.tobytes() for r in table], pa.binary())],
                                  names=["id", "label", "place", "vector"])

    return rows.mapInArrow(pack, "id long, label long, place long, vector binary")


def store_blocks(rows: DataFrame) -> DataFrame:
    """``block, label, low, high, ids, vectors``: neighbours of one label and their zone map. Repeated rows count once."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = (row for row, _ in groupby(_rows(batches)))
        for label, run in groupby(distinct, key=lambda r: r["label"]):
            for some in batched(run, BLOCK):
                vectors = matrix([r["vector"] for r in some], len(some))
                parts = vectors.min(axis=0), vectors.max(axis=0), np.array([r["id"] for r in some], np.int64), vectors
                yield pa.record_batch([pa.array([label]), *(pa.array([p.tobytes()]) for p in parts)], names=["label", "low", "high", "ids", "vectors"])

    blocks = rows.orderBy("label", "place", "id", "vector").mapInArrow(pack, "label long, low binary, high binary, ids binary, vectors binary")
    return _write(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def search_blocks(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The anchors with ``ids`` and ``scores``: for each of their windows the first ``k`` rows.

    Every group of anchors first sees all zone maps, which name the blocks that
    it has to read, and then these blocks.
    """
    def visit(zones: DataFrame, work: Callable, schema: str) -> DataFrame:
        both = anchors.withColumn("block", F.lit(-1).cast("long")).unionByName(zones, allowMissingColumns=True)
        return both.repartition("group").sortWithinPartitions("group", "block").mapInArrow(work, schema)

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], Search, Iterator[tuple]]]:
        for _, rows in groupby(_rows(batches), key=lambda r: r["group"]):
            kinds = groupby(rows, key=lambda r: r["block"] < 0)
            own = list(next(kinds)[1])
            yield own, Search(own, k, same_label), batched((row for _, rest in kinds for row in rest), 128)

    def needed(search: Search, some: tuple[dict, ...]) -> np.ndarray:
        low, high = (matrix([b[side] for b in some], len(some)) for side in ("low_zone", "high_zone"))
        return search.needs(np.array([b["zone_label"] for b in some]), low, high)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, search, zones in by_group(batches):
            for some in zones:
                blocks = [b["block"] for b, wanted in zip(some, needed(search, some)) if wanted]
                yield pa.record_batch([pa.array([own[0]["group"]] * len(blocks), pa.int32()), pa.array(blocks, pa.int64())], names=["group", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, search, stored in by_group(batches):
            for some in stored:
                some = [b for b, wanted in zip(some, needed(search, some)) if wanted]
                if some:
                    ids = [np.frombuffer(b["block_ids"], np.int64) for b in some]
                    labels = np.repeat([b["zone_label"] for b in some], [len(i) for i in ids])
                    search.read(np.concatenate(ids), labels, matrix([b["vectors"] for b in some], len(labels)))
            windows = iter([(i[i < _CEILING].tolist(), s[i < _CEILING].tolist()) for i, s in zip(search.found, search.scores)])
            for row in own:
                found = [next(windows) for _ in row["low"]]
                result = row | {"ids": [i for i, _ in found], "scores": [s for _, s in found]}
                yield pa.RecordBatch.from_pylist([result], result_schema)

    lists = pa.list_(pa.int64())
    result_schema = pa.schema([("group", pa.int32()), ("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()), ("positives", lists),
                               ("low", lists), ("high", lists), ("ids", pa.list_(lists)), ("scores", pa.list_(lists))])
    groups = F.array(*[F.lit(r[0]) for r in anchors.select("group").distinct().collect()]).cast("array<int>")
    stored = blocks.select("block", F.col("label").alias("zone_label"), F.col("low").alias("low_zone"), F.col("high").alias("high_zone"),
                           F.col("ids").alias("block_ids"), "vectors")
    chosen = visit(stored.drop("block_ids", "vectors").withColumn("group", F.explode(groups)), choose, "group int, block long")
    return visit(stored.join(chosen, "block"), read, ANCHOR + ", ids array<array<long>>, scores array<array<long>>")


ANCHOR = "group int, id long, label long, vector binary, positives array<long>, low array<long>, high array<long>"


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors, rows that meet ``anchor``.

    A score is the inner product with the anchor; higher scores come first,
    then smaller ids. The positives are an anchor's first rows of its own
    label. Each gets the first rows of other labels that score at least ``least``
    percent of it and no more than it. Rows with a NULL id, a NULL or empty
    vector, or a component that is NULL, not finite or beyond ``LARGEST`` / ``SCALE`` take no
    part. Short vectors are filled up with zeros. Repeated rows count once; rows
    that differ but share an id are not each other's positives.
    """
    marked = vectors.withColumn(id_col, F.when(anchor, F.col(id_col)))
    rows = _write(whole_vectors(vectors, id_col, vector_col, label_col), "vectors")
    chosen = whole_vectors(marked, id_col, vector_col, label_col).distinct()
    count = chosen.count()
    nothing = F.array().cast("array<long>")
    anchors = _write(chosen.repartitionByRange(max(GROUPS, -(-count // GROUP)), "label", "place", "id")
                     .select(F.spark_partition_id().alias("group"), "id", "label", "vector", nothing.alias("positives"),
                             F.array(F.lit(_FLOOR)).alias("low"), F.array(F.lit(_CEILING)).alias("high")), "anchors")
    blocks = store_blocks(rows)
    first = search_blocks(anchors, blocks, positives, same_label=True)
    # A positive below zero has an empty window, as the least share of it lies above it.
    low = F.transform(F.col("scores")[0], lambda s: F.call_function("div", s * least + 99, F.lit(100)))
    windows = _write(first.filter(F.size(F.col("ids")[0]) > 0)
                     .select("group", "id", "label", "vector", F.col("ids")[0].alias("positives"), low.alias("low"), F.col("scores")[0].alias("high")), "windows")
    found = search_blocks(windows, blocks, negatives, same_label=False)
    return (found.select(F.col("id").alias("anchor_id"), F.explode(F.arrays_zip("positives", "high", "ids", "scores")).alias("p"))
            .select("anchor_id", "p.*").select("anchor_id", F.col("positives").alias("positive_id"), F.col("high").alias("positive_score"),
                                               F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "n"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("n.ids").alias("negative_id"),
                    "positive_score", F.col("n.scores").alias("negative_score")))
