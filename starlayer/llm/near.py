"""Near duplicates: weighted MinHash over TF-IDF shingles, verified exactly.

Each text becomes a weighted set of five-word shingles; a shingle weighs a
little more the fewer documents hold it, so texts meet less often over shared
boilerplate. Improved consistent weighted sampling draws samples that two
texts share with the probability of their weighted Jaccard similarity. Texts
that agree on a band of samples meet in a bucket, where their plain Jaccard
similarity is computed exactly and decides. Links form classes; copies of one
word sequence are a single node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import by_bytes, mix, shingle_hashes, text_key, word_hashes
from starlayer.session import fresh_dir, shared_dir

SIMILARITY = 0.8
# The rarest shingle weighs this much against the commonest. Two texts of plain similarity s thus have a
# weighted one of s / (s + (1 - s) * RAREST) or more, 0.76 for 0.8, however many near copies they have.
RAREST = 1.25
BANDS, ROWS = 11, 3  # two texts of weighted similarity 0.76 meet in a band with probability 0.998
TABLE_BITS = 18  # document frequencies are kept per hashed shingle, a table of fixed size
PART = 1000  # texts of a bucket that one task compares
_MASK = (1 << TABLE_BITS) - 1
_ROUNDING = 1e-9
_U = np.uint64
_RNG = np.random.default_rng(11)
_GAMMA = np.sort(_RNG.gamma(2, 1, 1 << 16)).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_SEEDS = _RNG.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | _U(1)


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit elements per text and their offsets. The n-th
    repetition of a shingle is an element of its own with the same low bits."""
    hashes, offsets = shingle_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    keys = np.sort((owner << _U(32)) | (hashes >> _U(32)))
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(first)
    nth = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    low = ((keys & _U(0xFFFFFFFF)) + (nth.astype(np.uint64) << _U(TABLE_BITS))) & _U(0xFFFFFFFF)
    keys = np.unique((keys & ~_U(0xFFFFFFFF)) | low)
    return (keys & _U(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys >> _U(32), np.arange(len(texts) + 1, dtype=np.uint64))


def shingle_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """Weight per hashed shingle, 1 to ``RAREST``, by its inverse document frequency over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(_MASK + 1, np.int64), 0
        for batch in by_bytes(batches, "text"):
            own, offsets = elements(batch.column(0))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            held += np.bincount(np.unique((owner << TABLE_BITS) | (own & _MASK)) & _MASK, minlength=_MASK + 1)
            n += batch.num_rows
        slots = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(slots, -1)), pa.array(np.append(held[slots], n))], names=["slot", "docs"])

    counts = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "slot long, docs long")
              .groupBy("slot").agg(F.sum("docs").alias("docs")).toArrow())
    slots, held = counts["slot"].to_numpy(), counts["docs"].to_numpy()
    total = int(held[slots < 0].sum())
    out = np.zeros(_MASK + 1)
    out[slots[slots >= 0]] = held[slots >= 0]
    return (1 + (RAREST - 1) * np.log((total + 2) / (out + 1)) / np.log(total + 2)).astype(np.float32)


def sample_bands(own: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per text and band; texts must have an element."""
    log_weight = np.log(weights[own & _MASK])
    wide = own.astype(np.uint64) + _U(1)
    bands = np.zeros((len(offsets) - 1, BANDS), dtype=np.uint64)
    for k, seed in enumerate(_SEEDS):
        h = mix(wide * seed)
        i, j = (h & _U(0xFFFF)).astype(np.int32), ((h >> _U(16)) & _U(0xFFFF)).astype(np.int32)
        r = _GAMMA[i]
        beta = (h >> _U(40)).astype(np.float32) / np.float32(1 << 24)
        t = np.floor(log_weight / r + beta)
        cost = np.exp(_LOG_GAMMA[j] - r * (t - beta + 1))
        sample = mix(wide + (t.astype(np.int64).astype(np.uint64) << _U(40))) & _U(0xFFFFFFFF)
        least = np.minimum.reduceat((cost.view(np.uint32).astype(np.uint64) << _U(32)) | sample, offsets[:-1])
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + (least & _U(0xFFFFFFFF)) + _U(k + 1))
    return bands


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two element sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


class Bucket:
    """Element sets of texts that meet, arranged so that one text is compared with all others at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, self.elements = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)

    def similar(self, i: int, threshold: float) -> np.ndarray:
        """Places of the texts whose Jaccard similarity with text ``i`` is ``threshold`` or more, itself included."""
        own = self.elements[self.starts[i]:self.starts[i] + self.sizes[i]]
        self.marked[own] = True
        both = np.add.reduceat(self.marked[self.elements], self.starts, dtype=np.int64)
        self.marked[own] = False
        return np.flatnonzero(both >= threshold * (self.sizes + self.sizes[i] - both) - _ROUNDING)


def link_bucket(bucket: list[tuple[int, np.ndarray]], threshold: float, classes: list[int] | None = None,
                moved: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links ``(node, node)`` that join all similar texts of a bucket, one for each two classes that meet.

    Texts outside the largest class are compared with all others until only
    members of that class are left. Two similar texts are thus always joined:
    one of them was compared, or both ended in the largest class. Near copies
    of one text need a single comparison. If some texts were ``moved`` here, only
    these are compared, and ``classes`` tells which texts other links join already.
    """
    nodes, held = [n for n, _ in bucket], Bucket([s for _, s in bucket])
    own = np.arange(len(nodes)) if classes is None else np.unique(classes, return_inverse=True)[1]
    waiting = np.ones(len(nodes), bool) if moved is None else np.array(moved)
    links = []
    while True:
        left = waiting & (own != np.bincount(own).argmax()) if moved is None else waiting
        if not left.any():
            return links
        i = int(left.argmax())
        waiting[i] = False
        near = held.similar(i, threshold)
        for c, at in zip(*np.unique(own[near], return_index=True)):
            if c != own[i]:
                links.append((nodes[i], nodes[near[at]]))
                own[own == c] = own[i]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 500)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def link_texts(places: DataFrame, sketches: DataFrame, threshold: float, part_size: int = PART) -> DataFrame:
    """Links ``a, b`` that join all similar texts of each bucket.

    ``places`` holds ``band, value, node``, where band and value name the
    bucket, and ``sketches`` the ``elements`` of each node, once or more. A bucket
    of more than ``part_size`` texts is dealt to several tasks, which all get its first
    text too, so that near copies of it are joined across them. Then only texts outside the largest class of such
    a bucket visit its other parts. The parts differ by band, so that most texts have met before.
    """
    bucket = ["band", "value"]
    part_of = [*bucket, "part"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            source = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
            for _, group in groupby(source, key=lambda r: r[:3]):
                nodes, sets, classes, moved = zip(*(r[3:] for r in group))
                texts = [(n, np.frombuffer(e, np.uint32)) for n, e in zip(nodes, sets)]
                if len(texts) > 1:
                    yield from link_bucket(texts, threshold, *((classes, moved) if moved[0] is not None else ()))
        return _batches(rows(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    def linked(dealt: DataFrame) -> DataFrame:
        """Look up the elements of ``band, value, part, node, class, moved`` and compare each part's texts."""
        sets = (sketches.join(dealt.select("node").distinct(), "node", "left_semi")
                .groupBy("node").agg(F.any_value("elements").alias("elements")))
        return (dealt.join(sets, "node").select(*part_of, "node", "elements", "class", "moved")
                .repartition(*part_of).sortWithinPartitions(*part_of, "node").mapInArrow(compare, "a long, b long").checkpoint())

    shared = (places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).filter("n > 1")
              .select(*bucket, "first", F.ceil(F.col("n") / part_size).cast("int").alias("parts")))
    dealt = (places.join(shared, bucket)
             .withColumn("part", F.pmod(F.xxhash64("node", "band"), F.col("parts")).cast("int")))
    large = shared.filter("parts > 1")
    firsts = large.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("node", F.col("first"))
    nothing = [F.lit(None).cast("long").alias("class"), F.lit(None).cast("boolean").alias("moved")]
    within = linked(dealt.select(*part_of, "node", *nothing).union(firsts.select(*part_of, "node", *nothing)).distinct())

    known = connected_components(within)
    texts = (dealt.filter("parts > 1").join(known, "node", "left")
             .select(*part_of, "parts", "node", F.coalesce("component", "node").alias("class")))
    sizes = texts.groupBy(*bucket, "class").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy(*bucket).agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count(F.lit(1)).alias("classes"))
    texts = texts.join(largest.filter("classes > 1").drop("classes"), bucket)
    visits = (texts.filter("class != largest").withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .filter("visited != part").select(*bucket, F.col("visited").alias("part"), "node", "class", F.lit(True).alias("moved")))
    across = linked(texts.select(*part_of, "node", "class", F.lit(False).alias("moved")).union(visits))
    # The classes found so far stand for the links within, so that later steps start from stars instead of chains.
    return known.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")).union(across)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node) for edges ``a, b``, by turning
    every neighbourhood into a star around its smallest node until nothing changes."""
    def star(e: DataFrame, larger: bool) -> DataFrame:
        both = e.union(e.select("b", "a")) if larger else e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = both.join(least, "a")
        if larger:
            return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(joined.select("a", F.col("m").alias("b"))).filter("a != b").distinct()

    state = None
    while True:
        edges = star(star(edges, True), False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """``id, class_id, class_size, kept`` for every row: texts joined by links of
    similarity ``threshold`` or more share the smallest id as class.

    Case and punctuation do not count. Texts without words, NULL ones
    included, only equal identical texts. Ids are whole numbers; the row
    with the smallest id stays, and rows repeating that id stay with it.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    table = spark.sparkContext.broadcast(shingle_weights(docs, text_col))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words, at = word_hashes(batch.column(2))
            place = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
            sums = np.concatenate([[_U(0)], np.cumsum(mix(words + mix(place.astype(np.uint64) + _U(1))), dtype=np.uint64)])
            nodes = np.where(np.diff(at) > 0, mix(sums[at[1:]] - sums[at[:-1]]).view(np.int64), batch.column(1).to_numpy())
            own, offsets = elements(batch.column(2))
            filled = np.flatnonzero(np.diff(offsets))
            bands = [[]] * batch.num_rows
            if len(filled):
                keys = sample_bands(own, np.append(offsets[filled], offsets[-1]), table.value).view(np.int64)
                for i, row in zip(filled, keys):
                    bands[i] = row
            sets = [own[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([batch.column(0), pa.array(nodes), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                                  names=["id", "node", "bands", "elements"])

    path = fresh_dir(spark, "sketches")
    (docs.select(F.col(id_col).cast("long").alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(sketch, "id long, node long, bands array<long>, elements binary").write.parquet(path))
    sketches = spark.read.parquet(path)

    places = sketches.select("node", F.posexplode("bands").alias("band", "value")).distinct()
    members = (sketches.select("id", "node").join(connected_components(link_texts(places, sketches, threshold)), "node", "left")
               .select("id", F.coalesce("component", "node").alias("component")))
    classes = members.groupBy("component").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return members.join(classes, "component").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
