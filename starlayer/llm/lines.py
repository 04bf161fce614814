"""Line dedup: long lines that stand in many documents are kept in one.

Hashes of lines are range-partitioned and sorted by hash, document and
place, so equal lines lie next to each other and a line that fills the
corpus is spread over many tasks. Each task walks its sorted hashes once
and settles every run of equal hashes that it sees whole; a run cut by a
partition's edge is settled from the sums of its parts. What leaves is one
compressed bitmap of kept lines per document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import text_key
from starlayer.session import fresh_dir

STRIPPED = " \t\n\v\f\r"
MIN_CHARS, MIN_DOCS = 40, 5
NO_ID = -(1 << 63)
_SORT = ["high", "low", "id", "key", "line"]


def line_hash(line: str, min_chars: int = MIN_CHARS) -> tuple[int, int] | None:
    """128 bits of the stripped line in ASCII lower case, or None for a short line."""
    if len(line) < min_chars or len(line := line.strip(STRIPPED)) < min_chars:
        return None
    digest = blake2b(line.encode().lower(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def _settle(table: pa.Table, min_docs: int) -> pa.Table:
    """Lines to drop (``open`` false) and all lines of the first and last run (``open`` true)."""
    cols = [table.column(c).to_numpy() for c in _SORT]
    high, low, ids = cols[:3]
    n = len(high)
    new_run = np.ones(n, dtype=bool)
    new_run[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new_doc = new_run.copy()
    new_doc[1:] |= ids[1:] != ids[:-1]
    run = np.cumsum(new_run) - 1
    docs = np.bincount(run[new_doc])
    last = np.append(np.flatnonzero(new_run)[1:], n) - 1  # ids ascend within a run
    edge = (run == 0) | (run == run[-1])
    drop = (docs[run] >= min_docs) & (ids != ids[last][run])
    take = np.flatnonzero(edge | drop)
    return table.take(pa.array(take)).append_column("open", pa.array(edge[take]))


def kept_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
               min_docs: int = MIN_DOCS) -> DataFrame:
    """``id, key, keep``: a compressed bitmap (one bit per line, 1 to keep) for
    each document that loses lines; ``key`` is ``texts.text_key`` of its text.

    A line of ``min_chars`` or more that stands in ``min_docs`` or more
    documents stays only in the document with the largest id. Ids are whole
    numbers; rows without an id count as one document before all others.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*h, i, k, n) for i, k, text in zip(*(c.to_pylist() for c in batch.columns))
                    for n, line in enumerate((text or "").split("\n")) if (h := line_hash(line, min_chars))]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=_SORT)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            yield from _settle(pa.Table.from_batches(own), min_docs).to_batches()

    schema = ", ".join(f"{c} long" for c in _SORT)
    lines = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_key(F.col(text_col)).alias("key"),
                        F.col(text_col).cast("string").alias("text")).mapInArrow(hashes, schema)
    settled = (lines.repartitionByRange(*_SORT).sortWithinPartitions(*_SORT)
               .mapInArrow(settle, schema + ", open boolean").checkpoint())
    # At most two runs per partition are open; their sums are small, their lines may be many.
    cut = settled.filter("open")
    sums = (cut.select("high", "low", "id").distinct().groupBy("high", "low")
            .agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last")).filter(F.col("docs") >= min_docs))
    dropped = (settled.filter("NOT open").select("id", "key", "line")
               .union(cut.join(sums, ["high", "low"]).filter("id != last").select("id", "key", "line")))

    @F.arrow_udf("binary")
    def bitmap(lists: pa.Array) -> pa.Array:
        out = []
        for lines in lists.to_pylist():
            keep = np.ones((max(lines) // 8 + 1) * 8, dtype=bool)
            keep[lines] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    # Written here, so that the tasks that cut the texts need no second Python worker for the bitmaps.
    path = fresh_dir(docs.sparkSession, "kept-lines")
    (dropped.groupBy("id", "key").agg(F.collect_list("line").alias("lines")).select("id", "key", bitmap("lines").alias("keep"))
     .write.parquet(path))
    return docs.sparkSession.read.schema("id long, key long, keep binary").parquet(path)


def apply_bitmap(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The kept text, its lines before dropping, and the number dropped."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_lines, n_dropped, kept_text`` added, one row per row.

    A NULL text is one empty line, and a text all of whose lines go is empty.
    Columns of ``docs`` that have these names are left out."""
    maps = kept_lines(docs, id_col, text_col)

    @F.arrow_udf("struct<text string, lines long, dropped long>")
    def cut(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        rows = [apply_bitmap(t, k) for t, k in zip(texts.to_pylist(), keeps.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                           pa.array([r[2] for r in rows], pa.int64())], ["text", "lines", "dropped"])

    cut = cut.asNondeterministic()  # else a filter on its results cuts every text once more
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       text_key(F.col(text_col)).alias("key"), F.col(text_col).cast("string").alias("text"))
    return (rows.join(maps, ["id", "key"], "left").select("row", cut("text", "keep").alias("cut"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")], F.col("cut.lines").alias("n_lines"), F.col("cut.dropped").alias("n_dropped"),
                    F.col("cut.text").alias("kept_text")))
