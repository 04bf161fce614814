"""Word and shingle hashes of whole Arrow batches, computed on UTF-8 bytes.

Words are runs of ASCII letters and digits and of non-ASCII characters,
compared without regard to ASCII case. Hashing works on slices cut between
words, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_SLICE = 1 << 19
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_BYTES = np.arange(256)
IS_WORD = ((_BYTES >= 0x80) | ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 65) & (_BYTES < 91))
           | ((_BYTES >= 97) & (_BYTES < 123)))
_LOWER = np.where((_BYTES >= 65) & (_BYTES < 91), _BYTES + 32, _BYTES)
_BYTE_CODE = mix(_LOWER.astype(np.uint64) + _U(1))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = mix(np.arange(1, SHINGLE_WORDS + 1).astype(np.uint64)) | _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SLICE + 1), _powers(_BASE_INVERSE, _SLICE + 1)


def text_key(text: Column) -> Column:
    """A key that tells apart rows sharing a document id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the n + 1 offsets between texts."""
    raw, offsets = utf8(texts)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = IS_WORD[raw]
    change = inside[1:] != inside[:-1]
    begins = change & inside[1:]
    ends = change & inside[:-1]
    cuts = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]  # two texts touch here
    begins[cuts] = True
    ends[cuts] = True
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    out = np.empty(len(first), dtype=np.uint64)
    i = 0
    while i < len(first):
        at = first[i]
        j = max(i + 1, int(np.searchsorted(last, at + _SLICE, side="right")))
        n = int(last[j - 1] - at)
        up, down = (_UP, _DOWN) if n <= _SLICE else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[raw[at:at + n]] * up[:n], out=sums[1:])
        a, b = first[i:j] - at, last[i:j] - at
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out), np.searchsorted(first, offsets)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, in order, and the offsets between
    texts. A text of one to four words is one shingle; one without words has none."""
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    made = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    sums = np.zeros(len(words), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += padded[k:k + len(words)] * _POSITION[k]
    for d in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[offsets[d]:offsets[d + 1]]
        sums[offsets[d]] = (own * _POSITION[:len(own)]).sum(dtype=np.uint64) + _U(len(own))
    take = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], made)
    return mix(sums[take]), out_offsets


def run_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, up to four, and the text that each lies in.

    ``words`` and ``offsets`` come from ``word_hashes``. A run hashes like a whole text of these words.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(words)) + length <= offsets[1:][text])
    sums = np.full(len(starts), length, dtype=np.uint64)
    for k in range(length):
        sums += words[starts + k] * _POSITION[k]
    return mix(sums), text[starts]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.diff(utf8(batch.column(batch.schema.get_field_index(column)))[1])
        part = np.cumsum(lengths) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)
