"""Byte-level BPE: token counts, and exact encoding and decoding.

A text may be cut before any white-space character that follows another
kind of character, or before the last white-space character of a run when
a word follows: the tokenizer never merges across such places. The pieces
between them repeat a lot, so each distinct piece is counted once per
worker and looked up afterwards. Encoding remembers the words of the
tokenizer's own split pattern in the same way.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import by_bytes, utf8

SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
BEFORE_SPACE = [c + " " for c in SPACES]
ANY_PIECES = re.compile(f"[{SPACES}]?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+").findall
CACHED_PIECES = 400_000
# An executor can have several workers, and each keeps what it remembers for as long as it lives.
CACHED_WORDS = 200_000
CACHED_CHARACTERS = 4_000_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition, by default ``byte_bpe_50k.json`` of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def pieces(text: str) -> list[str]:
    """Cut a text at safe places; where single spaces part all words, at these."""
    if text[-1:] == " " or any(c in text for c in BEFORE_SPACE):
        return ANY_PIECES(text)
    first, *rest = text.split(" ")
    return [first, *[" " + p for p in rest]] if first else [" " + p for p in rest]


class _Cache(dict):
    """Remembers what ``make`` gives for a word or a pair of tokens, as long as few and short ones were seen."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.characters = 0

    def __missing__(self, word):
        self[word] = value = self.make(word)
        self.characters += len(word) if isinstance(word, str) else 0
        return value

    def trim(self):
        if len(self) > CACHED_WORDS or self.characters > CACHED_CHARACTERS:
            self.clear()
            self.characters = 0


def split_special(text: str, special: list[str]) -> list[str]:
    """Ordinary text at even places, special strings at odd ones; the longest wins."""
    if not any(s in text for s in special):
        return [text]
    return re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text)


@lru_cache(maxsize=2)
def _lengths(definition: str):
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _count_batch(texts: list[str], definition: str, special: list[str]) -> list[int]:
    tokenizer, known = _lengths(definition)
    split = [[p for i, part in enumerate(split_special(t, special)) for p in ([part] if i % 2 else pieces(part))]
             for t in texts]
    new = list(set().union(*split).difference(known))
    for i in range(0, len(new), 20_000):
        part = new[i:i + 20_000]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    counts = [sum(map(known.__getitem__, pieces)) for pieces in split]
    if len(known) > CACHED_PIECES:
        known.clear()
    return counts


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024,
                 tokenizer_path: str | None = None) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for every row, repeated rows included.

    Only lengths leave the workers. Batches hold about equal bytes; long
    texts are cut at safe boundaries. A NULL text is empty and has no
    tokens. Special strings inside a text count as one token each.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = [t["content"] for t in json.loads(definition.value)["added_tokens"]]
        for batch in by_bytes(batches, "text", 1 << 20):
            texts = batch.column(1).fill_null("")
            n = _count_batch(texts.to_pylist(), definition.value, special)
            yield pa.record_batch([batch.column(0), pa.array(np.diff(utf8(texts)[1])), pa.array(n, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Exact BPE by backtracking over the longest vocabulary matches.

    An automaton finds the longest tokens of a word from left to right. They
    stand if each pair of neighbours is compatible: merging the two tokens'
    bytes gives just these two tokens. Otherwise the longest compatible token
    is taken at each place. When none fits, the place is marked dead and the
    token before it gives way to a shorter one, so each place is left at most
    once for each of its matches. Decoding joins slices of one byte table.
    """

    def __init__(self, definition: str):
        import regex
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = {t: i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        table = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                table[i] = bytes(letters[c] for c in token)
        self.id_of = {b: i for i, b in enumerate(table) if b}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(pairs)}
        for token, i in self.special.items():
            table[i] = token.encode()
        self.automaton = ahocorasick.Automaton()
        for b, i in self.id_of.items():
            self.automaton.add_word(b.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.table = table
        self.bytes = self._offset_table(table)
        self.decimals = self._offset_table([b"%d," % i for i in range(size)])
        self.size = list(map(len, table))
        self.longest_token = max(self.size)
        self.longest = _Cache(self._longest)
        self.shorter = _Cache(lambda token: self._longest(table[token][:-1].decode("latin-1")))
        self.compatible = _Cache(self._compatible)
        self.known_words = _Cache(self._word)
        self.words = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall

    @staticmethod
    def _offset_table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(entries), np.uint8), np.cumsum([0, *map(len, entries)])

    def _compatible(self, pair: tuple[int, int]) -> bool:
        parts = [self.id_of[bytes([b])] for t in pair for b in self.table[t]]
        while len(parts) > 1:
            best = min(((*self.rank.get(p, (1 << 60, 0)), i) for i, p in enumerate(zip(parts, parts[1:]))))
            if best[0] == 1 << 60:
                break
            parts[best[2]:best[2] + 2] = [best[1]]
        return tuple(parts) == pair

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word of the split pattern."""
        letters = word.decode("latin-1")
        longest = [i for _, i in self.automaton.iter_long(letters)]
        if all(map(self.compatible.__getitem__, zip(longest, longest[1:]))):
            return longest  # no step back is needed
        out, at, dead, token = [], [0], set(), longest[0]
        while at[-1] < len(word):
            while token >= 0 and (at[-1] + self.size[token] in dead or out and not self.compatible[out[-1], token]):
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at.append(at[-1] + self.size[token])
                rest = letters[at[-1]:at[-1] + self.longest_token]
                token = self.longest[rest[:self.automaton.longest_prefix(rest)]] if rest else -1
            else:
                dead.add(at.pop())
                token = self.shorter[out.pop()]
        return out

    def _longest(self, letters: str) -> int:
        """The longest token that ``letters`` begin with, or -1."""
        return next((self.id_of[b] for n in range(len(letters), 0, -1)
                     if (b := letters[:n].encode("latin-1")) in self.id_of), -1)

    def _word(self, word: str) -> bytes:
        return array("i", self.encode_word(word.encode())).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings become their own ids."""
        parts = []
        for i, part in enumerate(split_special(text, list(self.special))):
            parts += [np.int32(self.special[part]).tobytes()] if i % 2 else map(self.known_words.__getitem__, self.words(part))
        self.known_words.trim()
        self.compatible.trim()
        return np.frombuffer(b"".join(parts), np.int32)

    @staticmethod
    def _spell(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> bytes:
        data, offsets = table
        out = []
        for k in range(0, len(ids), 1 << 18):
            part = ids[k:k + (1 << 18)]
            start, size = offsets[part], offsets[part + 1] - offsets[part]
            before = np.cumsum(size) - size
            out.append(data[np.arange(size.sum()) + np.repeat(start - before, size)].tobytes())
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        return self._spell(ids, self.bytes).decode("utf-8", "replace")

    def written(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return self._spell(ids, self.decimals)[:-1]


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec of a tokenizer definition, built once per worker."""
    return BytePairCodec(definition)


# What can be returned per text: the type, and how it is made of the ids and the decoded text.
OUTPUTS = {
    "token_ids": ("array<int>", lambda own, ids, decoded: ids),
    "decoded": ("string", lambda own, ids, decoded: decoded),
    "n_tokens": ("long", lambda own, ids, decoded: len(ids)),
    "ids_sha256": ("string", lambda own, ids, decoded: sha256(own.written(ids)).hexdigest()),
    "decoded_sha256": ("string", lambda own, ids, decoded: sha256(decoded.encode()).hexdigest()),
}
DIGESTS = ("n_tokens", "ids_sha256", "decoded_sha256")


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
                 digests: bool = False, outputs: tuple[str, ...] | None = None) -> DataFrame:
    """``id, token_ids, decoded`` for every row, repeated rows included; a NULL
    text is empty. With ``digests``: ``id, n_tokens, ids_sha256, decoded_sha256``
    instead, so that neither ids nor texts leave the workers. ``outputs`` chooses any of these columns."""
    names = outputs or (DIGESTS if digests else ("token_ids", "decoded"))
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    arrow = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "long": pa.int64()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition.value)
        for batch in by_bytes(batches, "text", 1 << 20):
            rows = []
            for text in batch.column(1).to_pylist():
                ids = own.encode(text or "")
                decoded = own.decode(ids)
                rows.append([OUTPUTS[n][1](own, ids, decoded) for n in names])
            yield pa.record_batch([batch.column(0), *(pa.array(c, arrow[OUTPUTS[n][0]]) for n, c in zip(names, zip(*rows)))],
                                  names=["id", *(f"c{i}" for i in range(len(names)))])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = ", ".join(f"c{i} {OUTPUTS[n][0]}" for i, n in enumerate(names))
    return source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, {columns}").toDF(id_col, *names)
