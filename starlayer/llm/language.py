"""Language of whole texts and of the spans within them.

The writing system of a word narrows the languages that it can belong to.
Among these, letter sequences score each word, and the cheapest path through
the words of a text, where every change of language costs a penalty, splits
the text into spans of one language each. Words are runs of ASCII letters and
of other characters outside ASCII; their letters are read as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import by_bytes, utf8
from starlayer.session import shared_dir

UNDETERMINED = "und"
SWITCH = 12.0  # cost of a change of language, in units of log likelihood
SLOT_BITS = 16  # letter sequences are counted per hash, so that the model has a fixed size
SLOTS = 1 << SLOT_BITS
RARE = 0.001  # a language is a candidate for a script that holds this share of its words
BATCH_BYTES = 8 << 20
_SLICE = 1 << 18

# First code point of each range of letters, and its writing system.
SCRIPTS = (
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "Other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"),
)
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES < 91)
# Lower-case letters and bytes outside ASCII stand for themselves, all else is 0.
_LETTER = np.where(_CAPITAL, _BYTES + 32, np.where((_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES < 123)), _BYTES, 0)).astype(np.uint32)


@dataclass
class Words:
    """The words of a batch of texts, each of which ends in a line break."""

    letters: np.ndarray  # per byte: the letter or 0
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray  # text i owns the words from offsets[i] to offsets[i + 1]

    @classmethod
    def read(cls, texts: pa.Array) -> Words:
        raw, offsets = utf8(texts)
        letters = np.zeros(len(raw) + 3, np.uint32)
        letters[1:-2] = _LETTER[raw]
        edge = np.flatnonzero((letters[1:] != 0) != (letters[:-1] != 0))
        starts, ends = edge[::2], edge[1::2]
        lead, tail = raw[starts].astype(np.int64), [raw[np.minimum(starts + k, len(raw) - 1)] & 63 for k in (1, 2, 3)] if len(raw) else [0] * 3
        code = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0],
                         [lead, (lead & 31) << 6 | tail[0], (lead & 15) << 12 | tail[0].astype(np.int64) << 6 | tail[1]],
                         (lead & 7) << 18 | tail[0].astype(np.int64) << 12 | tail[1].astype(np.int64) << 6 | tail[2]) if len(starts) else lead
        scripts = _SCRIPT[np.maximum(np.searchsorted(_STARTS, code, side="right") - 1, 0)]
        return cls(letters, starts, ends, scripts, np.searchsorted(starts, offsets))

    def sequences(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For some words at a time: the slots of the four bytes around each of their letters, and their lengths."""
        for i in range(0, len(self.starts), _SLICE):
            some = slice(i, i + _SLICE)
            part = self.letters[self.starts[i]:self.ends[some][-1] + 3]
            before, own, after = part[:-3], part[1:-2], part[2:-1]
            runs = (before | own << 8 | after << 16 | np.where(after == 0, 0, part[3:]) << 24)[own != 0] * np.uint32(0x9E3779B1)
            yield some, (runs ^ runs >> 15) * np.uint32(0xC2B2AE3D) >> (32 - SLOT_BITS), self.ends[some] - self.starts[some]


@dataclass
class LanguageModel:
    """Languages in order, the log likelihood of every slot in every language, and
    the languages that each writing system allows."""

    languages: list[str]
    slots: np.ndarray
    allowed: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """One row per word: its log likelihood by language, less that of the best one."""
        found = np.zeros((len(words.starts), max(1, len(self.languages))), np.float32)
        for some, slots, lengths in words.sequences():
            first = np.cumsum(lengths) - lengths
            for i, own in enumerate(self.slots):
                found[some, i] = np.add.reduceat(own[slots], first)
        if self.languages:
            found = np.where(self.allowed[words.scripts], found, found.min(axis=1, keepdims=True, initial=0) - 2 * SWITCH)
        return found - found.max(axis=1, keepdims=True, initial=-np.inf)


def fit_languages(docs: DataFrame, training: Column, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count letter sequences and scripts per language over all rows that meet ``training``.

    Rows without a language or text are left out; repeated rows all count. The counts are
    added up by Spark, so the driver gets a table of fixed size per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        held = np.zeros((0, SLOTS + len(_NAMES)), np.int64)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            own = np.array([languages.setdefault(x, len(languages)) for x in batch.column(1).to_pylist()])
            held = np.concatenate([held, np.zeros((len(languages) - len(held), held.shape[1]), np.int64)])
            words = Words.read(batch.column(0))
            lang = np.repeat(own, np.diff(words.offsets))
            np.add.at(held, (lang, SLOTS + words.scripts), 1)
            for some, slots, lengths in words.sequences():
                held[:, :SLOTS] += np.bincount(np.repeat(lang[some] * SLOTS, lengths) + slots, minlength=len(held) * SLOTS).reshape(-1, SLOTS)
        for lang, row in zip(languages, held):
            slots = np.flatnonzero(row)
            yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(row[slots])], names=["lang", "slot", "n"])

    known = docs.filter(training & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (known.select(F.concat(text_col, F.lit("\n")).alias("text"), F.col(lang_col).cast("string").alias("lang"))
              .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    held = np.zeros((len(languages), SLOTS + len(_NAMES)))
    held[[languages.index(n) for n in counts["lang"].to_pylist()], counts["slot"].to_numpy()] = counts["n"].to_numpy()
    held, scripts = held[:, :SLOTS], held[:, SLOTS:].T
    allowed = scripts > RARE * scripts.sum(axis=0)
    allowed[~allowed.any(axis=1)] = True  # a script that no language uses tells nothing
    return LanguageModel(languages, np.log((held + 0.5) / (held.sum(axis=1, keepdims=True) + 0.5 * SLOTS)).astype(np.float32), allowed)


def without_changes(scores: np.ndarray, offsets: np.ndarray, switch: float) -> np.ndarray:
    """The language of each text that stays in one language on its best path; -1 for the other texts.

    A path of several languages has a change for every two of its parts at
    least, so it never pays if no part gains more than half of that cost over
    the language with the best sum.
    """
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
    best = (sums[offsets[1:]] - sums[offsets[:-1]]).argmax(axis=1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    word = np.arange(len(scores))
    stays = np.ones(len(offsets) - 1, bool)
    for lang in range(scores.shape[1]):
        more = (scores[:, lang] - scores[word, best[text]]).astype(np.float64)
        lead = np.append(0, np.cumsum(more))
        lead = lead[1:] - lead[offsets[text]]
        # Every text lies far below the one before, so that the running minimum starts anew with each.
        drop = text * (2 * np.abs(lead).max(initial=0) + 2 * np.abs(more).max(initial=0) + 1)
        gain = lead - drop - np.minimum.accumulate(lead - more - drop)
        stays[text[gain > switch / 2]] = False
    return np.where(stays, best, -1)


def best_paths(scores: np.ndarray, offsets: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word. ``scores`` holds one row per word;
    text ``i`` owns the rows from ``offsets[i]`` to ``offsets[i + 1]``.

    Texts of several languages advance together, one word at a time, the longest
    ones first in order, so that those still running are always at the front.
    """
    single = without_changes(scores, offsets, switch)
    path = np.repeat(single, np.diff(offsets))
    lengths = np.where(single < 0, np.diff(offsets), 0)
    order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    first, lengths = offsets[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))
    came_from = np.zeros(len(scores), np.int16)  # the best language before the word, whatever the word's own
    switched = np.zeros(scores.shape, bool)
    total = np.zeros((len(order), scores.shape[1]))
    for step, n in enumerate(running):
        at, now = first[:n] + step, total[:n]
        best = now.argmax(axis=1)
        changed = now[np.arange(n), best][:, None] - switch
        came_from[at] = best
        switched[at] = now < changed
        total[:n] = np.maximum(now, changed) + scores[at]
    state = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = first[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], came_from[at], state[:n])
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       switch: float = SWITCH) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row; other columns are left out.

    ``spans`` lists the start, end (code points, end exclusive) and language of
    every run of words in one language. ``lang_pred`` is the language with the
    most letters and ``score`` its share of them. A text without letters, NULL
    included, is ``und`` with score 0 and no spans; so is every text if the model has no language.
    """
    shared_dir(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = table.value.languages
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            words = Words.read(batch.column(1))
            path = best_paths(table.value.score(words), words.offsets, switch)
            raw, texts = utf8(batch.column(1))
            characters = np.append(0, np.cumsum((raw & 0xC0) != 0x80, dtype=np.int64))
            starts, ends = characters[words.starts], characters[words.ends]
            langs, shares, spans = [], [], []
            for text, a, b, lettered in zip(texts, words.offsets, words.offsets[1:], batch.column(2).to_pylist()):
                if a == b or not lettered or not names:
                    langs.append(UNDETERMINED), shares.append(0.0), spans.append([])
                    continue
                letters = np.bincount(path[a:b], ends[a:b] - starts[a:b], len(names))
                langs.append(names[letters.argmax()]), shares.append(letters.max() / letters.sum())
                cuts = np.append(a, a + 1 + np.flatnonzero(np.diff(path[a:b])))
                spans.append([{"start": starts[i] - characters[text], "end": ends[j] - characters[text], "lang": names[path[i]]}
                              for i, j in zip(cuts, np.append(cuts[1:], b) - 1)])
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))],
                                  names=["id", "lang_pred", "score", "spans"])

    text = F.concat(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("\n"))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("lettered"))
            .mapInArrow(identify, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, "
                                  "spans array<struct<start:int,end:int,lang:string>>").withColumnRenamed("id", id_col))
