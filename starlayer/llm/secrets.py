"""Secret scan: assignments in code and configuration text, read as name-literal pairs.

Three base patterns find secrets by their form. Beside them each text is
lexed for assignments (``name = "literal"``, ``name: literal``,
``name = other_name``, ``<name>literal</name>``); constants are propagated
through names, whether defined before or after their use, and a literal
counts as a secret when a name it reaches is a sensitive one and the literal
looks random enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# How much a part of a name says about its value being secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.5, "key": 0.5,
             "access": 0.4, "signing": 0.4}
# Names and literals are read whole. A literal over several lines is read ahead to its closing quote, and the scan
# goes on inside it, so that a stray quote hides no later assignment.
PAIR = re.compile(r"""(?<![\w.-])[\d.-]*+([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|=|:)[ \t]*+"""
                  r"""(?:"([^"\n]{6,}+)"|'([^'\n]{6,}+)'|(?="([^"]{6,}+)")|(?='([^']{6,}+)')|(?=`([^`]{6,}+)`)|([\w+/.=-]++))""", re.ASCII)
UNQUOTED = PAIR.groups
ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)[^<>]*+>\s*+([^<>]{6,}+)</\1\s*+>", re.ASCII)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|<.*>|\$\{.*\}|your.*|example.*|changeme|none|null|true|false)$")


def name_score(name: str) -> float:
    """0 to 1: how strongly a name suggests a secret value."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in {*parts, *("".join(x) for x in zip(parts, parts[1:]))}))


def randomness(literal: str) -> float:
    """0 to 1: Shannon entropy per character against that of 16 equal symbols."""
    n = len(literal)
    return min(1.0, sum(-c / n * math.log2(c / n) for c in Counter(literal).values()) / 4)


def assigned_secrets(text: str, threshold: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, list[tuple[int, int]]] = {}
    scores: dict[tuple[int, int], float] = {}
    words: dict[tuple[int, int], str] = {}  # unquoted values, which a later line may turn out to define
    for m in PAIR.finditer(text):
        name, group = m[1], m.lastindex
        value = m[group]
        spans = literals.get(value) if group == UNQUOTED else None
        if spans is None:
            spans = [m.span(group)] if len(value) >= 6 and not PLACEHOLDER.match(value) else []
            if group == UNQUOTED:
                words.update(dict.fromkeys(spans, value))
        literals[name] = spans
        score = name_score(name)
        for span in spans if score else ():
            scores[span] = max(scores.get(span, 0.0), score)
    for start in sorted(scores, key=scores.get, reverse=True):
        reached = [start]
        while reached:
            for span in literals.get(words.get(reached.pop()), ()):
                if scores.get(span, 0.0) < scores[start]:
                    scores[span] = scores[start]
                    reached.append(span)
    scores = {span: score for span, score in scores.items() if words.get(span) not in literals}
    for m in ELEMENT.finditer(text):
        if not PLACEHOLDER.match(m[2]):
            scores[m.span(2)] = max(scores.get(m.span(2), 0.0), name_score(m[1]))
    return [s for s, score in sorted(scores.items()) if score * randomness(text[s[0]:s[1]]) >= threshold]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; kinds index ``KINDS``."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(base + [(a, 3, b) for a, b in assigned_secrets(text)]) if re.search("[=:]|</", text) else sorted(base)


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end`` joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_assign, n_access, n_hex, base_sha256, spans`` for every row.

    Offsets count code points, ends are exclusive. A NULL text is empty and
    has no spans; repeated rows give repeated results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find_secrets(text or "")
                base = [s for s in spans if s[1] < 3]
                rows.append((*(sum(s[1] == k for s in base) for k in range(3)),
                             sha256(written(base).encode()).hexdigest(), written(spans)))
            if rows:
                kinds = [pa.int64()] * 3 + [pa.string()] * 2
                yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                      names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                   "spans string").withColumnRenamed("id", id_col)
