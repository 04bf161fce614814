"""Language identification: exact paths, spans of mixed texts, accuracy on texts not learned from."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm.language import best_paths, fit_languages, identify_languages

# Made-up words from the letters of three invented languages.
LETTERS = {"xa": "abdeilmorst", "xb": "bdefgknuüßz", "xc": "абвгдеинорт"}


def _text(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, _text(lang, 200, i), lang) for lang in LETTERS for i in range(30)] + [(50, None, "xa"), (51, "unlabelled", None)]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") != 7)


def test_paths_are_the_best_ones():
    rng = np.random.default_rng(1)
    for _ in range(200):
        offsets = np.append(0, np.cumsum(rng.integers(0, 9, 5)))
        scores = rng.normal(0, 3, (offsets[-1], rng.integers(1, 5)))
        path = best_paths(scores, offsets, 4.0)
        for a, b in zip(offsets, offsets[1:]):
            best = np.zeros(scores.shape[1])
            for i in range(a, b):
                best = np.maximum(best, best.max() - 4 * (i > a)) + scores[i]
            own = scores[np.arange(a, b), path[a:b]].sum() - 4 * np.count_nonzero(np.diff(path[a:b]))
            assert abs(own - best.max()) < 1e-6


def test_new_texts_and_spans_of_mixed_ones(spark, model):
    rows = [(i, _text(lang, 60, 1000 + i), lang) for lang in LETTERS for i in range(20)]
    first, second = _text("xa", 80, 2000), _text("xb", 50, 2001)
    mixed = f"12 {first} – {second}! 🙂"
    docs = spark.createDataFrame([(i, t, p, 1) for i, t, p in rows] + [(99, mixed, None, 1)], "doc_id long, text string, score string, spans int")
    found = identify_languages(docs, model).collect()
    assert sum(r.lang_pred == p for r, (_, _, p) in zip(found, rows)) >= 0.95 * len(rows)
    assert found[-1].lang_pred == "xa" and 0.5 < found[-1].score < 1
    assert [s.lang for s in found[-1].spans] == ["xa", "xb"]
    start, end, _ = found[-1].spans[0]
    assert mixed[start:end].strip(" –") == first


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    empty = fit_languages(none, F.lit(True))
    assert identify_languages(none, empty).collect() == []
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert identify_languages(one, empty).first().lang_pred == "und"
