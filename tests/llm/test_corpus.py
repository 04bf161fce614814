"""Corpus operators against brute force, round trips and planted cases."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import exact, licenses, lines, near, secrets, tokens, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {v: k for k, v in LOWER.items()}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_license_notice_with_a_lost_word_is_found(spark):
    notice = next(n for n, label in licenses.NOTICES.items() if label == "mit-notice")
    row = licenses.scan_licenses(spark.createDataFrame([(1, "so " + notice.replace("charge ", ""))], "doc_id long, text string")).first()
    assert row["labels"] == "mit-notice" and row["n_base"] == 0 and 0.7 <= row["score"] < 1


def test_encoding_remembers_each_word_once():
    own = tokens.BytePairCodec(tokens.tokenizer_json())
    own.encode("alpha, beta. (gamma) delta-epsilon")
    kept = [k for cache in vars(own).values() if isinstance(cache, dict) for k in cache if isinstance(k, str)]
    assert " beta" in kept and " beta." not in kept  # not again with what follows it


def test_directory_splits_only_overfull_buckets():
    counts = {0: 50, 1: 50, 9: 10}
    buckets = exact.directory(counts, capacity=60, max_depth=4)
    assert buckets[0] == 0 and buckets[1] == 1 and buckets[8:] == [8] * 8
    assert exact.directory({3: 500}, capacity=60, max_depth=4)[3] == 3


def test_similar_texts_of_a_split_bucket_are_joined(spark):
    # Each text is similar to the next ones in the chain only, and the bucket is dealt to two tasks.
    chain = [(n, np.arange(at, at + 100, dtype=np.uint32).tobytes()) for n, at in ((1, 0), (2, 10), (3, 30), (4, 20))]
    sets = spark.createDataFrame(chain, "node long, elements binary")
    meeting = sets.select(F.lit(0).alias("band"), F.lit(5).cast("long").alias("value"), "node")
    links = near.link_texts(meeting, sets, 0.8, part_size=2).collect()
    group = {n: n for n, _ in chain}
    for a, b in links:
        old, new = group[a], group[b]
        group = {n: new if g == old else g for n, g in group.items()}
    assert len(set(group.values())) == 1


def test_links_of_random_texts_equal_those_of_a_plain_comparison(spark):
    rng = np.random.default_rng(3)
    texts = {}
    for n in range(120):
        own = texts[int(rng.integers(n))] if n > 6 and rng.random() < 0.8 else np.arange(n * 1000, n * 1000 + 60)
        texts[n] = np.unique(np.concatenate([rng.choice(own, len(own) - int(rng.integers(8)), replace=False), rng.integers(0, 1 << 30, 4)]))
    sets = spark.createDataFrame([(n, t.astype(np.uint32).tobytes()) for n, t in texts.items()], "node long, elements binary")
    places = sets.select(F.lit(0).alias("band"), F.lit(5).cast("long").alias("value"), "node")

    def classes(links):
        group = {n: n for n in texts}
        for a, b in links:
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
        return {frozenset(n for n in texts if group[n] == g) for g in group.values()}
    plain = [(a, b) for a in texts for b in range(a) if near.similarity(texts[a], texts[b]) >= 0.8]
    expected = classes(plain)
    assert 10 < len(expected) < 110
    for size in (1000, 40, 7):
        assert classes(near.link_texts(places, sets, 0.8, part_size=size).collect()) == expected


def test_long_secrets_are_read_whole():
    # Made-up credentials.
    value = "".join(hashlib.sha256(str(i).encode()).hexdigest().upper() for i in range(11))
    lines_ = "\n".join(value[i:i + 64] for i in range(0, len(value), 64))
    for before, literal, after in (('private_key = "', value, '"'), ("private_key = ", value, "\n"), ('private_key = "', lines_, '"\n'),
                                   ("signing_key" + " " * 12 + "= '", value[:40], "'"), ("private_key_" + "x" * 80 + " = ", value, "")):
        assert secrets.assigned_secrets(before + literal + after) == [(len(before), len(before) + len(literal))]
    stray = "title: 'tis\nprivate_key = '"
    assert (len(stray), len(stray) + 40) in secrets.assigned_secrets(stray + value[:40] + "'")


@pytest.mark.parametrize("text", [
    'signing_key = LATER_VALUE\nLATER_VALUE = "{}"', 'second = third_name\npassphrase = second\nthird_name = "{}"',
    "private_key = `{}`", "<private_key>{}</private_key>", '<signing-key use="all">\n{}</signing-key>'])
def test_secrets_behind_later_constants_backticks_and_elements(text):
    value = "q8Zr2LmT9xKw4Vn7"  # made up for the test
    at = text.index("{}")
    assert secrets.assigned_secrets(text.format(value)) == [(at, at + len(value))]


def test_names_and_harmless_elements_are_no_secrets():
    assert secrets.assigned_secrets("connect(passphrase=passphrase)\n<colour>q8Zr2LmT9xKw4Vn7</colour>") == []


def test_short_words_count_in_scores_as_in_training(spark):
    model = toxicity.ToxicityModel(("abc ", "de ", "idiot ", "wort"), np.array([1.0, 2.0, 4.0, 8.0, -3.0]))
    rows = [(i, t) for i, t in enumerate(["Abc", "de abc", "abcd", "an idiot", "worte de", "", None])]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    expected = {i: 1 / (1 + np.exp(3 - model.votes(t or "") @ model.weights[:-1])) for i, t in rows}
    assert {r["doc_id"]: r["toxicity"] for r in scored} == pytest.approx(expected)


def test_columns_named_like_results_of_line_dedup_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "a\nb", 7, "x")], "doc_id long, text string, n_lines long, kept_text string")
    assert lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text").collect() == [(1, 2, 0, "a\nb")]
