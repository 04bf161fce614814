"""Hard negatives against a plain search, with ties, repeats and unusable rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from starlayer.llm.negatives import bounds, hilbert_order, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def _plain(rows):
    usable = {(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, label, v in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable)
        for p, j in [(-s, j) for s, j, other in scored if other == label and j != i][:5]:
            window = [(n, -s) for s, n, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:5]
            out += [(i, j, rank, n, p, s) for rank, (n, s) in enumerate(window, 1)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 4]], rng.randrange(3)) for i in range(300)]
    same = [0.25] * 12
    rows += [(i, same, i % 2) for i in range(300, 340)]  # ties
    rows += rows[:25] + [(400, None, 1), (410, [], 1), (420, [0.1, None], 1), (430, [math.nan] * 12, 1), (440, [math.inf] * 12, 1),
                         (450, same, None), (None, same, 1), (460, [0.5, 0.25], 1)]
    found = mine_hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_curve_visits_every_cell_in_steps_of_one():
    cells = np.array([(x * 16 - 128, y * 16 - 128) for x in range(16) for y in range(16)])
    walk = cells[np.argsort(hilbert_order(cells))] // 16
    assert len(set(hilbert_order(cells))) == 256 and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_product():
    rng = np.random.default_rng(2)
    block, vectors = rng.integers(-99, 99, (30, 7)), rng.integers(-99, 99, (50, 7))
    least, most = bounds(vectors, block.min(axis=0, keepdims=True), block.max(axis=0, keepdims=True))
    assert ((vectors @ block.T >= least) & (vectors @ block.T <= most)).all()
