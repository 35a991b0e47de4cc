"""Hard negatives against plain scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import hard_negatives as mining


def plain(rows, wanted=5):
    """(anchor, positive, rank, negative, both scores) by scoring every pair in plain Python."""
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in good.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in good.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:wanted]:
            fits = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:wanted]
            out |= {(a, positive, rank, s[1], -p, -s[0]) for rank, s in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("cell", [(1024, 16_384, 2048), (7, 60, 16)])
def test_equals_scoring_all_pairs(spark, monkeypatch, cell):
    for name, value in zip(("ANCHORS", "CANDIDATES", "STRIP"), cell):
        monkeypatch.setattr(mining, name, value)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[draw.integers(6)] + draw.normal(size=12) * 0.4).round(2).tolist(), int(draw.integers(4))) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1], i % 4) for i in range(40)]                       # ties
    rows += [(2000, None, 1), (2010, [], 1), (2020, [None] * 12, 1), (2030, [math.nan] * 12, 2), (2040, [math.inf] * 12, 2),
             (2050, rows[0][1], None), (None, rows[0][1], 1), (2060, [0.0] * 12, 1), (2070, [1.0, 2.0], 1), (2071, [1.0, 2.1], 1), (2072, [1.0, 1.9], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows + [rows[0], rows[5]]], "vec_id long, embedding array<double>, label int, score string")
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = plain(rows)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected) > 100


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold(spark):
    draw = np.random.default_rng(1)
    one, other = draw.integers(-300, 300, (20, 13)), draw.integers(-300, 300, (30, 13))
    exact = mining.products(one, other)
    for segments in (1, 4, 16):
        least, most = mining.bounds(mining.summary(one.astype(float), segments), mining.summary(other.astype(float), segments))
        assert (least <= exact).all() and (exact <= most).all()
