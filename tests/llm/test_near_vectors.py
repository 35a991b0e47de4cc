"""Near-duplicate vectors against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewell.llm import near_vectors
from tidewell.llm.near_vectors import near_vector_groups


def brute_force(rows, threshold=0.95):
    ids = [i for i, _ in rows]
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    linked = {i: {j for j in good if j != i and i in good and len(good[i]) == len(good[j]) and good[i] @ good[j]
                  >= threshold * np.linalg.norm(good[i]) * np.linalg.norm(good[j])} for i in ids}
    group = {}
    for i in sorted(ids):
        todo = [i] if i not in group else []
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += linked[j]
    return {i: (len(linked[i]), group[i], group[i] == i) for i in ids}


@pytest.mark.parametrize("tile", [512, 7])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(25, 64))
    near = base[draw.integers(0, 12, 150)] + 0.15 * draw.normal(size=(150, 64))
    values = [v.tolist() for v in np.concatenate([base, near, base[:5], base[:3] * 2])]
    values += [None, [], [0.0] * 64, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [1.0] * 63, [1.0] * 5, [2.0] * 5]
    rows = [(1000 - 4 * i, v) for i, v in enumerate(values)]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows) and len(got) == len(rows)


def test_odd_tables(spark):
    schema = "vec_id int, embedding array<float>, component_id string, unit int"
    assert near_vector_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1.0, 0.0], "x", 1), (3, [1.0, 0.0], None, None), (3, [1.0, 0.0], None, None), (2, [1.0, 0.01], "", 0)]
    got = sorted(map(tuple, near_vector_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(2, 1, 2, True), (3, 1, 2, False), (3, 1, 2, False), (None, 0, None, True)]


@pytest.mark.parametrize("count", [1_000, 10**6, 10**9])
def test_any_number_of_vectors_keeps_buckets_small_and_pairs_together(count):
    draw = np.random.default_rng(5)
    one, other = draw.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    near = 0.95 * one + math.sqrt(1 - 0.95**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    plan = near_vectors.bucket_plan(count, 64, 0.95)
    mine, theirs = near_vectors.buckets(one, *plan), near_vectors.buckets(near, *plan)
    assert (mine[:, :, None] == theirs[:, None]).any((1, 2)).mean() > 0.998
    assert 128 ** plan[1] >= 256 * count
