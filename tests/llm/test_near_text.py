"""Near-duplicate groups against comparing every pair of texts."""

from __future__ import annotations

import random
import re

import pytest

from tidewell.llm import components as components_module
from tidewell.llm import near_text
from tidewell.llm.components import components
from tidewell.llm.near_text import near_text_groups
from tidewell.llm.storage import stored


def brute_force(rows, size, threshold=0.8):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 100 * threshold * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def varied(seed, n_words, copies, changes):
    """Made-up texts: a base, and copies of it with some words replaced."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(5000)}" for _ in range(n_words)]
    yield " ".join(words)
    for _ in range(copies):
        copy = list(words)
        for _ in range(draw.randrange(changes + 1)):
            copy[draw.randrange(n_words)] = f"x{draw.randrange(5000)}"
        yield " ".join(copy)


@pytest.mark.parametrize("tile", [256, 8])
@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_brute_force(spark, monkeypatch, tile, size):
    monkeypatch.setattr(near_text, "TILE", tile)
    texts = [t for seed in range(6) for t in varied(seed, 60 + 30 * seed, 12, 6)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "two one", "a b c d", "A  B\nc\td", "é è", "É è", texts[0], texts[0].upper()]
    random.Random(5).shuffle(texts)
    rows = [(10 * i + 3, t) for i, t in enumerate(texts)]
    got = near_text_groups(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string, n_shingles string, family int"
    assert near_text_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f", "x", 1), (7, "a b c d e f", None, None), (7, "a b c d e f", None, None), (9, "word " * 50_000, "", 0)]
    got = {(r.doc_id, r.component_id, r.kept) for r in near_text_groups(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, None, True), (7, 7, True), (9, 9, True)}


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (70, 90), (5, 5), (200, 200)]
    got = {r.node: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {80: 70, 90: 70}


def test_rounds_of_the_search_for_groups_shuffle_once(spark, monkeypatch):
    plans = []

    def kept(df, name):
        plans.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
        return stored(df, name)

    monkeypatch.setattr(components_module, "stored", kept)
    links = [(i, i + 1) for i in range(20)] + [(i + 1, i) for i in range(20)] + [(30, 31), (30, 32), (32, 31), (40, 40)]
    got = components_module.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(1, 21)] + [(31, 30), (32, 30)]
    rounds = [plan for name, plan in plans[1:] if name == "links"]
    assert rounds and not any("Aggregate" in plan for plan in rounds)
