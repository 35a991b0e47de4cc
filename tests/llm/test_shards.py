"""Balanced shards against exhaustive cuts and simple laws."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewell.llm.shards import balanced_shards, cuts, smallest_capacity


def loads(sizes, firsts):
    edges = [0, *firsts, len(sizes)]
    return [sum(sizes[a:b]) for a, b in zip(edges, edges[1:])]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=9), st.integers(1, 4))
def test_capacity_is_the_smallest_of_all_cuts(sizes, shards):
    best = min(max(loads(sizes, c)) for c in combinations(sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1))
    firsts = cuts(sizes, shards)
    assert smallest_capacity(sizes, shards) == best == max(loads(sizes, firsts))
    assert len(firsts) == shards - 1 and firsts == sorted(firsts)


def test_shards_of_documents(spark):
    texts = [f"text {i} " * (i % 17 + 1) for i in range(900)] + ["copy of one text"] * 150 + [None, "", "ä" * 20_000]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 6).collect()
    expected = sorted((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for t in texts)
    assert sorted((r.size, r.text_crc32) for r in got) == expected
    by_text, by_shard = defaultdict(set), defaultdict(list)
    for r in got:
        by_text[r.text_crc32].add(r.shard)
        by_shard[r.shard].append(r)
    assert all(len(s) == 1 for s in by_text.values()) and set(by_shard) == set(range(6))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    sizes = sorted(sum(r.size for r in rows) for rows in by_shard.values())
    assert sizes[-1] == 40_008 and sizes[-2] < 1.2 * sizes[0]


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
