"""Fingerprints against a plain definition of closed syncmers, and the edit report."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tidewell.llm.fingerprints import INNER, LENGTH, anchors, edit_report, fingerprint, likeness


def made_up(seed, n):
    return "".join(random.Random(seed).choices("abcdefgh é日", k=n))


def rank(stretch):
    """The order of inner stretches, worked out with plain integers."""
    value = 0
    for character in stretch:
        value = (value * 0x9E3779B97F4A7C15 + ord(character)) % 2**64
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        value = (value ^ value >> 33) * factor % 2**64
    return value ^ value >> 33


def test_anchors_are_the_closed_syncmers():
    """A stretch counts if the smallest of its inner stretches is its first or its last."""
    text = made_up(7, 700) + "a" * 60 + "ab" * 40
    expected = []
    for place in range(len(text) - LENGTH + 1):
        ranks = [rank(text[i:i + INNER]) for i in range(place, place + LENGTH - INNER + 1)]
        if min(ranks) in (ranks[0], ranks[-1]):
            expected.append(place)
    assert anchors(text)[:, 0].tolist() == expected


def test_anchors_do_not_depend_on_their_surroundings():
    text = made_up(1, 3000)
    alone = {int(p): int(h) for p, h in anchors(text)}
    inside = {int(p) - 500: int(h) for p, h in anchors(made_up(2, 500) + text + made_up(3, 90)) if 500 <= p <= 3500 - LENGTH}
    assert alone == inside and 1.5 < len(alone) * (LENGTH - INNER + 1) / len(text) < 2.5


def test_likeness():
    text, other = made_up(4, 4000), made_up(5, 4000)
    edited = text[:3000] + other[:1000]
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert 0.5 < likeness(fingerprint(text), fingerprint(edited)) < 0.95
    assert 0.6 < likeness(fingerprint(text), fingerprint("new start " + text))
    assert likeness(fingerprint(text), fingerprint(other)) < 0.05
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_long_texts_keep_every_anchor():
    text, passage = made_up(6, 60_000), made_up(7, 300)
    other = made_up(8, 30_000) + passage + made_up(9, 30_000)
    assert {int(h) for _, h in fingerprint(text)} == {int(h) for _, h in anchors(text)}
    shared = len(anchors(passage))
    found = likeness(fingerprint(text[:30_000] + passage + text[30_000:]), fingerprint(other))
    assert found >= 2 * shared / (len(anchors(text)) + len(anchors(other)) + 2 * shared) > 0


def test_edit_report(spark):
    texts = [made_up(i, random.Random(i).choice([0, 1, 3, 19, 20, 21, 300, 2000])) for i in range(300)] + [None]
    rows = [(i * 37 % 1009, t, "x") for i, t in enumerate(texts)] + [(None, "abcdefgh", "")]
    got = {r.doc_id: r for r in edit_report(spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(5)).collect()}
    ordered = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0]))
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprint(text).astype(">u4").tobytes().hex()
        assert row.near_edited == likeness(fingerprint(text), fingerprint(edited)) and 0 <= row.near_next <= 1
    assert np.mean([r.near_edited for r in got.values() if r.n_chars > 1000]) > 0.6


def test_few_documents(spark):
    schema = "doc_id long, text string"
    assert edit_report(spark.createDataFrame([], schema)).count() == 0
    assert [r.near_next for r in edit_report(spark.createDataFrame([(1, "only one")], schema)).collect()] == [1.0]
