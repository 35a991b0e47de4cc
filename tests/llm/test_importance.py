"""The quality filter on held-out labels."""

from __future__ import annotations

import random

import numpy as np

from tidewell.llm.importance import _kth_highest, gumbel, resampled


def test_held_out_accuracy(spark):
    """Made-up texts: good ones are plain words, bad ones carry stray marks."""
    draw = random.Random(3)
    docs, labels, truth = [], [], {}
    for i in range(1200):
        good = i % 6 != 0
        words = draw.choices(["sea", "wind", "harbour", "light", "the", "of", "and", "storm"], k=draw.randint(15, 200))
        docs.append((i, " ".join(w if good else w + draw.choice(["***", "$$$", "%%%", ""]) for w in words), "x"))
        truth[i] = good
        labels += [(i, int(good))] * (i < 600)
    docs += [(5000, None, ""), (5001, "", ""), (None, "the sea and the wind", "")]
    got = resampled(spark.createDataFrame(docs, "doc_id long, text string, key string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == len(docs)
    kept = {r.doc_id: r.kept for r in got}
    unseen = [i for i in range(600, 1200)]
    assert sum(kept[i] for i in unseen if truth[i]) / sum(truth[i] for i in unseen) > 0.98
    assert sum(kept[i] for i in unseen if not truth[i]) / sum(not truth[i] for i in unseen) < 0.05


def test_draws_follow_the_weights():
    """The highest of log weight and noise is drawn in proportion to the weight."""
    texts, weights = [np.frombuffer(t, np.uint8) for t in (b"sea", b"wind", b"storm")], np.array([1, 2, 5])
    drawn = np.bincount([np.argmax([np.log(w) + gumbel(t, seed) for t, w in zip(texts, weights)]) for seed in range(8000)], minlength=3)
    assert np.abs(drawn / 8000 - weights / 8).max() < 0.02


def test_seeds_draw_others_near_the_border(spark):
    """Made-up texts, half of them with a word that bad texts have more often."""
    draw = random.Random(9)
    docs = [(i, " ".join(draw.choices(["sea", "wind", "light", "spam"], [5, 5, 5, 1 + 2 * (i % 2)], k=12))) for i in range(400)]
    table, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    one, other = ({r.doc_id: r for r in resampled(table, labels, k=200, seed=s).collect() if r.kept} for s in (1, 2))
    assert min(len(one), len(other)) >= 200 and one.keys() != other.keys()
    weights = {r.doc_id: r.log_weight for r in resampled(table, labels).collect()}
    assert sum(weights[i] for i in one) / len(one) > sum(weights.values()) / len(weights)


def test_without_labels_or_documents(spark):
    docs, labels = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in resampled(docs, labels).collect())
    assert resampled(docs.limit(0), labels).count() == 0


def test_kth_highest(spark):
    keys = [random.Random(8).choice([1.5, 2.5, i / 7, -i * 1e3]) for i in range(3000)]
    table = spark.createDataFrame([(k,) for k in keys], "key double")
    for k in (1, 2, 700, 3000):
        assert _kth_highest(table, k) == sorted(keys, reverse=True)[k - 1]
