"""A quality filter by importance resampling.

Two generative models of hashed words and word pairs are fitted: one on texts
labelled good, the target, and one on all texts. The ratio of their
likelihoods is a document's weight. Documents are then drawn by weight without
replacement: a Gumbel variate is added to each log weight and the highest win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrow_text import LOWER, hashes, mixed, runs, small_batches, text_bytes
from tidewell.llm.storage import stored

FEATURES = 1 << 14
# The target model is fitted on at most this many texts labelled good, chosen by the hash of their doc_id.
TARGET_TEXTS = 20_000
BINS = 4096
# Letters, digits and all bytes of other scripts make words; other visible characters make marks.
KINDS = np.where(np.arange(256) > 127, 1, 2).astype(np.uint8)
KINDS[[*range(33)]] = 0
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words, marks and pairs of neighbours in a batch of texts, and the text that each belongs to."""
    starts, ends = runs(data, offsets, KINDS)
    words = hashes(data, starts, ends, LOWER)
    text = np.searchsorted(offsets, starts, "right") - 1
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    within = text[1:] == text[:-1]
    return (np.concatenate([words, pairs[within]]) % np.uint64(FEATURES)).astype(np.int64), np.concatenate([text, text[1:][within]])


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each hashed feature occurs in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            total += np.bincount(features(*text_bytes(batch.column(0)))[0], minlength=FEATURES)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["feature", "n"])

    total = np.zeros(FEATURES)
    for row in small_batches(texts.select(F.col("text").cast("string"))).mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        total[row.feature] = row.n
    return total


def _model(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts.sum() + len(counts)))


def _best_cutoff(scored: DataFrame) -> float:
    """The mean ratio per feature that best tells good from bad labelled texts, both counting alike."""
    place = F.floor((F.greatest(F.lit(-8.0), F.least(F.lit(7.99), F.col("mean"))) + 8) / 16 * BINS).cast("int")
    good, bad = np.zeros(BINS), np.zeros(BINS)
    for row in scored.where("good is not null and n_features > 0").groupBy(place.alias("bin"), "good").count().collect():
        (good if row.good else bad)[row.bin] = row["count"]
    if not good.sum() or not bad.sum():
        return -8.0
    lost, caught = (np.concatenate([[0], np.cumsum(x)]) / x.sum() for x in (good, bad))
    fit = caught - lost
    best = np.flatnonzero(fit >= fit.max() - 1e-12)
    return float(best.mean() / BINS * 16 - 8)


def _kth_highest(keys: DataFrame, k: int) -> float:
    """The k-th highest `key`, by counting in ever finer bins; the driver sees at most BINS counts at a time."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        width = (high - low) / BINS
        within = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        if width <= 1e-12 * max(1.0, abs(low), abs(high)):
            return low
        counts = {r["bin"]: r for r in within.groupBy(F.least(F.lit(BINS - 1), F.floor((F.col("key") - low) / width)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        for place in sorted(counts, reverse=True):
            if k <= counts[place]["n"]:
                low, high = counts[place]["low"], counts[place]["high"]
                break
            k -= counts[place]["n"]
        if k == 1:
            return high


def gumbel(text: np.ndarray, seed: int) -> float:
    """A Gumbel variate that follows from the text and the seed."""
    return -np.log(-np.log((int.from_bytes(hashlib.blake2b(text.tobytes(), digest_size=6, salt=seed.to_bytes(8, "little")).digest()) + 0.5) / 2**48))


def resampled(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """Draw the documents that resemble those labelled good, by weight and without replacement.

    `docs` needs `doc_id` and `text`, `labels` `doc_id` and `quality` (1: good,
    0: bad). Returns one row per input row: `doc_id`, `log_weight` and `kept`.
    `k` documents are drawn, by default as many as have a weight of at least 1,
    which the labels define: there, the two kinds part best. Another `seed`
    draws others, mostly among those whose weight is near the border. The
    target model is fitted on at most TARGET_TEXTS good texts. Without labels
    of both kinds nothing is rejected. A null text or one without features has
    weight 1. Equal texts are drawn alike, so that more than `k` can be kept; an
    empty table gives an empty result.
    """
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = marked.where("good").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS)
    good = rows.join(F.broadcast(chosen), "doc_id", "left_semi")
    ratio = _model(feature_counts(good)) - _model(feature_counts(rows))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found, text = features(data, offsets)
            total, count = np.bincount(text, ratio[found], len(batch)), np.bincount(text, minlength=len(batch))
            noise = [gumbel(data[a:b], seed) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.record_batch([batch.column(0), pa.array(total, pa.float64()), pa.array(count, pa.int64()), pa.array(noise, pa.float64())],
                                  ["doc_id", "total", "n_features", "gumbel"])

    scored = stored(small_batches(rows).mapInArrow(weighed, "doc_id long, total double, n_features long, gumbel double")
                    .withColumn("mean", F.when(F.col("n_features") > 0, F.col("total") / F.col("n_features"))), "weights")
    cutoff = _best_cutoff(scored.join(marked, "doc_id"))
    keys = scored.withColumn("log_weight", F.col("total") - cutoff * F.col("n_features")).withColumn("key", F.col("log_weight") + F.col("gumbel"))
    wanted = keys.where("log_weight >= 0").count() if k is None else min(k, keys.count())
    least = _kth_highest(keys, wanted) if wanted else float("inf")
    return keys.select("doc_id", "log_weight", (F.col("key") >= least).alias("kept"))
