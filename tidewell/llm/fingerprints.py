"""Fingerprints of texts by closed syncmers.

A stretch of characters is an anchor if the smallest of its inner stretches
stands at its beginning or end. That depends on the stretch alone, not on
what surrounds it, so an edit changes only the anchors that it touches. A
fingerprint is all of a text's different anchors, with their places.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrow_text import mixed, small_batches

LENGTH, INNER = 20, 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: str) -> np.ndarray:
    """Place and hash of every closed syncmer, as rows of two numbers; a short text is one anchor."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if len(codes) < LENGTH:
        value = np.zeros(1, np.uint64)
        for code in codes:
            value = mixed(value * _FACTOR + code + np.uint64(1))
        return np.array([[0, value[0] >> np.uint64(32)]], np.uint64)[:len(codes)]
    inner = np.zeros(len(codes) - INNER + 1, np.uint64)
    for i in range(INNER):
        inner = inner * _FACTOR + codes[i:i + len(inner)]
    inner, span = mixed(inner), LENGTH - INNER + 1
    least, covered = inner, 1
    while covered < span:
        step = min(covered, span - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    places = np.flatnonzero((inner[:len(least)] == least) | (inner[span - 1:] == least))
    middle = (span - 1) // 2
    values = mixed((inner[places] * _FACTOR + inner[places + middle]) * _FACTOR + inner[places + span - 1])
    return np.stack([places.astype(np.uint64), values >> np.uint64(32)], 1)


def fingerprint(text: str) -> np.ndarray:
    """All different anchors, each at its first place, in the order of the text."""
    found = anchors(text)
    _, first = np.unique(found[:, 1], return_index=True)
    return found[np.sort(first)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of anchors that two texts have in common at matching places, from 0 to 1.

    Places match if they are shifted about as much as most are. Two empty
    texts are alike.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    _, mine, theirs = np.intersect1d(one[:, 1], other[:, 1], assume_unique=True, return_indices=True)
    shift = one[mine, 0].astype(np.int64) - other[theirs, 0].astype(np.int64)
    reach = LENGTH + max(one[:, 0].max(), other[:, 0].max()) / 8
    common = int((np.abs(shift - np.median(shift)) <= reach).sum()) if len(shift) else 0
    return 2 * common / (len(one) + len(other) - len(shift) + common)


def _written(found: np.ndarray) -> bytes:
    return found.astype(">u4").tobytes()


_RESULT = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    out, known = [], None
    for doc_id, text, following in rows:
        own, known = fingerprint(text) if known is None or known[0] != text else known[1], (following, fingerprint(following))
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        changed = fingerprint(edited)
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).digest(), _written(own), _written(changed), likeness(own, changed), likeness(own, known[1])))
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, types)], [c.split()[0] for c in _RESULT.split(", ")])


def _in_order(rows: DataFrame) -> DataFrame:
    """Parts of consecutive rows by doc_id and text, each ending with a copy of the row that follows it."""
    ids = rows.select("doc_id").repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    firsts = ids.withColumn("part", F.spark_partition_id()).groupBy("part").agg(F.min(F.struct("doc_id")).alias("first")).orderBy("part").collect()
    parts = max(1, len(firsts))
    starts = F.from_json(F.lit(json.dumps([r.first.doc_id for r in firsts])), "array<long>")
    # A binary search for the last part that starts at or before the row's doc_id.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(parts.bit_length()))))
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= F.col("doc_id"), at + step).otherwise(at))
    dealt = rows.withColumn("part", part)
    following = dealt.where(F.col("doc_id").eqNullSafe(F.get(starts, F.col("part")))).groupBy("part", "doc_id").agg(F.min("text").alias("text"))
    everything = dealt.withColumn("follows", F.lit(False)).unionByName(
        following.withColumns({"part": (F.col("part") + parts - 1) % parts, "follows": F.lit(True)}))
    return everything.repartitionById(parts, "part").sortWithinPartitions("follows", "doc_id", "text").select("doc_id", "text")


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and compare it with an edited version and with the next text.

    `docs` needs `doc_id` and `text` (null: empty). The edited version has its
    last quarter (rounded down) replaced by as many characters from the start
    of the next document, or all that it has; documents follow in ascending
    doc_id order, null first and equal ids by text, and the first follows the
    last. Returns per row `doc_id`, `n_chars`, `edited_sha256`, both
    fingerprints (8 hexadecimal digits for each anchor's place and 8 for its
    hash), `near_edited` and `near_next`.
    """
    rows = small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in batches:
            chain = last + list(zip(*(c.to_pylist() for c in batch.columns)))
            yield _compared([(doc_id, text, after) for (doc_id, text), (_, after) in zip(chain, chain[1:])])
            last = chain[-1:]

    return _in_order(rows).mapInArrow(compared, _RESULT).withColumns({name: F.lower(F.hex(name)) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")})
