"""Whole columns of text as NumPy arrays of bytes.

Arrow keeps a string column as one run of UTF-8 bytes with offsets. The
helpers here work on that run directly, so that words are found and hashed
for a batch of documents at a time, without a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Small enough that a task's working memory stays in the tens of megabytes.
ROWS_PER_BATCH = 256
_BLOCK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def small_batches(df: DataFrame) -> DataFrame:
    """Have the session hand texts to Python in small Arrow batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return df


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each longest run of bytes of one kind within a text.

    `kinds` gives a kind for each of the 256 byte values; bytes of kind 0
    separate runs and belong to none.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = kinds[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    inside = kind != 0
    return np.flatnonzero(edge[:-1] & inside), np.flatnonzero(edge[1:] & inside) + 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalising mix; different values stay different)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES: dict[int, np.ndarray] = {}


def _table(base: int) -> np.ndarray:
    if base not in _TABLES:
        _TABLES[base] = _powers(base)
    return _TABLES[base]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch data[start:end], equal for equal bytes.

    `codes` maps the 256 byte values before hashing, for example upper to
    lower case. The hash is a polynomial taken from running sums, a block of
    the data at a time, so texts of any length need no more memory.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    marks = np.stack([starts, ends], 1).ravel()
    sums, total, base = np.empty(len(marks), np.uint64), np.uint64(0), 1
    powers, inverse = _table(_MULTIPLIER), _table(_INVERSE)
    codes = codes.astype(np.uint64) + np.uint64(1)
    for begin in range(0, len(data) + 1, _BLOCK):
        low, high = np.searchsorted(marks, [begin, begin + _BLOCK])
        block = data[begin:begin + _BLOCK]
        running = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * powers[:len(block)], out=running[1:])
        running = running * np.uint64(base) + total
        sums[low:high] = running[marks[low:high] - begin]
        total, base = running[-1], base * pow(_MULTIPLIER, _BLOCK, 2**64) % 2**64
    block_of = starts // _BLOCK
    shifts = np.array([pow(_INVERSE, int(b) * _BLOCK, 2**64) for b in range(int(block_of[-1]) + 1)], np.uint64)
    return mixed((sums[1::2] - sums[::2]) * inverse[starts % _BLOCK] * shifts[block_of])


IDENTITY = np.arange(256, dtype=np.uint8)
LOWER = IDENTITY.copy()
LOWER[65:91] += 32
WORDS = np.ones(256, np.uint8)
WORDS[[32, *range(9, 14)]] = 0


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's set of `size`-word shingles, as sorted 64-bit hashes.

    Words are separated by ASCII white space, and A-Z count as lower case. A
    text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    starts, ends = runs(data, offsets, WORDS)
    words = hashes(data, starts, ends, LOWER)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(_MULTIPLIER) + words[i:i + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for begin, count in zip(first[:-1].tolist(), counts.tolist()):
        if count >= size:
            sets.append(np.unique(rolled[begin:begin + count - size + 1]))
        else:
            short = np.uint64(count)
            for word in words[begin:begin + count]:
                short = mixed(np.array([short], np.uint64) * np.uint64(_INVERSE) + word)[0]
            sets.append(np.array([short][:count], np.uint64))
    return sets
