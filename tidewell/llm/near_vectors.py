"""Near-duplicate vectors by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms, three
times) turns a vector; its largest coordinate, with its sign, names the
nearest corner of the cross-polytope. Several such corners are a bucket. Each
vector also enters the buckets with the second-nearest corner in one place,
which finds most neighbours that a single bucket misses. Vectors that share a
bucket are compared by their cosine.

More vectors get more corners per bucket, so that unlike vectors rarely meet
at any size, and as many tables of buckets as then find nearly every pair at
the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import components
from tidewell.llm.storage import stored

TILE = 512
# Buckets a vector has to choose from in each table, and the share of pairs at the threshold that may share no bucket.
ROOM, MISSED = 256, 1e-4


def _padded_width(length: int) -> int:
    return 1 << max(1, (length - 1).bit_length())


def _hadamard(width: int) -> np.ndarray:
    matrix = np.ones((1, 1), np.float32)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a fast Hadamard transform; the width is a power of two.

    The transform of a width a * b is one of width a over one of width b.
    """
    width = vectors.shape[1]
    rows = 1 << (width.bit_length() // 2)
    outer, inner = _hadamard(rows), _hadamard(width // rows)
    for flip in signs:
        vectors = (outer @ ((vectors * flip).reshape(-1, rows, width // rows) @ inner)).reshape(-1, width)
    return vectors / np.float32(width ** 1.5)


def buckets(vectors: np.ndarray, tables: int, corners: int) -> np.ndarray:
    """Of each vector, tables x (1 + corners) buckets; those of different tables differ."""
    width, every = _padded_width(vectors.shape[1]), np.arange(len(vectors))
    padded = np.zeros((len(vectors), width), np.float32)
    padded[:, :vectors.shape[1]] = vectors
    draw, out = np.random.default_rng(20_011), []
    for table in range(tables):
        choices = []
        for _ in range(corners):
            turned = rotated(padded, draw.choice(np.array([-1, 1], np.float32), (3, width)))
            size = np.abs(turned)
            choices.append([])
            for _ in range(2):
                largest = size.argmax(1)
                choices[-1].append(2 * largest + (turned[every, largest] > 0))
                size[every, largest] = -1
        for swapped in range(-1, corners):
            code = np.full(len(vectors), table, np.int64)
            for i, (nearest, second) in enumerate(choices):
                code = code * 2 * width + (second if i == swapped else nearest)
            out.append(code)
    return np.stack(out, 1)


def bucket_plan(count: int, length: int, threshold: float) -> tuple[int, int]:
    """(tables, corners) for `count` vectors of `length` numbers.

    How often one table misses a pair at the threshold is measured on 4,000
    random pairs of exactly that cosine.
    """
    corners = max(1, math.ceil(math.log(ROOM * max(count, 1)) / math.log(2 * _padded_width(length))))
    one, other = np.random.default_rng(7).normal(size=(2, 4000, max(length, 2)))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other *= math.sqrt(max(0.0, 1 - threshold**2)) / np.linalg.norm(other, axis=1, keepdims=True)
    mine, theirs = buckets(one, 1, corners), buckets(threshold * one + other, 1, corners)
    missed = 1 - (mine[:, :, None] == theirs[:, None]).any((1, 2)).mean()
    return max(2, math.ceil(math.log(MISSED) / math.log(min(max(missed, 1e-3), 0.999)))), corners


def _coded(vectors: DataFrame, tables: int, corners: int) -> DataFrame:
    """Adds `buckets` and keeps the vector as bytes of its unit vector in double precision."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
            begins = np.cumsum(lengths) - lengths
            for width in np.unique(lengths):
                rows = np.flatnonzero(lengths == width)
                unit = flat[begins[rows][:, None] + np.arange(width)]
                unit /= np.abs(unit).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     pa.array([v.tobytes() for v in unit], pa.binary()),
                     pa.array(list(buckets(unit, tables, corners)), pa.list_(pa.int64()))], ["vec_id", "weight", "unit", "buckets"])

    return vectors.mapInArrow(coded, "vec_id long, weight long, unit binary, buckets array<long>")


def _met_before(places: list[np.ndarray], bucket: int) -> np.ndarray:
    """Which vectors of a tile also share a bucket that comes before `bucket`."""
    rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
    codes = np.concatenate(places)
    rows, codes = rows[codes < bucket], codes[codes < bucket]
    _, codes, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    column = np.cumsum(sizes > 1) - 1
    shared = sizes[codes] > 1
    present = np.zeros((len(places), int((sizes > 1).sum())), np.float32)
    present[rows[shared], column[codes[shared]]] = 1
    return present @ present.T > 0


def _compared(bucket: int, ids: np.ndarray, weights: np.ndarray, blocks: np.ndarray, units: list[bytes],
              places: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int, int]]:
    """(vector, a vector it is connected with, weight of its links) within one tile.

    A pair may meet in many buckets; only the first that both have counts it.
    """
    for width in {len(u) for u in units}:
        rows = np.array([i for i, u in enumerate(units) if len(u) == width])
        block = blocks[rows]
        unit = np.frombuffer(b"".join([units[i] for i in rows])).reshape(len(rows), -1)
        near = np.triu(unit @ unit.T >= threshold, 1)
        if block.min() != block.max():
            near &= block[:, None] != block[None]
        if near.any():
            near &= ~_met_before([places[i] for i in rows], bucket)
        one, other = np.nonzero(near)
        if not len(one):
            continue
        links = np.zeros(len(rows), np.int64)
        np.add.at(links, one, weights[rows[other]])
        np.add.at(links, other, weights[rows[one]])
        label, before = np.arange(len(rows)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, one, before[other])
            np.minimum.at(label, other, before[one])
        for i in np.flatnonzero(links):
            yield int(ids[rows[i]]), int(ids[rows[label[i]]]), int(links[i])


def _links(members: DataFrame, threshold: float) -> DataFrame:
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """The rows of each tile; they follow one another, but may go over several batches."""
        open_tile: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            begins = [0, *(1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0))), batch.num_rows]
            for begin, end in zip(begins, begins[1:]):
                if open_tile and end > begin and any(open_tile[0].column(k)[0].as_py() != keys[k, begin] for k in range(3)):
                    yield pa.Table.from_batches(open_tile)
                    open_tile = []
                if end > begin:
                    open_tile.append(batch.slice(begin, end - begin))
        if open_tile:
            yield pa.Table.from_batches(open_tile)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            if tile.num_rows > 1:
                ids, weights, blocks = (tile.column(k).to_numpy() for k in range(3, 6))
                places = [np.array(p, np.int64) for p in tile.column(7).to_pylist()]
                links = list(_compared(tile.column(0)[0].as_py(), ids, weights, blocks, tile.column(6).to_pylist(), places, threshold))
                if links:
                    yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in range(3)], ["a", "b", "n"])

    keys = ["bucket", "low", "high"]
    return (members.select(*keys, "vec_id", "weight", "block", "unit", F.col("places.bucket").alias("met")).repartition(*keys)
            .sortWithinPartitions(*keys, "vec_id").mapInArrow(linked, "a long, b long, n long"))


def near_vector_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of vectors whose cosine is `threshold` or more, in double precision.

    `vectors` needs `vec_id` and `embedding` (an array of numbers). Returns
    one row per input row: `vec_id`, `n_links` (how many other vectors are
    linked with it), `component_id` (the smallest vec_id reachable over links,
    itself included) and `kept` (vec_id = component_id). A vector that is null,
    empty or zero, or holds null or a non-finite number, links with nothing;
    neither do vectors of different lengths. Rows that repeat a vec_id should
    repeat its vector.

    Equal vectors are merged first and counted by their number. No pair below
    the threshold is linked; a pair exactly at it shares no bucket with a
    probability of about 1 in 10,000. Of buckets with the same vectors one is
    compared. Buckets with many vectors are dealt into tiles of bounded size,
    which between them hold every pair. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where("vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0) and "
                        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").dropDuplicates(["vec_id"])
    copies = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")), "vectors")
    extent = copies.agg(F.count("*").alias("count"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("length")).first()
    coded = stored(_coded(copies.select("first_id", "weight", "vector"), *bucket_plan(extent["count"], extent["length"], threshold)), "buckets")
    entries = coded.select("vec_id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    crowded = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("vec_id")).alias("one"), F.bit_xor(F.xxhash64("vec_id", F.lit(1))).alias("two")).where("count > 1")
    crowded = stored(crowded.groupBy("count", "one", "two").agg(F.min("bucket").alias("bucket"))
                     .select("bucket", F.ceil(F.col("count") / TILE).alias("blocks")), "crowded")
    places = entries.join(crowded, "bucket").groupBy("vec_id").agg(F.collect_list(F.struct("bucket", "blocks")).alias("places"))
    members = (coded.drop("buckets").join(places, "vec_id").select("*", F.inline("places"))
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = stored(_links(members, threshold), "links")

    linked = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("links"))
    groups = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    by_id = (usable.join(copies, "vector").join(linked, "first_id", "left").join(groups, "first_id", "left")
             .select("vec_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.select("vec_id").join(by_id, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
