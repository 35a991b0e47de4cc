"""Near-duplicate texts by SetSketch registers.

A text is its set of word shingles. A sketch holds, per register, how often
the smallest exponential variate of the set can be divided by a base: minima
on an exponential scale, cut to 16 bits. Two properties carry the job:

* the sketch of a union is the register-wise maximum, so a long text is
  sketched in parts;
* two registers are equal with a probability close to the sets' Jaccard
  similarity, so bands of equal registers find candidates.

Texts that share a band with a common partner form a family. Each family's
texts are brought together, in tiles of bounded size, where the likelihood of
all registers taken jointly rules out most pairs, and the full shingle sets
decide the rest. Families of several tiles are then searched band by band for
likely pairs that no tile has connected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrow_text import mixed, shingle_sets, small_batches, text_bytes
from tidewell.llm.components import components
from tidewell.llm.row_filter import likely_in
from tidewell.llm.storage import stored

BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
# Of the register scale: its base, its rate and its highest value.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
TILE = 256
# Pairs whose most likely similarity is this much below the threshold are not compared in full;
# it is four standard errors of the estimate near 0.8.
MARGIN = 0.14
_SIMILARITIES = np.linspace(0, 1, 101)


@functools.cache
def _draws() -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
    draws = (seeds >> np.uint64(32)).astype(np.uint32)[:, None]
    return draws[:REGISTERS] | np.uint32(1), draws[REGISTERS:]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit shingle hashes; all zero for an empty set."""
    factor, shift = _draws()
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), 2048):
        np.minimum(least, (short[None, begin:begin + 2048] * factor + shift).min(1), out=least)
    if not len(short):
        return np.zeros(REGISTERS, np.uint16)
    variates = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(variates) / np.log(BASE)) + TOP // 2, 0, TOP).astype(np.uint16)


def likely_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of one sketched set with each of several.

    Counts of registers that are above, below and equal are trinomial, with
    probabilities that follow from both set sizes and the similarity.
    """
    above, below = (one > others).sum(1), (one < others).sum(1)
    share = size / (size + sizes.astype(float))[:, None]
    similar = np.minimum(_SIMILARITIES[None], np.minimum(share / (1 - share), (1 - share) / share))

    def exceeds(rest: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(rest, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = exceeds(share - (1 - share) * similar), exceeds(1 - share - share * similar)
    equal = np.clip(1 - more - less, 1e-9, 1)
    fit = (above[:, None] * np.log(more) + below[:, None] * np.log(less)
           + (REGISTERS - above - below)[:, None] * np.log(equal))
    return similar[np.arange(len(fit)), fit.argmax(1)]


def sketch_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_key` (equal for equal sets) and `sketch` of every text."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(*text_bytes(batch.column(1)), shingle_words)
            keys = [np.array([s.sum(), mixed(s).sum(), len(s)], np.uint64).tobytes() if len(s) else None for s in sets]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(keys, pa.binary()),
                                   pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                                  ["doc_id", "n_shingles", "set_key", "sketch"])

    return small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        sketched, "doc_id long, n_shingles long, set_key binary, sketch binary")


def _links_in_tile(ids: list[int], sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect whatever a tile's similar texts connect; each is confirmed on full sets."""
    sketches = np.stack([sketch(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        later = i + 1 + np.flatnonzero((group[i + 1:] != group[i])
                                       & (np.minimum(sizes[i], sizes[i + 1:]) >= threshold * np.maximum(sizes[i], sizes[i + 1:])))
        if not len(later):
            continue
        likely = likely_similarity(sketches[i], sizes[i], sketches[later], sizes[later])
        for j in later[np.argsort(-likely)][:(likely >= threshold - MARGIN).sum()].tolist():
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= round(100 * threshold) * (sizes[i] + sizes[j] - common):
                    group[group == group[j]] = group[i]
                    yield ids[i], ids[j]


def _links(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Links among texts with equal (`family`, `tile`), which are bounded in number."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            pairs = list(_links_in_tile(ids, sets, threshold)) if len(ids) > 1 else []
            return pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(3)),
                       shingle_sets(*text_bytes(batch.column(3)), shingle_words))
            for family, tile, doc_id, shingles in rows:
                if (family, tile) != key:
                    yield found()
                    key, ids, sets = (family, tile), [], []
                ids.append(doc_id)
                sets.append(shingles)
        yield found()

    return (small_batches(texts.select("family", "tile", "doc_id", "text")).repartition("family", "tile")
            .sortWithinPartitions("family", "tile", "doc_id").mapInArrow(linked, "a long, b long"))


def near_text_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of texts whose word shingles have a Jaccard similarity of `threshold` or more.

    `docs` needs `doc_id` and `text`. Returns one row per input row: `doc_id`,
    `n_shingles`, `component_id` (the smallest doc_id reachable over links,
    itself included) and `kept` (doc_id = component_id). A null text or one
    without words has no shingles and links with nothing; rows with a null
    doc_id stay by themselves, with a null component_id and `kept` true. Rows
    that repeat a doc_id should repeat its text.

    Equal sets are merged first, so thousands of copies cost no comparisons.
    A pair at the threshold shares no band with a probability of 5 in 100,000.
    Families larger than a tile are dealt into tiles twice. Of what that leaves
    unconnected, only texts that share a band meet again: first their sketches,
    then the texts with a likely partner. An empty table gives an empty result.
    """
    sketches = stored(sketch_texts(docs, shingle_words), "sketches")
    sets = stored(sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("first_id")), "sets")
    firsts = sketches.join(sets, (sketches.doc_id == sets.first_id) & (sketches.set_key == sets.set_key), "left_semi").select(
        "doc_id", "sketch").dropDuplicates(["doc_id"])
    width = 2 * BAND_REGISTERS
    bands = firsts.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("sketch"), i * width + 1, F.lit(width))))).alias("band"))
    bands = stored(bands, "bands")
    shared = stored(bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
                    .select("band", "b"), "shared")
    families = components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    members = stored(families.unionByName(families.select(F.col("component_id").alias("node"), "component_id").distinct())
                     .withColumnRenamed("component_id", "family"), "families")
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = stored(members.join(sizes, "family").select(
        F.col("node").alias("doc_id"), "family", "tiles", F.pmod(F.xxhash64("node"), "tiles").alias("tile")), "tiles")
    texts = likely_in(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), placed, "doc_id")

    within = stored(_links(texts.join(placed.select("doc_id", "family", F.col("tile").cast("string").alias("tile")), "doc_id"),
                           shingle_words, threshold), "links")
    links = within
    if not placed.where("tiles > 1").isEmpty():
        # Dealt anew, the texts of different tiles meet, which joins what each tile has connected of a large group.
        dealt = placed.where("tiles > 1").select(
            "doc_id", "family", F.pmod(F.xxhash64("doc_id", F.lit(2)), "tiles").cast("string").alias("tile"))
        within = within.unionByName(stored(_links(texts.join(dealt, "doc_id"), shingle_words, threshold), "links"))
        reached = components(within)
        again = stored(_likely_tiles(_left_over(bands, placed, reached), sketches, threshold), "likely")
        texts = likely_in(texts, again, "doc_id")
        # Each text's way to its group is one link long by now, so the last search for groups needs few rounds.
        links = reached.select(F.col("node").alias("a"), F.col("component_id").alias("b")).unionByName(
            stored(_links(texts.join(again, "doc_id"), shingle_words, threshold), "links"))

    copies = sketches.join(sets, "set_key").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    reached = components(links.unionByName(copies.where("a != b")))
    return (sketches.select("doc_id", "n_shingles")
            .join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce(F.col("component_id").isNull() | (F.col("component_id") == F.col("doc_id")), F.lit(True)).alias("kept")))


def _left_over(bands: DataFrame, placed: DataFrame, reached: DataFrame) -> DataFrame:
    """What can still add a connection in families of several tiles, as (`doc_id`, `family`, `tile`, `component_id`).

    Here each band with texts of different groups is a family of its own, and
    of bands with the same texts one is taken. Texts outside a band's largest
    group are dealt into blocks, and every block meets every tile of the band.
    """
    grouped = (bands.join(placed.where("tiles > 1").select("doc_id"), "doc_id")
               .join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", F.col("band").alias("family"), F.coalesce("component_id", "doc_id").alias("component_id")))
    grouped = stored(grouped, "grouped")
    groups = grouped.groupBy("family", "component_id").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two"))
    mixed_bands = (groups.groupBy("family").agg(
        F.max_by("component_id", F.struct("count", "component_id")).alias("largest"), F.sum("count").alias("all"),
        (F.sum("count") - F.max("count")).alias("others"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")).where("others > 0")
        .groupBy("all", "others", "largest", "one", "two").agg(F.min("family").alias("family")))
    mixed_bands = stored(mixed_bands.select("family", "largest", F.ceil(F.col("others") / TILE).alias("blocks"),
                                            F.ceil(F.col("all") / TILE).alias("tiles")), "mixed")
    rows = grouped.join(mixed_bands, "family").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
    outside = rows.where("component_id != largest").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), "blocks"))
    with_tiles = outside.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    with_blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    columns = ["doc_id", "family", "component_id", "block", "tile"]
    return with_tiles.select(*columns).unionByName(with_blocks.select(*columns)).distinct().select(
        "doc_id", "family", "component_id", F.concat_ws("/", "block", "tile").alias("tile"))


def _likely_tiles(rows: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Those `rows` whose sketch has a likely partner of another group in its tile."""

    def likely(tile: pa.Table) -> pa.Table:
        ids, groups, sizes = (tile[c].to_numpy() for c in ("doc_id", "component_id", "n_shingles"))
        registers = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
        found = np.zeros(len(ids), bool)
        for i in range(len(ids) - 1):
            later = i + 1 + np.flatnonzero((groups[i + 1:] != groups[i]) & ~(found[i] & found[i + 1:])
                                           & (np.minimum(sizes[i], sizes[i + 1:]) >= threshold * np.maximum(sizes[i], sizes[i + 1:])))
            if len(later):
                later = later[likely_similarity(registers[i], sizes[i], registers[later], sizes[later]) >= threshold - MARGIN]
                found[later] = True
                found[i] |= len(later) > 0
        return tile.filter(pa.array(found)).select(["doc_id", "family", "tile"])

    known = sketches.where("sketch is not null").select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    return (rows.join(known, "doc_id").select("doc_id", "family", "tile", "component_id", "n_shingles", "sketch")
            .groupBy("family", "tile").applyInArrow(likely, "doc_id long, family long, tile string"))
