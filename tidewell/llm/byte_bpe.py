"""Byte-level BPE for texts of any length, and back.

A long text is cut into chunks that overlap. Each is split into pre-tokens by
itself, wherever it happens to begin. Splitting only looks ahead, so from the
first boundary that two neighbours share they agree for good; there one hands
over to the other. If they share none within the overlap, the text is encoded
in one go. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.arrow_text import small_batches
from tidewell.llm.storage import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 15, 1 << 9
CACHED_PIECES = 400_000


class Ranks:
    """A rank file: the ids of a text's pre-tokens and the bytes of ids."""

    def __init__(self, lines: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def ids(self, pieces: list[str]) -> bytes:
        """The ids of pre-tokens, each encoded separately, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        found = list(map(self.known.get, pieces))
        if None in found:
            for i, piece in enumerate(pieces):
                if found[i] is None:
                    found[i] = self.known[piece] = np.array(self.library.encode_ordinary(piece), "<u4").tobytes()
        return b"".join(found)

    def text(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _ranks(lines: bytes) -> Ranks:
    return Ranks(lines)


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file's content, below 1 MB, for all tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def own_part(split: regex.Pattern, window: str, begin: int, end: int, first: bool, last: bool) -> tuple[int, int, list[str]] | None:
    """The pre-tokens from the first boundary at or after `begin` to that at or after `end`.

    None if the window ends before a boundary is certain.
    """
    pieces, start, stop = [], None, None
    for match in split.finditer(window):
        at = match.start()
        if start is None and (at >= begin or first):
            start = at
        if not last and at >= end:
            stop = at
            break
        if start is not None:
            pieces.append(match[0])
    if last:
        return (len(window) if start is None else start), len(window), pieces
    return None if start is None or stop is None else (start, stop, pieces)


def encode_texts(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """The ids of every whole text.

    `docs` needs `doc_id` and `text`; a null text counts as empty. Returns one
    row per input row, `doc_id` and `ids` (little-endian unsigned 32-bit
    numbers). Null and repeated doc_ids are rows like any others.
    """
    rows = small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ranks(ranks.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([known.ids(known.split.findall(t)) for t in batch.column(1).to_pylist()], pa.binary())],
                                  ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for begin in range(0, len(text), CHUNK):
                    left = max(0, begin - OVERLAP)
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "begin": begin, "size": len(text),
                                                       "text": text[left:begin + CHUNK + OVERLAP]}], schema=pa.schema(
                        [("row", pa.int64()), ("doc_id", pa.int64()), ("begin", pa.int64()), ("size", pa.int64()), ("text", pa.string())]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ranks(ranks.value)
        for batch in batches:
            starts, stops, ids = [], [], []
            for begin, size, text in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                left = max(0, begin - OVERLAP)
                found = own_part(known.split, text, begin - left, begin - left + CHUNK, begin == 0, begin + CHUNK >= size)
                starts.append(-1 if found is None else left + found[0])
                stops.append(-1 if found is None else left + found[1])
                ids.append(b"" if found is None else known.ids(found[2]))
            yield pa.record_batch([*batch.columns[:4], pa.array(starts, pa.int64()), pa.array(stops, pa.int64()), pa.array(ids, pa.binary())],
                                  ["row", "doc_id", "begin", "size", "start", "stop", "ids"])

    short = rows.where(F.char_length("text") <= CHUNK).mapInArrow(whole, "doc_id long, ids binary")
    numbered = rows.where(F.char_length("text") > CHUNK).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = stored(numbered.mapInArrow(cut, "row long, doc_id long, begin long, size long, text string"), "chunks")
    parts = chunks.repartition("row", "begin").mapInArrow(split, "row long, doc_id long, begin long, size long, start long, stop long, ids binary")
    texts = stored(parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("begin", "start", "stop", "ids"))).alias("parts")).select(
        "row", "doc_id", F.expr("forall(sequence(0, size(parts) - 1), i -> parts[i].start >= 0 and (i = 0 or parts[i].start = parts[i - 1].stop))").alias("joined"),
        F.expr("aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))").alias("ids")), "joined")
    own = F.expr(f"substring(text, if(begin = 0, 1, {OVERLAP + 1}), {CHUNK})")
    apart = (chunks.join(texts.where("not joined").select("row"), "row").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("begin", own.alias("text")))).alias("parts"))
        .select("doc_id", F.array_join("parts.text", "").alias("text")).mapInArrow(whole, "doc_id long, ids binary"))
    return short.unionByName(texts.where("joined").select("doc_id", "ids")).unionByName(apart)


def decode_ids(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """Adds `decoded`, the bytes that the `ids` stand for, to `doc_id` and `ids`."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ranks(ranks.value)
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array([known.text(ids) for ids in batch.column(1).to_pylist()], pa.binary())],
                                  ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
