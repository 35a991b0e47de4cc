"""Packing documents into sequences of a fixed number of tokens.

Pieces are dealt into partitions of bounded size, and each is packed by best
fit, longest first. Dual-feasible functions give a lower bound on the number of
sequences that a partition's pieces need. One that uses no more is certified, and
gives up only its emptiest sequence, whose room others may need; any other gives
up all sequences that aren't nearly full. Their pieces are dealt anew, into fewer
partitions, and packed again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrow_text import small_batches
from tidewell.llm.storage import stored
from tidewell.llm.tokens import encoded, shared_file

PIECES_PER_PARTITION = 100_000
# Sequences filled to less than this share are given up for another round.
FULL = 0.99
ROUNDS = 6


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can undercut.

    Each function counts short pieces as nothing, and for it pieces that leave
    no room for anything longer as whole sequences; what may share a sequence
    never counts for more than one.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    pieces = np.concatenate([[0], np.cumsum(counts)])
    short = np.arange(capacity // 2 + 1)
    middle = tokens[capacity - short + 1] - tokens[short]
    whole = pieces[-1] - pieces[capacity - short + 1]
    return int((whole + -(-middle // capacity)).max())


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of each piece, pieces being in descending order; and how full each sequence is."""
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, fill, sequences, offsets = 0, [], [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(fill)
            fill.append(0)
        sequences.append(sequence)
        offsets.append(fill[sequence])
        fill[sequence] += length
        if room > length:
            open_by_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return sequences, offsets, fill


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """`doc_id`, `piece`, `start`, `length` and `ids_crc32` of every document's pieces.

    Only documents longer than `capacity` are cut; of their pieces the first
    may be shorter than the others.
    """
    definition = shared_file(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(definition, batch.column(1).to_pylist(), end_id)):
                count = len(ids) // 4
                starts = [0, *range(count % capacity or capacity, count, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], count]))]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds `sequence_id` and `offset` to rows that have a `length` from 1 to `capacity`.

    `certified` tells whether the pieces packed together with a row are proven to need as many sequences as they got.
    """
    columns, waiting, done = pieces.columns, pieces, []
    for turn in range(ROUNDS):
        count = waiting.count()
        partitions = math.ceil(count / PIECES_PER_PARTITION)
        last = partitions <= 1 or turn == ROUNDS - 1

        def pack(batches: Iterator[pa.RecordBatch], turn: int = turn, last: bool = last) -> Iterator[pa.RecordBatch]:
            received = list(batches)
            rest = pa.Table.from_batches(received) if received else pa.table({})
            while rest.num_rows:
                parts = rest.column("part").to_numpy()
                own, rest = rest.slice(0, end := int(np.searchsorted(parts, parts[0], "right"))), rest.slice(end)
                lengths = own.column("length").to_numpy()
                sequences, offsets, fill = best_fit(lengths.tolist(), capacity)
                filled = np.array(fill)[sequences]
                certified = len(fill) == least_sequences(lengths, capacity)
                given = np.array(sequences) == int(np.argmin(fill)) if certified else np.full(len(filled), True)
                keep = np.full(len(filled), True) if last else ~given | (filled >= FULL * capacity)
                ids = np.array(sequences) + (turn << 56) + (int(parts[0]) << 24)
                own = own.append_column("sequence_id", pa.array(ids, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))
                own = own.append_column("certified", pa.array(np.full(len(filled), certified)))
                yield from own.append_column("keep", pa.array(keep)).drop(["part"]).combine_chunks().to_batches()

        dealt = waiting.withColumn("part", F.pmod(F.xxhash64(*[c for c in columns if c != "length"], F.lit(turn)), F.lit(max(1, partitions))))
        schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long, certified boolean, keep boolean"
        result = stored(dealt.repartition(max(1, partitions), "part").sortWithinPartitions("part", F.desc("length"), *[c for c in columns if c != "length"])
                        .mapInArrow(pack, schema), "packed")
        done.append(result.where("keep").drop("keep"))
        if last:
            break
        waiting = result.where("not keep").select(*columns)
    everything = done[0]
    for more in done[1:]:
        everything = everything.unionByName(more)
    return everything


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of `capacity` tokens as possible.

    `docs` needs `doc_id` and `text`; a null or empty text consists of its end
    id alone. Returns one row per piece: `doc_id`, `piece` (from 0), `start`
    (the document's ids before it), `length`, `ids_crc32`, `sequence_id`,
    `offset` and `certified` (see `packed`); a sequence's pieces follow each other without gaps from 0. Null
    and repeated doc_ids are packed like others, an empty table gives none.
    """
    return packed(stored(cut_pieces(docs, tokenizer_path, end_id, capacity), "pieces"), capacity)
