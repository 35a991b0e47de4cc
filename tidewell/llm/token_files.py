"""Documents as binary files of token ids, with keyed access.

A file holds one range of doc_ids, ascending:

    ids         of all its documents, 2 or 4 bytes each, little-endian
    keys        n documents' doc_ids, 8 bytes each
    starts      where each document begins, in ids, and the end: n + 1 times 8 bytes
    seeds       of the minimal perfect hash over the m different keys, 8 bytes each
    slots       m times a fingerprint of 4 bytes and the first document's number, 4 bytes

A table beside the files lists them with their sizes and first keys. Only
files in it count: a task that ran twice leaves a file that nobody reads.
"""

from __future__ import annotations

import bisect
import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import key_index
from tidewell.llm.arrow_text import small_batches
from tidewell.llm.storage import new_folder
from tidewell.llm.tokens import encoded, encoder, shared_file

NO_KEY = np.iinfo(np.int64).min
# Files that a `TokenFolder` keeps open, each with its index in memory.
OPEN_FILES = 16
_LISTED = "file string, first_key long, n_docs long, n_keys long, n_ids long, width long"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


class TokenFile:
    """One file, read in parts: `ids_of` looks a document up by its key."""

    def __init__(self, file: str, n_docs: int, n_keys: int, n_ids: int, width: int) -> None:
        filesystem, path = _open(file)
        self.source, self.width, self.n_keys = filesystem.open_input_file(path), width, n_keys
        place, parts = n_ids * width, []
        for kind, count in (("<i8", n_docs), ("<i8", n_docs + 1), ("<i8", n_keys // key_index.KEYS_PER_BUCKET + 1), ("<u4", 2 * n_keys)):
            size = np.dtype(kind).itemsize * count
            parts.append((kind, place, size))
            place += size
        self.keys, self.starts, self.seeds, slots = (np.frombuffer(self.source.read_at(size, at), kind) for kind, at, size in parts)
        self.slots = slots.reshape(-1, 2)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document with each key, or -1 where the fingerprint shows that there is none."""
        if not self.n_keys:
            return np.full(len(keys), -1)
        found = self.slots[key_index.slots(keys, self.seeds, self.n_keys)]
        return np.where(found[:, 0] == key_index.fingerprints(keys), found[:, 1].astype(np.int64), -1)

    def ids(self, number: int) -> np.ndarray:
        begin, end = self.starts[number:number + 2].tolist()
        return np.frombuffer(self.source.read_at((end - begin) * self.width, begin * self.width), f"<u{self.width}")

    def ids_of(self, key: int) -> np.ndarray | None:
        number = int(self.numbers(np.array([key]))[0])
        return None if number < 0 else self.ids(number)


class TokenFolder:
    """All files of a folder, opened when first needed: `ids_of` finds any document by its key alone.

    Only the list of files is held, so any process that sees the folder, such
    as a training job's data loader, can fetch documents in any order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.listed = sorted(map(tuple, spark.read.schema(_LISTED).parquet(f"{folder}/listed").collect()), key=lambda row: row[1])
        self.first_keys = [row[1] for row in self.listed]
        self.file = functools.lru_cache(OPEN_FILES)(self._file)

    def _file(self, place: int) -> TokenFile:
        file, _, *sizes = self.listed[place]
        return TokenFile(file, *sizes)

    def ids_of(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this key, or None if there is none."""
        place = bisect.bisect_right(self.first_keys, key) - 1
        return None if place < 0 else self.file(place).ids_of(key)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> str:
    """Encode all documents and write them in ascending doc_id order; returns the folder.

    `docs` needs `doc_id` and `text` (null: empty). Each document ends with
    `end_id`. A null doc_id counts as the smallest; rows that repeat a doc_id
    stand next to each other, and its key leads to the first. An empty table
    gives no files. The folder must be one that all executors can write to.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    definition = shared_file(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _open(f"{folder}/ids")
        keys, counts, name, width = [], [], f"{uuid.uuid4().hex}.ids", 0
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        filesystem.create_dir(path, recursive=True)
        with filesystem.open_output_stream(f"{path}/{name}") as out:
            for batch in (b for part in ([first], batches) for b in part):
                ids = list(encoded(definition, batch.column(1).to_pylist(), end_id))
                width = width or (2 if max(end_id, encoder(definition.value).library.get_vocab_size()) < 2**16 else 4)
                out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
                keys.append(batch.column(0).fill_null(int(NO_KEY)).to_numpy())
                counts += [len(x) // 4 for x in ids]
            key = np.concatenate(keys)
            different, number = np.unique(key, return_index=True)
            seeds = key_index.build(different)
            slots = np.zeros((len(different), 2), "<u4")
            slots[key_index.slots(different, seeds, len(different))] = np.stack([key_index.fingerprints(different), number], 1)
            starts = np.concatenate([[0], np.cumsum(counts)])
            for part in (key, starts, seeds):
                out.write(part.astype("<i8").tobytes())
            out.write(slots.tobytes())
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/ids/{name}", "first_key": int(key[0]), "n_docs": len(key), "n_keys": len(different),
                                           "n_ids": int(starts[-1]), "width": width}])

    (small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, _LISTED).write.parquet(f"{folder}/listed"))
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    `start` counts the ids of all documents before it, over all files. The
    documents are fetched through the index, so a damaged one can't go unseen.
    """
    listed = spark.read.schema(_LISTED).parquet(f"{folder}/listed")
    before = listed.selectExpr("*", "sum(n_ids) OVER (ORDER BY first_key, file) - n_ids AS ids_before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(row["file"], row["n_docs"], row["n_keys"], row["n_ids"], row["width"])
            different, first, which = np.unique(file.keys, return_index=True, return_inverse=True)
            numbers = file.numbers(different)[which] + np.arange(len(which)) - first[which]
            for begin in range(0, len(numbers), 1024):
                part = numbers[begin:begin + 1024]
                sums = [zlib.crc32(file.ids(n).astype("<u4").tobytes()) for n in part.tolist()]
                keys = file.keys[begin:begin + 1024]
                yield pa.record_batch([pa.array(keys, mask=keys == NO_KEY), pa.array(file.starts[part] + row["ids_before"]),
                                       pa.array(file.starts[part + 1] - file.starts[part]), pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list of files is tiny, so Spark would otherwise read all of them in one task.
    return before.repartition(max(1, listed.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
