"""Token files and byte-level BPE: exact round trips against the libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewell.llm import byte_bpe, key_index
from tidewell.llm.token_files import TokenFile, TokenFolder, read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["The sea, the SEA.\n\nTwo  spaces ", None, "", "straße " * 400, "x" * 900, "it's we'll 123 ?!" * 60, " " * 700 + "a", "\t\n 　日本" * 99, "a" * 250 + " b" * 300]


def test_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(10**6, 5000, False) - 5000
    for n in (1, 2, 3, 5000):
        seeds = key_index.build(keys[:n])
        assert sorted(key_index.slots(keys[:n], seeds, n).tolist()) == list(range(n))


def test_files_round_trip(spark):
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    rows = [(i * 7 % 101, TEXTS[i % len(TEXTS)], "x") for i in range(100)] + [(None, "no key", ""), (5, "again", ""), (5, "again", "")]
    folder = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), os.path.join(FOLDER, "word_bpe_49k.json"), 2)
    got = sorted(map(tuple, read_token_files(spark, folder).collect()), key=lambda r: r[1])
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    listed = spark.read.parquet(f"{folder}/listed").orderBy("first_key").collect()
    file = TokenFile(listed[-1].file, *listed[-1][2:])
    assert file.ids_of(int(file.keys[-1])).tolist() == file.ids(len(file.keys) - 1).tolist()
    assert sum(file.ids_of(k) is None for k in range(10**6, 10**6 + 200)) >= 199


def test_any_document_is_found_by_its_key_alone(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.range(-300, 900, 3).selectExpr("id AS doc_id", "concat('document ', id, repeat(' sea', 200 + id % 7)) AS text")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that these few rows fill several files
    try:
        folder = write_token_files(docs, path, 2)
        assert read_token_files(spark, folder).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    files = TokenFolder(spark, folder)
    assert len(files.listed) > 1
    for doc_id, text in docs.collect():
        assert files.ids_of(doc_id).tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert files.ids_of(-301) is None and files.ids_of(1) is None and files.ids_of(10**9) is None


def test_no_documents(spark):
    folder = write_token_files(spark.createDataFrame([], "doc_id long, text string"), os.path.join(FOLDER, "word_bpe_49k.json"), 2)
    assert read_token_files(spark, folder).count() == 0 and TokenFolder(spark, folder).ids_of(1) is None


@pytest.mark.parametrize("chunk", [1 << 15, 64])
def test_byte_bpe_round_trip(spark, monkeypatch, chunk):
    monkeypatch.setattr(byte_bpe, "CHUNK", chunk)
    monkeypatch.setattr(byte_bpe, "OVERLAP", chunk // 4)
    ranks = byte_bpe.shared_ranks(spark, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = byte_bpe.Ranks(ranks.value).library
    rows = [(i if i else None, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "y")]
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, row string"), ranks), ranks).collect()
    key = lambda r: (r[0] is not None, r[0])
    assert [(d, np.frombuffer(i, "<u4").tolist(), bytes(t)) for d, i, t in sorted(got, key=key)] == [
        (d, library.encode_ordinary(t or ""), (t or "").encode()) for d, t, _ in sorted(rows, key=key)]
