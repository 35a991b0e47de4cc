"""Token ids against the tokenizers library, and packings against their laws."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewell.llm import packing
from tidewell.llm.packing import best_fit, least_sequences, pack_documents
from tidewell.llm.tokens import WordEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
ENCODERS = {}


def both(name):
    if name not in ENCODERS:
        path = os.path.join(FOLDER, name)
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            ENCODERS[name] = library, WordEncoder(file.read())
    return ENCODERS[name]


WORDS = ["the", "The", "straße", "ÀÉ", "it's", "we'll", "don't.", "end.", "wait...", "?!", "42", "x1", "́a", "ﬁ", "İ", "ΑΣ", "\t", "\r\n", " ", "　", "\x1c", "\x85",
         "<|endoftext|>", "日本", "😀", "", "a\tb", "***", "ª", "naïve,"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from([" ", " ", "\n", "", "  "]))).map(
    lambda parts: "".join(a + b for a, b in parts))))
def test_ids_are_the_librarys(name, text):
    library, words = both(name)
    for _ in range(2):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_best_fit_and_bound(lengths):
    lengths.sort(reverse=True)
    sequences, offsets, fill = best_fit(lengths, 12)
    assert sum(fill) == sum(lengths) and all(n <= 12 for n in fill)
    assert least_sequences(np.array(lengths, np.int64), 12) <= len(fill)
    places = defaultdict(list)
    for length, sequence, offset in zip(lengths, sequences, offsets):
        places[sequence].append((offset, length))
    assert all(offset == sum(n for o, n in p if o < offset) for p in places.values() for offset, _ in p)


def fewest(lengths, capacity, rooms=()):
    """The fewest sequences, by trying every place for every piece."""
    if not lengths:
        return len(rooms)
    first, *others = lengths
    tries = [rooms[:i] + (room - first,) + rooms[i + 1:] for i, room in enumerate(rooms) if room >= first and room not in rooms[:i]]
    return min(fewest(others, capacity, r) for r in [*tries, (*rooms, capacity - first)])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=7))
def test_bound_never_exceeds_the_optimum(lengths):
    assert least_sequences(np.array(lengths, np.int64), 12) <= fewest(lengths, 12)


def test_certified_partitions_keep_their_sequences(spark, monkeypatch):
    """Pieces of 600 of 1024 tokens need a sequence each, however empty that leaves it; a partition passes on one at most."""
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 50)
    got = packing.packed(spark.createDataFrame([(i, 600) for i in range(200)], "doc_id long, length long"), 1024).collect()
    assert len({r.sequence_id for r in got}) == 200 and all(r.certified for r in got)
    assert sum(r.sequence_id >> 56 > 0 for r in got) <= 4


@pytest.mark.parametrize("per_partition", [100_000, 60])
def test_packed_documents(spark, monkeypatch, per_partition):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", per_partition)
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["sea", "wind", "harbour", "light"], k=draw.randint(1, 70))) for _ in range(500)] + [None, "", "word " * 3000, "a", "a"]
    rows = [(i if i != 7 else None, t, "x") for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset string"), os.path.join(FOLDER, "byte_bpe_50k.json"), 2, 128).collect()
    library, _ = both("byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
        assert all(r.length == 128 for r in own[1:])
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))] and sum(r.length for r in own) <= 128
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 128 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
