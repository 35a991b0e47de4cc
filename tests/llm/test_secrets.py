"""Secret spans against Python's regular expressions, and the character model.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from tidewell.llm.secrets import KINDS, character_model, redacted, samples_from, scanned

ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


@pytest.fixture(scope="module")
def ratios(spark):
    draw = random.Random(2)
    syllables = ["tion", "ing", "ver", "ment", "ship", "port", "data", "load", "user", "name", "set", "get"]
    docs = [(i, " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(80)) + " 2024 4711") for i in range(40)]
    return character_model(samples_from(spark.createDataFrame(docs, "doc_id long, text string"), 40))


def test_known_formats_match_python(spark, ratios):
    parts = ["password=hunter22x", "PassWord : 'abc'", "token = \"", "api_key\"=\"abcdefghij", "API-key=", "é😀", " ", "\n", "AKIA", "AKIAABCDEFGHIJKL", "AKIA1",
             "0123456789abcdef" * 2, "deadbeef", "secret=secret=abcdefgh", "passwd:abcdefg", "apikey=", "Z", "=", "a1b2"]
    draw = random.Random(4)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(400)] + [None, "x" * 200_000 + " token=abcdefgh1", "password=abcdefgh " * 500]
    rows = scanned(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string"), ratios)
    got = {r.row.doc_id: [tuple(s) for s in r.secrets if s.kind < 3] for r in rows.collect()}
    assert got == {i: known(t or "") for i, t in enumerate(texts)}


def test_random_strings_are_told_from_identifiers(spark, ratios):
    draw = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = ["0" + "".join(draw.choices(letters, k=30)) for _ in range(200)]
    names = [f"{a}_{b}ing_version2_portname" for a in ("userdata", "getname", "shipment", "loadport") for b in ("load", "set", "ship", "port")]
    rows = [(i, f"see {t} now") for i, t in enumerate(secrets + names)]
    found = {r.row.doc_id for r in scanned(spark.createDataFrame(rows, "doc_id long, text string"), ratios).collect() if [KINDS[s.kind] for s in r.secrets] == ["random"]}
    assert len(found & set(range(200))) >= 195 and not found - set(range(200))


def test_short_random_strings_and_those_without_digits(spark, ratios):
    draw = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    secrets = ["".join(draw.choices(letters, k=k)) for k in (12, 16, 20, 32) for _ in range(50)]
    secrets += ["".join(draw.choices(letters + "0123456789", k=k)) for k in (12, 16, 17, 18, 19) for _ in range(40)]
    ordinary = ["mentshipportdata", "settingversionmentdataloading", "USERNAME_DATASET", "loading/version/username/dataset", "GetUserNameDataSet", "versionment-loading-portname"]
    ordinary += ["".join(draw.choices("0123456789", k=k)) for k in (8, 12, 16, 20, 30) for _ in range(20)]
    ordinary += ["2024-01-15", "2024/01/15", "-" * 40, "_" * 40, "/" * 12, "x" * 30, letters[:26]]
    rows = [(i, f"see {t} now") for i, t in enumerate(secrets + ordinary)]
    found = {r.row.doc_id for r in scanned(spark.createDataFrame(rows, "doc_id long, text string"), ratios).collect() if [KINDS[s.kind] for s in r.secrets] == ["random"]}
    assert len(found & set(range(400))) >= 380
    assert [rows[i][1] for i in sorted(found - set(range(400)))] == []


def test_random_strings_behind_ordinary_words(spark, ratios):
    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, "see version-loading-portname-username-dataset-" + "".join(draw.choices(letters, k=20))) for i in range(200)]
    found = scanned(spark.createDataFrame(rows, "doc_id long, text string"), ratios).where("size(secrets) > 0").count()
    assert found >= 190


def test_redaction(spark, ratios):
    rows = [(1, "é token=abcdefgh12 end"), (2, None), (3, "clean"), (4, "token=" + "0123456789abcdef" * 2)]
    got = redacted(scanned(spark.createDataFrame(rows, "doc_id long, text string"), ratios))
    assert got.columns == ["doc_id", "text"]
    assert sorted(map(tuple, got.collect())) == [(1, "é [SECRET] end"), (2, None), (3, "clean"), (4, "[SECRET]")]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scanned(empty, character_model(samples_from(empty, 5))).count() == 0
