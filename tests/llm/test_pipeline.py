"""The corpus pipeline from end to end, on texts and credentials made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels):
    spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in docs], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_does_its_work(spark, tmp_path):
    draw = random.Random(12)
    words = ["".join(draw.choices("aeioudnrst", k=draw.randint(2, 6))) for _ in range(400)]
    docs = [(i, " ".join(w + ("%$#" if i % 5 == 0 else "") for w in draw.choices(words, k=draw.randint(40, 120)))) for i in range(300)]
    labels = [(i, int(i % 5 > 0), 0) for i in range(200)]
    docs += [(1000, docs[1][1]), (1001, docs[1][1] + " end"), (1002, None), (1003, ""), (1004, "My password = hunter22hunter and more words."), (1005, docs[2][1] * 400)]
    write(spark, tmp_path, docs, labels)
    table, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.stored(stage(spark, table, str(tmp_path)), "test")
        assert dict(table.dtypes) == {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string", "n_chars": "bigint"}, name
        kept.append({r.doc_id: r.text for r in table.collect()})
    good = {i for i, _ in docs if i % 5 or i >= 1000}
    assert len(kept[0].keys() & good) >= 0.97 * len(good) and len(kept[0].keys() - good) <= 3
    assert len(kept[1].keys() & {1, 1000, 1001}) == 1 and len(kept[1]) == len(kept[0]) - 2
    assert kept[2].keys() == kept[1].keys() and "hunter22" not in kept[2][1004] and kept[2][1004].startswith("My ")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == kept[2].keys()
    room = {}
    for r in packed:
        room[r.sequence_id] = room.get(r.sequence_id, 0) + r.length
    assert max(room.values()) <= 1024


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
