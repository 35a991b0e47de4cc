"""Filtered joins against plain ones."""

from __future__ import annotations

from tidewell.llm import row_filter
from tidewell.llm.row_filter import likely_in, without


def test_rows_are_split_exactly(spark, monkeypatch):
    monkeypatch.setattr(row_filter, "WORDS", 4)
    rows = spark.createDataFrame([(i if i % 9 else None, "x", i) for i in range(500)], "doc_id long, word string, may_match int")
    keys = spark.createDataFrame([(i,) for i in range(0, 500, 11)], "doc_id long")
    wanted = {i for i in range(0, 500, 11) if i % 9}
    assert wanted <= {r.doc_id for r in likely_in(rows, keys, "doc_id").collect()}
    left = without(rows, keys, "doc_id")
    assert left.columns == rows.columns and {r.may_match for r in left.collect()} == set(range(500)) - wanted
