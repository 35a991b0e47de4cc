"""All-or-nothing publishing, staging with a missing source, JSON export."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewell import jobs
from tidewell.plans import reports
from tidewell.sources.store import VersionedStore


def fresh_store(spark):
    return VersionedStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_failed_publish_keeps_previous_version(spark):
    store = fresh_store(spark)
    good = spark.range(3).withColumn("v", F.lit("old"))
    store.publish("set", {"a": good, "b": good})
    failing = spark.range(3).withColumn("v", F.raise_error(F.lit("injected failure")))
    with pytest.raises(Exception):
        store.publish("set", {"a": spark.range(5).withColumn("v", F.lit("new")), "b": failing})
    tables = store.latest("set")
    assert {r.v for r in tables["a"].collect()} == {"old"}
    assert tables["a"].count() == 3 and tables["b"].count() == 3


def test_newest_commit_wins_and_carry_appends(spark):
    store = fresh_store(spark)
    store.publish("set", {"a": spark.range(2)})
    first = store.latest_paths("set")["a"]
    store.publish("set", {"a": spark.range(10, 13)}, carry={"a": first})
    assert sorted(r.id for r in store.latest("set")["a"].collect()) == [0, 1, 10, 11, 12]


def test_warehouse_counts_match_tables(spark, small_dir):
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir).collect()}
    wh = jobs.warehouse(spark, small_dir)
    for name, df in wh.tables().items():
        assert counts[name] == df.count()


def test_export_reads_back_in_order_with_nulls(spark, small_dir):
    written = {r.report_name: r.row_count for r in jobs.export_reports_json(spark, small_dir).collect()}
    store = jobs.export_store(spark)
    wh = jobs.warehouse(spark, small_dir)
    for name, report in reports.all_reports(wh).items():
        paths = store.latest_paths(name)[name]
        files = sorted(f for f in os.listdir(paths[0].replace("file:", "")) if f.startswith("part-"))
        lines = [json.loads(line) for f in files
                 for line in open(os.path.join(paths[0].replace("file:", ""), f), encoding="utf-8")]
        assert len(lines) == written[name] == report.count()
        assert list(lines[0].keys()) == report.columns
        expected = [[None if v is None else (float(v) if not isinstance(v, str) else v) for v in r]
                    for r in report.collect()]
        got = [[None if v is None else (float(v) if not isinstance(v, str) else v) for v in obj.values()]
               for obj in lines]
        assert got == expected
