"""The monthly stream: a stop and restart gives the same table as one batch merge."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tidewell.plans import incremental
from tidewell.sources import store as stores
from tidewell.sources.store import VersionedStore
from tidewell.streaming.monthly_ingest import (CURRENT_TABLE, MONTHLY_LINE_SCHEMA, apply_batch, current_monthly,
                                               quarantined_lines, run_monthly_ingest)


def made_up_deliveries(spark):
    """Made-up monthly lines in four delivery files, with a restatement, a late row,
    a repeated line and lines that fail cleaning."""
    t = [datetime.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [
        (1, t[0], "10", None, None, "2023-11-01", 10, 20, 2.0, 0.5, 80.0, 900.0, 100.0, None, "a_x_monthly_1.csv"),
        (2, t[0], "11", None, None, "2023-11", 15, 15, 2.0, 0.4, 80.0, 900.0, 100.0, None, "a_x_monthly_1.csv"),
        (1, t[1], "10", None, None, "2023-11-01 00:00:00", 5, 25, 2.0, 0.8, 80.0, 900.0, 100.0, None,
         "a_x_monthly_2.csv"),
        (2, t[1], "abc", None, None, "2023-12", 5, 25, 2.0, 0.8, 80.0, 900.0, 100.0, None, "a_x_monthly_2.csv"),
        (1, t[2], "11.0", None, None, "2023-08", 5, 25, 2.0, 0.9, 80.0, 900.0, 100.0, None, "b_y_monthly_3.csv"),
        (2, t[2], "12", None, None, "N/A", 5, 25, 2.0, 0.9, 80.0, 900.0, 100.0, None, "b_y_monthly_3.csv"),
        (1, t[3], "10", None, None, "2023-11", 1, 1, 2.0, 0.1, 80.0, 900.0, 100.0, "x,y", "b_y_monthly_4.csv"),
        (2, t[3], "12", None, None, "2023-12", 3, 3, 2.0, 0.3, 80.0, 900.0, 100.0, None, "b_y_monthly_4.csv"),
        (2, t[3], "12", None, None, "2023-12", 3, 3, 2.0, 0.3, 80.0, 900.0, 100.0, None, "b_y_monthly_4.csv"),
    ]
    return spark.createDataFrame(rows, MONTHLY_LINE_SCHEMA)


def land(spark, rows, folder):
    """One landing file per delivery, stamped with its delivery time."""
    for f in sorted(r.source_file for r in rows.select("source_file").distinct().collect()):
        part = rows.where(F.col("source_file") == f)
        target = os.path.join(folder, f.replace(".csv", ""))
        part.coalesce(1).write.parquet(target)
        mtime = part.agg(F.max(F.unix_seconds("file_mtime"))).first()[0]
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (mtime, mtime))
    return folder


def test_restart_gives_same_table_as_batch(spark):
    rows = made_up_deliveries(spark)
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(spark, rows, landing)
    store = VersionedStore(spark, os.path.join(base, "tables"))
    progress = os.path.join(base, "progress")
    # First run processes a file per batch and is stopped early; the restart resumes.
    query = run_monthly_ingest(spark, os.path.join(landing, "*"), store, progress, max_files_per_trigger=1,
                               available_now=False, processing_time="0 seconds")
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    run_monthly_ingest(spark, os.path.join(landing, "*"), store, progress, max_files_per_trigger=1)
    streamed = current_monthly(store)
    batch = incremental.merge_latest(None, incremental.monthly_candidates(rows), ["listing_id", "month"],
                                     incremental.MONTHLY_CURRENT_COLUMNS).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert sorted((r.listing_id, r.month, r.occupancy) for r in streamed.collect()) == [
        (10, "2023-11", 0.8), (11, "2023-08", 0.9), (11, "2023-11", 0.4), (12, "2023-12", 0.3)]
    bad = sorted((r.source_file, r.line_no, r.reason) for r in quarantined_lines(store).collect())
    assert bad == [("a_x_monthly_2.csv", 2, "bad_listing_id"), ("b_y_monthly_3.csv", 2, "bad_month"),
                   ("b_y_monthly_4.csv", 1, "extra_fields")]


class StopsOnce(VersionedStore):
    """Stops the first commit after its tables but the last are written."""

    stopped = False

    def write_table(self, path, *args, **kwargs):
        if path.endswith("/files") and not self.stopped:
            self.stopped = True
            raise InterruptedError("stopped between two writes")
        return super().write_table(path, *args, **kwargs)


def test_a_stop_between_writes_repeats_no_quarantined_line(spark):
    rows = made_up_deliveries(spark)
    store = StopsOnce(spark, tempfile.mkdtemp(prefix="stream-"))
    with pytest.raises(InterruptedError):
        apply_batch(store, rows)
    for _ in range(2):
        apply_batch(store, rows)
    assert quarantined_lines(store).count() == 3
    assert current_monthly(store).count() == 4


def test_further_lines_of_a_known_file_are_merged_and_parts_stay_few(spark, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTS", 2)
    rows = made_up_deliveries(spark)
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="stream-"))
    bad_only = rows.where("listing_id = 'abc'")
    for part in (bad_only, rows.where("line_no = 1"), rows.where("line_no = 2"), rows):
        apply_batch(store, part)
        assert all(len(store.latest_tables(CURRENT_TABLE)[t].paths) <= 2 for t in ("files", "quarantine"))
    assert sorted((r.listing_id, r.month, r.occupancy) for r in current_monthly(store).collect()) == [
        (10, "2023-11", 0.8), (11, "2023-08", 0.9), (11, "2023-11", 0.4), (12, "2023-12", 0.3)]
    assert quarantined_lines(store).count() == 3
