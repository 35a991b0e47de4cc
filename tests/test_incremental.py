"""Current tables and listing history: laws and a brute-force check."""

from __future__ import annotations

import datetime
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewell.plans import audits, incremental
from tidewell.sources.raw import RawInputs
from tidewell.sources.store import VersionedStore


def store(spark):
    return VersionedStore(spark, tempfile.mkdtemp(prefix="current-"))


def test_upsert_is_order_independent_and_idempotent(spark, small_dir):
    rows = RawInputs(spark, small_dir).monthly_rows
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    half = set(files[::2])
    s1 = store(spark)
    incremental.monthly_latest(s1, rows.where(rows.source_file.isin(half)))
    one = incremental.monthly_latest(s1, rows)
    before = s1.latest_version("current_monthly")
    again = incremental.monthly_latest(s1, rows)
    assert s1.latest_version("current_monthly") == before
    s2 = store(spark)
    incremental.monthly_latest(s2, rows.where(~rows.source_file.isin(half)))
    other = incremental.monthly_latest(s2, rows)
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
    assert again.exceptAll(one).count() == 0
    assert one.count() == one.select("listing_id", "month").distinct().count()


def test_latest_listing_matches_brute_force(spark, small_dir):
    rows = RawInputs(spark, small_dir).listing_rows
    got = {r.listing_id: (r.file_mtime, r.rating_overall) for r in incremental.listing_latest(store(spark), rows).collect()}
    cand = audits.listing_candidates(rows).toPandas()
    cand = cand.sort_values(["file_mtime", "source_file", "line_no"]).groupby("listing_id").tail(1)
    expected = {r.listing_id: (r.file_mtime, None if pd.isna(r.rating_overall) else r.rating_overall)
                for r in cand.itertuples()}
    assert {k: (v[0], v[1]) for k, v in got.items()}.keys() == expected.keys()
    for k, (mtime, rating) in expected.items():
        assert pd.Timestamp(got[k][0]) == pd.Timestamp(mtime)
        assert got[k][1] == rating


STATE = ["listing_name", "country", "city", "listing_type", "room_type", "currency", "guests", "bedrooms",
         "cancellation_policy", "rating_overall", "ttm_revenue", "ttm_avg_rate"]


def brute_history(cand: pd.DataFrame) -> list[tuple]:
    out = []
    for lid, g in cand.sort_values(["file_mtime", "source_file", "line_no"]).groupby("listing_id", sort=False):
        versions, prev = [], None
        for r in g.itertuples(index=False):
            state = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in STATE)
            if state != prev:
                versions.append((pd.Timestamp(r.file_mtime), state))
                prev = state
        for i, (start, state) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((lid, i + 1, start, end, i + 1 == len(versions)) + state)
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_history_matches_brute_force_and_reruns_unchanged(spark, small_dir):
    rows = RawInputs(spark, small_dir).listing_rows
    s = store(spark)
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    incremental.merge_history(s, rows.where(rows.source_file.isin(set(files[1::2]))))
    hist = incremental.merge_history(s, rows)
    version = s.latest_version(incremental.HISTORY_SET)
    incremental.merge_history(s, rows)
    assert s.latest_version(incremental.HISTORY_SET) == version
    got = sorted(((r.listing_id, r.version, pd.Timestamp(r.valid_from),
                   None if r.valid_to is None else pd.Timestamp(r.valid_to), r.is_current)
                  + tuple(getattr(r, c) for c in STATE)) for r in hist.collect())
    cand = audits.listing_candidates(rows).toPandas()
    assert got == brute_history(cand)


def test_history_of_a_hot_listing_spanning_partitions(spark):
    # Made-up scrapes: listing 7 has 3,000 of them, with runs of repeated states.
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        rating = float((i // 7) % 3)
        rows.append((7, "n", "c", "t", "lt", "rt", "USD", 1, 1, "Flexible", rating, None, None,
                     base + datetime.timedelta(hours=i), f"f{i % 5}.csv", i))
    for j in range(40):
        rows.append((100 + j, "n", "c", "t", "lt", "rt", "USD", 1, 1, "Flexible", 4.0, None, None,
                     base, "g.csv", j))
    schema = ("listing_id bigint, listing_name string, country string, city string, listing_type string, "
              "room_type string, currency string, guests int, bedrooms int, cancellation_policy string, "
              "rating_overall double, ttm_revenue double, ttm_avg_rate double, file_mtime timestamp, "
              "source_file string, line_no bigint")
    cand = spark.createDataFrame(rows, schema)
    spans = (cand.repartitionByRange(8, "listing_id", "file_mtime").where("listing_id = 7")
             .select(F.spark_partition_id()).distinct().count())
    assert spans > 1
    hist = incremental.listing_versions(cand)
    got = sorted(((r.listing_id, r.version, pd.Timestamp(r.valid_from),
                   None if r.valid_to is None else pd.Timestamp(r.valid_to), r.is_current)
                  + tuple(getattr(r, c) for c in STATE)) for r in hist.collect())
    assert got == brute_history(cand.toPandas())
    assert len([g for g in got if g[0] == 7]) == len(range(0, 3000, 7))


@pytest.mark.parametrize("build, table", [(incremental.listing_latest, "listing_rows"), (incremental.monthly_latest, "monthly_rows"),
                                          (incremental.merge_history, "listing_rows")])
def test_changed_files_and_empty_input(spark, small_dir, tmp_path, build, table):
    """A known file first lacks lines, then has them all; the result equals a fresh build."""
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    store = VersionedStore(spark, str(tmp_path / "kept"))
    assert build(store, rows.limit(0)).count() == 0
    build(store, rows.where("line_no % 3 != 0"))
    again = build(store, rows)
    fresh = build(VersionedStore(spark, str(tmp_path / "fresh")), rows)
    assert again.columns == fresh.columns and again.count() > 0
    assert again.exceptAll(fresh).isEmpty() and fresh.exceptAll(again).isEmpty()


def test_newest_months_move_lines_once_and_ignore_copies(spark):
    schema = ("source_file string, line_no long, file_mtime timestamp, listing_id string, country string, city string, date string, vacant_days int, "
              "reserved_days int, length_of_stay_avg double, occupancy double, rate_avg double, native_revenue double, revenue double, surplus string")
    first, second = datetime.datetime(2021, 1, 1), datetime.datetime(2021, 2, 1)
    rows = [("a_b_1.csv", 1, first, "7", None, None, "2020-12", 1, 1, 1.0, 0.25, 1.0, 1.0, 1.0, None)] * 2
    rows += [("a_b_2.csv", 1, second, "7", None, None, "2020-12", 1, 1, 1.0, 0.5, 1.0, 1.0, 1.0, None)] * 2
    newest = incremental.latest_months(spark.createDataFrame(rows, schema), ["country", "occupancy"])
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.listing_id, r.month, r.country, r.occupancy) for r in newest.collect()] == [(7, "2020-12", "a", 0.5)]
