"""Reports updated from new files against reports built from all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, same_rows
from tidewell import jobs
from tidewell.plans import report_updates
from tidewell.plans.reports_sql import OCCUPANCY_BY_RATING_SQL, OCCUPANCY_BY_TYPE_SQL
from tidewell.sources.raw import RawInputs
from tidewell.sources.store import VersionedStore

KEYS = {"occupancy_by_type": (OCCUPANCY_BY_TYPE_SQL, ["country_name", "listing_type"]),
        "occupancy_by_rating": (OCCUPANCY_BY_RATING_SQL, ["rating_group", "country_name", "room_type"])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_before_and_after(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    got = jobs.update_occupancy_reports(spark, folder)
    rows = got.collect()
    con = duck(folder)
    for name, (sql, keys) in KEYS.items():
        mine = [r for r in rows if r.report == name]
        assert same_rows(con.execute(sql).fetchall(), [(*[r[k] for k in keys], r.avg_occupancy, r.listing_count) for r in mine]) == (True, "")
    for table in ("listing_rows", "monthly_rows"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet' WHERE timezone('UTC', file_mtime) < TIMESTAMP '2024-07-01'")
    for name, (sql, keys) in KEYS.items():
        old = [(*[r[k] for k in keys], r.previous_avg_occupancy, r.previous_listing_count) for r in rows if r.report == name and r.previous_listing_count is not None]
        assert same_rows(con.execute(sql).fetchall(), old) == (True, "")


def test_files_in_any_order_and_only_once(spark, small_dir, tmp_path):
    raw = RawInputs(spark, small_dir)
    store = VersionedStore(spark, str(tmp_path))

    def part(df, i):
        return df.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == i)
    report_updates.update_reports(store, part(raw.listing_rows, 1), part(raw.monthly_rows, 0))
    report_updates.update_reports(store, part(raw.listing_rows, 0), part(raw.monthly_rows, 1))
    version = store.latest_version(report_updates.REPORT_SET)
    got = report_updates.update_reports(store, raw.listing_rows, raw.monthly_rows)
    assert store.latest_version(report_updates.REPORT_SET) == version
    ok, why = same_rows(duck(small_dir).execute(OCCUPANCY_BY_TYPE_SQL).fetchall(), got["occupancy_by_type"].collect())
    assert ok, why
