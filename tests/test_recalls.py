"""Recalling delivered monthly files, on rows made up for the test."""

from __future__ import annotations

import datetime
import random

from tidewell.plans import recalls
from tidewell.plans.incremental import DELIVERY_ORDER, MONTHLY_CURRENT_COLUMNS, merge_latest, monthly_candidates
from tidewell.sources.store import VersionedStore

SCHEMA = ("source_file string, line_no long, file_mtime timestamp, listing_id string, country string, city string, date string, vacant_days int, reserved_days int, "
          "length_of_stay_avg double, occupancy double, rate_avg double, native_revenue double, revenue double, surplus string")


def test_recalls_in_any_order_equal_a_build_without_the_files(spark, tmp_path):
    draw = random.Random(6)
    rows = []
    for f in range(6):
        for line in range(60):
            month = f"2020-0{draw.randint(1, 3)}-01"
            rows.append((f"a_b_{f}.csv", line, datetime.datetime(2021, 1, 1 + f % 4), str(draw.randint(1, 12)), None, None, month, 1, 1, 1.0,
                         draw.random(), 1.0, 1.0, draw.random(), None))
    table = spark.createDataFrame(rows, SCHEMA)

    def names(*files):
        return spark.createDataFrame([(f"a_b_{f}.csv",) for f in files], "source_file string")

    def built(*recalled):
        kept = table.join(names(*recalled), "source_file", "left_anti") if recalled else table
        merged = merge_latest(None, monthly_candidates(kept), ["listing_id", "month"], MONTHLY_CURRENT_COLUMNS)
        return sorted(map(tuple, merged.select(*MONTHLY_CURRENT_COLUMNS, "file_mtime").collect()))

    one = VersionedStore(spark, str(tmp_path / "one"))
    recalls.deliver(one, table.where("source_file < 'a_b_4'"))
    recalls.recall(one, names(3))
    assert sorted(map(tuple, recalls.deliver(one, table).collect())) == built(3)       # a recalled file stays out
    changed = recalls.recall(one, names(1, 3)).collect()
    assert changed and sorted(map(tuple, recalls.current(one).collect())) == built(1, 3)
    version = one.latest_version(recalls.RECALLABLE_SET)
    assert recalls.recall(one, names(3, 1)).count() == 0 and one.latest_version(recalls.RECALLABLE_SET) == version

    other = VersionedStore(spark, str(tmp_path / "other"))
    recalls.deliver(other, table)
    recalls.recall(other, names(1, 3))
    assert sorted(map(tuple, recalls.current(other).collect())) == built(1, 3)
    recalls.recall(other, names(*range(6)))
    assert recalls.current(other).count() == 0 and set(DELIVERY_ORDER) <= set(recalls.ROW)
