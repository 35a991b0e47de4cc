"""Incremental refresh of the warehouse against a full rebuild."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.plans import incremental_warehouse
from tidewell.plans.warehouse import Staged, Warehouse
from tidewell.sources.raw import RawInputs
from tidewell.sources.store import VersionedStore


class Before(RawInputs):
    """The raw inputs as they stood before a delivery cut-off."""

    cutoff = "2024-07-01"

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name in ("listing_rows", "monthly_rows"):
            return df.where(F.col("file_mtime") < F.lit(self.cutoff).cast("timestamp"))
        return df


def named_fact(wh: Warehouse) -> DataFrame:
    return (wh.monthly_airbnb.join(wh.country, "country_id", "left").join(wh.date, "date_id", "left")
            .select("listing_id", "country_name", "date_actual", "occupancy", "vacant_days", "rate_avg"))


def test_refresh_equals_full_rebuild_and_keeps_keys(spark, small_dir):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="incremental-"))
    incremental_warehouse.refresh(spark, Before(spark, small_dir), store)
    first = {r.country_name: r.country_id for r in incremental_warehouse.read_incremental_warehouse(store)
             .country.collect()}
    added = {r.table_name: r.rows_added for r in incremental_warehouse.refresh(spark, RawInputs(spark, small_dir),
                                                                                store).collect()}
    assert added["monthly_airbnb"] > 0
    inc = incremental_warehouse.read_incremental_warehouse(store)
    full = Warehouse.build(Staged.from_raw(RawInputs(spark, small_dir)))
    a, b = named_fact(inc), named_fact(full)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    after = {r.country_name: r.country_id for r in inc.country.collect()}
    assert all(after[name] == key for name, key in first.items())
    again = {r.table_name: r.rows_added for r in incremental_warehouse.refresh(spark, RawInputs(spark, small_dir),
                                                                                store).collect()}
    assert set(again.values()) == {0}


class Changed(RawInputs):
    """The raw inputs after one monthly file lost a line and another was restated."""

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name != "monthly_rows":
            return df
        files = [r[0] for r in df.select("source_file").distinct().orderBy("source_file").limit(2).collect()]
        return (df.where(~((F.col("source_file") == files[0]) & (F.col("line_no") == 1)))
                .withColumn("vacant_days", F.when(F.col("source_file") == files[1], 7).otherwise(F.col("vacant_days"))))


def test_changed_files_give_what_a_full_rebuild_gives(spark, small_dir):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="incremental-"))
    incremental_warehouse.refresh(spark, RawInputs(spark, small_dir), store)
    incremental_warehouse.refresh(spark, Changed(spark, small_dir), store)
    a = named_fact(incremental_warehouse.read_incremental_warehouse(store))
    b = named_fact(Warehouse.build(Staged.from_raw(Changed(spark, small_dir))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
