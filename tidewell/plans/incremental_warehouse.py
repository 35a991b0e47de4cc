"""Applying newly delivered listing and monthly files to the published warehouse.

The incremental warehouse is a versioned set that remembers the names and
content digests of the files it has applied and which monthly rows still
wait for their listing. A refresh cleans only files not applied before and
appends:

* new country names and months get keys after the current largest key,
  so every key already published stays valid;
* new listing rows are appended to the listing dimension;
* monthly rows whose listing is now known (new rows, and waiting rows
  whose listing has just arrived) are appended to the monthly fact;
  the rest wait for a later refresh.

If a file applied before has changed, appending can't take back its old
rows: the listing dimension and the monthly fact are then written anew from
all files, with the published keys kept. That needs every applied file to be
among the inputs.

Appended tables are committed as the previous parts plus one new part, so
a refresh writes only new rows. The row multiset of the listing dimension
and of every fact equals a full rebuild's; only the numbering of keys
differs, since a full rebuild renumbers in sorted order, and a country or
month that no row uses any longer keeps its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewell.functions import month_start
from tidewell.operators import surrogate_keys
from tidewell.plans import cleaning
from tidewell.plans.incremental import file_digests
from tidewell.plans.warehouse import Staged, Warehouse, dim_listing, fact_monthly
from tidewell.sources.raw import RawInputs
from tidewell.sources.store import VersionedStore

SET = "warehouse_incremental"
SUMMARY_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_added", LongType())])
APPENDED = ("country", "date", "airbnb_listing", "monthly_airbnb")


def _unapplied(rows: DataFrame, applied: DataFrame) -> tuple[DataFrame, bool]:
    """Digests of the files that are new or have changed, and whether any has changed."""
    files = file_digests(rows)
    fresh = files.join(applied, ["source_file", "digest"], "left_anti")
    changed = not fresh.join(applied, "source_file", "left_semi").isEmpty()
    if changed:
        gone = applied.join(files, "source_file", "left_anti").first()
        if gone is not None:
            raise ValueError(f"a file has changed, but {gone['source_file']} is no longer there to rebuild from")
    return fresh, changed


def _written(store: VersionedStore, **tables: DataFrame) -> dict[str, DataFrame]:
    """The tables, written beside the warehouse and read back."""
    name = f"{SET}_inputs"
    version, _ = store.publish(name, tables)
    return store.read_version(name, version)


def bootstrap(spark: SparkSession, raw: RawInputs, store: VersionedStore) -> DataFrame:
    """First version: a full build that also records applied files and waiting rows."""
    # Several tables are made from each staged one, which is cleaned and written once.
    wh = Warehouse.build(Staged.published(raw, lambda name, rows: _written(store, **{name: rows})[name]))
    listings = cleaning.clean_listing_rows(raw.listing_rows)
    waiting = (cleaning.clean_monthly_rows(raw.monthly_rows)
               .join(cleaning.listing_ids(listings), "listing_id", "left_anti"))
    _, counts = store.publish(SET, {**wh.tables(), "waiting_monthly": waiting,
                                    "listing_files": file_digests(raw.listing_rows),
                                    "monthly_files": file_digests(raw.monthly_rows)})
    wh.release()
    return spark.createDataFrame([(t, counts[t]) for t in wh.tables()], SUMMARY_SCHEMA)


def _extend_keys(current: DataFrame, candidates: DataFrame, value: str, key: str, order) -> DataFrame:
    """New values of `value` numbered after the largest existing `key`."""
    top = current.agg(F.max(key).alias("m")).first()["m"] or 0
    fresh = candidates.join(current.select(value), candidates[value].eqNullSafe(current[value]), "left_anti")
    return surrogate_keys(fresh.distinct(), order, "_n").select(
        (F.col("_n") + F.lit(top)).cast("int").alias(key), value)


def refresh(spark: SparkSession, raw: RawInputs, store: VersionedStore) -> DataFrame:
    """Apply new and changed files; report rows added per warehouse table.

    After a changed file the number is the growth of the table, which is
    negative if the table has shrunk.
    """
    handles = store.latest_tables(SET)
    if not handles:
        return bootstrap(spark, raw, store)
    tables = {name: handle.read() for name, handle in handles.items()}
    listing_files, listings_changed = _unapplied(raw.listing_rows, tables["listing_files"])
    monthly_files, monthly_changed = _unapplied(raw.monthly_rows, tables["monthly_files"])
    if listing_files.isEmpty() and monthly_files.isEmpty():
        return spark.createDataFrame([(t, 0) for t in APPENDED], SUMMARY_SCHEMA)

    rebuild = listings_changed or monthly_changed
    if rebuild:
        listing_files, monthly_files = file_digests(raw.listing_rows), file_digests(raw.monthly_rows)
    new_listings = cleaning.clean_listing_rows(raw.listing_rows.join(F.broadcast(listing_files), "source_file", "left_semi"))
    monthly = cleaning.clean_monthly_rows(raw.monthly_rows.join(F.broadcast(monthly_files), "source_file", "left_semi"))
    known = new_listings.select("listing_id")
    if not rebuild:
        monthly = monthly.unionByName(tables["waiting_monthly"])
        known = known.unionByName(tables["airbnb_listing"].select("listing_id"))
    known = cleaning.listing_ids(known)
    matched = _written(store, matched=monthly.join(known, "listing_id", "left_semi"))["matched"]
    still_waiting = monthly.join(known, "listing_id", "left_anti")

    names = (new_listings.select(F.col("country").alias("country_name"))
             .unionByName(matched.select(F.col("country").alias("country_name")))
             .where(F.col("country_name").isNotNull()))
    new_countries = _extend_keys(tables["country"], names, "country_name", "country_id",
                                 F.col("country_name").asc())
    dates = matched.select(month_start(F.col("date")).alias("date_actual"))
    new_dates = _extend_keys(tables["date"], dates, "date_actual", "date_id",
                             F.col("date_actual").asc_nulls_last()).select(
        "date_id", "date_actual", F.year("date_actual").alias("year"), F.month("date_actual").alias("month"),
        F.dayofmonth("date_actual").alias("day"))
    countries = tables["country"].unionByName(new_countries)
    all_dates = tables["date"].unionByName(new_dates)
    delta = Staged(listings=new_listings, monthly=matched, tourism=None, weather=None)
    listing_delta = dim_listing(delta, countries)
    fact_delta = fact_monthly(delta, countries, all_dates)

    new_tables = {"country": new_countries, "date": new_dates, "airbnb_listing": listing_delta,
                  "monthly_airbnb": fact_delta, "waiting_monthly": still_waiting,
                  "listing_files": listing_files, "monthly_files": monthly_files}
    carried = ["country", "date", "weather_normals", "tourism"]
    if not rebuild:
        carried += ["airbnb_listing", "monthly_airbnb", "listing_files", "monthly_files"]
    _, counts = store.publish(SET, new_tables, carry={t: handles[t] for t in carried})
    return spark.createDataFrame([(t, counts[t] - handles[t].rows) for t in APPENDED], SUMMARY_SCHEMA)


def read_incremental_warehouse(store: VersionedStore) -> Warehouse:
    """The newest incrementally refreshed warehouse."""
    tables = store.latest_tables(SET)
    return Warehouse.from_tables({t: tables[t] for t in ("country", "date", "airbnb_listing", "weather_normals",
                                                          "tourism", "monthly_airbnb")})
