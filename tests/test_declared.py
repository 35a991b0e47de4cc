"""Loading under the declared schema, on rows made up for the test."""

from __future__ import annotations

import datetime
import decimal

import pytest

from tidewell import jobs
from tidewell.plans.declared import DECLARED_SET, load_declared_warehouse
from tidewell.plans.warehouse import Staged
from tidewell.sources.store import VersionedStore

LISTING = ("listing_id long, listing_name string, country string, city string, listing_type string, room_type string, currency string, guests int, "
           "bedrooms int, cancellation_policy string, rating_overall double, ttm_revenue double, ttm_avg_rate double, source_file string, line_no long, file_mtime timestamp")
MONTHLY = ("listing_id long, country string, city string, date string, vacant_days int, reserved_days int, length_of_stay_avg double, occupancy double, "
           "rate_avg double, native_revenue double, revenue double, source_file string, line_no long, file_mtime timestamp")
TOURISM = ("country string, year int, total_arrivals double, arrivals_personal double, arrivals_business double, tourism_expenditure double, "
           "total_departures double, expenditure_row long, departures_row long")
WEATHER = ("country string, month string, min_temp double, mean_temp double, max_temp double, precipitation double, hours_of_sunshine double, country_spelling string")


def staged(spark):
    def day(n):
        return datetime.datetime(2024, 1, n)

    def listing(i, name="Hut", city="port", rating=4.256, revenue=1.0, at=1, line=1):
        return (i, name, "landia", city, "Entire hut", "entire_home", "EUR", 2, 1, None, rating, revenue, 1.0, "f", line, day(at))

    def month(i, date="2020-01", occupancy=0.125, at=1, line=1):
        return (i, "landia", "port", date, 1, 1, 1.0, occupancy, 10.0, 5.0, 1.0, "m", line, day(at))

    listings = [listing(1), listing(1, name="Hut, newer", at=2), listing(1, name="x" * 256, at=3),   # the newest copy is too long
                listing(2, city=None), listing(3, rating=999.995), listing(4, rating=999.994, revenue=float("nan"))]
    monthly = [month(1), month(1, occupancy=0.5, at=2), month(1, occupancy=0.5, at=2), month(2), month(3), month(4), month(4, date=None), month(4, date="2020-02", occupancy=float("inf"))]
    monthly += [month(4, date="2020-03", line=i) for i in range(2000)]                                # one key with most rows
    return Staged(spark.createDataFrame(listings, LISTING), spark.createDataFrame(monthly, MONTHLY),
                  spark.createDataFrame([("landia", 2020, 1.5, 1.0, -0.5, 7.0, 1e19, 1, 1), ("landia", 2021, 2.5, None, None, None, None, 1, 1)], TOURISM),
                  spark.createDataFrame([("landia", "Jan", 1.0, 2.0, 3.0, 4.0, None, "Landia"), ("landia", "Brr", 1.0, 2.0, 3.0, 4.0, None, "Landia")], WEATHER))


def test_rows_are_loaded_or_rejected_for_the_first_reason(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    got = {(r.table_name, r.outcome): r.row_count for r in load_declared_warehouse(spark, staged(spark), store).collect()}
    assert got == {
        ("country", "loaded"): 1, ("date", "loaded"): 3, ("date", "null"): 1,
        ("airbnb_listing", "loaded"): 2, ("airbnb_listing", "type"): 2, ("airbnb_listing", "null"): 1, ("airbnb_listing", "duplicate_key"): 1,
        ("weather_normals", "loaded"): 1, ("weather_normals", "null"): 1, ("tourism", "loaded"): 1, ("tourism", "type"): 1,
        ("monthly_airbnb", "loaded"): 3, ("monthly_airbnb", "foreign_key"): 3, ("monthly_airbnb", "type"): 1, ("monthly_airbnb", "duplicate_key"): 2001}
    tables = store.latest(DECLARED_SET)
    names = {r.listing_id: (r.listing_name, r.rating_overall, r.ttm_revenue) for r in tables["airbnb_listing"].collect()}
    assert names == {1: ("Hut, newer", decimal.Decimal("4.26"), decimal.Decimal("1.00")), 4: ("Hut", decimal.Decimal("999.99"), None)}
    assert dict(tables["tourism"].dtypes)["total_arrivals"] == "bigint" and tables["tourism"].first().total_arrivals == 3
    assert {r.occupancy for r in tables["monthly_airbnb"].where("listing_id = 1").collect()} == {decimal.Decimal("0.50")}


@pytest.mark.parametrize("folder", ["small_dir"])
def test_counts_add_up_to_the_warehouse(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sums = {r.table_name: r.n for r in jobs.load_declared_warehouse(spark, folder).groupBy("table_name").agg({"row_count": "sum"}).toDF("table_name", "n").collect()}
    assert sums == {r.table_name: r.row_count for r in jobs.build_warehouse(spark, folder).collect()}
