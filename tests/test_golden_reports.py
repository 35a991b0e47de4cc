"""The five reports on a tiny hand-made warehouse, rows and order checked.

All rows below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewell.plans import reports
from tidewell.plans.cleaning import LISTING_COLUMNS, MONTHLY_COLUMNS
from tidewell.plans.warehouse import Staged, Warehouse

LISTINGS = [
    (1, "thailand", "bangkok", "Entire condo", "entire_home", 4.5),
    (2, "thailand", "phuket", "Private room", "private_room", 4.0),
    (3, "vietnam", "hanoi", "Entire condo", "entire_home", None),
    (5, "vietnam", "hue", "Entire condo", "entire_home", 3.0),
    (6, "vietnam", "hue", "Tiny home", "entire_home", 5.0),
    (9007199254740993, "vietnam", "hanoi", "Room in hotel", "hotel_room", 2.99),
]
MONTHLY = [
    (1, "thailand", "2021-01", 0.5), (1, "thailand", "2022-01", 0.75), (1, "thailand", "2022-02", 0.25),
    (2, "thailand", "2022-01", 1.0), (3, "vietnam", "2022-01", 0.125), (5, "vietnam", "2022-02", None),
    (9007199254740993, "vietnam", "2021-01", 0.5),
]
TOURISM = [
    ("laos", 2022, None, None, None, None), ("thailand", 2020, 100.0, 80.0, 20.0, 10.0),
    ("thailand", 2021, 11.0, 10.0, 1.0, None), ("thailand", 2022, None, 31.0, None, 5.0),
    ("vietnam", 2022, 50.0, 45.0, 5.0, 7.0),
]


def staged_frames(spark, listings=LISTINGS, monthly=MONTHLY, tourism=TOURISM) -> Staged:
    lst = spark.createDataFrame(listings, "listing_id bigint, country string, city string, listing_type string, "
                                           "room_type string, rating_overall double")
    for c, t in [("listing_name", "string"), ("currency", "string"), ("guests", "int"), ("bedrooms", "int"),
                 ("cancellation_policy", "string"), ("ttm_revenue", "double"), ("ttm_avg_rate", "double")]:
        lst = lst.withColumn(c, F.lit(None).cast(t))
    mon = spark.createDataFrame(monthly, "listing_id bigint, country string, date string, occupancy double")
    for c, t in [("city", "string"), ("vacant_days", "int"), ("reserved_days", "int"),
                 ("length_of_stay_avg", "double"), ("rate_avg", "double"), ("native_revenue", "double"),
                 ("revenue", "double")]:
        mon = mon.withColumn(c, F.lit(None).cast(t))
    tou = spark.createDataFrame(tourism, "country string, year int, total_arrivals double, arrivals_personal double, "
                                         "arrivals_business double, total_departures double")
    tou = (tou.withColumn("tourism_expenditure", F.lit(None).cast("double"))
           .withColumn("expenditure_row", F.lit(None).cast("long"))
           .withColumn("departures_row", F.lit(None).cast("long")))
    wea = spark.createDataFrame([], "country string, month string, min_temp double, mean_temp double, "
                                    "max_temp double, precipitation double, hours_of_sunshine double, "
                                    "country_spelling string")
    return Staged(lst.select(*LISTING_COLUMNS), mon.select(*MONTHLY_COLUMNS), tou, wea)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.build(staged_frames(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(x):
    return None if x is None else Decimal(x)


def test_keys(wh):
    assert rows(wh.country.orderBy("country_id")) == [(1, "laos"), (2, "thailand"), (3, "vietnam")]
    assert [(r[0], str(r[1])) for r in rows(wh.date.orderBy("date_id"))] == [
        (1, "2021-01-01"), (2, "2022-01-01"), (3, "2022-02-01")]


def test_occupancy_by_country(wh):
    assert rows(reports.occupancy_by_country(wh)) == [
        ("thailand", "01", d("0.75")), ("thailand", "02", d("0.25")), ("thailand", "ALL MONTHS", d("0.63")),
        ("vietnam", "01", d("0.31")), ("vietnam", "02", None), ("vietnam", "ALL MONTHS", d("0.31")),
        ("ALL COUNTRIES", "ALL MONTHS", d("0.52"))]


def test_occupancy_by_country_filtered_by_upper_case(wh):
    assert rows(reports.occupancy_by_country(wh, country="THAILAND")) == [
        ("thailand", "01", d("0.75")), ("thailand", "02", d("0.25")), ("thailand", "ALL MONTHS", d("0.63")),
        ("ALL COUNTRIES", "ALL MONTHS", d("0.63"))]


def test_sentinel_means_no_filter(wh):
    assert rows(reports.occupancy_by_country(wh, country="All Countries")) == rows(reports.occupancy_by_country(wh))


def test_occupancy_vs_arrivals(wh):
    assert rows(reports.occupancy_vs_arrivals(wh)) == [
        ("laos", "2022", None, None), ("laos", "ALL YEARS", None, None),
        ("thailand", "2020", None, d("100")), ("thailand", "2021", d("0.50"), d("11")),
        ("thailand", "2022", d("0.67"), None), ("thailand", "ALL YEARS", d("0.59"), d("56")),
        ("vietnam", "2022", d("0.13"), d("50")), ("vietnam", "ALL YEARS", d("0.13"), d("50")),
        ("ALL COUNTRIES", "ALL YEARS", d("0.43"), d("54"))]


def test_occupancy_by_type(wh):
    assert rows(reports.occupancy_by_type(wh)) == [
        ("thailand", "Entire condo", d("0.50"), 1), ("thailand", "Private room", d("1.00"), 1),
        ("thailand", "ALL TYPES", d("0.63"), 2), ("vietnam", "Entire condo", d("0.13"), 2),
        ("vietnam", "Room in hotel", d("0.50"), 1), ("vietnam", "ALL TYPES", d("0.31"), 3),
        ("ALL COUNTRIES", "ALL TYPES", d("0.52"), 5)]


def test_filter_matching_nothing_keeps_total(wh):
    assert rows(reports.occupancy_by_type(wh, country="nowhere")) == [("ALL COUNTRIES", "ALL TYPES", None, 0)]


def test_type_sentinels(wh):
    full = rows(reports.occupancy_by_type(wh))
    assert rows(reports.occupancy_by_type(wh, listing_type="All listing types")) == full
    assert rows(reports.occupancy_by_type(wh, listing_type="")) == full


def test_occupancy_by_rating(wh):
    assert rows(reports.occupancy_by_rating(wh)) == [
        ("Average (3.0–3.99)", "vietnam", "entire_home", None, 1),
        ("Average (3.0–3.99)", "vietnam", "ALL ROOM TYPES", None, 1),
        ("Average (3.0–3.99)", "ALL COUNTRIES", "ALL ROOM TYPES", None, 1),
        ("Excellent (4.5–5.0)", "thailand", "entire_home", d("0.50"), 1),
        ("Excellent (4.5–5.0)", "thailand", "ALL ROOM TYPES", d("0.50"), 1),
        ("Excellent (4.5–5.0)", "ALL COUNTRIES", "ALL ROOM TYPES", d("0.50"), 1),
        ("Good (4.0–4.49)", "thailand", "private_room", d("1.00"), 1),
        ("Good (4.0–4.49)", "thailand", "ALL ROOM TYPES", d("1.00"), 1),
        ("Good (4.0–4.49)", "ALL COUNTRIES", "ALL ROOM TYPES", d("1.00"), 1),
        ("Low (<3.0)", "vietnam", "hotel_room", d("0.50"), 1),
        ("Low (<3.0)", "vietnam", "ALL ROOM TYPES", d("0.50"), 1),
        ("Low (<3.0)", "ALL COUNTRIES", "ALL ROOM TYPES", d("0.50"), 1),
        ("Unrated", "vietnam", "entire_home", d("0.13"), 1),
        ("Unrated", "vietnam", "ALL ROOM TYPES", d("0.13"), 1),
        ("Unrated", "ALL COUNTRIES", "ALL ROOM TYPES", d("0.13"), 1),
        ("ALL RATING GROUPS", "ALL COUNTRIES", "ALL ROOM TYPES", d("0.52"), 5)]


def test_tourism_rollup(wh):
    assert rows(reports.tourism_rollup(wh)) == [
        ("laos", "2022", None, None, None, None), ("laos", "ALL YEARS", None, None, None, None),
        ("thailand", "2020", 100.0, 10.0, d("80"), d("20")), ("thailand", "2021", 11.0, None, d("10"), d("1")),
        ("thailand", "2022", None, 5.0, d("31"), None), ("thailand", "ALL YEARS", 111.0, 15.0, d("40"), d("11")),
        ("vietnam", "2022", 50.0, 7.0, d("45"), d("5")), ("vietnam", "ALL YEARS", 50.0, 7.0, d("45"), d("5")),
        ("ALL COUNTRIES", "ALL YEARS", 161.0, 22.0, d("42"), d("9"))]


def test_duplicate_listing_multiplies_fact_rows(spark):
    listings = LISTINGS + [(2, "thailand", "phuket", "Private room", "private_room", 4.0)]
    wh = Warehouse.build(staged_frames(spark, listings=listings))
    thai = [r for r in rows(reports.occupancy_by_type(wh)) if r[:2] == ("thailand", "ALL TYPES")]
    assert thai == [("thailand", "ALL TYPES", d("0.70"), 2)]


def test_a_hot_listing_is_weighted_without_joining_every_pair_of_rows(spark):
    listings = [(1, "thailand", "bangkok", "Entire condo", "entire_home", 4.5)] * 1000 + [
        (2, "thailand", "phuket", "Entire condo", "entire_home", 4.0)]
    monthly = [(1, "thailand", "2022-01", 0.25)] * 1000 + [(2, "thailand", "2022-01", 1.0)] * 10
    wh = Warehouse.build(staged_frames(spark, listings=listings, monthly=monthly))
    joined = reports._listing_occupancy(wh, [F.col("listing_type")])
    assert sorted((r.listing_id, r._occ_sum, r._occ_n) for r in joined.collect()) == [
        (1, 250_000.0, 1_000_000), (2, 10.0, 10)]
    assert rows(reports.occupancy_by_type(wh))[0] == ("thailand", "Entire condo", d("0.25"), 2)


def test_null_date_is_numbered_last_and_reported_apart(spark):
    monthly = MONTHLY + [(1, "thailand", None, 0.9)]
    wh = Warehouse.build(staged_frames(spark, monthly=monthly))
    dates = rows(wh.date.orderBy("date_id"))
    assert dates[-1][0] == 4 and dates[-1][1] is None
    r1 = rows(reports.occupancy_by_country(wh))
    thai = [r for r in r1 if r[0] == "thailand"]
    assert [r[1] for r in thai] == ["01", "02", None, "ALL MONTHS"]
