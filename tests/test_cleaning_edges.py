"""Cleaning rules on small made-up raw rows, including dirty ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tidewell.functions import rating_band, whole_number
from tidewell.plans import cleaning
from tidewell.plans.warehouse import Staged, Warehouse

SHEET_COLS = ["row_no", "basic_data_and_indicators"] + [f"unnamed_{i}" for i in range(1, 7)] + \
    ["units", "notes", "y2020", "y2021"]


def sheet(spark, rows):
    """rows: (row_no, country, unnamed_4, unnamed_5, unnamed_6, y2020, y2021)."""
    full = [(r[0], r[1], None, None, None, r[2], r[3], r[4], None, None, r[5], r[6]) for r in rows]
    schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in SHEET_COLS)
    return spark.createDataFrame(full, schema)


def test_forward_fill_before_filter(spark):
    s = sheet(spark, [(0, None, None, None, "Personal", "1", None), (1, "A", "Arrivals", None, None, None, None),
                      (2, None, None, None, "Personal", "2", None), (3, "B", None, None, "Personal", "3", None)])
    got = {r.country: r.arrivals_personal for r in cleaning.clean_arrivals(s).collect()}
    assert got == {None: 1.0, "A": 2.0, "B": 3.0}


def test_placeholder_first_wins_and_total_needs_both(spark):
    s = sheet(spark, [(0, "X", "Arrivals", None, None, None, None),
                      (1, None, None, None, "Personal", "..", "31"),
                      (2, None, None, None, "Personal", "5", None),
                      (3, None, None, None, "Business and professional", "2", ".."),
                      (4, None, "of which", None, "Personal", "99", "99"),
                      (5, "Y", "Arrivals", None, None, None, None),
                      (6, None, None, None, "Personal", None, None)])
    got = {(r.country, r.year): (r.arrivals_personal, r.arrivals_business, r.total_arrivals)
           for r in cleaning.clean_arrivals(s).collect()}
    assert got == {("X", 2020): (None, 2.0, None), ("X", 2021): (31.0, None, None)}


def test_expenditure_label_must_match_exactly(spark):
    s = sheet(spark, [(0, "X", "Expenditure", None, None, None, None),
                      (1, None, None, "Travel ", None, "5", "6"),
                      (2, None, None, "Travel", None, "7", ".."),
                      (3, None, None, "Travel", None, "8", None)])
    got = sorted((r.country, r.year, r.tourism_expenditure) for r in cleaning.clean_expenditure(s).collect())
    assert got == [("X", 2020, 7.0), ("X", 2020, 8.0)]


def test_repeated_departures_multiply_then_first_is_kept(spark):
    arr = sheet(spark, [(0, "X", "Arrivals", None, None, None, None),
                        (1, None, None, None, "Personal", "10", None)])
    exp = sheet(spark, [(0, "X", "Expenditure", None, None, None, None)])
    dep = sheet(spark, [(0, "X", "Departures", None, "Departures", None, None),
                        (1, None, None, None, None, "7", None), (2, None, None, None, None, "9", None)])
    rows = cleaning.clean_tourism_rows(arr, exp, dep)
    assert sorted(r.total_departures for r in rows.collect()) == [7.0, 9.0]
    weather = spark.createDataFrame([], "country string, month string, min_temp double, mean_temp double, "
                                        "max_temp double, precipitation double, hours_of_sunshine double, "
                                        "country_spelling string")
    empty_l = spark.createDataFrame([], ", ".join(f"{c} string" for c in cleaning.LISTING_COLUMNS)).select(
        F.col("listing_id").cast("bigint"), *[c for c in cleaning.LISTING_COLUMNS[1:]])
    empty_m = spark.createDataFrame([], ", ".join(f"{c} string" for c in cleaning.MONTHLY_COLUMNS)).select(
        F.col("listing_id").cast("bigint"), *[c for c in cleaning.MONTHLY_COLUMNS[1:]])
    wh = Warehouse.build(Staged(empty_l, empty_m, rows, weather))
    assert [r.total_departures for r in wh.tourism.collect()] == [7.0]


def weather_rows(spark, rows):
    months = cleaning.MONTH_ABBREVIATIONS
    schema = "measure_file string, line_no bigint, Country string, station_id string, " + \
        ", ".join(f"{m} double" for m in months)
    full = [(f, i, c, f"s{i}", *(vals + [None] * (12 - len(vals)))) for i, (f, c, vals) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def test_weather_sentinel_mean_and_coverage(spark):
    w = weather_rows(spark, [("tempMin.csv", "Ab", [20.0, -99.9]), ("tempMin.csv", "Ab", [-99.9, -99.9]),
                             ("tempMin.csv", "Ab", [22.0, -99.9]), ("tempMax.csv", "Only max", [30.0]),
                             ("tempMin.csv", "AB", [1.0]), ("tempAvg.csv", "Ab", [5.0]),
                             ("tempMin.csv", None, [3.0])])
    got = {(r.country, r.month, r.country_spelling): (r.min_temp, r.mean_temp)
           for r in cleaning.clean_weather_rows(w).collect()}
    assert got[("ab", "Jan", "Ab")] == (21.0, 5.0)
    assert got[("ab", "Feb", "Ab")] == (None, None)
    assert got[("ab", "Jan", "AB")] == (1.0, None)
    assert not any(k[0] == "only max" for k in got)
    assert not any(k[2] is None for k in got)


LISTING_SCHEMA = ("source_file string, line_no bigint, file_mtime timestamp, listing_id string, listing_name string, "
                  "country string, city string, listing_type string, room_type string, currency string, "
                  "guests double, bedrooms double, cancellation_policy string, rating_overall double, "
                  "ttm_revenue double, ttm_avg_rate double, surplus string")
MONTHLY_SCHEMA = ("source_file string, line_no bigint, file_mtime timestamp, listing_id string, country string, "
                  "city string, date string, vacant_days int, reserved_days int, length_of_stay_avg double, "
                  "occupancy double, rate_avg double, native_revenue double, revenue double, surplus string")
T0 = datetime.datetime(2024, 1, 1)


def listing(spark, rows):
    """rows: (file, line, id, guests, rating, surplus)."""
    full = [(f, n, T0, i, "name", "stale", None, "Entire condo", "entire_home", "USD", g, None, "Flexible", r,
             None, None, s) for f, n, i, g, r, s in rows]
    return spark.createDataFrame(full, LISTING_SCHEMA)


def monthly(spark, rows):
    """rows: (file, line, id, date, occupancy)."""
    full = [(f, n, T0, i, None, None, d, 10, 20, 2.0, o, 50.0, 100.0, 90.0, None) for f, n, i, d, o in rows]
    return spark.createDataFrame(full, MONTHLY_SCHEMA)


def test_identifiers_are_exact_whole_numbers(spark):
    lst = listing(spark, [("Thailand_x_y.csv", 1, "12.0", 2.7, float("nan"), None),
                          ("Thailand_x_y.csv", 2, "abc", None, None, None),
                          ("new land_big city_a_b.csv", 3, "9007199254740993", None, 4.495, None),
                          ("Thailand_x_y.csv", 4, "77", 1.0, 1.0, "extra,field"),
                          ("Thailand_x_y.csv", 5, "12.5", 1.0, 1.0, None)])
    got = sorted((r.listing_id, r.country, r.city, r.guests, r.rating_overall)
                 for r in cleaning.clean_listings(lst).collect())
    assert got == [(12, "Thailand", "x", 2, None), (9007199254740993, "new land", "big city", None, 4.495)]
    mon = monthly(spark, [("Thailand_x_m.csv", 1, "12", "2022-01-01", 0.5),
                          ("Thailand_x_m.csv", 2, "abc", "2022-01", 0.5),
                          ("Thailand_x_m.csv", 3, "99", "2022-01", 0.5)])
    kept = cleaning.reconcile_monthly(cleaning.clean_monthly(mon), cleaning.clean_listings(lst)).collect()
    assert [(r.listing_id, r.date) for r in kept] == [(12, "2022-01")]
    reasons = sorted((r.table_name, r.line_no, r.reason) for r in cleaning.quarantine_bad_lines(lst, mon).collect())
    assert reasons == [("listing_rows", 2, "bad_listing_id"), ("listing_rows", 4, "extra_fields"),
                       ("listing_rows", 5, "bad_listing_id"), ("monthly_rows", 2, "bad_listing_id"),
                       ("monthly_rows", 3, "unknown_listing")]


def test_rating_bands_and_whole_number(spark):
    df = spark.createDataFrame([(4.495,), (3.999,), (0.0,), (None,), (4.5,), (3.0,)], "r double")
    assert [r[0] for r in df.select(rating_band(F.col("r"))).collect()] == [
        "Good (4.0–4.49)", "Average (3.0–3.99)", "Low (<3.0)", "Unrated", "Excellent (4.5–5.0)", "Average (3.0–3.99)"]
    ids = spark.createDataFrame([("123.0",), ("600000000015216310",), ("",), ("1.5",), (None,), ("#REF!",)], "s string")
    assert [r[0] for r in ids.select(whole_number(F.col("s"))).collect()] == [
        123, 600000000015216310, None, None, None, None]


def test_file_name_country_keeps_case(spark):
    lst = listing(spark, [("Thailand_x_y.csv", 1, "1", None, None, None)])
    arr = sheet(spark, [(0, "THAILAND", "Arrivals", None, None, None, None),
                        (1, None, None, None, "Personal", "10", None)])
    empty = sheet(spark, [])
    tourism = cleaning.clean_tourism_rows(arr, empty, empty)
    weather = cleaning.clean_weather_rows(weather_rows(spark, []))
    mon = cleaning.clean_monthly_rows(monthly(spark, []))
    wh = Warehouse.build(Staged(cleaning.clean_listing_rows(lst), mon, tourism, weather))
    assert [r.country_name for r in wh.country.orderBy("country_id").collect()] == ["Thailand", "thailand"]
