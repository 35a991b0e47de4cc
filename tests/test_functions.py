"""Scalar functions and the labelled roll-up on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tidewell.functions import (file_city, file_country, month_number, month_start, read_number, round_half_up,
                                two_digit_month, valid_year_month, year_month)
from tidewell.operators import RollupKey, first_per_key, labelled_rollup, latest_per_key


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v"))).first()[0]


def test_rounding_halves_away_from_zero_after_decimal_cut(spark):
    assert one(spark, lambda c: round_half_up(c, 2), 0.28499999999999992, "double") == Decimal("0.29")
    assert one(spark, lambda c: round_half_up(c, 2), 0.125, "double") == Decimal("0.13")
    assert one(spark, lambda c: round_half_up(c, 0), -2.5, "double") == Decimal("-3")
    assert one(spark, lambda c: round_half_up(c, 2), None, "double") is None


def test_text_parsing(spark):
    assert [one(spark, read_number, v, "string") for v in ["1876.3", "..", "1,234", " 7 ", "NaN", None]] == [
        1876.3, None, None, 7.0, None, None]
    assert [one(spark, valid_year_month, v, "string") for v in ["2019-01", "2019-13", "N/A", None]] == [
        True, False, False, False]
    assert one(spark, lambda c: year_month(c), "2019-01-01 00:00:00", "string") == "2019-01"
    assert str(one(spark, month_start, "2024-02", "string")) == "2024-02-01"
    assert one(spark, month_start, "bad!", "string") is None
    assert [one(spark, month_number, v, "string") for v in ["Jan", "Dec", "jan", None]] == [1, 12, None, None]
    assert one(spark, two_digit_month, 3, "int") == "03"


def test_file_name_parts(spark):
    names = ["loenne_old_velveloum_listings_0000.csv", "new land_big city_a_b.csv", "drimark_velkå_monthly_1.csv"]
    got = [(one(spark, file_country, n, "string"), one(spark, file_city, n, "string")) for n in names]
    assert got == [("loenne", "old"), ("new land", "big city"), ("drimark", "velkå")]


def test_rollup_labels_null_keys_and_empty_total(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", None, 3.0), (None, "y", 5.0)], "k1 string, k2 string, v double")
    keys = [RollupKey("k1", "ALL K1"), RollupKey("k2", "ALL K2")]
    rows = [tuple(r) for r in labelled_rollup(df, keys, [F.sum("v").alias("s"), F.count("_real").alias("n")]).collect()]
    assert rows == [("a", "x", 1.0, 1), ("a", None, 3.0, 1), ("a", "ALL K2", 4.0, 2),
                    (None, "y", 5.0, 1), (None, "ALL K2", 5.0, 1), ("ALL K1", "ALL K2", 9.0, 3)]
    empty = df.where(F.lit(False))
    assert [tuple(r) for r in labelled_rollup(empty, keys, [F.sum("v").alias("s"),
                                                            F.count("_real").alias("n")]).collect()] == [
        ("ALL K1", "ALL K2", None, 0)]


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, None), (2, 5, "z")], "k int, o int, p string")
    first = {r.k: r.p for r in first_per_key(df, ["k"], ["o"], ["p"]).collect()}
    latest = {r.k: (r.o, r.p) for r in latest_per_key(df, ["k"], ["o"], ["o", "p"]).collect()}
    assert first == {1: "a", 2: "z"} and latest == {1: (3, "c"), 2: (5, "z")}


def test_rounding_starts_from_fifteen_digits(spark):
    values = [(123456.49999999999, 0, "123457"), (0.2849999999996, 2, "0.28"), (0.285, 2, "0.29"), (-0.285, 2, "-0.29"), (2.5, 0, "3"),
              (1e-20, 2, "0.00"), (float("nan"), 2, None), (None, 2, None)]
    for value, scale, expected in values:
        got = spark.createDataFrame([(value,)], "x double").select(round_half_up(F.col("x"), scale)).first()[0]
        assert (None if got is None else str(got)) == expected, value
