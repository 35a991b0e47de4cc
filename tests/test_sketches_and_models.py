"""Sketch error bounds, hold-out accuracy of the model, forecast back-test."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidewell import jobs
from tidewell.functions import valid_year_month
from tidewell.plans import analytics, incremental, models
from tidewell.sources.raw import RawInputs


def test_approx_distinct_within_bounds(spark, medium_dir):
    monthly = jobs.staged(spark, medium_dir).monthly
    approx = analytics.approx_distinct_listings(monthly)
    exact = (monthly.where(valid_year_month(F.col("date"))).groupBy("country", F.col("date").alias("month"))
             .agg(F.count_distinct("listing_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, ["country", "month"], "full").collect()
    assert rows
    for r in rows:
        assert r.approx_listings is not None and r.rows == r.n
        allowed = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.approx_listings - r.exact) <= allowed


def test_approx_quantiles_rank_error(spark, medium_dir):
    monthly = jobs.staged(spark, medium_dir).monthly
    got = {r.country: r for r in analytics.approx_occupancy_quantiles(monthly).collect()}
    values = {}
    for r in monthly.where(F.col("occupancy").isNotNull()).select("country", "occupancy").collect():
        values.setdefault(r.country, []).append(r.occupancy)
    assert got.keys() == values.keys()
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country].n == n
        for q, v in ((0.5, got[country].p50), (0.9, got[country].p90)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_holdout_model_beats_seasonal_baseline(spark, medium_dir):
    current = incremental.merge_latest(
        None, incremental.monthly_candidates(RawInputs(spark, medium_dir).monthly_rows),
        ["listing_id", "month"], incremental.MONTHLY_CURRENT_COLUMNS)
    predictions, scored = models.fit_predict_occupancy(current)
    r = models.holdout_mae(scored).first()
    assert r.rows > 0 and r.model_mae <= 0.9 * r.baseline_mae
    assert predictions.where((F.col("predicted") < 0) | (F.col("predicted") > 1)).count() == 0
    assert predictions.count() == predictions.select("listing_id", "month").distinct().count()


def test_forecast_back_test_beats_last_year(spark, medium_dir):
    wh = jobs.warehouse(spark, medium_dir)
    monthly = (wh.monthly_airbnb.join(wh.date.where(F.col("date_actual").isNotNull()), "date_id")
               .join(wh.country, "country_id")
               .groupBy("country_name", F.col("date_actual").alias("month_start"))
               .agg(F.avg("occupancy").alias("avg_occupancy")))
    history = monthly.where(F.col("month_start") < F.lit("2024-07-01").cast("date"))
    forecast = models.occupancy_forecast(history, horizon=6)
    actual = monthly.select("country_name", F.date_format("month_start", "yyyy-MM").alias("month"),
                            F.col("avg_occupancy").alias("actual"))
    naive = monthly.select("country_name", F.date_format(F.add_months("month_start", 12), "yyyy-MM").alias("month"),
                           F.col("avg_occupancy").alias("last_year"))
    joined = forecast.join(actual, ["country_name", "month"]).join(naive, ["country_name", "month"])
    r = joined.agg(F.avg(F.abs(F.col("forecast_occupancy") - F.col("actual"))).alias("f"),
                   F.avg(F.abs(F.col("last_year") - F.col("actual"))).alias("n"), F.count(F.lit(1)).alias("c")).first()
    assert r.c > 0 and r.f < r.n
