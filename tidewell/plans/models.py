"""Occupancy prediction and forecasting, as grouped aggregations and joins.

The hold-out model predicts a listing-month from data before the hold-out
year only: the seasonal mean of its country and calendar month, plus the
listing's own mean deviation from that seasonal mean, shrunk toward zero
when the listing has few training months, plus the country's recent
level shift. Every term is a grouped mean, so training is a handful of
shuffles whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_START = "2024-01"
HOLDOUT_END = "2024-12"
# Prior weight, in training months, pulling a listing's deviation toward zero.
LISTING_SHRINKAGE = 3.0
# Training months counted as "recent" for the country level shift.
RECENT_FROM = "2023-01"


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumn("cal_month", F.substring("month", 6, 2).cast("int"))


def seasonal_baseline(train: DataFrame) -> tuple[DataFrame, float | None]:
    """Mean training occupancy per (country, calendar month), and the overall mean."""
    seasonal = train.groupBy("country", "cal_month").agg(F.avg("occupancy").alias("seasonal"))
    overall = train.agg(F.avg("occupancy").alias("overall")).first()["overall"]
    return seasonal, overall


def _baseline_of(rows: DataFrame, seasonal: DataFrame, overall: float | None) -> DataFrame:
    return (rows.join(seasonal, ["country", "cal_month"], "left")
            .withColumn("baseline", F.coalesce(F.col("seasonal"), F.lit(overall).cast("double"))))


def fit_predict_occupancy(current_monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions for every hold-out listing-month with an observed occupancy.

    Returns `(predictions, scored)`: predictions have the output columns;
    `scored` adds the label and the baseline for evaluation.
    """
    rows = _with_calendar(current_monthly.select("listing_id", "month", "country", "occupancy"))
    train = rows.where((F.col("month") < HOLDOUT_START) & F.col("occupancy").isNotNull())
    test = rows.where((F.col("month") >= HOLDOUT_START) & (F.col("month") <= HOLDOUT_END)
                      & F.col("occupancy").isNotNull())
    seasonal, overall = seasonal_baseline(train)
    trained = _baseline_of(train, seasonal, overall).withColumn("resid", F.col("occupancy") - F.col("baseline"))
    listing = trained.groupBy("listing_id").agg(
        (F.sum("resid") / (F.count("resid") + F.lit(LISTING_SHRINKAGE))).alias("listing_effect"))
    recent = (trained.where(F.col("month") >= RECENT_FROM).join(listing, "listing_id")
              .groupBy("country").agg(F.avg(F.col("resid") - F.col("listing_effect")).alias("country_shift")))
    scored = (_baseline_of(test.withColumnRenamed("occupancy", "label"), seasonal, overall)
              .join(listing, "listing_id", "left")
              .join(recent, "country", "left"))
    raw = F.col("baseline") + F.coalesce("listing_effect", F.lit(0.0)) + F.coalesce("country_shift", F.lit(0.0))
    scored = scored.withColumn("predicted", F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))
    return scored.select("listing_id", "month", "predicted"), scored


def holdout_mae(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the seasonal baseline."""
    return scored.agg(F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("model_mae"),
                      F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("baseline_mae"),
                      F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- forecast

FORECAST_HORIZON = 6
# Months of history whose level the forecast carries forward.
LEVEL_WINDOW = 12


def occupancy_forecast(country_months: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Seasonal-level forecast of mean occupancy per country.

    `country_months` has `(country_name, month_start, avg_occupancy)`. The
    seasonal index of a calendar month is its mean deviation from the
    country's yearly mean; the level is the mean of the last twelve
    observed months, de-seasonalised. The forecast for each of the next
    `horizon` months is level plus that month's index, clipped to 0..1.
    """
    m = country_months.where(F.col("avg_occupancy").isNotNull()).withColumn(
        "cal_month", F.month("month_start")).withColumn("yr", F.year("month_start"))
    yearly = m.groupBy("country_name", "yr").agg(F.avg("avg_occupancy").alias("year_mean"))
    dev = m.join(yearly, ["country_name", "yr"]).withColumn("dev", F.col("avg_occupancy") - F.col("year_mean"))
    index = dev.groupBy("country_name", "cal_month").agg(F.avg("dev").alias("seasonal_index"))
    last = m.groupBy("country_name").agg(F.max("month_start").alias("last_month"))
    w = Window.partitionBy("country_name").orderBy(F.col("month_start").desc())
    recent = (m.join(index, ["country_name", "cal_month"])
              .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= LEVEL_WINDOW))
    level = recent.groupBy("country_name").agg(
        F.avg(F.col("avg_occupancy") - F.col("seasonal_index")).alias("level"),
        F.count(F.lit(1)).alias("history_months"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    future = (last.join(level, "country_name").select("country_name", "last_month", "level", "history_months", steps)
              .withColumn("month_start", F.add_months("last_month", F.col("step")))
              .withColumn("cal_month", F.month("month_start")))
    out = future.join(index, ["country_name", "cal_month"], "left")
    value = F.col("level") + F.coalesce("seasonal_index", F.lit(0.0))
    return out.select("country_name", F.date_format("month_start", "yyyy-MM").alias("month"),
                      F.col("step").alias("horizon"),
                      F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)).alias("forecast_occupancy"),
                      "history_months")
