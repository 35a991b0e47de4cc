"""Analytical views over the warehouse and the staged monthly table.

Everything is grouping and joining on the fact's keys; per-country series
(months, years) are aggregated first, so the few windows here run over
small aggregated frames rather than over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions import month_start, rating_band, round_half_up, two_digit_month, valid_year_month
from tidewell.operators import RollupKey, labelled_rollup
from tidewell.plans.warehouse import Warehouse

TOP_DESTINATIONS = 5


def _dated_monthly(wh: Warehouse) -> DataFrame:
    """Monthly fact rows with a real date, their date parts and country name."""
    return (wh.monthly_airbnb
            .join(wh.date.where(F.col("date_actual").isNotNull()).select("date_id", "date_actual", "month"),
                  "date_id")
            .join(wh.country, "country_id"))


def occupancy_trend_monthly(wh: Warehouse) -> DataFrame:
    """Mean occupancy and active listings per country and calendar month,
    with the change from the same country's previous calendar month."""
    monthly = (_dated_monthly(wh)
               .groupBy("country_name", "date_actual")
               .agg(F.avg("occupancy").alias("avg_occupancy"),
                    F.count_distinct("listing_id").alias("active_listings")))
    w = Window.partitionBy("country_name").orderBy("date_actual")
    prev_date = F.lag("date_actual").over(w)
    prev_occ = F.lag("avg_occupancy").over(w)
    change = F.when(prev_date == F.add_months(F.col("date_actual"), -1), F.col("avg_occupancy") - prev_occ)
    return monthly.select("country_name", F.date_format("date_actual", "yyyy-MM").alias("month"),
                          "avg_occupancy", "active_listings", change.alias("mom_change"))


def _tourism_named(wh: Warehouse) -> DataFrame:
    return wh.tourism.join(wh.country, "country_id")


def arrivals_yoy_growth(wh: Warehouse) -> DataFrame:
    """Arrivals per country and year beside the previous year's, with growth."""
    cur = _tourism_named(wh).select("country_name", "year", "total_arrivals")
    prev = cur.select("country_name", (F.col("year") + 1).alias("year"),
                      F.col("total_arrivals").alias("prev_arrivals"))
    joined = cur.join(prev, ["country_name", "year"], "left")
    growth = F.when(F.col("prev_arrivals") != 0, F.col("total_arrivals") / F.col("prev_arrivals") - 1)
    return joined.select("country_name", "year", "total_arrivals", "prev_arrivals", growth.alias("growth"))


def top_destinations(wh: Warehouse, k: int = TOP_DESTINATIONS) -> DataFrame:
    """The k countries with most inbound arrivals in each year."""
    rows = _tourism_named(wh).where(F.col("total_arrivals").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("total_arrivals").desc(), F.col("country_name").asc())
    ranked = rows.select("year", F.row_number().over(w).alias("rank"), "country_name", "total_arrivals")
    return ranked.where(F.col("rank") <= k)


def seasonal_profile(wh: Warehouse) -> DataFrame:
    """Month-of-year occupancy per country beside that month's weather normals."""
    occ = (_dated_monthly(wh)
           .groupBy("country_id", "country_name", "month")
           .agg(F.count(F.lit(1)).alias("rows"), F.avg("occupancy").alias("avg_occupancy")))
    weather = wh.weather_normals.select("country_id", "month", "mean_temp", "precipitation", "hours_of_sunshine")
    return occ.join(weather, ["country_id", "month"], "left").select(
        "country_name", "month", "rows", "avg_occupancy", "mean_temp", "precipitation", "hours_of_sunshine")


MIN_CORRELATION_MONTHS = 3


def _pearson(x: str, y: str) -> F.Column:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    ok = (F.count(xs) >= MIN_CORRELATION_MONTHS) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return F.when(ok, F.corr(xs, ys))


def weather_occupancy_correlation(wh: Warehouse) -> DataFrame:
    """Pearson correlation of seasonal occupancy with temperature, sunshine and rain."""
    profile = seasonal_profile(wh)
    both = F.col("avg_occupancy").isNotNull() & F.col("mean_temp").isNotNull()
    return profile.groupBy("country_name").agg(
        F.count(F.when(both, 1)).cast("int").alias("months_used"),
        _pearson("avg_occupancy", "mean_temp").alias("corr_temp"),
        _pearson("avg_occupancy", "hours_of_sunshine").alias("corr_sunshine"),
        _pearson("avg_occupancy", "precipitation").alias("corr_precipitation"))


def _dated_staged(monthly: DataFrame) -> DataFrame:
    return monthly.where(valid_year_month(F.col("date")))


def city_revenue_rollup(monthly: DataFrame) -> DataFrame:
    """Revenue and mean nightly rate by country, city and year, with subtotals and a total."""
    rows = _dated_staged(monthly).select("country", "city", F.substring("date", 1, 4).alias("year"),
                                         "revenue", "rate_avg")
    parts = rows.groupBy("country", "city", "year").agg(
        F.sum("revenue").alias("_rev"), F.sum("rate_avg").alias("_rate_sum"), F.count("rate_avg").alias("_rate_n"),
        F.count(F.lit(1)).alias("_rows"))
    return labelled_rollup(
        parts, [RollupKey("country", "ALL COUNTRIES"), RollupKey("city", "ALL CITIES"),
                RollupKey("year", "ALL YEARS")],
        [F.sum("_rev").alias("total_revenue"),
         F.when(F.sum("_rate_n") > 0, F.sum("_rate_sum") / F.sum("_rate_n")).alias("avg_rate"),
         F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")])


def listing_count_by_band(wh: Warehouse) -> DataFrame:
    """Listings per country and rating band, whether or not they have monthly figures."""
    rows = wh.airbnb_listing.join(wh.country, "country_id").withColumn(
        "rating_group", rating_band(F.col("rating_overall")))
    return rows.groupBy("country_name", "rating_group").agg(
        F.count_distinct("listing_id").alias("listing_count"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating_overall").alias("avg_rating"))


def expenditure_per_arrival(wh: Warehouse) -> DataFrame:
    """US dollars spent per arrival: expenditure (millions) over arrivals (thousands)."""
    rows = _tourism_named(wh)
    value = F.when(F.col("total_arrivals") != 0,
                   F.col("tourism_expenditure") * 1000 / F.col("total_arrivals"))
    return rows.select("country_name", "year", value.alias("usd_per_arrival"))


def implied_fx_rates(monthly: DataFrame) -> DataFrame:
    """Exchange rate implied by native and US-dollar revenue per country and year."""
    rows = _dated_staged(monthly).where(
        F.col("native_revenue").isNotNull() & F.col("revenue").isNotNull() & (F.col("revenue") > 0))
    ratio = F.col("native_revenue") / F.col("revenue")
    return rows.groupBy("country", F.substring("date", 1, 4).alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("native_revenue") / F.sum("revenue")).alias("implied_rate"),
        F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio"))


WEATHER_REPORT_MEASURES = ["mean_temp", "min_temp", "max_temp", "precipitation", "hours_of_sunshine"]


def weather_by_country(wh: Warehouse) -> DataFrame:
    """Weather normals by country and month with country means and an overall mean."""
    rows = wh.weather_normals.join(wh.country, "country_id").select(
        "country_name", two_digit_month(F.col("month")).alias("month"), *WEATHER_REPORT_MEASURES)
    return labelled_rollup(rows, [RollupKey("country_name", "ALL COUNTRIES"), RollupKey("month", "ALL MONTHS")],
                           [round_half_up(F.avg(m), 2).alias(m) for m in WEATHER_REPORT_MEASURES])


# Relative standard deviation asked of the distinct-count sketch; 1% keeps
# estimates well inside 5% of the exact count.
DISTINCT_SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_SKETCH_ACCURACY = 10_000


def approx_distinct_listings(monthly: DataFrame) -> DataFrame:
    """Estimated distinct listings per country and month from a HyperLogLog++ sketch."""
    return (_dated_staged(monthly).groupBy("country", F.col("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("listing_id", DISTINCT_SKETCH_RSD).alias("approx_listings")))


def approx_occupancy_quantiles(monthly: DataFrame) -> DataFrame:
    """Median and 90th-percentile occupancy per country from a quantile sketch."""
    q = F.percentile_approx("occupancy", [0.5, 0.9], QUANTILE_SKETCH_ACCURACY)
    agg = (monthly.where(F.col("occupancy").isNotNull()).groupBy("country")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def listing_month_gaps(monthly: DataFrame) -> DataFrame:
    """Listings whose delivered months leave calendar months out.

    Over kept monthly lines with a valid month, per listing: the first and
    last month, the distinct months present and how many calendar months
    between them are missing. Only listings with a gap are returned.
    """
    rows = _dated_staged(monthly).select("listing_id", F.col("date").alias("month"))
    agg = rows.groupBy("listing_id").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                                         F.count_distinct("month").alias("months_present"))
    span = F.months_between(month_start(F.col("last_month")), month_start(F.col("first_month"))).cast("long") + 1
    return (agg.withColumn("months_missing", span - F.col("months_present"))
            .where(F.col("months_missing") > 0))


def _dealt_by_listing(rows: DataFrame) -> DataFrame:
    """Rows dealt by listing into all shuffle partitions, so that sorting one takes little memory.

    Naming their number keeps partitions from being merged by their compressed size, which is a small part of what a sort holds.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "listing_id")


def occupancy_by_city(monthly: DataFrame) -> DataFrame:
    """Mean occupancy and active listings by country, city and month of year,
    with city and country subtotals and a total.

    With a listing's rows in order, each row that opens a country, city or
    month counts the listing there once. Sorted rows can go to disk, and only
    sums per month are left to roll up, whatever the number of listings.
    """
    rows = _dated_staged(monthly).select("country", "city", F.substring("date", 6, 2).alias("month"),
                                         "occupancy", "listing_id")
    keys = ["country", "city", "month"]
    before = F.lag(F.struct(*keys)).over(Window.partitionBy("listing_id").orderBy(*keys))
    opens = [F.col("_before").isNull()]
    for k in keys:
        opens.append(opens[-1] | ~F.col(k).eqNullSafe(F.col("_before")[k]))
    parts = _dealt_by_listing(rows).withColumn("_before", before).groupBy(*keys).agg(
        F.sum("occupancy").alias("_occ_sum"), F.count("occupancy").alias("_occ_n"),
        *[F.count_if(o & F.col("listing_id").isNotNull()).alias(f"_listings_{level}") for level, o in enumerate(opens)])
    mean = F.when(F.sum("_occ_n") > 0, F.sum("_occ_sum") / F.sum("_occ_n"))
    listings = F.sum(f"_listings_{len(keys)}")
    for level, k in reversed(list(enumerate(keys))):
        listings = F.when(F.grouping(k) == 1, F.sum(f"_listings_{level}")).otherwise(listings)
    return labelled_rollup(
        parts, [RollupKey("country", "ALL COUNTRIES"), RollupKey("city", "ALL CITIES"),
                RollupKey("month", "ALL MONTHS")],
        [round_half_up(mean, 2).alias("avg_occupancy"),
         F.coalesce(listings, F.lit(0)).alias("active_listings")])


def revenue_per_available_day(monthly: DataFrame) -> DataFrame:
    """Rental yield per country and month: US-dollar revenue over available days.

    Rows count when revenue and both day counts are present; available days
    are vacant plus reserved days (blocked days are not available).
    """
    complete = (F.col("revenue").isNotNull() & F.col("vacant_days").isNotNull()
                & F.col("reserved_days").isNotNull())
    rows = _dated_staged(monthly).where(complete)
    agg = rows.groupBy("country", F.col("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"),
        F.sum(F.col("vacant_days") + F.col("reserved_days")).cast("long").alias("available_days"))
    per_day = F.when(F.col("available_days") > 0, F.col("revenue") / F.col("available_days"))
    return agg.withColumn("revenue_per_available_day", per_day)


# Age bands of a listing, in whole months since its first delivered month.
LISTING_AGE_BANDS = [(0, 5, "0-5 months"), (6, 11, "6-11 months"), (12, 23, "12-23 months"), (24, None, "24+ months")]


def occupancy_by_listing_age(monthly: DataFrame) -> DataFrame:
    """Occupancy of new against established listings per country.

    A listing's age in a month is the number of whole months since its
    first month in the monthly table; rows are grouped by country and age
    band. With a listing's rows in order of country and month, each row that
    opens a band counts the listing there once, so that no table of all
    listings is held in memory.
    """
    date = month_start(F.col("date"))
    rows = (_dated_staged(monthly).where(F.col("listing_id").isNotNull())
            .select("listing_id", "country", (F.year(date) * 12 + F.month(date)).alias("month"), "occupancy"))
    in_order = Window.partitionBy("listing_id").orderBy("country", "month")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def band(month: F.Column) -> F.Column:
        age, label = month - F.col("_first"), F.lit(None)
        for low, high, name in reversed(LISTING_AGE_BANDS):
            label = F.when(age >= low if high is None else (age >= low) & (age <= high), name).otherwise(label)
        return label

    aged = (_dealt_by_listing(rows).withColumns({"_first": F.min("month").over(whole), "_before": F.lag(F.struct("country", "month")).over(in_order)})
            .withColumns({"age_band": band(F.col("month")), "_band_before": band(F.col("_before")["month"])}))
    goes_on = (F.col("_before").isNotNull() & F.col("country").eqNullSafe(F.col("_before")["country"])
               & F.col("age_band").eqNullSafe(F.col("_band_before")))
    return aged.groupBy("country", "age_band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~goes_on).alias("listings"),
        F.avg("occupancy").alias("avg_occupancy"))
