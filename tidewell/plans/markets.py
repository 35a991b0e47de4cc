"""Rental markets compared over places, seasons, years and deliveries.

Every view first reduces its rows to sums and counts per listing or value, so
that one country, city or listing with a large part of all rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions import nan_to_null, rating_band, valid_year_month
from tidewell.operators import first_per_key
from tidewell.plans.audits import normalized_name
from tidewell.plans.cleaning import WEATHER_FILES, weather_cells
from tidewell.plans.incremental import DELIVERY_ORDER
from tidewell.session import shared_root

PEERS = ["country", "city", "room_type"]
CLIMATE = ["mean_temp", "precipitation", "hours_of_sunshine"]


# --------------------------------------------------------------------------- peers

def value_ranks(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact order statistics of each distinct value within its group, for groups of any size.

    Returns `group`, `value`, `below` and `above` (rows of the group with a
    smaller or greater value) and `rows` (of the group). The distinct values are
    dealt into stretches of their order; what lies before a stretch follows
    from the stretches' sums, so no group has to fit into one task.
    """
    shared_root(values.sparkSession)
    counted = (values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
               .repartitionByRange(group, value).withColumn("_stretch", F.spark_partition_id()).checkpoint(eager=True))
    stretches = counted.groupBy(group, "_stretch").agg(F.sum("_n").alias("_all"))
    before = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(group, "_stretch", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"),
                                 F.sum("_all").over(Window.partitionBy(group)).alias("rows"))
    within = Window.partitionBy(group, "_stretch").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(stretches, [group, "_stretch"])
    below = F.col("_before") + F.col("_within")
    return placed.select(group, value, below.alias("below"), (F.col("rows") - below - F.col("_n")).alias("above"), "rows")


def listing_peer_benchmark(listings: DataFrame) -> DataFrame:
    """Each listing's trailing revenue beside that of all listings of its country, city and room type.

    `listings` has one row per listing. Those without revenue figures take no
    part. Equal revenues share a rank; the median is exact.
    """
    known = listings.where(nan_to_null(F.col("ttm_revenue")).isNotNull()).select(
        "listing_id", *PEERS, "ttm_revenue", F.struct(*PEERS).alias("_peers"))
    ranks = value_ranks(known, "_peers", "ttm_revenue")
    # The middle row, or both of them, lie in the values with at most half of the rows on either side.
    middle = (F.col("below") * 2 <= F.col("rows")) & (F.col("above") * 2 <= F.col("rows"))
    medians = ranks.where(middle).groupBy("_peers").agg(((F.min("ttm_revenue") + F.max("ttm_revenue")) / 2).alias("peer_median"))
    return (known.join(ranks, ["_peers", "ttm_revenue"]).join(medians, "_peers")
            .select("listing_id", *PEERS, "ttm_revenue", F.col("rows").alias("peers"), (F.col("above") + 1).alias("revenue_rank"), "peer_median",
                    F.when(F.col("peer_median") != 0, F.col("ttm_revenue") / F.col("peer_median")).alias("revenue_index")))


# --------------------------------------------------------------------------- deliveries

def delivery_quarter(c: Column) -> Column:
    """The UTC calendar quarter of a time, such as 2021-Q3."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def occupancy_as_known(candidates: DataFrame) -> DataFrame:
    """Mean occupancy per country and month as it was known after each quarter of deliveries.

    A delivery adds its listing to the month's figures and takes the listing's
    earlier delivery out of them; running sums of these changes give every
    quarter's state without building it anew, and later deliveries can't
    change earlier quarters. Sums are decimal, so that what was added can be
    taken out again exactly.
    """
    order = F.struct(*DELIVERY_ORDER)
    newest = (candidates.groupBy("listing_id", "month", "country", delivery_quarter(F.col("file_mtime")).alias("quarter"))
              .agg(F.max(F.struct(order.alias("at"), F.col("occupancy").try_cast("decimal(38,18)").alias("occupancy"))).alias("d"))
              .select("listing_id", "month", "country", "quarter", "d.*"))
    earlier = Window.partitionBy("listing_id", "month").orderBy("at")
    added = F.struct("country", "occupancy", F.lit(1).alias("sign"))
    replaced = F.lag(F.struct("country", "occupancy", F.lit(-1).alias("sign"))).over(earlier)
    changes = (newest.select("month", "quarter", added.alias("added"), replaced.alias("replaced"))
               .select("month", "quarter", F.inline(F.array_compact(F.array("added", "replaced")))))
    per_quarter = changes.groupBy("country", "month", "quarter").agg(
        F.sum("sign").alias("listings"), F.sum(F.col("occupancy") * F.col("sign")).alias("total"),
        F.sum(F.when(F.col("occupancy").isNotNull(), F.col("sign"))).alias("n"), F.count_if(F.col("sign") == 1).alias("delivered"))
    so_far = Window.partitionBy("country", "month").orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_quarter.select("country", "month", "quarter", "delivered", *[F.sum(c).over(so_far).alias(c) for c in ("listings", "total", "n")])
    return state.where("delivered > 0").select(
        "country", "month", "quarter", "listings", F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("avg_occupancy"))


# --------------------------------------------------------------------------- years and seasons

def _mean(column: str) -> Column:
    return F.avg(nan_to_null(F.col(column))).alias(column)


def country_year_panel(monthly: DataFrame, tourism: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Rentals, tourism and climate in one row per country and year, whatever the spelling.

    `monthly` and `tourism` are staged tables. Years that only one of them has
    stay. Of tourism rows that meet under one name, the spelling first by code
    point counts. The climate is the same in every year: the mean of twelve
    monthly means.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.withColumn("name", normalized_name(F.col("country"))).where("name is not null")

    rentals = (named(monthly).where(valid_year_month(F.col("date"))).groupBy("name", F.substring("date", 1, 4).cast("int").alias("year"))
               .agg(F.count_distinct("listing_id").alias("listings"), _mean("occupancy"), _mean("rate_avg")))
    figures = ["total_arrivals", "total_departures", "tourism_expenditure"]
    facts = first_per_key(tourism, ["country", "year"], ["expenditure_row", "departures_row"], figures)
    facts = first_per_key(named(facts), ["name", "year"], ["country"], figures)
    cells = named(weather_cells(weather_rows).withColumnRenamed("Country", "country"))
    measure = {file: name for file, name in WEATHER_FILES.items() if name in CLIMATE}
    months = cells.groupBy("name", "month").agg(*[F.avg(F.when(F.col("measure_file") == f, nan_to_null(F.col("value")))).alias(m) for f, m in measure.items()])
    climate = months.groupBy("name").agg(*[F.avg(m).alias(m) for m in CLIMATE])
    return (rentals.join(facts, ["name", "year"], "full").join(climate, "name", "left")
            .select(F.col("name").alias("country"), "year", F.coalesce("listings", F.lit(0)).alias("listings"),
                    F.col("occupancy").alias("avg_occupancy"), F.col("rate_avg").alias("avg_rate"), *figures, *CLIMATE))


def occupancy_by_season_and_rating(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Seasonal occupancy per country, split by rating band, beside that of all bands.

    A listing that is staged several times counts its monthly rows once per copy, each
    with that copy's rating.
    """
    month = F.substring("date", 6, 2).cast("int").alias("month")
    facts = monthly.where(valid_year_month(F.col("date"))).groupBy("listing_id", "country", month).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("occupancy").alias("total"), F.count("occupancy").alias("n"))
    copies = listings.groupBy("listing_id", rating_band(F.col("rating_overall")).alias("rating_group")).agg(F.count(F.lit(1)).alias("copies"))
    keys = ["country", "month", "rating_group"]
    # Of each band, listings are unique after the first grouping, so they need no distinct count.
    bands = facts.join(copies, "listing_id").groupBy(*keys).agg(
        *[F.sum(F.col(c) * F.col("copies")).alias(c) for c in ("rows", "total", "n")], F.count(F.lit(1)).alias("listing_count"))
    season = Window.partitionBy("country", "month")
    return bands.select(F.col("country").alias("country_name"), "month", "rating_group", "rows", "listing_count",
                        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_occupancy"),
                        F.when(F.sum("n").over(season) > 0, F.sum("total").over(season) / F.sum("n").over(season)).alias("all_ratings_occupancy"))


def revenue_change_drivers(current: DataFrame) -> DataFrame:
    """What made each country's rental revenue change from the year before.

    `current` has one row per listing and month. The change is split into
    listings that came or went, nights sold and nightly rates; the four
    effects add up to it.
    """
    revenue = nan_to_null(F.col("revenue"))
    years = (current.where(revenue.isNotNull() & F.col("reserved_days").isNotNull())
             .groupBy("country", "listing_id", F.substring("month", 1, 4).cast("int").alias("year"))
             .agg(F.sum("revenue").alias("revenue"), F.sum("reserved_days").alias("nights")).where("nights > 0"))
    # Each listing's year also counts as the year before the next one.
    both = (years.select("country", "listing_id", "year", F.struct("revenue", "nights").alias("now"), F.lit(None).alias("before"))
            .unionByName(years.select("country", "listing_id", (F.col("year") + 1).alias("year"), F.lit(None).alias("now"), F.struct("revenue", "nights").alias("before")))
            .groupBy("country", "listing_id", "year").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    now, before = F.col("now"), F.col("before")
    rate, old_rate = now["revenue"] / now["nights"], before["revenue"] / before["nights"]
    entered, left = before.isNull(), now.isNull()
    kept = ~entered & ~left

    def total(condition: Column, value: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0)).alias(name)

    return both.groupBy("country", "year").agg(
        F.sum(now["revenue"]).alias("revenue"), F.sum(before["revenue"]).alias("previous_revenue"),
        total(entered, now["revenue"], "entered_effect"), total(left, -before["revenue"], "left_effect"),
        total(kept, (now["nights"] - before["nights"]) * (rate + old_rate) / 2, "nights_effect"),
        total(kept, (rate - old_rate) * (now["nights"] + before["nights"]) / 2, "rate_effect"),
        F.count_if(entered).alias("entered"), F.count_if(left).alias("left"), F.count_if(kept).alias("kept"),
    ).where("entered + kept > 0 and left + kept > 0")
