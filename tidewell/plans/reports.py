"""The five dashboard reports over the warehouse.

Each report joins a fact to its dimensions, applies the optional slices
before grouping, and returns detail rows, labelled subtotals and a grand
total in display order. Averages are rounded halves away from zero after
cutting the double to a decimal; sums stay doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions import rating_band, round_half_up, two_digit_month
from tidewell.operators import RollupKey, labelled_rollup, slice_filter
from tidewell.plans.warehouse import Warehouse

ALL_COUNTRIES = ("All Countries",)
ALL_TYPES = ("All Types", "All listing types")
ALL_ROOM_TYPES = ("All Room Types", "All room types")

REPORTS = ("occupancy_by_country", "occupancy_vs_arrivals", "occupancy_by_type",
           "occupancy_by_rating", "tourism_rollup")


def _occupancy_parts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate occupancy to sum and count per detail group.

    The roll-up then copies one row per group (per listing, where listings
    are counted) into its levels instead of one per fact row.
    """
    return rows.groupBy(*keys).agg(F.sum("occupancy").alias("_occ_sum"), F.count("occupancy").alias("_occ_n"))


def _occupancy_mean() -> F.Column:
    """Mean of the non-null occupancies behind the pre-aggregated parts."""
    mean = F.when(F.sum("_occ_n") > 0, F.sum("_occ_sum") / F.sum("_occ_n"))
    return round_half_up(mean, 2).alias("avg_occupancy")


def _monthly_with_names(wh: Warehouse) -> DataFrame:
    return (wh.monthly_airbnb
            .join(wh.date.select("date_id", "year", "month"), "date_id")
            .join(wh.country, "country_id"))


def occupancy_by_country(wh: Warehouse, country: str | None = None) -> DataFrame:
    """Mean occupancy by country and month of year, all years pooled."""
    rows = _monthly_with_names(wh).select(
        "country_name", two_digit_month(F.col("month")).alias("month"), "occupancy")
    rows = slice_filter(rows, "country_name", country, ALL_COUNTRIES)
    parts = _occupancy_parts(rows, ["country_name", "month"])
    return labelled_rollup(parts, [RollupKey("country_name", "ALL COUNTRIES"), RollupKey("month", "ALL MONTHS")],
                           [_occupancy_mean()])


def yearly_occupancy(wh: Warehouse) -> DataFrame:
    """Rounded mean occupancy per (country_id, year) of the monthly fact."""
    return (wh.monthly_airbnb.join(wh.date.select("date_id", "year"), "date_id")
            .groupBy("country_id", "year")
            .agg(round_half_up(F.avg("occupancy"), 2).alias("yearly_occupancy")))


def occupancy_vs_arrivals(wh: Warehouse, country: str | None = None) -> DataFrame:
    """Yearly occupancy beside arrivals for the country-years of the tourism fact.

    Occupancy is pre-aggregated to the tourism grain, then averaged without
    weights; its subtotals need not equal those of `occupancy_by_country`.
    """
    rows = (wh.tourism.join(wh.country, "country_id")
            .join(yearly_occupancy(wh), ["country_id", "year"], "left")
            .select("country_name", "year", "yearly_occupancy", "total_arrivals"))
    rows = slice_filter(rows, "country_name", country, ALL_COUNTRIES)
    return labelled_rollup(
        rows, [RollupKey("country_name", "ALL COUNTRIES"), RollupKey("year", "ALL YEARS")],
        [round_half_up(F.avg("yearly_occupancy"), 2, decimal_input=True).alias("avg_occupancy"),
         round_half_up(F.avg("total_arrivals"), 0).alias("avg_arrivals")])


def _listing_occupancy(wh: Warehouse, attributes: list[F.Column]) -> DataFrame:
    """Occupancy sum and count per listing, country and listing attributes.

    The fact is reduced to one row per listing and country, and the listing
    dimension to one row per listing and attribute values with its number of
    rows, before they meet. Weighting by that number gives what joining every
    fact row to every matching listing row would.
    """
    facts = _occupancy_parts(wh.monthly_airbnb, ["listing_id", "country_id"])
    listings = wh.airbnb_listing.groupBy("listing_id", *attributes).agg(F.count(F.lit(1)).alias("_copies"))
    return (facts.join(listings, "listing_id").join(wh.country, "country_id")
            .withColumn("_occ_sum", F.col("_occ_sum") * F.col("_copies"))
            .withColumn("_occ_n", F.col("_occ_n") * F.col("_copies"))
            .drop("_copies", "country_id"))


def occupancy_by_type(wh: Warehouse, country: str | None = None,
                      listing_type: str | None = None) -> DataFrame:
    """Mean occupancy and distinct listings by country and listing type."""
    rows = _listing_occupancy(wh, [F.col("listing_type")])
    rows = slice_filter(rows, "country_name", country, ALL_COUNTRIES)
    return type_lines(slice_filter(rows, "listing_type", listing_type, ALL_TYPES))


def type_lines(rows: DataFrame) -> DataFrame:
    """The report by listing type from occupancy sums and counts per listing and country."""
    return labelled_rollup(
        rows, [RollupKey("country_name", "ALL COUNTRIES"), RollupKey("listing_type", "ALL TYPES")],
        [_occupancy_mean(), F.count_distinct("listing_id").alias("listing_count")])


def occupancy_by_rating(wh: Warehouse, country: str | None = None,
                        room_type: str | None = None) -> DataFrame:
    """Mean occupancy and distinct listings by rating band, country and room type."""
    rows = _listing_occupancy(wh, [rating_band(F.col("rating_overall")).alias("rating_group"), F.col("room_type")])
    rows = slice_filter(rows, "country_name", country, ALL_COUNTRIES)
    return rating_lines(slice_filter(rows, "room_type", room_type, ALL_ROOM_TYPES))


def rating_lines(rows: DataFrame) -> DataFrame:
    """The report by rating band from occupancy sums and counts per listing and country."""
    return labelled_rollup(
        rows, [RollupKey("rating_group", "ALL RATING GROUPS"), RollupKey("country_name", "ALL COUNTRIES"),
               RollupKey("room_type", "ALL ROOM TYPES")],
        [_occupancy_mean(), F.count_distinct("listing_id").alias("listing_count")])


def tourism_rollup(wh: Warehouse, country: str | None = None) -> DataFrame:
    """Summed arrivals and departures with mean purpose arrivals by country and year."""
    rows = wh.tourism.join(wh.country, "country_id").select(
        "country_name", "year", "total_arrivals", "total_departures", "arrivals_personal", "arrivals_business")
    rows = slice_filter(rows, "country_name", country, ALL_COUNTRIES)
    return labelled_rollup(
        rows, [RollupKey("country_name", "ALL COUNTRIES"), RollupKey("year", "ALL YEARS")],
        [F.sum("total_arrivals").alias("total_arrivals"),
         F.sum("total_departures").alias("total_departures"),
         round_half_up(F.avg("arrivals_personal"), 0).alias("avg_personal_arrivals"),
         round_half_up(F.avg("arrivals_business"), 0).alias("avg_business_arrivals")])


def all_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """The five reports without filters."""
    return {
        "occupancy_by_country": occupancy_by_country(wh),
        "occupancy_vs_arrivals": occupancy_vs_arrivals(wh),
        "occupancy_by_type": occupancy_by_type(wh),
        "occupancy_by_rating": occupancy_by_rating(wh),
        "tourism_rollup": tourism_rollup(wh),
    }
