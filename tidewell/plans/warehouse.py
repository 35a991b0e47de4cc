"""The star schema: three dimensions and three facts, built as a full refresh.

Keys are computed, not drawn from a sequence: the sorted distinct country
names and months are numbered 1..N, so keys are valid within one published
version. The two small dimensions are persisted, since every fact needs them.
How they and the listing dimension are joined is left to Spark, which goes by
their size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions import month_number, month_start
from tidewell.operators import first_per_key, surrogate_keys
from tidewell.plans import cleaning
from tidewell.sources.raw import RawInputs

WAREHOUSE_TABLES = ("country", "date", "airbnb_listing", "weather_normals", "tourism", "monthly_airbnb")
STAGED_TABLES = ("listings_data", "monthly_airbnb_data", "tourism_data", "weather_data")


@dataclass
class Staged:
    """The four staged tables (with the lineage columns later steps need)."""

    listings: DataFrame      # clean listing rows
    monthly: DataFrame       # reconciled monthly rows
    tourism: DataFrame       # tourism rows with partner sheet positions
    weather: DataFrame       # weather rows with the original spelling

    @classmethod
    def published(cls, raw: RawInputs, publish) -> Staged:
        """Staged tables that are cleaned and written when first used.

        `publish(name, df)` writes one and returns what it wrote. A job thus
        reads only the inputs of the tables that it uses.
        """
        return _PublishedStaged(raw, publish)

    @classmethod
    def from_raw(cls, raw: RawInputs) -> Staged:
        listings = cleaning.clean_listing_rows(raw.listing_rows)
        monthly = cleaning.reconcile_monthly(cleaning.clean_monthly_rows(raw.monthly_rows), listings)
        tourism = cleaning.clean_tourism_rows(raw.arrivals_sheet, raw.expenditure_sheet, raw.departures_sheet)
        weather = cleaning.clean_weather_rows(raw.weather_rows)
        return cls(listings, monthly, tourism, weather)

    def tables(self) -> dict[str, DataFrame]:
        """Staged tables as written to the staging area."""
        return {
            "listings_data": self.listings.select(*cleaning.LISTING_COLUMNS),
            "monthly_airbnb_data": self.monthly.select(*cleaning.MONTHLY_COLUMNS),
            "tourism_data": self.tourism,
            "weather_data": self.weather,
        }


class _PublishedStaged(Staged):
    """Cleans and writes each staged table on first access."""

    def __init__(self, raw: RawInputs, publish):
        self._raw, self._publish = raw, publish

    @cached_property
    def listings(self) -> DataFrame:
        return self._publish("listings_data", cleaning.clean_listing_rows(self._raw.listing_rows))

    @cached_property
    def monthly(self) -> DataFrame:
        listings = cleaning.clean_listing_rows(self._raw.listing_rows)
        return self._publish("monthly_airbnb_data", cleaning.reconcile_monthly(
            cleaning.clean_monthly_rows(self._raw.monthly_rows), listings))

    @cached_property
    def tourism(self) -> DataFrame:
        return self._publish("tourism_data", cleaning.clean_tourism_rows(
            self._raw.arrivals_sheet, self._raw.expenditure_sheet, self._raw.departures_sheet))

    @cached_property
    def weather(self) -> DataFrame:
        return self._publish("weather_data", cleaning.clean_weather_rows(self._raw.weather_rows))


# --------------------------------------------------------------------------- dimensions

def dim_country(staged: Staged) -> DataFrame:
    """Every non-null country name of the four staged tables, numbered in code-point order."""
    names = (staged.listings.select("country")
             .unionByName(staged.monthly.select("country"))
             .unionByName(staged.tourism.select("country"))
             .unionByName(staged.weather.select("country"))
             .where(F.col("country").isNotNull())
             .distinct()
             .withColumnRenamed("country", "country_name"))
    return surrogate_keys(names, F.col("country_name").asc(), "country_id").select("country_id", "country_name")


def dim_date(staged: Staged) -> DataFrame:
    """The distinct months of the monthly table, the null date numbered last."""
    dates = staged.monthly.select(month_start(F.col("date")).alias("date_actual")).distinct()
    keyed = surrogate_keys(dates, F.col("date_actual").asc_nulls_last(), "date_id")
    return keyed.select("date_id", "date_actual",
                        F.year("date_actual").alias("year"), F.month("date_actual").alias("month"),
                        F.dayofmonth("date_actual").alias("day"))


def _country_lookup(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("country_name").alias("_country"), "country_id")


def dim_listing(staged: Staged, countries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per staged listing row with its country key (null if unknown).

    `keep` names further staged columns that stay.
    """
    joined = staged.listings.join(_country_lookup(countries), F.col("country") == F.col("_country"), "left")
    return joined.select(
        "listing_id", "listing_name", "city", "country_id", "listing_type", "room_type",
        F.col("currency").alias("currency_code"), F.col("guests").alias("guest_count"),
        F.col("bedrooms").alias("bedroom_count"), "cancellation_policy", "rating_overall",
        "ttm_revenue", "ttm_avg_rate", *keep)


WEATHER_MEASURES = ["mean_temp", "min_temp", "max_temp", "precipitation", "hours_of_sunshine"]


def fact_weather(staged: Staged, countries: DataFrame) -> DataFrame:
    """One row per (country_id, month); between spellings that differ only in
    case, the row of the spelling first in code-point order wins."""
    rows = (staged.weather.withColumn("month", month_number(F.col("month")))
            .join(_country_lookup(countries), F.col("country") == F.col("_country")))
    return first_per_key(rows, ["country_id", "month"], ["country_spelling"], WEATHER_MEASURES)


TOURISM_MEASURES = ["total_arrivals", "total_departures", "tourism_expenditure",
                    "arrivals_personal", "arrivals_business"]


def fact_tourism(staged: Staged, countries: DataFrame) -> DataFrame:
    """One row per (country_id, year): the row whose expenditure, then
    departures, partner comes first in sheet order."""
    rows = staged.tourism.join(_country_lookup(countries), F.col("country") == F.col("_country"))
    return first_per_key(rows, ["country_id", "year"], ["expenditure_row", "departures_row"],
                         TOURISM_MEASURES)


MONTHLY_FACT_COLUMNS = ["listing_id", "date_id", "country_id", "vacant_days", "reserved_days",
                        "avg_length_of_stay", "occupancy", "rate_avg", "native_revenue"]


def fact_monthly(staged: Staged, countries: DataFrame, dates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per reconciled monthly row with listing, date and country keys.

    The null date matches the null-date row of the date dimension. `keep` names
    further staged columns that stay.
    """
    rows = staged.monthly.withColumn("_date", month_start(F.col("date")))
    d = dates.select(F.col("date_actual").alias("_date_actual"), "date_id")
    joined = (rows.join(d, F.col("_date").eqNullSafe(F.col("_date_actual")), "left")
                  .join(_country_lookup(countries), F.col("country") == F.col("_country"), "left"))
    return joined.select(
        "listing_id", "date_id", "country_id", "vacant_days", "reserved_days",
        F.col("length_of_stay_avg").alias("avg_length_of_stay"), "occupancy", "rate_avg", "native_revenue", *keep)


# --------------------------------------------------------------------------- the set

class Warehouse:
    """The six warehouse tables.

    Tables are given as DataFrames or as zero-argument loaders; a loader
    runs on first access, so a report opens only the tables it joins.
    """

    def __init__(self, **tables):
        missing = set(WAREHOUSE_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing warehouse tables: {sorted(missing)}")
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables", {})
        if name not in tables:
            raise AttributeError(name)
        value = tables[name]
        if callable(value):
            value = tables[name] = value()
        return value

    @classmethod
    def build(cls, staged: Staged) -> Warehouse:
        """Full refresh from staged tables; each table is planned when it is first used."""
        built = cls(
            country=lambda: dim_country(staged).persist(),
            date=lambda: dim_date(staged).persist(),
            airbnb_listing=lambda: dim_listing(staged, built.country),
            weather_normals=lambda: fact_weather(staged, built.country),
            tourism=lambda: fact_tourism(staged, built.country),
            monthly_airbnb=lambda: fact_monthly(staged, built.country, built.date),
        )
        return built

    @classmethod
    def from_tables(cls, tables: dict) -> Warehouse:
        """Wrap a published version (DataFrames or `PublishedTable` handles)."""
        def load(name):
            t = tables[name]
            df = t.read() if hasattr(t, "read") else t
            return df.select(*MONTHLY_FACT_COLUMNS) if name == "monthly_airbnb" else df
        return cls(**{name: (lambda n=name: load(n)) for name in WAREHOUSE_TABLES})

    def tables(self) -> dict[str, DataFrame]:
        """Tables in publishing order: dimensions first."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def release(self) -> None:
        """Drop the cached copies of dimensions."""
        for name in ("country", "date"):
            value = self._tables.get(name)
            if isinstance(value, DataFrame) and value.is_cached:
                value.unpersist()
