"""Cleaning: raw sheets and files to the four staged tables.

* Tourism sheets are report-shaped: the country is written once per
  block, so it is carried down in sheet order before any row filter;
  year columns are unpivoted; purposes are spread into columns.
* Weather station files are unpivoted by month, the -99.9 sentinel is
  nulled and values are averaged per country and month; the five files
  are combined in one aggregation instead of five aggregations and four
  joins.
* Per-city listing and monthly files take country and city from the file
  name, keep only whole-number listing ids and skip over-long lines.

Functions ending in `_rows` keep lineage columns (file, line, delivery
time, sheet row) that later steps order or audit by; the others return
exactly the staged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions import (
    MONTH_ABBREVIATIONS,
    file_city,
    file_country,
    nan_to_null,
    read_number,
    whole_number,
    year_month,
)
from tidewell.operators import forward_fill, unpivot_columns, year_columns

COUNTRY_LABEL = "basic_data_and_indicators"
PERSONAL = "Personal"
BUSINESS = "Business and professional"
TRAVEL = "Travel"

WEATHER_FILES = {
    "tempMin.csv": "min_temp",
    "tempAvg.csv": "mean_temp",
    "tempMax.csv": "max_temp",
    "precipitation.csv": "precipitation",
    "hoursOfSunshine.csv": "hours_of_sunshine",
}
WEATHER_BASE_FILE = "tempMin.csv"

LISTING_COLUMNS = ["listing_id", "listing_name", "country", "city", "listing_type", "room_type",
                   "currency", "guests", "bedrooms", "cancellation_policy", "rating_overall",
                   "ttm_revenue", "ttm_avg_rate"]
MONTHLY_COLUMNS = ["listing_id", "country", "city", "date", "vacant_days", "reserved_days",
                   "length_of_stay_avg", "occupancy", "rate_avg", "native_revenue", "revenue"]
TOURISM_COLUMNS = ["country", "year", "total_arrivals", "arrivals_personal", "arrivals_business",
                   "tourism_expenditure", "total_departures"]
WEATHER_COLUMNS = ["country", "month", "min_temp", "mean_temp", "max_temp", "precipitation",
                   "hours_of_sunshine"]
LINEAGE = ["source_file", "line_no", "file_mtime"]


# --------------------------------------------------------------------------- sheets

def sheet_cells(sheet: DataFrame, keep) -> DataFrame:
    """Year cells of the kept rows: `(country, row_no, <sheet columns>, year, cell)`.

    The country is carried down from the block heading in `row_no` order
    before `keep` is applied, so filtered-out heading rows still label the
    rows below them.
    """
    filled = forward_fill(sheet, COUNTRY_LABEL, "row_no", "country")
    years = year_columns(sheet.columns)
    ids = ["country", "row_no", "unnamed_4", "unnamed_5", "unnamed_6"]
    return unpivot_columns(filled.where(keep), ids, years, "year", "cell")


def clean_arrivals(sheet: DataFrame) -> DataFrame:
    """Arrivals by purpose to one row per (country, year).

    For each purpose the first non-null cell in sheet order is taken, so a
    '..' placeholder can win over a later number and then reads as null.
    A (country, year) appears when any purpose has a non-null cell.
    """
    cells = sheet_cells(sheet, F.col("unnamed_4").isNull() & F.col("unnamed_6").isNotNull())
    cells = cells.where(F.col("cell").isNotNull())

    def first_cell(purpose: str):
        return F.min(F.when(F.col("unnamed_6") == purpose, F.struct("row_no", "cell")))["cell"]

    picked = cells.groupBy("country", "year").agg(
        first_cell(PERSONAL).alias("_personal"), first_cell(BUSINESS).alias("_business"))
    personal = read_number(F.col("_personal"))
    business = read_number(F.col("_business"))
    return picked.select(
        "country", F.col("year").cast("int").alias("year"),
        (personal + business).alias("total_arrivals"),
        personal.alias("arrivals_personal"), business.alias("arrivals_business"))


def clean_expenditure_rows(sheet: DataFrame) -> DataFrame:
    """Travel spending per kept sheet row and year, with the sheet row."""
    cells = sheet_cells(sheet, F.col("unnamed_5") == TRAVEL)
    return (cells.select("country", F.col("year").cast("int").alias("year"),
                         read_number(F.col("cell")).alias("tourism_expenditure"), "row_no")
                 .where(F.col("tourism_expenditure").isNotNull()))


def clean_expenditure(sheet: DataFrame) -> DataFrame:
    """Inbound travel spending per country and year (row 'Travel' exactly)."""
    return clean_expenditure_rows(sheet).drop("row_no")


def clean_departures_rows(sheet: DataFrame) -> DataFrame:
    """Total departures per kept sheet row and year, with the sheet row."""
    cells = sheet_cells(sheet, F.col("unnamed_6").isNull())
    return (cells.select("country", F.col("year").cast("int").alias("year"),
                         read_number(F.col("cell")).alias("total_departures"), "row_no")
                 .where(F.col("total_departures").isNotNull()))


def clean_departures(sheet: DataFrame) -> DataFrame:
    """Outbound departures per country and year (total rows only)."""
    return clean_departures_rows(sheet).drop("row_no")


def clean_tourism_rows(arrivals: DataFrame, expenditure: DataFrame, departures: DataFrame) -> DataFrame:
    """Arrivals with expenditure and departures attached, plus partner sheet rows.

    Partners attach by (country, year) exactly as written; repeated partner
    rows multiply, and partner-only country-years are lost. `expenditure_row`
    and `departures_row` keep the partners' sheet positions for the
    keep-first rule of the tourism fact.
    """
    a = clean_arrivals(arrivals)
    e = clean_expenditure_rows(expenditure).withColumnRenamed("row_no", "expenditure_row")
    d = clean_departures_rows(departures).withColumnRenamed("row_no", "departures_row")
    joined = a.join(e, ["country", "year"], "left").join(d, ["country", "year"], "left")
    return joined.select(F.lower("country").alias("country"), *TOURISM_COLUMNS[1:],
                         "expenditure_row", "departures_row")


def clean_tourism(arrivals: DataFrame, expenditure: DataFrame, departures: DataFrame) -> DataFrame:
    """The staged tourism table."""
    return clean_tourism_rows(arrivals, expenditure, departures).select(*TOURISM_COLUMNS)


# --------------------------------------------------------------------------- weather

def weather_cells(weather_rows: DataFrame) -> DataFrame:
    """`(measure_file, Country, month, value)` for rows with a country.

    `value` is null when the cell is null or exactly -99.9.
    """
    cells = unpivot_columns(weather_rows.where(F.col("Country").isNotNull()),
                            ["measure_file", "Country", "station_id"],
                            [(m, m) for m in MONTH_ABBREVIATIONS], "month", "raw")
    return cells.withColumn("value", F.when(F.col("raw") != F.lit(-99.9), F.col("raw")))


def clean_weather_rows(weather_rows: DataFrame) -> DataFrame:
    """Monthly normals per (Country spelling, month), keeping the spelling.

    One aggregation computes the five file means side by side; a pair
    exists when the minimum-temperature file has any row for it, which is
    what attaching the other files to that file by left joins gives.
    """
    cells = weather_cells(weather_rows)
    file_col = F.col("measure_file")
    measures = [F.avg(F.when(file_col == f, F.col("value"))).alias(m) for f, m in WEATHER_FILES.items()]
    grouped = cells.groupBy("Country", "month").agg(
        F.max(file_col == WEATHER_BASE_FILE).alias("_in_base"), *measures)
    return grouped.where(F.col("_in_base")).select(
        F.lower("Country").alias("country"), "month",
        *[F.col(c) for c in WEATHER_COLUMNS[2:]], F.col("Country").alias("country_spelling"))


def clean_weather(weather_rows: DataFrame) -> DataFrame:
    """The staged weather table; country is the lower-cased spelling."""
    return clean_weather_rows(weather_rows).select(*WEATHER_COLUMNS)


# --------------------------------------------------------------------------- rental files

def clean_listing_rows(listing_rows: DataFrame) -> DataFrame:
    """Kept listing lines with their file, line and delivery time."""
    lid = whole_number(F.col("listing_id"))
    kept = listing_rows.where(F.col("surplus").isNull()).withColumn("_id", lid).where(F.col("_id").isNotNull())
    return kept.select(
        F.col("_id").alias("listing_id"), "listing_name",
        file_country(F.col("source_file")).alias("country"),
        file_city(F.col("source_file")).alias("city"),
        "listing_type", "room_type", "currency",
        F.col("guests").try_cast("int").alias("guests"),
        F.col("bedrooms").try_cast("int").alias("bedrooms"),
        "cancellation_policy",
        nan_to_null(F.col("rating_overall")).alias("rating_overall"),
        "ttm_revenue", "ttm_avg_rate", *LINEAGE)


def clean_listings(listing_rows: DataFrame) -> DataFrame:
    """The staged listings table."""
    return clean_listing_rows(listing_rows).select(*LISTING_COLUMNS)


def clean_monthly_rows(monthly_rows: DataFrame) -> DataFrame:
    """Kept monthly lines with their file, line and delivery time."""
    lid = whole_number(F.col("listing_id"))
    kept = monthly_rows.where(F.col("surplus").isNull()).withColumn("_id", lid).where(F.col("_id").isNotNull())
    return kept.select(
        F.col("_id").alias("listing_id"),
        file_country(F.col("source_file")).alias("country"),
        file_city(F.col("source_file")).alias("city"),
        year_month(F.col("date")).alias("date"),
        "vacant_days", "reserved_days", "length_of_stay_avg",
        nan_to_null(F.col("occupancy")).alias("occupancy"),
        "rate_avg", "native_revenue", "revenue", *LINEAGE)


def clean_monthly(monthly_rows: DataFrame) -> DataFrame:
    """Monthly lines with file-name country and city and a 'YYYY-MM' date."""
    return clean_monthly_rows(monthly_rows).select(*MONTHLY_COLUMNS)


def listing_ids(listings: DataFrame) -> DataFrame:
    """Distinct listing ids; de-duplicating first shrinks the semi-join's
    build side, and its hash partitioning is reused by the join."""
    return listings.select("listing_id").distinct()


def reconcile_monthly(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Monthly rows whose listing exists, each kept exactly as often as it came."""
    return monthly.join(listing_ids(listings), "listing_id", "left_semi")


# --------------------------------------------------------------------------- quarantine

def bad_line_reasons(rows: DataFrame, known_ids: DataFrame | None) -> DataFrame:
    """`(source_file, line_no, reason)` for every line the cleaning drops.

    The first applicable reason wins: 'extra_fields', 'bad_listing_id', then
    (with `known_ids`) 'unknown_listing'. Only lines with a valid id are
    joined to the distinct known ids, so bad ids never gather in one task.
    """
    lines = rows.select("source_file", "line_no", "surplus",
                        whole_number(F.col("listing_id")).alias("_id"))
    reason = (F.when(F.col("surplus").isNotNull(), F.lit("extra_fields"))
               .when(F.col("_id").isNull(), F.lit("bad_listing_id")))
    bad = lines.select("source_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
    if known_ids is None:
        return bad
    unknown = (lines.where(F.col("surplus").isNull() & F.col("_id").isNotNull())
               .join(known_ids.select(F.col("listing_id").alias("_id")), "_id", "left_anti")
               .select("source_file", "line_no", F.lit("unknown_listing").alias("reason")))
    return bad.unionByName(unknown)


def quarantine_bad_lines(listing_rows: DataFrame, monthly_rows: DataFrame) -> DataFrame:
    """Every listing or monthly line dropped by cleaning, with its reason."""
    known = listing_ids(clean_listings(listing_rows))
    lst = bad_line_reasons(listing_rows, None).withColumn("table_name", F.lit("listing_rows"))
    mon = bad_line_reasons(monthly_rows, known).withColumn("table_name", F.lit("monthly_rows"))
    cols = ["table_name", "source_file", "line_no", "reason"]
    return lst.select(*cols).unionByName(mon.select(*cols))
