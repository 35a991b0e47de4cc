"""Audits of the raw deliveries: repeated and restated lines, orphans,
spelling variants, file inventory, consistency rules, lateness, weather
coverage and sheet profiles.

Identical repeated lines (equal file and line number) are copies of one
delivered line, so audits that count lines de-duplicate on
`(source_file, line_no)` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions import (MONTH_ABBREVIATIONS, file_city, file_country, month_start, read_number,
                                valid_year_month, year_month)
from tidewell.operators import forward_fill, latest_per_key, unpivot_columns, year_columns
from tidewell.plans import cleaning

LATE_AFTER_DAYS = 92


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per delivered line: copies share file and line number."""
    return rows.dropDuplicates(["source_file", "line_no"])


def duplicate_lines_report(listing_rows: DataFrame, monthly_rows: DataFrame) -> DataFrame:
    """File lines delivered more than once, with their number of copies."""
    def dups(rows: DataFrame, table: str) -> DataFrame:
        return (rows.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(table).alias("table_name"), "source_file", "line_no", "copies"))
    return dups(listing_rows, "listing_rows").unionByName(dups(monthly_rows, "monthly_rows"))


def dated_monthly_lines(monthly_rows: DataFrame) -> DataFrame:
    """Kept monthly lines with a valid month, copies of a line included."""
    rows = cleaning.clean_monthly_rows(monthly_rows)
    return rows.where(valid_year_month(F.col("date"))).withColumnRenamed("date", "month")


def monthly_candidates(monthly_rows: DataFrame) -> DataFrame:
    """Kept monthly lines with a valid month, one per delivered line."""
    return dated_monthly_lines(distinct_lines(monthly_rows))


def restated_months_report(monthly_rows: DataFrame) -> DataFrame:
    """Listing-months delivered more than once, with first and newest occupancy."""
    order = ["file_mtime", "source_file", "line_no"]
    cand = monthly_candidates(monthly_rows).select("listing_id", "month", "occupancy", *order)
    fields = F.struct(*[F.col(c) for c in order], F.col("occupancy"))
    agg = (cand.groupBy("listing_id", "month")
           .agg(F.count(F.lit(1)).alias("versions"), F.min(fields).alias("_first"), F.max(fields).alias("_last"))
           .where(F.col("versions") > 1))
    return agg.select("listing_id", "month", "versions",
                      F.col("_first.occupancy").alias("first_occupancy"),
                      F.col("_last.occupancy").alias("latest_occupancy"),
                      F.col("_first.file_mtime").alias("first_delivery"),
                      F.col("_last.file_mtime").alias("latest_delivery"))


def orphan_monthly_listings(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings with monthly figures but no listing row, with row count and month range."""
    orphans = monthly.join(cleaning.listing_ids(listings), "listing_id", "left_anti")
    valid = F.when(valid_year_month(F.col("date")), F.col("date"))
    return orphans.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(valid).alias("first_month"), F.max(valid).alias("last_month"))


def country_spellings(listing_rows: DataFrame, monthly_rows: DataFrame, weather_rows: DataFrame,
                      arrivals: DataFrame, expenditure: DataFrame, departures: DataFrame) -> DataFrame:
    """`(spelling, source, rows)` of every country name as written in each source."""
    parts = [
        cleaning.clean_listings(listing_rows).select(F.col("country").alias("spelling"), F.lit("listings").alias("source")),
        cleaning.clean_monthly(monthly_rows).select(F.col("country").alias("spelling"), F.lit("monthly").alias("source")),
        weather_rows.select(F.col("Country").alias("spelling"), F.lit("weather").alias("source")),
        cleaning.clean_arrivals(arrivals).select(F.col("country").alias("spelling"), F.lit("tourism").alias("source")),
        cleaning.clean_expenditure(expenditure).select(F.col("country").alias("spelling"), F.lit("tourism").alias("source")),
        cleaning.clean_departures(departures).select(F.col("country").alias("spelling"), F.lit("tourism").alias("source")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.where(F.col("spelling").isNotNull())
            .groupBy("spelling", "source").agg(F.count(F.lit(1)).alias("rows")))


def normalized_name(c: F.Column) -> F.Column:
    """A name without outer white space and in lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def country_spelling_variants(spellings: DataFrame) -> DataFrame:
    """Spellings whose trimmed, lower-cased form is shared with another spelling."""
    named = spellings.withColumn("normalized_name", normalized_name(F.col("spelling")))
    multi = (named.groupBy("normalized_name").agg(F.count_distinct("spelling").alias("_n"))
             .where(F.col("_n") >= 2).select("normalized_name"))
    return named.join(multi, "normalized_name").select("normalized_name", "spelling", "source", "rows")


def file_inventory(listing_rows: DataFrame, monthly_rows: DataFrame, bad_lines: DataFrame) -> DataFrame:
    """Lines, distinct lines, dropped lines and delivery time of every delivered file."""
    def files(rows: DataFrame, table: str) -> DataFrame:
        return (rows.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line_no").alias("distinct_lines"),
                     F.max("file_mtime").alias("file_mtime"))
                .withColumn("table_name", F.lit(table)))
    inv = files(listing_rows, "listing_rows").unionByName(files(monthly_rows, "monthly_rows"))
    bad = bad_lines.groupBy("table_name", "source_file").agg(F.count(F.lit(1)).alias("bad_lines"))
    joined = inv.join(bad, ["table_name", "source_file"], "left")
    return joined.select("table_name", "source_file",
                         file_country(F.col("source_file")).alias("country"),
                         file_city(F.col("source_file")).alias("city"),
                         "lines", "distinct_lines", F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                         "file_mtime")


def monthly_quality_rules(monthly_rows: DataFrame) -> DataFrame:
    """One row per (line, broken rule) for monthly figures that cannot be right."""
    ym = year_month(F.col("date"))
    rows = distinct_lines(monthly_rows).where(F.col("surplus").isNull() & valid_year_month(ym))
    days = F.dayofmonth(F.last_day(month_start(ym)))
    vac, res = F.col("vacant_days"), F.col("reserved_days")
    occ = F.col("occupancy")
    rules = [
        ("days_exceed_month", vac.isNotNull() & res.isNotNull() & ((vac + res) > days)),
        ("negative_days", (vac < 0) | (res < 0)),
        ("occupancy_range", F.isnan(occ) | (occ < 0) | (occ > 1)),
        ("negative_amount", (F.col("rate_avg") < 0) | (F.col("native_revenue") < 0) | (F.col("revenue") < 0)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (rows.select("source_file", "line_no", F.explode(flags).alias("rule"))
            .where(F.col("rule").isNotNull()))


def late_monthly_arrivals(monthly_rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per data month: rows, rows delivered late and the largest delay in days.

    The delivery day is the UTC date of the file time, independent of the
    session time zone.
    """
    ym = year_month(F.col("date"))
    rows = distinct_lines(monthly_rows).where(valid_year_month(ym))
    next_month = F.add_months(month_start(ym), 1)
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("file_mtime")) / 86400).cast("int"))
    delay = F.datediff(delivered, next_month)
    return (rows.select(ym.alias("month"), delay.alias("delay_days"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_rows"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


def weather_coverage(weather_rows: DataFrame) -> DataFrame:
    """Stations, missing values and wholly missing months per spelling and file."""
    rows = weather_rows.where(F.col("Country").isNotNull())
    missing = [F.col(m).isNull() | (F.col(m) == -99.9) for m in MONTH_ABBREVIATIONS]
    per_row = rows.select("Country", "measure_file", "station_id",
                          sum(F.when(m, 1).otherwise(0) for m in missing).alias("_missing"),
                          *[F.when(m, 1).otherwise(0).alias(f"_m{i}") for i, m in enumerate(missing)])
    agg = per_row.groupBy("Country", "measure_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("station_id").alias("stations"),
        F.sum("_missing").alias("missing_values"),
        *[F.min(f"_m{i}").alias(f"_all{i}") for i in range(12)])
    all_missing = sum(F.col(f"_all{i}") for i in range(12))
    return agg.select(F.col("Country").alias("country"), "measure_file", "rows", "stations",
                      "missing_values", all_missing.cast("int").alias("months_all_missing"))


SHEET_FILTERS = {
    "arrivals": (lambda: F.col("unnamed_4").isNull() & F.col("unnamed_6").isNotNull(), "unnamed_6"),
    "expenditure": (lambda: F.col("unnamed_5") == cleaning.TRAVEL, None),
    "departures": (lambda: F.col("unnamed_6").isNull(), None),
}


def sheet_profile(sheet: DataFrame, name: str) -> DataFrame:
    """Kept rows, repeated purposes and cell kinds per country block of one sheet.

    Every block appears, also one whose rows all fail the sheet's filter
    (for example a 'Travel ' label with a trailing space).
    """
    keep, purpose_col = SHEET_FILTERS[name]
    filled = (forward_fill(sheet, cleaning.COUNTRY_LABEL, "row_no", "country")
              .where(F.col("country").isNotNull())
              .withColumn("_kept", F.coalesce(keep(), F.lit(False))))
    purpose = F.coalesce(F.col(purpose_col), F.lit("")) if purpose_col else F.lit("")
    rows = filled.groupBy("country").agg(
        F.count(F.when(F.col("_kept"), 1)).alias("data_rows"),
        F.count_distinct(F.when(F.col("_kept"), purpose)).alias("_purposes"))
    cells = unpivot_columns(filled.where(F.col("_kept")), ["country"], year_columns(sheet.columns), "year", "cell")
    c = F.col("cell")
    numeric = read_number(c).isNotNull()
    kinds = cells.groupBy("country").agg(
        F.count(F.when(numeric, 1)).alias("numeric_cells"),
        F.count(F.when(c == "..", 1)).alias("placeholder_cells"),
        F.count(F.when(c.isNull(), 1)).alias("empty_cells"),
        F.count(F.when(c.isNotNull() & ~numeric & (c != ".."), 1)).alias("other_cells"))
    counts = ["numeric_cells", "placeholder_cells", "empty_cells", "other_cells"]
    return rows.join(kinds, "country", "left").select(
        F.lit(name).alias("sheet"), "country", "data_rows",
        (F.col("data_rows") - F.col("_purposes")).alias("repeated_rows"),
        *[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in counts])


def tourism_sheet_issues(arrivals: DataFrame, expenditure: DataFrame, departures: DataFrame) -> DataFrame:
    """Profile of every country block of the three tourism sheets."""
    return (sheet_profile(arrivals, "arrivals")
            .unionByName(sheet_profile(expenditure, "expenditure"))
            .unionByName(sheet_profile(departures, "departures")))


def listing_candidates(listing_rows: DataFrame) -> DataFrame:
    """Kept listing lines, one per delivered line, with lineage."""
    return cleaning.clean_listing_rows(distinct_lines(listing_rows))


def latest_listings(listing_rows: DataFrame) -> DataFrame:
    """Newest kept row per listing id (file time, then file name, then line)."""
    return latest_per_key(cleaning.clean_listing_rows(listing_rows), ["listing_id"], ["file_mtime", "source_file", "line_no"],
                          cleaning.LISTING_COLUMNS + ["file_mtime"])
