"""Runnable jobs: each takes a SparkSession and the folder of raw input
tables and returns the job's result as a DataFrame.

Jobs that publish (staged tables, the warehouse, quarantine, exports)
write new versions under the shared folder named by `spark.checkpoint.dir`
and return what they wrote, read back from there.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.plans import analytics, audits, checks, cleaning, declared, incremental, markets, models, publish, rates, recalls, report_updates, reports, version_diff
from tidewell.plans.warehouse import Staged, Warehouse
from tidewell.session import shared_root
from tidewell.sources.raw import RawInputs
from tidewell.sources.store import VersionedStore


def staging_store(spark: SparkSession) -> VersionedStore:
    """The staging area: one set per staged table, each publish a new version."""
    return VersionedStore(spark, shared_root(spark) + "/staging")


def staged(spark: SparkSession, raw_dir: str) -> Staged:
    """The staged tables of these raw inputs; each is cleaned and written when a job first uses it."""
    return staged_inputs(spark, RawInputs(spark, raw_dir))


def staged_inputs(spark: SparkSession, raw: RawInputs) -> Staged:
    """As `staged`, for inputs that are already opened."""
    store = staging_store(spark)

    def write(name: str, df: DataFrame) -> DataFrame:
        version, _ = store.publish(name, {name: df})
        return store.read_version(name, version)[name]

    return Staged.published(raw, write)


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse of these raw inputs, built from what they hold now."""
    return Warehouse.build(staged(spark, raw_dir))


# --------------------------------------------------------------------------- cleaning

def clean_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_arrivals(RawInputs(spark, raw_dir).arrivals_sheet)


def clean_expenditure(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_expenditure(RawInputs(spark, raw_dir).expenditure_sheet)


def clean_departures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_departures(RawInputs(spark, raw_dir).departures_sheet)


def clean_tourism(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the tourism table (with partner sheet positions) and return it."""
    return staged(spark, raw_dir).tourism.select(*cleaning.TOURISM_COLUMNS)


def clean_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the weather table (with the original spelling) and return it."""
    return staged(spark, raw_dir).weather.select(*cleaning.WEATHER_COLUMNS)


def clean_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the listings table and return it."""
    return staged(spark, raw_dir).listings.select(*cleaning.LISTING_COLUMNS)


def clean_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_monthly(RawInputs(spark, raw_dir).monthly_rows)


def reconcile_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the reconciled monthly table and return it."""
    return staged(spark, raw_dir).monthly.select(*cleaning.MONTHLY_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the complete set of dropped lines to the quarantine area and return it."""
    raw = RawInputs(spark, raw_dir)
    bad = cleaning.quarantine_bad_lines(raw.listing_rows, raw.monthly_rows)
    store = VersionedStore(spark, shared_root(spark) + "/quarantine")
    store.publish("bad_lines", {"bad_lines": bad})
    return store.latest("bad_lines")["bad_lines"]


# --------------------------------------------------------------------------- warehouse tables

def dim_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).country


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).date


def dim_listing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).airbnb_listing


def fact_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).weather_normals


def fact_tourism(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).tourism


def fact_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).monthly_airbnb


# --------------------------------------------------------------------------- reports

def occupancy_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.occupancy_by_country(warehouse(spark, raw_dir))


def occupancy_by_country_filtered(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The country report sliced as the dashboard sends an upper-case country."""
    return reports.occupancy_by_country(warehouse(spark, raw_dir), country="DRIMARK")


def occupancy_vs_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.occupancy_vs_arrivals(warehouse(spark, raw_dir))


def occupancy_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.occupancy_by_type(warehouse(spark, raw_dir))


def occupancy_by_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.occupancy_by_rating(warehouse(spark, raw_dir))


def occupancy_by_rating_diced(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rating report diced by a mixed-case country and the 'all room types' choice."""
    return reports.occupancy_by_rating(warehouse(spark, raw_dir), country="Belpolenne",
                                       room_type="All room types")


def tourism_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.tourism_rollup(warehouse(spark, raw_dir))


# --------------------------------------------------------------------------- analytics

def occupancy_trend_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.occupancy_trend_monthly(warehouse(spark, raw_dir))


def arrivals_yoy_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.arrivals_yoy_growth(warehouse(spark, raw_dir))


def top_destinations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_destinations(warehouse(spark, raw_dir))


def seasonal_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seasonal_profile(warehouse(spark, raw_dir))


def weather_occupancy_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.weather_occupancy_correlation(warehouse(spark, raw_dir))


def city_revenue_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.city_revenue_rollup(staged(spark, raw_dir).monthly)


def listing_count_by_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.listing_count_by_band(warehouse(spark, raw_dir))


def expenditure_per_arrival(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.expenditure_per_arrival(warehouse(spark, raw_dir))


def implied_fx_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.implied_fx_rates(staged(spark, raw_dir).monthly)


def weather_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.weather_by_country(warehouse(spark, raw_dir))


def approx_distinct_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_distinct_listings(staged(spark, raw_dir).monthly)


def approx_occupancy_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_occupancy_quantiles(staged(spark, raw_dir).monthly)


# --------------------------------------------------------------------------- audits

def duplicate_lines_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawInputs(spark, raw_dir)
    return audits.duplicate_lines_report(raw.listing_rows, raw.monthly_rows)


def restated_months_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.restated_months_report(RawInputs(spark, raw_dir).monthly_rows)


def orphan_monthly_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawInputs(spark, raw_dir)
    return audits.orphan_monthly_listings(cleaning.clean_monthly(raw.monthly_rows),
                                          cleaning.clean_listings(raw.listing_rows))


def country_spelling_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawInputs(spark, raw_dir)
    spellings = audits.country_spellings(raw.listing_rows, raw.monthly_rows, raw.weather_rows,
                                         raw.arrivals_sheet, raw.expenditure_sheet, raw.departures_sheet)
    return audits.country_spelling_variants(spellings)


def file_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawInputs(spark, raw_dir)
    bad = cleaning.quarantine_bad_lines(raw.listing_rows, raw.monthly_rows)
    return audits.file_inventory(raw.listing_rows, raw.monthly_rows, bad)


def monthly_quality_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.monthly_quality_rules(RawInputs(spark, raw_dir).monthly_rows)


def late_monthly_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.late_monthly_arrivals(RawInputs(spark, raw_dir).monthly_rows)


def weather_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.weather_coverage(RawInputs(spark, raw_dir).weather_rows)


def tourism_sheet_issues(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawInputs(spark, raw_dir)
    return audits.tourism_sheet_issues(raw.arrivals_sheet, raw.expenditure_sheet, raw.departures_sheet)


# --------------------------------------------------------------------------- constraint checks

def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_not_null(warehouse(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_foreign_keys(warehouse(spark, raw_dir))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_unique(warehouse(spark, raw_dir))


def conform_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.conform_types(warehouse(spark, raw_dir))


# --------------------------------------------------------------------------- publishing

def warehouse_store(spark: SparkSession) -> VersionedStore:
    return VersionedStore(spark, shared_root(spark) + "/published")


def export_store(spark: SparkSession) -> VersionedStore:
    return VersionedStore(spark, shared_root(spark) + "/exports")


def stage_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and write the four staged tables; report status and rows per table.

    A table with a missing source is reported 'missing'; the others still load.
    """
    return publish.stage_sources(spark, RawInputs(spark, raw_dir), staging_store(spark))


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh: build the six tables from the staged tables and publish them together."""
    return publish.publish_warehouse(spark, staged(spark, raw_dir), warehouse_store(spark))


def compare_warehouse_versions(spark: SparkSession, raw_dir: str, since: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
                               withdrawn_year: int = 2023) -> DataFrame:
    """Check a new warehouse build against the published one before it goes live.

    The published version lacks the rental files changed from `since` on; the
    new one has them, but no monthly files of `withdrawn_year` (both UTC). Both
    stay readable by version, as do the rows that differ.
    """
    raw = RawInputs(spark, raw_dir)
    store = VersionedStore(spark, f"{shared_root(spark)}/version-checks/{uuid.uuid4().hex}")
    changed = F.unix_micros("file_mtime")
    start, begin, end = (int(t.timestamp()) * 1_000_000 for t in (
        since, *(datetime(y, 1, 1, tzinfo=timezone.utc) for y in (withdrawn_year, withdrawn_year + 1))))
    is_earlier = F.coalesce(changed < start, F.lit(True))
    is_withdrawn = F.coalesce((changed >= begin) & (changed < end), F.lit(False))
    versions = []
    for inputs in (raw.with_tables(listing_rows=raw.listing_rows.where(is_earlier), monthly_rows=raw.monthly_rows.where(is_earlier)),
                   raw.with_tables(monthly_rows=raw.monthly_rows.where(~is_withdrawn))):
        publish.publish_warehouse(spark, staged_inputs(spark, inputs), store)
        versions.append(store.latest_version(publish.WAREHOUSE_SET))
    return version_diff.compare_versions(store, *versions)


def load_declared_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the warehouse under its declared types and keys; count loaded and rejected rows."""
    return declared.load_declared_warehouse(spark, staged(spark, raw_dir), warehouse_store(spark))


def export_reports_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the five reports of a freshly built warehouse as JSON."""
    return publish.export_reports_json(spark, warehouse(spark, raw_dir), export_store(spark))


def export_staged_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the four staged tables as CSV files."""
    return publish.export_staged_csv(spark, staged(spark, raw_dir), export_store(spark))


def update_occupancy_reports(spark: SparkSession, raw_dir: str, since: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Publish the reports by listing type and rating, add what was delivered from `since` on, and show both figures of every line."""
    raw = RawInputs(spark, raw_dir)
    store = VersionedStore(spark, f"{shared_root(spark)}/report-updates/{uuid.uuid4().hex}")
    is_new = F.unix_micros("file_mtime") >= int(since.timestamp()) * 1_000_000
    before = report_updates.update_reports(store, raw.listing_rows.where(~is_new), raw.monthly_rows.where(~is_new))
    after = report_updates.update_reports(store, raw.listing_rows.where(is_new), raw.monthly_rows.where(is_new))
    return report_updates.compared_lines(before, after)


def refresh_end_to_end(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw inputs to staged tables, the published warehouse and the five reports."""
    return publish.refresh_end_to_end(spark, RawInputs(spark, raw_dir), staging_store(spark),
                                      warehouse_store(spark))


# --------------------------------------------------------------------------- current tables

def current_store(spark: SparkSession, raw_dir: str) -> VersionedStore:
    """Current tables of one delivery feed (one raw input folder).

    A current table accumulates the files of its own feed only, so feeds
    that reuse file names never mix.
    """
    feed = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return VersionedStore(spark, f"{shared_root(spark)}/current/{feed}")


def listing_latest_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge listing scrapes into the current listing table and return it."""
    return incremental.listing_latest(current_store(spark, raw_dir), RawInputs(spark, raw_dir).listing_rows)


def monthly_latest_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge monthly deliveries into the current monthly table and return it."""
    return incremental.monthly_latest(current_store(spark, raw_dir), RawInputs(spark, raw_dir).monthly_rows)


def listing_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge listing scrapes into the versioned listing history and return it."""
    return incremental.merge_history(current_store(spark, raw_dir), RawInputs(spark, raw_dir).listing_rows)


def recall_monthly_files(spark: SparkSession, raw_dir: str, year: int = 2023) -> DataFrame:
    """Withdraw the monthly files last changed in one (UTC) year; show what that changes.

    The files are recalled from a current table of their own, which is built first.
    """
    rows = RawInputs(spark, raw_dir).monthly_rows
    store = VersionedStore(spark, f"{shared_root(spark)}/recalls/{uuid.uuid4().hex}")
    recalls.deliver(store, rows)
    changed = rows.groupBy("source_file").agg(F.unix_seconds(F.max("file_mtime")).alias("at"))
    begins = [int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp()) for y in (year, year + 1)]
    return recalls.recall(store, changed.where((F.col("at") >= begins[0]) & (F.col("at") < begins[1])))


# --------------------------------------------------------------------------- models

def occupancy_holdout_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict 2024 listing-month occupancy from earlier months of the current monthly table."""
    current = (incremental.latest_months(RawInputs(spark, raw_dir).monthly_rows, ["country", "occupancy"])
               .select("listing_id", "month", "country", "occupancy"))
    # Fitting passes over the table several times; only this reads the deliveries.
    store = VersionedStore(spark, shared_root(spark) + "/models")
    version, _ = store.publish("merged_months", {"rows": current})
    predictions, _ = models.fit_predict_occupancy(store.read_version("merged_months", version)["rows"])
    return predictions


def occupancy_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast the next months of mean occupancy per country from the warehouse."""
    wh = warehouse(spark, raw_dir)
    monthly = (wh.monthly_airbnb.join(wh.date.where(F.col("date_actual").isNotNull()), "date_id")
               .join(wh.country, "country_id")
               .groupBy("country_name", F.col("date_actual").alias("month_start"))
               .agg(F.avg("occupancy").alias("avg_occupancy")))
    return models.occupancy_forecast(monthly)


# --------------------------------------------------------------------------- further views

def listing_month_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listings whose monthly deliveries skip calendar months."""
    return analytics.listing_month_gaps(cleaning.clean_monthly(RawInputs(spark, raw_dir).monthly_rows))


def occupancy_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Occupancy by country, city and month of year, with subtotals."""
    return analytics.occupancy_by_city(staged(spark, raw_dir).monthly)


def revenue_per_available_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """US-dollar revenue per available day by country and month."""
    return analytics.revenue_per_available_day(staged(spark, raw_dir).monthly)


def occupancy_by_listing_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Occupancy by country and listing age band (months since first delivery)."""
    return analytics.occupancy_by_listing_age(staged(spark, raw_dir).monthly)


# --------------------------------------------------------------------------- markets

def listing_peer_benchmark(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each listing's trailing revenue beside that of its local peers."""
    return markets.listing_peer_benchmark(audits.latest_listings(RawInputs(spark, raw_dir).listing_rows))


def occupancy_as_known(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each country-month's occupancy as known after every quarter of deliveries."""
    return markets.occupancy_as_known(audits.monthly_candidates(RawInputs(spark, raw_dir).monthly_rows))


def country_year_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rentals, tourism and climate per country and year under one spelling."""
    tables = staged(spark, raw_dir)
    return markets.country_year_panel(tables.monthly, tables.tourism, RawInputs(spark, raw_dir).weather_rows)


def occupancy_by_season_and_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seasonal occupancy per country and rating band."""
    tables = staged(spark, raw_dir)
    return markets.occupancy_by_season_and_rating(tables.monthly, tables.listings)


def rate_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How listings' occupancy responds to their own nightly rate, per country."""
    rows = RawInputs(spark, raw_dir).monthly_rows
    return rates.rate_response(incremental.latest_months(rows, ["country", "occupancy", "rate_avg"]))


def revenue_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What made each country's rental revenue change from year to year."""
    rows = RawInputs(spark, raw_dir).monthly_rows
    return markets.revenue_change_drivers(incremental.latest_months(rows, ["country", "reserved_days", "revenue"]))
