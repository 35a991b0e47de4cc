"""Each job against its DuckDB SQL twin over the same raw tables."""

from __future__ import annotations

import pytest

from tidewell import jobs
from tidewell.plans import analytics_sql, audits_sql, cleaning_sql, markets_sql, publish_sql, reports_sql, warehouse_sql

from tests.helpers import duck, same_rows

TWINS = {
    "clean_arrivals": cleaning_sql.CLEAN_ARRIVALS_SQL,
    "clean_expenditure": cleaning_sql.CLEAN_EXPENDITURE_SQL,
    "clean_departures": cleaning_sql.CLEAN_DEPARTURES_SQL,
    "clean_tourism": cleaning_sql.CLEAN_TOURISM_SQL,
    "clean_weather": cleaning_sql.CLEAN_WEATHER_SQL,
    "clean_listings": cleaning_sql.CLEAN_LISTINGS_SQL,
    "clean_monthly": cleaning_sql.CLEAN_MONTHLY_SQL,
    "reconcile_monthly": cleaning_sql.RECONCILE_MONTHLY_SQL,
    "quarantine_bad_lines": cleaning_sql.QUARANTINE_BAD_LINES_SQL,
    "dim_country": warehouse_sql.DIM_COUNTRY_SQL,
    "dim_date": warehouse_sql.DIM_DATE_SQL,
    "dim_listing": warehouse_sql.DIM_LISTING_SQL,
    "fact_weather": warehouse_sql.FACT_WEATHER_SQL,
    "fact_tourism": warehouse_sql.FACT_TOURISM_SQL,
    "fact_monthly": warehouse_sql.FACT_MONTHLY_SQL,
    "occupancy_by_country": reports_sql.OCCUPANCY_BY_COUNTRY_SQL,
    "occupancy_by_country_filtered": reports_sql.OCCUPANCY_BY_COUNTRY_FILTERED_SQL,
    "occupancy_vs_arrivals": reports_sql.OCCUPANCY_VS_ARRIVALS_SQL,
    "occupancy_by_type": reports_sql.OCCUPANCY_BY_TYPE_SQL,
    "occupancy_by_rating": reports_sql.OCCUPANCY_BY_RATING_SQL,
    "occupancy_by_rating_diced": reports_sql.OCCUPANCY_BY_RATING_DICED_SQL,
    "tourism_rollup": reports_sql.TOURISM_ROLLUP_SQL,
    "occupancy_trend_monthly": analytics_sql.OCCUPANCY_TREND_MONTHLY_SQL,
    "arrivals_yoy_growth": analytics_sql.ARRIVALS_YOY_GROWTH_SQL,
    "top_destinations": analytics_sql.TOP_DESTINATIONS_SQL,
    "seasonal_profile": analytics_sql.SEASONAL_PROFILE_SELECT_SQL,
    "weather_occupancy_correlation": analytics_sql.WEATHER_OCCUPANCY_CORRELATION_SQL,
    "city_revenue_rollup": analytics_sql.CITY_REVENUE_ROLLUP_SQL,
    "listing_count_by_band": analytics_sql.LISTING_COUNT_BY_BAND_SQL,
    "expenditure_per_arrival": analytics_sql.EXPENDITURE_PER_ARRIVAL_SQL,
    "implied_fx_rates": analytics_sql.IMPLIED_FX_RATES_SQL,
    "weather_by_country": analytics_sql.WEATHER_BY_COUNTRY_SQL,
    "duplicate_lines_report": audits_sql.DUPLICATE_LINES_REPORT_SQL,
    "restated_months_report": audits_sql.RESTATED_MONTHS_REPORT_SQL,
    "orphan_monthly_listings": audits_sql.ORPHAN_MONTHLY_LISTINGS_SQL,
    "country_spelling_variants": audits_sql.COUNTRY_SPELLING_VARIANTS_SQL,
    "file_inventory": audits_sql.FILE_INVENTORY_SQL,
    "monthly_quality_rules": audits_sql.MONTHLY_QUALITY_RULES_SQL,
    "late_monthly_arrivals": audits_sql.LATE_MONTHLY_ARRIVALS_SQL,
    "weather_coverage": audits_sql.WEATHER_COVERAGE_SQL,
    "tourism_sheet_issues": audits_sql.TOURISM_SHEET_ISSUES_SQL,
    "check_not_null": audits_sql.CHECK_NOT_NULL_SQL,
    "check_foreign_keys": audits_sql.CHECK_FOREIGN_KEYS_SQL,
    "check_unique": audits_sql.CHECK_UNIQUE_SQL,
    "conform_types": audits_sql.CONFORM_TYPES_SQL,
    "listing_latest_upsert": audits_sql.LISTING_LATEST_UPSERT_SQL,
    "monthly_latest_upsert": audits_sql.MONTHLY_LATEST_UPSERT_SQL,
    "listing_history": audits_sql.LISTING_HISTORY_SQL,
    "listing_month_gaps": analytics_sql.LISTING_MONTH_GAPS_SQL,
    "occupancy_by_city": analytics_sql.OCCUPANCY_BY_CITY_SQL,
    "revenue_per_available_day": analytics_sql.REVENUE_PER_AVAILABLE_DAY_SQL,
    "occupancy_by_listing_age": analytics_sql.OCCUPANCY_BY_LISTING_AGE_SQL,
    "listing_peer_benchmark": markets_sql.LISTING_PEER_BENCHMARK_SQL,
    "occupancy_as_known": markets_sql.OCCUPANCY_AS_KNOWN_SQL,
    "country_year_panel": markets_sql.COUNTRY_YEAR_PANEL_SQL,
    "occupancy_by_season_and_rating": markets_sql.OCCUPANCY_BY_SEASON_AND_RATING_SQL,
    "revenue_change_drivers": markets_sql.REVENUE_CHANGE_DRIVERS_SQL,
    "recall_monthly_files": audits_sql.RECALL_MONTHLY_FILES_SQL,
    "stage_sources": publish_sql.STAGE_SOURCES_SQL,
    "build_warehouse": publish_sql.BUILD_WAREHOUSE_SQL,
    "export_reports_json": publish_sql.EXPORT_REPORTS_JSON_SQL,
    "refresh_end_to_end": publish_sql.REFRESH_END_TO_END_SQL,
}


ODD_ROWS = ["clean_arrivals", "clean_weather", "clean_listings", "reconcile_monthly", "quarantine_bad_lines",
            "fact_tourism", "fact_monthly", "occupancy_by_country", "occupancy_by_rating", "tourism_rollup",
            "restated_months_report", "check_unique", "listing_history", "monthly_latest_upsert", "recall_monthly_files",
            *(name for name, sql in TWINS.items() if sql in vars(markets_sql).values())]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", ODD_ROWS)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    rel = duck(folder).execute(TWINS[name])
    expected = rel.fetchall()
    ok, why = same_rows(expected, getattr(jobs, name)(spark, folder).collect())
    assert ok, why


@pytest.mark.parametrize("name", sorted(TWINS))
def test_job_matches_sql(spark, small_dir, con, name):
    rel = con.execute(TWINS[name])
    columns = [c[0] for c in rel.description]
    expected = rel.fetchall()
    df = getattr(jobs, name)(spark, small_dir)
    assert df.columns == columns
    ok, why = same_rows(expected, df.collect())
    assert ok, why
