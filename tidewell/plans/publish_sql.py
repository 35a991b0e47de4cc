"""DuckDB SQL that states the row counts the staging, publishing, export and
refresh jobs report (see publish.py)."""

from tidewell.plans import reports_sql
from tidewell.plans.warehouse_sql import WAREHOUSE_CTES

_STAGED = [("listings_data", "clean_listing_rows"), ("monthly_airbnb_data", "reconcile_monthly_rows"),
           ("tourism_data", "clean_tourism_rows"), ("weather_data", "clean_weather_rows")]
_WAREHOUSE = [("country", "dim_country"), ("date", "dim_date"), ("airbnb_listing", "dim_listing"),
              ("weather_normals", "fact_weather"), ("tourism", "fact_tourism"), ("monthly_airbnb", "fact_monthly")]
_REPORTS = [("occupancy_by_country", reports_sql.OCCUPANCY_BY_COUNTRY_SQL),
            ("occupancy_vs_arrivals", reports_sql.OCCUPANCY_VS_ARRIVALS_SQL),
            ("occupancy_by_type", reports_sql.OCCUPANCY_BY_TYPE_SQL),
            ("occupancy_by_rating", reports_sql.OCCUPANCY_BY_RATING_SQL),
            ("tourism_rollup", reports_sql.TOURISM_ROLLUP_SQL)]

STAGE_SOURCES_SQL = WAREHOUSE_CTES + " " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, 'loaded' AS status, count(*) AS row_count FROM {cte}" for name, cte in _STAGED)

BUILD_WAREHOUSE_SQL = WAREHOUSE_CTES + " " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in _WAREHOUSE)

EXPORT_REPORTS_JSON_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in _REPORTS)

REFRESH_END_TO_END_SQL = " UNION ALL ".join(
    [f"SELECT 'staged' AS stage, table_name AS output_name, row_count FROM ({STAGE_SOURCES_SQL})",
     f"SELECT 'warehouse', table_name, row_count FROM ({BUILD_WAREHOUSE_SQL})",
     f"SELECT 'report', report_name, row_count FROM ({EXPORT_REPORTS_JSON_SQL})"])
