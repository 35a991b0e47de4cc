"""DuckDB SQL that states what the warehouse tables hold (see warehouse.py)."""

from tidewell.plans.cleaning_sql import STAGED_CTES

WAREHOUSE_CTES = STAGED_CTES + """,
country_names AS (
  SELECT DISTINCT country AS country_name FROM (
    SELECT country FROM clean_listing_rows UNION ALL SELECT country FROM reconcile_monthly_rows
    UNION ALL SELECT country FROM clean_tourism_rows UNION ALL SELECT country FROM clean_weather_rows)
  WHERE country IS NOT NULL),
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY country_name) AS INTEGER) AS country_id, country_name
  FROM country_names),
monthly_dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])')
                 THEN TRY_CAST(date || '-01' AS DATE) END AS date_actual
  FROM reconcile_monthly_rows),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date_actual NULLS LAST) AS INTEGER) AS date_id, date_actual,
         CAST(year(date_actual) AS INTEGER) AS year, CAST(month(date_actual) AS INTEGER) AS month,
         CAST(day(date_actual) AS INTEGER) AS day
  FROM (SELECT DISTINCT date_actual FROM monthly_dated)),
dim_listing AS (
  SELECT l.listing_id, l.listing_name, l.city, c.country_id, l.listing_type, l.room_type,
         l.currency AS currency_code, l.guests AS guest_count, l.bedrooms AS bedroom_count,
         l.cancellation_policy, l.rating_overall, l.ttm_revenue, l.ttm_avg_rate
  FROM clean_listing_rows l LEFT JOIN dim_country c ON c.country_name = l.country),
fact_weather AS (
  SELECT c.country_id,
         CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], w.month)
              AS INTEGER) AS month,
         w.mean_temp, w.min_temp, w.max_temp, w.precipitation, w.hours_of_sunshine
  FROM clean_weather_rows w JOIN dim_country c ON c.country_name = w.country
  QUALIFY row_number() OVER (PARTITION BY c.country_id, w.month ORDER BY w.country_spelling) = 1),
fact_tourism AS (
  SELECT c.country_id, t.year, t.total_arrivals, t.total_departures, t.tourism_expenditure,
         t.arrivals_personal, t.arrivals_business
  FROM clean_tourism_rows t JOIN dim_country c ON c.country_name = t.country
  QUALIFY row_number() OVER (PARTITION BY c.country_id, t.year
                             ORDER BY t.expenditure_row NULLS FIRST, t.departures_row NULLS FIRST) = 1),
fact_monthly AS (
  SELECT m.listing_id, d.date_id, c.country_id, m.vacant_days, m.reserved_days,
         m.length_of_stay_avg AS avg_length_of_stay, m.occupancy, m.rate_avg, m.native_revenue
  FROM monthly_dated m
  LEFT JOIN dim_date d ON d.date_actual IS NOT DISTINCT FROM m.date_actual
  LEFT JOIN dim_country c ON c.country_name = m.country)
"""

DIM_COUNTRY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_country"
DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
DIM_LISTING_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_listing"
FACT_WEATHER_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_weather"
FACT_TOURISM_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_tourism"
FACT_MONTHLY_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_monthly"
