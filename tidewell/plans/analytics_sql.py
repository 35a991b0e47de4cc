"""DuckDB SQL that states what the analytical views return (see analytics.py)."""

from tidewell.plans.reports_sql import _label, _r
from tidewell.plans.warehouse_sql import WAREHOUSE_CTES

_DATED = """
dated AS (SELECT f.*, d.date_actual, d.month, c.country_name
          FROM fact_monthly f JOIN dim_date d ON d.date_id = f.date_id AND d.date_actual IS NOT NULL
          JOIN dim_country c ON c.country_id = f.country_id)
"""

OCCUPANCY_TREND_MONTHLY_SQL = WAREHOUSE_CTES + ", " + _DATED + """
, m AS (SELECT country_name, date_actual, avg(occupancy) AS avg_occupancy,
               count(DISTINCT listing_id) AS active_listings FROM dated GROUP BY ALL)
SELECT a.country_name, strftime(a.date_actual, '%Y-%m') AS month, a.avg_occupancy, a.active_listings,
       a.avg_occupancy - p.avg_occupancy AS mom_change
FROM m a LEFT JOIN m p ON p.country_name = a.country_name AND p.date_actual = a.date_actual - INTERVAL 1 MONTH
"""

_TOURISM_NAMED = """
tn AS (SELECT c.country_name, t.* FROM fact_tourism t JOIN dim_country c ON c.country_id = t.country_id)
"""

ARRIVALS_YOY_GROWTH_SQL = WAREHOUSE_CTES + ", " + _TOURISM_NAMED + """
SELECT a.country_name, a.year, a.total_arrivals, p.total_arrivals AS prev_arrivals,
       CASE WHEN p.total_arrivals <> 0 THEN a.total_arrivals / p.total_arrivals - 1 END AS growth
FROM tn a LEFT JOIN tn p ON p.country_name = a.country_name AND p.year = a.year - 1
"""

TOP_DESTINATIONS_SQL = WAREHOUSE_CTES + ", " + _TOURISM_NAMED + """
SELECT year, CAST(rank AS INTEGER) AS rank, country_name, total_arrivals FROM (
  SELECT year, row_number() OVER (PARTITION BY year ORDER BY total_arrivals DESC, country_name) AS rank,
         country_name, total_arrivals
  FROM tn WHERE total_arrivals IS NOT NULL)
WHERE rank <= 5
"""

SEASONAL_PROFILE_SQL = WAREHOUSE_CTES + ", " + _DATED + """
, occ AS (SELECT country_id, country_name, month, count(*) AS rows, avg(occupancy) AS avg_occupancy
          FROM dated GROUP BY ALL),
profile AS (SELECT o.country_name, o.month, o.rows, o.avg_occupancy, w.mean_temp, w.precipitation,
                   w.hours_of_sunshine
            FROM occ o LEFT JOIN fact_weather w ON w.country_id = o.country_id AND w.month = o.month)
"""


def _corr(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 3 AND var_pop({x}) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({y}) FILTER (WHERE {both}) > 0 THEN corr({x}, {y}) END")


SEASONAL_PROFILE_SELECT_SQL = SEASONAL_PROFILE_SQL + "SELECT * FROM profile"

WEATHER_OCCUPANCY_CORRELATION_SQL = SEASONAL_PROFILE_SQL + f"""
SELECT country_name,
       CAST(count(*) FILTER (WHERE avg_occupancy IS NOT NULL AND mean_temp IS NOT NULL) AS INTEGER) AS months_used,
       {_corr('avg_occupancy', 'mean_temp')} AS corr_temp,
       {_corr('avg_occupancy', 'hours_of_sunshine')} AS corr_sunshine,
       {_corr('avg_occupancy', 'precipitation')} AS corr_precipitation
FROM profile GROUP BY country_name
"""

_DATED_STAGED = """
ds AS (SELECT * FROM reconcile_monthly_rows WHERE regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])'))
"""

CITY_REVENUE_ROLLUP_SQL = WAREHOUSE_CTES + ", " + _DATED_STAGED + f"""
, rows AS (SELECT country, city, substr(date, 1, 4) AS year, revenue, rate_avg FROM ds)
SELECT {_label('country', 'ALL COUNTRIES')}, {_label('city', 'ALL CITIES')}, {_label('year', 'ALL YEARS')},
       sum(revenue) AS total_revenue, avg(rate_avg) AS avg_rate, count(*) AS rows
FROM rows GROUP BY ROLLUP (country, city, year)
"""

LISTING_COUNT_BY_BAND_SQL = WAREHOUSE_CTES + """
SELECT c.country_name,
       CASE WHEN l.rating_overall >= 4.5 THEN 'Excellent (4.5–5.0)'
            WHEN l.rating_overall >= 4.0 THEN 'Good (4.0–4.49)'
            WHEN l.rating_overall >= 3.0 THEN 'Average (3.0–3.99)'
            WHEN l.rating_overall IS NULL THEN 'Unrated' ELSE 'Low (<3.0)' END AS rating_group,
       count(DISTINCT l.listing_id) AS listing_count, count(*) AS rows, avg(l.rating_overall) AS avg_rating
FROM dim_listing l JOIN dim_country c ON c.country_id = l.country_id GROUP BY ALL
"""

EXPENDITURE_PER_ARRIVAL_SQL = WAREHOUSE_CTES + ", " + _TOURISM_NAMED + """
SELECT country_name, year,
       CASE WHEN total_arrivals <> 0 THEN tourism_expenditure * 1000 / total_arrivals END AS usd_per_arrival
FROM tn
"""

IMPLIED_FX_RATES_SQL = WAREHOUSE_CTES + ", " + _DATED_STAGED + """
SELECT country, substr(date, 1, 4) AS year, count(*) AS rows, sum(native_revenue) / sum(revenue) AS implied_rate,
       min(native_revenue / revenue) AS min_ratio, max(native_revenue / revenue) AS max_ratio
FROM ds WHERE native_revenue IS NOT NULL AND revenue IS NOT NULL AND revenue > 0 GROUP BY ALL
"""

WEATHER_BY_COUNTRY_SQL = WAREHOUSE_CTES + f"""
, rows AS (SELECT c.country_name, lpad(CAST(w.month AS VARCHAR), 2, '0') AS month, w.*
           FROM fact_weather w JOIN dim_country c ON c.country_id = w.country_id)
SELECT {_label('country_name', 'ALL COUNTRIES')}, {_label('month', 'ALL MONTHS')},
       {_r('avg(mean_temp)', 2)} AS mean_temp, {_r('avg(min_temp)', 2)} AS min_temp,
       {_r('avg(max_temp)', 2)} AS max_temp, {_r('avg(precipitation)', 2)} AS precipitation,
       {_r('avg(hours_of_sunshine)', 2)} AS hours_of_sunshine
FROM rows GROUP BY ROLLUP (country_name, month)
"""

LISTING_MONTH_GAPS_SQL = WAREHOUSE_CTES + f"""
, months AS (SELECT listing_id, date AS month FROM clean_monthly_rows
             WHERE regexp_full_match(date, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
agg AS (SELECT listing_id, min(month) AS first_month, max(month) AS last_month,
               count(DISTINCT month) AS months_present FROM months GROUP BY listing_id)
SELECT *, date_diff('month', CAST(first_month || '-01' AS DATE), CAST(last_month || '-01' AS DATE)) + 1
          - months_present AS months_missing
FROM agg
WHERE date_diff('month', CAST(first_month || '-01' AS DATE), CAST(last_month || '-01' AS DATE)) + 1
      - months_present > 0
"""

OCCUPANCY_BY_CITY_SQL = WAREHOUSE_CTES + ", " + _DATED_STAGED + f"""
, rows AS (SELECT country, city, substr(date, 6, 2) AS month, occupancy, listing_id FROM ds)
SELECT {_label('country', 'ALL COUNTRIES')}, {_label('city', 'ALL CITIES')}, {_label('month', 'ALL MONTHS')},
       {_r('avg(occupancy)', 2)} AS avg_occupancy, count(DISTINCT listing_id) AS active_listings
FROM rows GROUP BY ROLLUP (country, city, month)
"""

REVENUE_PER_AVAILABLE_DAY_SQL = WAREHOUSE_CTES + ", " + _DATED_STAGED + """
, agg AS (SELECT country, date AS month, count(*) AS rows, sum(revenue) AS revenue,
                 CAST(sum(vacant_days + reserved_days) AS BIGINT) AS available_days
          FROM ds WHERE revenue IS NOT NULL AND vacant_days IS NOT NULL AND reserved_days IS NOT NULL
          GROUP BY ALL)
SELECT *, CASE WHEN available_days > 0 THEN revenue / available_days END AS revenue_per_available_day FROM agg
"""

OCCUPANCY_BY_LISTING_AGE_SQL = WAREHOUSE_CTES + ", " + _DATED_STAGED + """
, firsts AS (SELECT listing_id, min(date) AS first_month FROM ds GROUP BY listing_id),
aged AS (SELECT d.*, date_diff('month', CAST(f.first_month || '-01' AS DATE), CAST(d.date || '-01' AS DATE)) AS age
         FROM ds d JOIN firsts f USING (listing_id))
SELECT country, CASE WHEN age <= 5 THEN '0-5 months' WHEN age <= 11 THEN '6-11 months'
                     WHEN age <= 23 THEN '12-23 months' ELSE '24+ months' END AS age_band,
       count(*) AS rows, count(DISTINCT listing_id) AS listings, avg(occupancy) AS avg_occupancy
FROM aged GROUP BY ALL
"""
