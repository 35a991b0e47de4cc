"""DuckDB SQL that states what the market comparisons return (see markets.py)."""

from tidewell.functions.scalars import RATING_BANDS, RATING_LOW, RATING_UNRATED
from tidewell.plans.audits_sql import _MONTHLY_CANDIDATES, LISTING_LATEST_UPSERT_SQL, MONTHLY_LATEST_UPSERT_SQL
from tidewell.plans.cleaning_sql import STAGED_CTES
from tidewell.plans.warehouse_sql import WAREHOUSE_CTES

LISTING_PEER_BENCHMARK_SQL = f"""
WITH known AS (SELECT * FROM ({LISTING_LATEST_UPSERT_SQL}) WHERE ttm_revenue IS NOT NULL AND NOT isnan(ttm_revenue)),
ranked AS (SELECT *, count(*) OVER p AS peers, median(ttm_revenue) OVER p AS peer_median,
                  rank() OVER (PARTITION BY country, city, room_type ORDER BY ttm_revenue DESC) AS revenue_rank
           FROM known WINDOW p AS (PARTITION BY country, city, room_type))
SELECT listing_id, country, city, room_type, ttm_revenue, peers, revenue_rank, peer_median,
       CASE WHEN peer_median <> 0 THEN ttm_revenue / peer_median END AS revenue_index FROM ranked
"""

OCCUPANCY_AS_KNOWN_SQL = _MONTHLY_CANDIDATES + """,
q AS (SELECT *, year(file_mtime) || '-Q' || quarter(file_mtime) AS quarter FROM cand),
shown AS (SELECT DISTINCT country, month, quarter FROM q),
state AS (SELECT s.month, s.quarter, q.listing_id, q.country, q.occupancy
          FROM (SELECT DISTINCT month, quarter FROM shown) s JOIN q ON q.month = s.month AND q.quarter <= s.quarter
          QUALIFY row_number() OVER (PARTITION BY s.month, s.quarter, q.listing_id
                                     ORDER BY file_mtime DESC, source_file DESC, line_no DESC) = 1)
SELECT s.country, s.month, s.quarter, count(t.listing_id) AS listings, avg(t.occupancy) AS avg_occupancy
FROM shown s LEFT JOIN state t ON t.month = s.month AND t.quarter = s.quarter AND t.country IS NOT DISTINCT FROM s.country
GROUP BY ALL
"""

_NAME = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
_PRESENT = "CASE WHEN NOT isnan({c}) THEN {c} END"

COUNTRY_YEAR_PANEL_SQL = WAREHOUSE_CTES + f""",
rentals AS (SELECT {_NAME.format(c='country')} AS country, CAST(substr(date, 1, 4) AS INTEGER) AS year, count(DISTINCT listing_id) AS listings,
                   avg({_PRESENT.format(c='occupancy')}) AS avg_occupancy, avg({_PRESENT.format(c='rate_avg')}) AS avg_rate
            FROM reconcile_monthly_rows WHERE regexp_full_match(date, '[0-9]{{4}}-(0[1-9]|1[0-2])') GROUP BY ALL),
facts AS (SELECT {_NAME.format(c='c.country_name')} AS country, t.* FROM fact_tourism t JOIN dim_country c USING (country_id)
          QUALIFY row_number() OVER (PARTITION BY {_NAME.format(c='c.country_name')}, year ORDER BY c.country_name) = 1),
cells AS (UNPIVOT (SELECT measure_file, {_NAME.format(c='"Country"')} AS country, Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec FROM weather_rows)
          ON Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec INTO NAME month VALUE v),
months AS (SELECT country, month, avg(v) FILTER (measure_file = 'tempAvg.csv') AS mean_temp, avg(v) FILTER (measure_file = 'precipitation.csv') AS precipitation,
                  avg(v) FILTER (measure_file = 'hoursOfSunshine.csv') AS hours_of_sunshine
           FROM cells WHERE v <> -99.9 AND NOT isnan(v) GROUP BY ALL),
climate AS (SELECT country, avg(mean_temp) AS mean_temp, avg(precipitation) AS precipitation, avg(hours_of_sunshine) AS hours_of_sunshine FROM months GROUP BY ALL)
SELECT country, year, coalesce(listings, 0) AS listings, avg_occupancy, avg_rate, total_arrivals, total_departures, tourism_expenditure,
       mean_temp, precipitation, hours_of_sunshine
FROM rentals FULL JOIN facts USING (country, year) LEFT JOIN climate USING (country) WHERE country IS NOT NULL
"""

_BAND = (f"CASE {' '.join(f'WHEN rating_overall >= {floor} THEN {label!r}' for label, floor in RATING_BANDS)} "
         f"WHEN rating_overall IS NULL THEN '{RATING_UNRATED}' ELSE '{RATING_LOW}' END")

OCCUPANCY_BY_SEASON_AND_RATING_SQL = STAGED_CTES + f""",
j AS (SELECT m.country AS country_name, CAST(substr(m.date, 6, 2) AS INTEGER) AS month, {_BAND} AS rating_group, m.listing_id, m.occupancy
      FROM reconcile_monthly_rows m JOIN clean_listing_rows l USING (listing_id) WHERE regexp_full_match(m.date, '[0-9]{{4}}-(0[1-9]|1[0-2])'))
SELECT g.*, a.all_ratings_occupancy
FROM (SELECT country_name, month, rating_group, count(*) AS rows, count(DISTINCT listing_id) AS listing_count, avg(occupancy) AS avg_occupancy FROM j GROUP BY ALL) g
JOIN (SELECT country_name, month, avg(occupancy) AS all_ratings_occupancy FROM j GROUP BY ALL) a
  ON a.country_name IS NOT DISTINCT FROM g.country_name AND a.month = g.month
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH y AS (SELECT country, listing_id, CAST(substr(month, 1, 4) AS INTEGER) AS year, sum(revenue) AS r, sum(reserved_days) AS n
           FROM ({MONTHLY_LATEST_UPSERT_SQL}) WHERE NOT isnan(revenue) AND reserved_days IS NOT NULL GROUP BY ALL HAVING sum(reserved_days) > 0),
p AS (SELECT country, listing_id, year + 1 AS year, r AS r0, n AS n0 FROM y),
b AS (SELECT * FROM y FULL JOIN p USING (country, listing_id, year))
SELECT country, year, sum(r) AS revenue, sum(r0) AS previous_revenue,
       coalesce(sum(r) FILTER (n0 IS NULL), 0) AS entered_effect, coalesce(-sum(r0) FILTER (n IS NULL), 0) AS left_effect,
       coalesce(sum((n - n0) * (r / n + r0 / n0) / 2), 0) AS nights_effect, coalesce(sum((r / n - r0 / n0) * (n + n0) / 2), 0) AS rate_effect,
       count(*) FILTER (n0 IS NULL) AS entered, count(*) FILTER (n IS NULL) AS "left", count(*) FILTER (n IS NOT NULL AND n0 IS NOT NULL) AS kept
FROM b GROUP BY country, year HAVING count(n) > 0 AND count(n0) > 0
"""
