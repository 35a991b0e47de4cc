"""DuckDB SQL that states what the cleaning jobs compute.

Each constant is a list of common table expressions over the raw tables
(registered as views under their own names); the `*_SQL` constants select
one job's output. Tests run them in DuckDB and compare with Spark.
"""

NUMBER_TEST = r"regexp_full_match({c}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"


def _number(c: str) -> str:
    return f"CASE WHEN {NUMBER_TEST.format(c=c)} THEN TRY_CAST({c} AS DOUBLE) END"


SHEET_CTES = f"""
arr_filled AS (
  SELECT *, last_value(basic_data_and_indicators IGNORE NULLS) OVER (
           ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country
  FROM arrivals_sheet),
arr_cells AS (
  UNPIVOT (SELECT country, row_no, unnamed_6 AS purpose, COLUMNS('^y[0-9]{{4}}$') FROM arr_filled
           WHERE unnamed_4 IS NULL AND unnamed_6 IS NOT NULL)
  ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yname VALUE cell),
arr_first AS (
  SELECT country, CAST(substr(yname, 2) AS INTEGER) AS year,
         arg_min(cell, row_no) FILTER (WHERE purpose = 'Personal') AS p_cell,
         arg_min(cell, row_no) FILTER (WHERE purpose = 'Business and professional') AS b_cell
  FROM arr_cells WHERE cell IS NOT NULL GROUP BY ALL),
clean_arrivals AS (
  SELECT country, year, {_number('p_cell')} + {_number('b_cell')} AS total_arrivals,
         {_number('p_cell')} AS arrivals_personal, {_number('b_cell')} AS arrivals_business
  FROM arr_first),
exp_filled AS (
  SELECT *, last_value(basic_data_and_indicators IGNORE NULLS) OVER (
           ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country
  FROM expenditure_sheet),
exp_cells AS (
  UNPIVOT (SELECT country, row_no, COLUMNS('^y[0-9]{{4}}$') FROM exp_filled WHERE unnamed_5 = 'Travel')
  ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yname VALUE cell),
clean_expenditure_rows AS (
  SELECT country, CAST(substr(yname, 2) AS INTEGER) AS year, {_number('cell')} AS tourism_expenditure,
         row_no AS expenditure_row
  FROM exp_cells WHERE {_number('cell')} IS NOT NULL),
dep_filled AS (
  SELECT *, last_value(basic_data_and_indicators IGNORE NULLS) OVER (
           ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country
  FROM departures_sheet),
dep_cells AS (
  UNPIVOT (SELECT country, row_no, COLUMNS('^y[0-9]{{4}}$') FROM dep_filled WHERE unnamed_6 IS NULL)
  ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yname VALUE cell),
clean_departures_rows AS (
  SELECT country, CAST(substr(yname, 2) AS INTEGER) AS year, {_number('cell')} AS total_departures,
         row_no AS departures_row
  FROM dep_cells WHERE {_number('cell')} IS NOT NULL),
clean_tourism_rows AS (
  SELECT lower(a.country) AS country, a.year, a.total_arrivals, a.arrivals_personal, a.arrivals_business,
         e.tourism_expenditure, d.total_departures, e.expenditure_row, d.departures_row
  FROM clean_arrivals a
  LEFT JOIN clean_expenditure_rows e ON e.country = a.country AND e.year = a.year
  LEFT JOIN clean_departures_rows d ON d.country = a.country AND d.year = a.year)
"""

WEATHER_CTES = """
weather_cells AS (
  SELECT * FROM (SELECT measure_file, Country, Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec
                 FROM weather_rows WHERE Country IS NOT NULL)
  UNPIVOT INCLUDE NULLS (raw FOR month IN (Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec))),
clean_weather_rows AS (
  SELECT lower(Country) AS country, month,
         avg(CASE WHEN raw <> -99.9 THEN raw END) FILTER (WHERE measure_file = 'tempMin.csv') AS min_temp,
         avg(CASE WHEN raw <> -99.9 THEN raw END) FILTER (WHERE measure_file = 'tempAvg.csv') AS mean_temp,
         avg(CASE WHEN raw <> -99.9 THEN raw END) FILTER (WHERE measure_file = 'tempMax.csv') AS max_temp,
         avg(CASE WHEN raw <> -99.9 THEN raw END) FILTER (WHERE measure_file = 'precipitation.csv') AS precipitation,
         avg(CASE WHEN raw <> -99.9 THEN raw END) FILTER (WHERE measure_file = 'hoursOfSunshine.csv')
           AS hours_of_sunshine,
         Country AS country_spelling
  FROM weather_cells GROUP BY Country, month
  HAVING bool_or(measure_file = 'tempMin.csv'))
"""

RENTAL_CTES = """
listing_parsed AS (
  SELECT *, TRY_CAST(listing_id AS DECIMAL(38,18)) AS _d FROM listing_rows),
clean_listing_rows AS (
  SELECT CAST(_d AS BIGINT) AS listing_id, listing_name,
         split_part(source_file, '_', 1) AS country, split_part(source_file, '_', 2) AS city,
         listing_type, room_type, currency,
         TRY_CAST(trunc(guests) AS INTEGER) AS guests, TRY_CAST(trunc(bedrooms) AS INTEGER) AS bedrooms,
         cancellation_policy, CASE WHEN isnan(rating_overall) THEN NULL ELSE rating_overall END AS rating_overall,
         ttm_revenue, ttm_avg_rate, source_file, line_no, file_mtime
  FROM listing_parsed
  WHERE surplus IS NULL AND _d = floor(_d) AND TRY_CAST(_d AS BIGINT) IS NOT NULL),
monthly_parsed AS (
  SELECT *, TRY_CAST(listing_id AS DECIMAL(38,18)) AS _d FROM monthly_rows),
clean_monthly_rows AS (
  SELECT CAST(_d AS BIGINT) AS listing_id,
         split_part(source_file, '_', 1) AS country, split_part(source_file, '_', 2) AS city,
         substr(date, 1, 7) AS date, vacant_days, reserved_days, length_of_stay_avg,
         CASE WHEN isnan(occupancy) THEN NULL ELSE occupancy END AS occupancy,
         rate_avg, native_revenue, revenue, source_file, line_no, file_mtime
  FROM monthly_parsed
  WHERE surplus IS NULL AND _d = floor(_d) AND TRY_CAST(_d AS BIGINT) IS NOT NULL),
reconcile_monthly_rows AS (
  SELECT * FROM clean_monthly_rows WHERE listing_id IN (SELECT listing_id FROM clean_listing_rows))
"""

STAGED_CTES = "WITH " + ",".join([SHEET_CTES, WEATHER_CTES, RENTAL_CTES])

LISTING_COLS = ("listing_id, listing_name, country, city, listing_type, room_type, currency, guests, bedrooms, "
                "cancellation_policy, rating_overall, ttm_revenue, ttm_avg_rate")
MONTHLY_COLS = ("listing_id, country, city, date, vacant_days, reserved_days, length_of_stay_avg, occupancy, "
                "rate_avg, native_revenue, revenue")

CLEAN_ARRIVALS_SQL = STAGED_CTES + "SELECT * FROM clean_arrivals"
CLEAN_EXPENDITURE_SQL = STAGED_CTES + "SELECT country, year, tourism_expenditure FROM clean_expenditure_rows"
CLEAN_DEPARTURES_SQL = STAGED_CTES + "SELECT country, year, total_departures FROM clean_departures_rows"
CLEAN_TOURISM_SQL = STAGED_CTES + (
    "SELECT country, year, total_arrivals, arrivals_personal, arrivals_business, tourism_expenditure, "
    "total_departures FROM clean_tourism_rows")
CLEAN_WEATHER_SQL = STAGED_CTES + (
    "SELECT country, month, min_temp, mean_temp, max_temp, precipitation, hours_of_sunshine "
    "FROM clean_weather_rows")
CLEAN_LISTINGS_SQL = STAGED_CTES + f"SELECT {LISTING_COLS} FROM clean_listing_rows"
CLEAN_MONTHLY_SQL = STAGED_CTES + f"SELECT {MONTHLY_COLS} FROM clean_monthly_rows"
RECONCILE_MONTHLY_SQL = STAGED_CTES + f"SELECT {MONTHLY_COLS} FROM reconcile_monthly_rows"
QUARANTINE_BAD_LINES_SQL = STAGED_CTES + """
SELECT 'listing_rows' AS table_name, source_file, line_no,
       CASE WHEN surplus IS NOT NULL THEN 'extra_fields' ELSE 'bad_listing_id' END AS reason
FROM listing_parsed
WHERE surplus IS NOT NULL OR _d IS NULL OR _d <> floor(_d) OR TRY_CAST(_d AS BIGINT) IS NULL
UNION ALL
SELECT 'monthly_rows', source_file, line_no,
       CASE WHEN surplus IS NOT NULL THEN 'extra_fields'
            WHEN _d IS NULL OR _d <> floor(_d) OR TRY_CAST(_d AS BIGINT) IS NULL THEN 'bad_listing_id'
            ELSE 'unknown_listing' END
FROM monthly_parsed
WHERE surplus IS NOT NULL OR _d IS NULL OR _d <> floor(_d) OR TRY_CAST(_d AS BIGINT) IS NULL
   OR CAST(_d AS BIGINT) NOT IN (SELECT listing_id FROM clean_listing_rows)
"""
