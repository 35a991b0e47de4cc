"""DuckDB SQL that states what the audits, constraint checks and current
tables return (see audits.py, checks.py and incremental.py)."""

from tidewell.plans.checks import DECLARED_TYPES, FOREIGN_KEYS, REQUIRED_COLUMNS, UNIQUE_KEYS
from tidewell.plans.cleaning_sql import STAGED_CTES
from tidewell.plans.warehouse_sql import WAREHOUSE_CTES

VALID_MONTH = "regexp_full_match(substr({c}, 1, 7), '[0-9]{{4}}-(0[1-9]|1[0-2])')"

DUPLICATE_LINES_REPORT_SQL = """
SELECT 'listing_rows' AS table_name, source_file, line_no, count(*) AS copies
FROM listing_rows GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'monthly_rows', source_file, line_no, count(*) FROM monthly_rows GROUP BY ALL HAVING count(*) > 1
"""

_MONTHLY_CANDIDATES = STAGED_CTES + f""",
lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM clean_monthly_rows),
cand AS (SELECT * REPLACE (timezone('UTC', file_mtime) AS file_mtime), date AS month FROM lines
         WHERE {VALID_MONTH.format(c='date')})
"""

RESTATED_MONTHS_REPORT_SQL = _MONTHLY_CANDIDATES + """
SELECT listing_id, month, count(*) AS versions,
       arg_min_null(occupancy, (file_mtime, source_file, line_no)) AS first_occupancy,
       arg_max_null(occupancy, (file_mtime, source_file, line_no)) AS latest_occupancy,
       min(file_mtime) AS first_delivery, max(file_mtime) AS latest_delivery
FROM cand GROUP BY listing_id, month HAVING count(*) > 1
"""

MONTHLY_LATEST_UPSERT_SQL = _MONTHLY_CANDIDATES + """
SELECT listing_id, month, country, city, vacant_days, reserved_days, length_of_stay_avg, occupancy, rate_avg,
       native_revenue, revenue, file_mtime
FROM cand
QUALIFY row_number() OVER (PARTITION BY listing_id, month
                           ORDER BY file_mtime DESC, source_file DESC, line_no DESC) = 1
"""

RECALL_MONTHLY_FILES_SQL = _MONTHLY_CANDIDATES + """,
recalled AS (SELECT source_file FROM monthly_rows GROUP BY ALL HAVING year(timezone('UTC', max(file_mtime))) = 2023),
b AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY listing_id, month ORDER BY file_mtime DESC, source_file DESC, line_no DESC) = 1),
a AS (SELECT * FROM cand WHERE source_file NOT IN (FROM recalled)
      QUALIFY row_number() OVER (PARTITION BY listing_id, month ORDER BY file_mtime DESC, source_file DESC, line_no DESC) = 1)
SELECT b.listing_id, b.month, CASE WHEN a.listing_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       b.occupancy AS occupancy_before, b.revenue AS revenue_before,
       a.occupancy AS occupancy_after, a.revenue AS revenue_after, a.file_mtime AS file_mtime_after
FROM b LEFT JOIN a ON a.listing_id = b.listing_id AND a.month = b.month WHERE b.source_file IN (FROM recalled)
"""

_LISTING_CANDIDATES = STAGED_CTES + """,
lcand AS (SELECT DISTINCT ON (source_file, line_no) * REPLACE (timezone('UTC', file_mtime) AS file_mtime)
          FROM clean_listing_rows)
"""

LISTING_LATEST_UPSERT_SQL = _LISTING_CANDIDATES + """
SELECT listing_id, listing_name, country, city, listing_type, room_type, currency, guests, bedrooms,
       cancellation_policy, rating_overall, ttm_revenue, ttm_avg_rate, file_mtime
FROM lcand
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY file_mtime DESC, source_file DESC, line_no DESC) = 1
"""

_STATE = ("listing_name, country, city, listing_type, room_type, currency, guests, bedrooms, cancellation_policy, "
          "rating_overall, ttm_revenue, ttm_avg_rate")

LISTING_HISTORY_SQL = _LISTING_CANDIDATES + f""",
flagged AS (
  SELECT *, CASE WHEN lag(({_STATE})) OVER w IS NULL OR lag(({_STATE})) OVER w IS DISTINCT FROM ({_STATE})
                 THEN 1 ELSE 0 END AS is_new
  FROM lcand WINDOW w AS (PARTITION BY listing_id ORDER BY file_mtime, source_file, line_no)),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY listing_id ORDER BY file_mtime, source_file, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM flagged),
firsts AS (
  SELECT * FROM numbered
  QUALIFY row_number() OVER (PARTITION BY listing_id, version ORDER BY file_mtime, source_file, line_no) = 1)
SELECT listing_id, CAST(version AS INTEGER) AS version, file_mtime AS valid_from,
       lead(file_mtime) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY listing_id ORDER BY version) IS NULL AS is_current,
       {_STATE}
FROM firsts
"""

ORPHAN_MONTHLY_LISTINGS_SQL = STAGED_CTES + f"""
SELECT listing_id, count(*) AS rows,
       min(CASE WHEN {VALID_MONTH.format(c='date')} THEN date END) AS first_month,
       max(CASE WHEN {VALID_MONTH.format(c='date')} THEN date END) AS last_month
FROM clean_monthly_rows WHERE listing_id NOT IN (SELECT listing_id FROM clean_listing_rows)
GROUP BY listing_id
"""

COUNTRY_SPELLING_VARIANTS_SQL = STAGED_CTES + r""",
spellings AS (
  SELECT spelling, source, count(*) AS rows FROM (
    SELECT country AS spelling, 'listings' AS source FROM clean_listing_rows
    UNION ALL SELECT country, 'monthly' FROM clean_monthly_rows
    UNION ALL SELECT Country, 'weather' FROM weather_rows
    UNION ALL SELECT country, 'tourism' FROM clean_arrivals
    UNION ALL SELECT country, 'tourism' FROM clean_expenditure_rows
    UNION ALL SELECT country, 'tourism' FROM clean_departures_rows)
  WHERE spelling IS NOT NULL GROUP BY ALL),
named AS (SELECT lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS normalized_name, * FROM spellings)
SELECT normalized_name, spelling, source, rows FROM named
WHERE normalized_name IN (SELECT normalized_name FROM named GROUP BY 1 HAVING count(DISTINCT spelling) >= 2)
"""

_BAD_LINES = """
bad AS (
  SELECT 'listing_rows' AS table_name, source_file FROM listing_parsed
  WHERE surplus IS NOT NULL OR _d IS NULL OR _d <> floor(_d) OR TRY_CAST(_d AS BIGINT) IS NULL
  UNION ALL
  SELECT 'monthly_rows', source_file FROM monthly_parsed
  WHERE surplus IS NOT NULL OR _d IS NULL OR _d <> floor(_d) OR TRY_CAST(_d AS BIGINT) IS NULL
     OR CAST(_d AS BIGINT) NOT IN (SELECT listing_id FROM clean_listing_rows))
"""

FILE_INVENTORY_SQL = STAGED_CTES + ", " + _BAD_LINES + """,
inv AS (
  SELECT 'listing_rows' AS table_name, source_file, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
         max(timezone('UTC', file_mtime)) AS file_mtime FROM listing_rows GROUP BY ALL
  UNION ALL
  SELECT 'monthly_rows', source_file, count(*), count(DISTINCT line_no), max(timezone('UTC', file_mtime))
  FROM monthly_rows GROUP BY ALL),
b AS (SELECT table_name, source_file, count(*) AS bad_lines FROM bad GROUP BY ALL)
SELECT i.table_name, i.source_file, split_part(i.source_file, '_', 1) AS country,
       split_part(i.source_file, '_', 2) AS city, i.lines, i.distinct_lines, coalesce(b.bad_lines, 0) AS bad_lines,
       i.file_mtime
FROM inv i LEFT JOIN b USING (table_name, source_file)
"""

MONTHLY_QUALITY_RULES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) *,
                      CAST(substr(date, 1, 7) || '-01' AS DATE) AS m
               FROM monthly_rows WHERE surplus IS NULL AND {VALID_MONTH.format(c='date')}),
rules AS (
  SELECT source_file, line_no, 'days_exceed_month' AS rule FROM lines
  WHERE vacant_days + reserved_days > day(last_day(m))
  UNION ALL SELECT source_file, line_no, 'negative_days' FROM lines WHERE vacant_days < 0 OR reserved_days < 0
  UNION ALL SELECT source_file, line_no, 'occupancy_range' FROM lines
  WHERE isnan(occupancy) OR occupancy < 0 OR occupancy > 1
  UNION ALL SELECT source_file, line_no, 'negative_amount' FROM lines
  WHERE rate_avg < 0 OR native_revenue < 0 OR revenue < 0)
SELECT * FROM rules
"""

LATE_MONTHLY_ARRIVALS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) substr(date, 1, 7) AS month,
                      date_diff('day', CAST(substr(date, 1, 7) || '-01' AS DATE) + INTERVAL 1 MONTH,
                                CAST(timezone('UTC', file_mtime) AS DATE)) AS delay_days
               FROM monthly_rows WHERE {VALID_MONTH.format(c='date')})
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay_days > 92) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM lines GROUP BY month
"""

_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MISSING = [f"({m} IS NULL OR {m} = -99.9)" for m in _MONTHS]

WEATHER_COVERAGE_SQL = f"""
SELECT Country AS country, measure_file, count(*) AS rows, count(DISTINCT station_id) AS stations,
       sum({' + '.join(f'CAST({m} AS INTEGER)' for m in _MISSING)}) AS missing_values,
       CAST({' + '.join(f'CAST(bool_and({m}) AS INTEGER)' for m in _MISSING)} AS INTEGER) AS months_all_missing
FROM weather_rows WHERE Country IS NOT NULL GROUP BY ALL
"""

_NUMERIC_CELL = r"regexp_full_match(cell, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"


def _profile(table: str, sheet: str, keep: str, purpose: str) -> str:
    return f"""
SELECT '{sheet}' AS sheet, country, data_rows, data_rows - purposes AS repeated_rows,
       coalesce(numeric_cells, 0) AS numeric_cells, coalesce(placeholder_cells, 0) AS placeholder_cells,
       coalesce(empty_cells, 0) AS empty_cells, coalesce(other_cells, 0) AS other_cells
FROM (
  SELECT country, count(*) FILTER (WHERE kept) AS data_rows,
         count(DISTINCT CASE WHEN kept THEN {purpose} END) AS purposes
  FROM (SELECT *, last_value(basic_data_and_indicators IGNORE NULLS) OVER (
                    ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country,
               coalesce({keep}, false) AS kept FROM {table})
  WHERE country IS NOT NULL GROUP BY country) r
LEFT JOIN (
  SELECT country,
         count(*) FILTER (WHERE {_NUMERIC_CELL}) AS numeric_cells,
         count(*) FILTER (WHERE cell = '..') AS placeholder_cells,
         count(*) FILTER (WHERE cell IS NULL) AS empty_cells,
         count(*) FILTER (WHERE cell IS NOT NULL AND cell <> '..' AND NOT {_NUMERIC_CELL}) AS other_cells
  FROM (SELECT * FROM (SELECT country, COLUMNS('^y[0-9]{{4}}$') FROM (
          SELECT *, last_value(basic_data_and_indicators IGNORE NULLS) OVER (
                      ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country
          FROM {table}) WHERE country IS NOT NULL AND coalesce({keep}, false))
        UNPIVOT INCLUDE NULLS (cell FOR yname IN (COLUMNS('^y[0-9]{{4}}$'))))
  GROUP BY country) c USING (country)
"""


TOURISM_SHEET_ISSUES_SQL = " UNION ALL ".join([
    _profile("arrivals_sheet", "arrivals", "unnamed_4 IS NULL AND unnamed_6 IS NOT NULL", "coalesce(unnamed_6, '')"),
    _profile("expenditure_sheet", "expenditure", "unnamed_5 = 'Travel'", "''"),
    _profile("departures_sheet", "departures", "unnamed_6 IS NULL", "''"),
])

_TABLE_SQL = {"country": "dim_country", "date": "dim_date", "airbnb_listing": "dim_listing",
              "weather_normals": "fact_weather", "tourism": "fact_tourism", "monthly_airbnb": "fact_monthly"}

CHECK_NOT_NULL_SQL = WAREHOUSE_CTES + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM {_TABLE_SQL[t]}" for t, c in REQUIRED_COLUMNS)

CHECK_FOREIGN_KEYS_SQL = WAREHOUSE_CTES + " " + " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"count(*) AS orphan_rows FROM {_TABLE_SQL[child]} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {_TABLE_SQL[parent]} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in FOREIGN_KEYS)

CHECK_UNIQUE_SQL = WAREHOUSE_CTES + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"concat_ws('|', {', '.join(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}{chr(39)})' for c in cols)}) AS key_value, "
    f"count(*) AS occurrences FROM {_TABLE_SQL[t]} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in UNIQUE_KEYS)


def _violation(declared: str, c: str) -> str:
    t = declared.upper()
    if t.startswith(("VARCHAR", "CHAR")):
        n = int(t[t.index("(") + 1:t.index(")")])
        return f"length({c}) > {n}"
    if t.startswith("DECIMAL"):
        p, s = (int(x) for x in t[t.index("(") + 1:t.index(")")].split(","))
        r = f"round(TRY_CAST({c} AS DECIMAL(38,12)), {s})"
        return f"({c} IS NOT NULL AND NOT isnan({c}) AND ({r} IS NULL OR abs({r}) >= {10 ** (p - s)}))"
    return (f"({c} IS NOT NULL AND (isnan({c}) OR {c} <> floor({c}) OR {c} >= 9223372036854775808.0 "
            f"OR {c} < -9223372036854775808.0))")


CONFORM_TYPES_SQL = WAREHOUSE_CTES + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{d}' AS declared_type, "
    f"count(*) FILTER (WHERE {_violation(d, c)}) AS violations FROM {_TABLE_SQL[t]}"
    for t, c, d in DECLARED_TYPES) + ") WHERE violations > 0"
