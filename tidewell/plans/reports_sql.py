"""DuckDB SQL that states what the five reports return (see reports.py)."""

from tidewell.plans.warehouse_sql import WAREHOUSE_CTES


def _r(expr: str, scale: int) -> str:
    return f"CAST(ROUND(CAST(printf('%.14e', CAST({expr} AS DOUBLE)) AS DECIMAL(38,18)), {scale}) AS DECIMAL(38,{scale}))"


def _label(col: str, label: str) -> str:
    return f"CASE WHEN GROUPING({col}) = 1 THEN '{label}' ELSE CAST({col} AS VARCHAR) END AS {col.split('.')[-1]}"


OCCUPANCY_BY_COUNTRY_SQL = WAREHOUSE_CTES + f"""
, rows AS (SELECT c.country_name, lpad(CAST(d.month AS VARCHAR), 2, '0') AS month, f.occupancy
           FROM fact_monthly f JOIN dim_date d ON d.date_id = f.date_id
           JOIN dim_country c ON c.country_id = f.country_id)
SELECT {_label('country_name', 'ALL COUNTRIES')}, {_label('month', 'ALL MONTHS')},
       {_r('avg(occupancy)', 2)} AS avg_occupancy
FROM rows GROUP BY ROLLUP (country_name, month)
"""

OCCUPANCY_BY_COUNTRY_FILTERED_SQL = WAREHOUSE_CTES + f"""
, rows AS (SELECT c.country_name, lpad(CAST(d.month AS VARCHAR), 2, '0') AS month, f.occupancy
           FROM fact_monthly f JOIN dim_date d ON d.date_id = f.date_id
           JOIN dim_country c ON c.country_id = f.country_id
           WHERE lower(c.country_name) = lower('DRIMARK'))
SELECT {_label('country_name', 'ALL COUNTRIES')}, {_label('month', 'ALL MONTHS')},
       {_r('avg(occupancy)', 2)} AS avg_occupancy
FROM rows GROUP BY ROLLUP (country_name, month)
"""

OCCUPANCY_VS_ARRIVALS_SQL = WAREHOUSE_CTES + f"""
, yearly AS (SELECT f.country_id, d.year, {_r('avg(f.occupancy)', 2)} AS yearly_occupancy
             FROM fact_monthly f JOIN dim_date d ON d.date_id = f.date_id GROUP BY ALL),
rows AS (SELECT c.country_name, t.year, y.yearly_occupancy, t.total_arrivals
         FROM fact_tourism t JOIN dim_country c ON c.country_id = t.country_id
         LEFT JOIN yearly y ON y.country_id = t.country_id AND y.year = t.year)
SELECT {_label('country_name', 'ALL COUNTRIES')}, {_label('year', 'ALL YEARS')},
       {_r('avg(yearly_occupancy)', 2)} AS avg_occupancy, {_r('avg(total_arrivals)', 0)} AS avg_arrivals
FROM rows GROUP BY ROLLUP (country_name, year)
"""

_LISTING_ROWS = """
rows AS (SELECT c.country_name, l.listing_type, l.room_type, l.rating_overall, f.occupancy, f.listing_id,
                CASE WHEN l.rating_overall >= 4.5 THEN 'Excellent (4.5–5.0)'
                     WHEN l.rating_overall >= 4.0 THEN 'Good (4.0–4.49)'
                     WHEN l.rating_overall >= 3.0 THEN 'Average (3.0–3.99)'
                     WHEN l.rating_overall IS NULL THEN 'Unrated' ELSE 'Low (<3.0)' END AS rating_group
         FROM fact_monthly f JOIN dim_listing l ON l.listing_id = f.listing_id
         JOIN dim_country c ON c.country_id = f.country_id {where})
"""

OCCUPANCY_BY_TYPE_SQL = WAREHOUSE_CTES + ", " + _LISTING_ROWS.format(where="") + f"""
SELECT {_label('country_name', 'ALL COUNTRIES')}, {_label('listing_type', 'ALL TYPES')},
       {_r('avg(occupancy)', 2)} AS avg_occupancy, count(DISTINCT listing_id) AS listing_count
FROM rows GROUP BY ROLLUP (country_name, listing_type)
"""

_RATING_SELECT = f"""
SELECT {_label('rating_group', 'ALL RATING GROUPS')}, {_label('country_name', 'ALL COUNTRIES')},
       {_label('room_type', 'ALL ROOM TYPES')},
       {_r('avg(occupancy)', 2)} AS avg_occupancy, count(DISTINCT listing_id) AS listing_count
FROM rows GROUP BY ROLLUP (rating_group, country_name, room_type)
"""

OCCUPANCY_BY_RATING_SQL = WAREHOUSE_CTES + ", " + _LISTING_ROWS.format(where="") + _RATING_SELECT
OCCUPANCY_BY_RATING_DICED_SQL = (WAREHOUSE_CTES + ", "
                                 + _LISTING_ROWS.format(where="WHERE lower(c.country_name) = 'belpolenne'")
                                 + _RATING_SELECT)

TOURISM_ROLLUP_SQL = WAREHOUSE_CTES + f"""
, rows AS (SELECT c.country_name, t.* FROM fact_tourism t JOIN dim_country c ON c.country_id = t.country_id)
SELECT {_label('country_name', 'ALL COUNTRIES')}, {_label('year', 'ALL YEARS')},
       sum(total_arrivals) AS total_arrivals, sum(total_departures) AS total_departures,
       {_r('avg(arrivals_personal)', 0)} AS avg_personal_arrivals,
       {_r('avg(arrivals_business)', 0)} AS avg_business_arrivals
FROM rows GROUP BY ROLLUP (country_name, year)
"""
