"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW = ["arrivals_sheet", "expenditure_sheet", "departures_sheet", "weather_rows", "listing_rows", "monthly_rows"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(expected, got, rel=1e-9, abs_tol=1e-9) -> tuple[bool, str]:
    """Order-insensitive equality with a float tolerance."""
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    if len(e) != len(g):
        return False, f"row counts differ: {len(e)} expected, {len(g)} got"
    for a, b in zip(e, g):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) and math.isnan(y):
                    continue
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
