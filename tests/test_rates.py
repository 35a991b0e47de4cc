"""The response of occupancy to rates, against a fit with one dummy per listing and month. All rows are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewell import jobs
from tidewell.plans.rates import rate_response

SCHEMA = "country string, listing_id long, month string, rate_avg double, occupancy double"


def fit_with_dummies(rows):
    out = {}
    usable = [r for r in rows if r[3] and r[4] is not None and math.isfinite(r[3]) and math.isfinite(r[4]) and r[3] > 0]
    for country in {r[0] for r in usable}:
        mine = [r for r in usable if r[0] == country]
        effects = np.array([[r[1] == i for i in sorted({q[1] for q in mine})] + [r[2] == m for m in sorted({q[2] for q in mine})]
                            for r in mine], float)
        rate, occupancy = np.log([r[3] for r in mine]), np.array([r[4] for r in mine])
        left = rate - effects @ np.linalg.lstsq(effects, rate, rcond=None)[0]
        out[country] = (len(mine), len({r[1] for r in mine}), None if (left**2).mean() < 1e-12 else left @ occupancy / (left @ left))
    return out


def got(df):
    return {r.country: (r.rows, r.listings, r.response) for r in df.collect()}


def matches(found, expected):
    return {c: v[:2] for c, v in found.items()} == {c: v[:2] for c, v in expected.items()} and all(
        found[c][2] is None if expected[c][2] is None else found[c][2] == pytest.approx(expected[c][2], rel=1e-7, abs=1e-10) for c in expected)


def made_up_rows():
    draw = np.random.default_rng(4)
    rows = []
    for country in ("A", "a", None):
        for listing in range(30):
            for month in range(1, 13):
                if draw.random() < 0.4:
                    rate = float(np.exp(4 + draw.normal() + month / 9))
                    rows.append((country, listing, f"2023-{month:02}", rate, float(0.9 - 0.1 * math.log(rate) + 0.05 * draw.normal())))
    # Two groups of listings that share no month; rates that listing and month explain; single rows; unusable figures.
    rows += [("split", i, f"{2000 + i // 5}-0{m}", float(draw.uniform(50, 90)), float(draw.random())) for i in range(10) for m in range(1, 5)]
    rows += [("exact", i, f"2020-0{m}", float(10 * (i + 1) * m), float(draw.random())) for i in range(5) for m in range(1, 6)]
    rows += [("single", i, "2020-01", 50.0 + i, 0.5) for i in range(4)]
    return rows + [("A", 99, "2023-01", r, o) for r, o in ((0.0, 0.5), (-1.0, 0.5), (math.nan, 0.5), (math.inf, 0.5), (9.0, math.nan), (9.0, None), (None, 0.1))]


def test_response_equals_a_fit_with_dummies(spark):
    rows = made_up_rows()
    found = got(rate_response(spark.createDataFrame(rows, SCHEMA)))
    assert matches(found, fit_with_dummies(rows))
    assert found["exact"][2] is None and found["single"][2] is None and found["A"][2] == pytest.approx(-0.1, abs=0.02)
    assert rate_response(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scaling_a_listing_or_a_month_changes_nothing(spark):
    rows = made_up_rows()
    scaled = [(c, i, m, r and r * (1000 if i == 3 else 1) * (0.01 if m == "2023-05" else 1), o) for c, i, m, r, o in reversed(rows)]
    assert matches(got(rate_response(spark.createDataFrame(scaled, SCHEMA))), got(rate_response(spark.createDataFrame(rows, SCHEMA))))


def test_delivered_rows(spark, data_root):
    current = jobs.monthly_latest_upsert(spark, f"{data_root}/odd")
    rows = [tuple(r) for r in current.select("country", "listing_id", "month", "rate_avg", "occupancy").collect()]
    assert matches(got(jobs.rate_response(spark, f"{data_root}/odd")), fit_with_dummies(rows))
