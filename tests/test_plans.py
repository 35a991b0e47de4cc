"""Plan shape: no Cartesian products, no Python evaluation in the core
jobs, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from tidewell import jobs

CORE = ["clean_arrivals", "clean_weather", "clean_monthly", "reconcile_monthly", "quarantine_bad_lines",
        "dim_country", "fact_monthly", "occupancy_by_country", "occupancy_vs_arrivals", "occupancy_by_type",
        "occupancy_by_rating", "tourism_rollup", "occupancy_trend_monthly", "seasonal_profile",
        "city_revenue_rollup", "restated_months_report", "file_inventory", "check_foreign_keys",
        "monthly_latest_upsert", "listing_history", "occupancy_holdout_model", "occupancy_forecast"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_cartesian_or_python(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_raw_scan_prunes_columns(spark, small_dir):
    df = jobs.clean_monthly(spark, small_dir).select("listing_id", "occupancy")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<" not in text or "native_revenue" not in text.split("ReadSchema")[1].split(">")[0]
    assert "IsNull(surplus)" in text
