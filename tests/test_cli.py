"""The command line runs reports with slices and named jobs."""

from __future__ import annotations

from tidewell.__main__ import main


def test_report_and_job_commands(spark, small_dir, capsys):
    assert main(["report", "occupancy_by_country", small_dir, "--country", "DRIMARK", "--show", "40"]) == 0
    out = capsys.readouterr().out
    assert "ALL MONTHS" in out and "ALL COUNTRIES" in out
    assert main(["job", "late_monthly_arrivals", small_dir, "--show", "3"]) == 0
    assert "max_delay_days" in capsys.readouterr().out
