"""Jobs read their own inputs, as they are at the time of the call."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tidewell import jobs


def test_changed_rows_change_the_result(spark, small_dir, tmp_path):
    """A weather table is replaced by one of equal size and time; no other input exists."""
    source, target = f"{small_dir}/weather_rows.parquet", str(tmp_path / "weather_rows.parquet")
    rows = pq.read_table(source)
    results = []
    for shift in (0.0, 10.0):
        place = rows.schema.get_field_index("Jan")
        pq.write_table(rows.set_column(place, "Jan", pc.add(rows.column("Jan"), shift)), target, compression="none", use_dictionary=False)
        os.utime(target, (0, 0))
        table = jobs.clean_weather(spark, str(tmp_path)).where("month = 'Jan' and max_temp is not null").orderBy("country", "month")
        results.append([r.max_temp for r in table.collect()])
    assert results[0] and len(results[0]) == len(results[1])
    assert all(abs(b - a - 10) < 1e-6 for a, b in zip(*results))


def test_refresh_writes_the_reports(spark, small_dir):
    counts = {r.output_name: r.row_count for r in jobs.refresh_end_to_end(spark, small_dir).collect() if r.stage == "report"}
    written = jobs.warehouse_store(spark).latest("reports")
    assert len(counts) == 5 and {name: df.count() for name, df in written.items()} == counts
